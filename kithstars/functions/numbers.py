"""Numeric expressions."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    pmod,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

# A decimal number with optional sign, exponent and surrounding spaces.
DECIMAL_NUMBER_PATTERN = (
    r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
)


def is_finite(number: Column) -> Column:
    """Return false for NaN and +/-Infinity. Uses a range check for Parquet predicate pushdown."""
    return number.between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and +/-Infinity with null."""
    return when(F.abs(number) <= sys.float_info.max, number)


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number, or return null if it is invalid.

    A cast alone would also accept ``NaN``, ``Infinity``, ``4f`` and hexadecimal forms.
    """
    return when(
        text.rlike(DECIMAL_NUMBER_PATTERN), finite_or_null(text.try_cast("double"))
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def pairs_among(n: Column) -> Column:
    """Return the exact number of unordered pairs among ``n`` items (n choose 2)."""
    return shiftright(n * (n - 1), 1)


def jaccard(intersection_size: Column, size_a: Column, size_b: Column) -> Column:
    """Compute the Jaccard similarity of two sets from their sizes and intersection size."""
    return ratio_or_zero(intersection_size, size_a + size_b - intersection_size)


def hash_bucket(n_buckets: Column | int, *cols: Column | str) -> Column:
    """Hash to a bucket in ``[0, n_buckets)``. Unlike a random one, it is stable on task retry."""
    return pmod(xxhash64(*cols), lit(n_buckets))
