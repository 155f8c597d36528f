"""Literal substring joins that avoid a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    contains,
    explode,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    substring,
)

from kithstars.operators.joins import lookup, tiled_join

# Maximum number of needles (search strings) to inline and match while scanning the texts.
MAX_INLINE_NEEDLES = 128

# Above that limit, the join key is a needle prefix (anchor) of up to this many characters.
ANCHOR_LENGTH = 8


def join_containing(
    texts: DataFrame, text_col: str, needles: DataFrame, needle_col: str
) -> DataFrame:
    """Join rows where ``text_col`` contains ``needle_col`` as a literal, case-sensitive substring.

    Nulls never match, and an empty needle matches every non-null text.
    """
    needles = needles.filter(isnotnull(needle_col))
    sample = [
        row[0]
        for row in needles.select(needle_col).limit(MAX_INLINE_NEEDLES + 1).collect()
    ]
    if len(sample) > MAX_INLINE_NEEDLES:
        return _join_on_anchors(texts, text_col, needles, needle_col)
    needle_array = lit(sorted(set(sample))).cast("array<string>")
    matches = texts.withColumn(
        needle_col, explode(F.filter(needle_array, lambda n: contains(text_col, n)))
    )
    return lookup(matches, needles, needle_col, max_rows=len(sample))


def _join_on_anchors(
    texts: DataFrame, text_col: str, needles: DataFrame, needle_col: str
) -> DataFrame:
    """Join each text's character n-grams to needle prefixes, then filter on the full needle."""
    anchored = needles.withColumn("_anchor", substring(needle_col, 1, ANCHOR_LENGTH))
    lengths = [
        row[0] for row in anchored.select(length("_anchor")).distinct().collect()
    ]
    ngrams = [
        regexp_extract_all(text_col, lit(f"(?s)(?=(.{{{n}}}))"), 1) for n in lengths
    ]
    text_ngrams = texts.withColumn("_anchor", explode(array_distinct(concat(*ngrams))))
    return (
        tiled_join(text_ngrams, anchored, "_anchor")
        .filter(contains(text_col, needle_col))
        .drop("_anchor")
    )
