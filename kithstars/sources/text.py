"""Readers for the four delimited text formats. None has a header, quoting or escapes.

==========  =====================================
adjacency   ``user<TAB>friend,friend,...``
reviews     ``review::user::business::stars``
businesses  ``business::address::categories``
scores      ``business<TAB>score``
==========  =====================================

The ``parse_*`` functions take a batch or streaming DataFrame with a ``line_text`` column. They
add the typed fields and a ``fault`` column that is null for valid lines. Extra fields on a line
are ignored. The ``parse_*_records`` variants return only the parsed fields of valid lines.
"""

from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    format_string,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    raise_error,
    size,
    struct,
    when,
)

from kithstars.functions.numbers import parse_number
from kithstars.functions.text import split_fields, trim_key

TAB = "\t"
DOUBLE_COLON = "::"

OnError = Literal["fail", "drop"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as one ``line_text`` row per line, including empty lines."""
    return spark.read.schema("line_text STRING").text(path)


def read_adjacency(
    spark: SparkSession, path: str, on_error: OnError = "drop"
) -> DataFrame:
    """Read text files and parse them with ``parse_adjacency_records``."""
    return parse_adjacency_records(read_lines(spark, path), on_error)


def read_reviews(
    spark: SparkSession, path: str, on_error: OnError = "fail"
) -> DataFrame:
    """Read text files and parse them with ``parse_review_records``."""
    return parse_review_records(read_lines(spark, path), on_error)


def read_businesses(
    spark: SparkSession, path: str, on_error: OnError = "fail"
) -> DataFrame:
    """Read text files and parse them with ``parse_business_records``."""
    return parse_business_records(read_lines(spark, path), on_error)


def read_scores(
    spark: SparkSession, path: str, on_error: OnError = "fail"
) -> DataFrame:
    """Read text files and parse them with ``parse_score_records``."""
    return parse_score_records(read_lines(spark, path), on_error)


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """Add ``user_id`` and the unsplit ``list_text``, which may be ''. Empty lines are skipped."""
    return _split_lines(lines.filter("line_text != ''"), TAB).select(
        *lines.columns,
        _get_field(0).alias("user_id"),
        coalesce(_get_field(1), lit("")).alias("list_text"),
        when(_get_field(0) == "", "no_user").alias("fault"),
    )


def parse_reviews(lines: DataFrame) -> DataFrame:
    """Add the raw ``review_id``, ``user_id`` and ``business_id``, and numeric ``stars``."""
    split_df = _with_column_no_pushdown(
        _split_lines(lines, DOUBLE_COLON), "stars", parse_number(_get_field(3))
    )
    return split_df.select(
        *lines.columns,
        _get_field(0).alias("review_id"),
        _get_field(1).alias("user_id"),
        _get_field(2).alias("business_id"),
        "stars",
        _line_format_error(4).when(isnull("stars"), "bad_number").alias("fault"),
    )


def parse_businesses(lines: DataFrame) -> DataFrame:
    """Add ``business_id``, ``full_address`` and ``categories`` (null if missing or empty)."""
    return _split_lines(lines, DOUBLE_COLON).select(
        *lines.columns,
        _get_field(0).alias("business_id"),
        _get_field(1).alias("full_address"),
        when(_get_field(2) != "", _get_field(2)).alias("categories"),
        _line_format_error(2).alias("fault"),
    )


def parse_scores(lines: DataFrame) -> DataFrame:
    """Add the trimmed ``business_id`` and a numeric ``score``. Empty lines are skipped."""
    split_df = _split_lines(lines.filter("line_text != ''"), TAB)
    return _with_column_no_pushdown(
        split_df, "score", parse_number(_get_field(1))
    ).select(
        *lines.columns,
        trim_key(_get_field(0)).alias("business_id"),
        "score",
        _line_format_error(2).when(isnull("score"), "bad_number").alias("fault"),
    )


def parse_adjacency_records(lines: DataFrame, on_error: OnError = "drop") -> DataFrame:
    """Return ``(user_id, list_text)`` for each line with a non-empty user ID."""
    return _extract_records(parse_adjacency(lines), on_error, "user_id", "list_text")


def parse_review_records(lines: DataFrame, on_error: OnError = "fail") -> DataFrame:
    """Return ``(review_id, user_id, business_id, stars)`` for each line, keeping duplicates."""
    return _extract_records(
        parse_reviews(lines), on_error, "review_id", "user_id", "business_id", "stars"
    )


def parse_business_records(lines: DataFrame, on_error: OnError = "fail") -> DataFrame:
    """Return ``(business_id, full_address, categories)`` for each line, keeping duplicates."""
    return _extract_records(
        parse_businesses(lines), on_error, "business_id", "full_address", "categories"
    )


def parse_score_records(lines: DataFrame, on_error: OnError = "fail") -> DataFrame:
    """Return ``(business_id, score)`` for each line, keeping duplicates."""
    return _extract_records(parse_scores(lines), on_error, "business_id", "score")


def get_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines with a non-null ``fault``."""
    return parsed_df.filter(isnotnull("fault"))


def validate_on_error(on_error: str) -> None:
    """Raise ``ValueError`` if ``on_error`` is not a supported error handling mode."""
    if on_error not in get_args(OnError):
        raise ValueError(
            f"on_error must be one of {get_args(OnError)}, not {on_error!r}"
        )


def _extract_records(
    parsed_df: DataFrame, on_error: OnError, *fields: str
) -> DataFrame:
    validate_on_error(on_error)
    if on_error == "drop":
        return parsed_df.filter(isnull("fault")).select(*fields)
    # Derive the fields from the validation so later filters and column pruning cannot bypass it.
    parse_error = raise_error(
        format_string("malformed line (%s): %s", "fault", "line_text")
    )
    validated_record = when(isnull("fault"), struct(*fields)).otherwise(parse_error)
    return parsed_df.select(inline(array(validated_record)))


def _split_lines(lines: DataFrame, separator: str) -> DataFrame:
    return _with_column_no_pushdown(
        lines, "fields", split_fields(col("line_text"), separator)
    )


def _with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column via a generator so Spark does not inline its expression into later filters."""
    return df.withColumn(name, explode(array(expr)))


def _get_field(index: int) -> Column:
    return get("fields", index)


def _line_format_error(min_fields: int) -> Column:
    return when(col("line_text") == "", "empty_line").when(
        size("fields") < min_fields, "too_few_fields"
    )
