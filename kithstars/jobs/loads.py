"""Jobs that validate text files and load them into typed Parquet tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from kithstars.graph.lists import merge_friend_lists
from kithstars.operators.relational import union_tagged
from kithstars.sources import text
from kithstars.sources.scratch import materialize, staged, tidy
from kithstars.sources.sinks import OutputSink
from kithstars.sources.text import OnError

# Maps each line format to its parser.
PARSERS = {
    "adjacency_lines": text.parse_adjacency,
    "review_lines": text.parse_reviews,
    "business_lines": text.parse_businesses,
    "score_lines": text.parse_scores,
}


class MalformedInput(ValueError):
    """Raised when strict validation finds a malformed line in a text input."""


def find_malformed(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the malformed lines from all inputs, with their ``source_table`` and ``reason``.

    ``inputs`` maps ``PARSERS`` keys to DataFrames of ``line_text``. Extra columns are preserved.
    """
    malformed_by_format = {
        line_format: text.get_malformed_lines(PARSERS[line_format](lines)).selectExpr(
            *lines.columns, "fault AS reason"
        )
        for line_format, lines in inputs.items()
    }
    return union_tagged(malformed_by_format)


def check_text(spark: SparkSession, line_format: str, files: str, output: str) -> None:
    """Validate text files before a run, and fail if any line is malformed.

    Writes ``file<TAB>reason<TAB>line`` for each malformed line.
    """
    sink = OutputSink(spark, output, [files])
    lines = text.read_lines(spark, files).select("line_text", "_metadata.file_path")
    sink.write_tsv(
        find_malformed({line_format: lines}), "file_path", "reason", "line_text"
    )
    _raise_if_quarantined(spark, files, output)


@tidy
def load_adjacency(spark: SparkSession, adjacency: str, table: str) -> DataFrame:
    """Load adjacency text into a table with one clean friend list per user."""
    sink = OutputSink(spark, table, [adjacency])
    friend_lists = materialize(
        merge_friend_lists(materialize(text.read_adjacency(spark, adjacency)))
    )
    sink.write_table(friend_lists.select("user_id", "friends"))
    return friend_lists


def load_reviews(
    spark: SparkSession,
    reviews: str,
    table: str,
    quarantine: str,
    *,
    on_error: OnError = "fail",
) -> DataFrame:
    """Load review text into a table, and quarantine malformed lines unchanged."""
    return _load(spark, reviews, table, quarantine, on_error, "review_lines")


def load_businesses(
    spark: SparkSession,
    businesses: str,
    table: str,
    quarantine: str,
    *,
    on_error: OnError = "fail",
) -> DataFrame:
    """Load business text into a table, and quarantine malformed lines unchanged."""
    return _load(spark, businesses, table, quarantine, on_error, "business_lines")


def _load(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    on_error: OnError,
    line_format: str,
) -> DataFrame:
    """Quarantine malformed lines, then load the valid records.

    In this order, a failed load still reports every malformed line and keeps the existing table.
    """
    text.validate_on_error(on_error)
    table_sink = OutputSink(spark, table, [source])
    quarantine_sink = OutputSink(spark, quarantine, [source, table])
    parsed = PARSERS[line_format](text.read_lines(spark, source))
    malformed_line = when(isnotnull("fault"), col("line_text"))
    with staged(parsed.withColumn("line_text", malformed_line)) as lines:
        quarantine_sink.write_tsv(text.get_malformed_lines(lines), "line_text")
        if on_error == "fail":
            _raise_if_quarantined(spark, source, quarantine)
        valid_records = lines.filter("fault IS NULL").drop("line_text", "fault")
        table_sink.write_table(valid_records)
    return spark.read.schema(valid_records.schema).parquet(table)


def _raise_if_quarantined(spark: SparkSession, source: str, quarantine: str) -> None:
    if not text.read_lines(spark, quarantine).isEmpty():
        raise MalformedInput(
            f"{source} has malformed lines; they are listed in {quarantine}"
        )
