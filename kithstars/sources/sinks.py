"""Output sinks that are overwritten on every run."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from kithstars.functions.text import format_record
from kithstars.sources.paths import validate_output_path
from kithstars.sources.scratch import scratch_path
from kithstars.sources.text import TAB


class OutputSink:
    """An output folder to overwrite, validated up front against the job's input paths."""

    def __init__(self, spark: SparkSession, path: str, input_paths: Iterable[str]):
        # Overwriting a parent of the checkpoint directory would delete the intermediate tables.
        validate_output_path(
            spark, path, [*input_paths, scratch_path(spark, "intermediate")]
        )
        self.path = path

    def write_tsv(self, df: DataFrame, *fields: Column | str) -> None:
        """Write ``fields`` (all columns by default) as unquoted tab-separated lines.

        There is no header, and nulls are written as empty strings. Sorted input keeps its order
        when the files are read in filename order.
        """
        lines = df.select(
            format_record(TAB, *(fields or df.columns)).alias("line_text")
        )
        lines.write.mode("overwrite").option("maxRecordsPerFile", 0).text(self.path)

    def write_partitioned(
        self, df: DataFrame, keys: Sequence[str], max_files: int
    ) -> None:
        """Write at most ``max_files`` key-sorted text files, with each key in exactly one file.

        Each file has a single writer, so all rows for a key go through one task. That task sorts
        with disk spill and streams its output, so a group never has to fit in memory.
        """
        self.write_tsv(df.repartition(max_files, *keys).sortWithinPartitions(*keys))

    def write_table(self, df: DataFrame) -> None:
        """Write a Parquet table."""
        df.write.mode("overwrite").parquet(self.path)
