"""File sources and micro-batch handling shared by all streams.

Spark replays the last micro-batch on restart. Every stream here keys its writes by batch ID, so a
replay overwrites the previous attempt and no input is lost or counted twice.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from kithstars.sources.paths import glob_paths
from kithstars.sources.scratch import scratch_scope, staged
from kithstars.sources.tables import SCHEMAS, empty_dataframe


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        checkpoint: shared checkpoint directory for progress and state. Reuse it to resume.
        files_per_batch: maximum input files per micro-batch; None for all available files.
        interval: trigger interval, such as ``"1 minute"``. If None, the query processes all
            available files and stops.
    """

    checkpoint: str
    files_per_batch: int | None = None
    interval: str | None = None


def read_text_stream(
    spark: SparkSession, input_dir: str, options: StreamOptions
) -> DataFrame:
    """Stream text files from a directory as ``line_text`` rows."""
    return (
        _create_stream_reader(spark, options).schema("line_text STRING").text(input_dir)
    )


def read_parquet_stream(
    spark: SparkSession, input_dir: str, table_name: str, options: StreamOptions
) -> DataFrame:
    """Stream Parquet files from a directory using the schema of ``table_name``."""
    return (
        _create_stream_reader(spark, options)
        .schema(SCHEMAS[table_name])
        .parquet(input_dir)
    )


def for_each_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch and its batch ID.

    Each batch is staged first, so state is updated once however often the handler reads it, and
    adaptive execution plans joins from its actual size. Intermediate tables are deleted afterwards.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark), staged(batch_df, reader=spark) as staged_df:
            batch_handler(staged_df, batch_id)

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", options.checkpoint).start()


def await_termination(query: StreamingQuery) -> None:
    """Wait for a query to terminate and propagate any error. Stop the query if interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_batch(batch_df: DataFrame, output_dir: str, batch_id: int) -> None:
    """Write a micro-batch to its own ``batch`` partition of a Parquet directory."""
    batch_df.write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")


def read_appended(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    """Read all rows written to a directory by ``append_batch``."""
    if not glob_paths(spark, f"{output_dir}/batch=*/part-*"):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(output_dir).drop("batch")


def _create_stream_reader(
    spark: SparkSession, options: StreamOptions
) -> DataStreamReader:
    if options.files_per_batch is None:
        return spark.readStream
    return spark.readStream.option("maxFilesPerTrigger", options.files_per_batch)
