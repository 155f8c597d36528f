"""Replay a stored table through a streaming job, as in a backfill."""

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from kithstars.sources.scratch import scratch_path, scratch_scope
from kithstars.sources.tables import LINES_SCHEMA, SCHEMAS, load
from kithstars.streaming.batches import StreamOptions, await_termination


def replay(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    start_query: Callable[..., StreamingQuery],
    *static_tables: str,
    n_batches: int = 2,
) -> str:
    """Write a table as input files, run a streaming job to completion and return its output path.

    ``start_query`` receives the input directory, ``static_tables`` and a new output directory.
    """
    files_per_batch = spark.sparkContext.defaultParallelism
    df = load(spark, data_dir, table_name).repartition(n_batches * files_per_batch)
    output_dir = scratch_path(spark, "output")
    with scratch_scope(spark):
        input_dir = scratch_path(spark, "inbox")
        if SCHEMAS[table_name] == LINES_SCHEMA:
            df.select("line_text").write.text(input_dir)
        else:
            df.write.parquet(input_dir)
        options = StreamOptions(scratch_path(spark, "checkpoint"), files_per_batch)
        await_termination(
            start_query(spark, input_dir, *static_tables, output_dir, options)
        )
    return output_dir
