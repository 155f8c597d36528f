"""Size checks for choosing between broadcast and shuffle joins."""

from pyspark.sql import DataFrame, SparkSession

from kithstars.sources.scratch import materialize

# Assumed size of a row of ids and numbers, used to estimate table size from a row count.
BYTES_PER_ROW = 64


def is_small(df: DataFrame, max_rows: int | None = None) -> bool:
    """Whether ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``. Runs no job.

    Spark's size estimate ignores filters and multiplies through joins, so a caller that has
    counted an upper bound of the rows should pass it as ``max_rows``.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if max_rows is not None:
        return max_rows * BYTES_PER_ROW <= threshold
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if estimated too large to broadcast, so its actual size is used instead.

    This is worthwhile for a filtered or aggregated result that is joined to a much larger table.
    """
    return df if is_small(df) else materialize(df)


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition rows evenly before a broadcast join with a high per-row cost."""
    spark = df.sparkSession
    num_partitions = (
        spark.sparkContext.defaultParallelism
        if is_small(df)
        else get_shuffle_partitions(spark)
    )
    return df.repartition(num_partitions, *df.columns)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a stage that adaptive query execution must not coalesce."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, spark.sparkContext.defaultParallelism)
