"""Hash-partitioned Parquet folders that support key lookups without a full scan.

The partition ``bucket_of_8=3`` holds the keys whose hash modulo 8 is 3. Each write creates roughly
one bucket per shuffle partition, and readers infer the bucket count from the folder names.
"""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array_contains, col, collect_set

from kithstars.functions.numbers import hash_bucket
from kithstars.operators.sizing import get_shuffle_partitions
from kithstars.sources.paths import glob_paths

# Bucket counts are always powers of two, up to this limit.
MAX_BUCKETS = 1 << 16

BUCKET_FOLDER_PATTERN = re.compile(r".*/bucket_of_([0-9]+)=([0-9]+)")


def bucketed_writer(df: DataFrame, key: str) -> DataFrameWriter:
    """Return a writer partitioned by the hash of ``key``. Skewed buckets are split across tasks."""
    n_buckets = min(
        MAX_BUCKETS, 1 << (get_shuffle_partitions(df.sparkSession) - 1).bit_length()
    )
    bucket_col = f"bucket_of_{n_buckets}"
    bucketed = df.withColumn(bucket_col, hash_bucket(n_buckets, key))
    return bucketed.hint("rebalance", bucket_col).write.partitionBy(bucket_col)


def read_buckets(
    spark: SparkSession, folder: str, schema: str, keys: DataFrame | None
) -> DataFrame:
    """Read the buckets that may contain ``keys`` (a single-column DataFrame), or all if ``None``.

    Filtering on the partition column lets Spark prune the other buckets. An empty folder has no
    partition column.
    """
    df = spark.read.schema(schema).parquet(folder)
    bucket_col = df.columns[-1]
    if not bucket_col.startswith("bucket_of_"):
        return df
    if keys is not None:
        n_buckets = int(bucket_col.removeprefix("bucket_of_"))
        target_buckets = keys.agg(collect_set(hash_bucket(n_buckets, *keys.columns)))
        df = df.filter(
            array_contains(target_buckets.scalar(), col(bucket_col).cast("long"))
        )
    return df.drop(bucket_col)


def find_buckets_for_keys(
    spark: SparkSession, folders: Iterable[str], keys: DataFrame | None
) -> list[str]:
    """List bucket paths that may contain ``keys`` (a single-column DataFrame), or all if ``None``."""
    bucket_paths = [
        path
        for folder in folders
        for path in glob_paths(spark, f"{folder}/bucket_of_*")
    ]
    if keys is None or not bucket_paths:
        return bucket_paths
    bucket_by_path = {
        path: tuple(map(int, BUCKET_FOLDER_PATTERN.fullmatch(path).groups()))
        for path in bucket_paths
    }
    hashes = keys.select(hash_bucket(MAX_BUCKETS, *keys.columns)).distinct().collect()
    target_buckets = {
        (n, row[0] % n)
        for n in {n for n, _ in bucket_by_path.values()}
        for row in hashes
    }
    return [path for path, bucket in bucket_by_path.items() if bucket in target_buckets]
