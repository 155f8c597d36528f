"""Detect hot (skewed) join keys and compute the number of salts for each.

A key is salted if its work exceeds a small fraction of the average work per task, and is divided
into splits of about that size. There are therefore at most ``PARTS_PER_TASK`` hot keys per shuffle
partition regardless of table size, which makes them safe to broadcast. Hot keys affect only the
performance of a join, never its result.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, lit, xxhash64, zeroifnull

from kithstars.operators.sizing import is_small, get_shuffle_partitions
from kithstars.sources.scratch import ScratchTable

# The minimum row count of a hot key, and the sampling fraction used to estimate it.
HOT_KEY_ROWS = 100_000
HOT_KEY_SAMPLE = 0.01

PARTS_PER_TASK = 8


@dataclass(frozen=True)
class HotKeys:
    """Hot key hashes and salt counts, as ``(_hash, _salts)``. ``table`` is None if no key is hot."""

    table: DataFrame | None = None

    def __bool__(self) -> bool:
        return self.table is not None

    def __or__(self, other: HotKeys) -> HotKeys:
        if not (self and other):
            return self or other
        combined = self.table.union(other.table)
        return HotKeys(combined.groupBy("_hash").agg(F.max("_salts").alias("_salts")))

    def with_salts(self, df: DataFrame, *key: str) -> DataFrame:
        """Add a ``_salts`` column with the salt count of each row's key, or 1 if it is not hot."""
        hashed = df.withColumn("_hash", xxhash64(*key))
        joined = hashed.join(broadcast(self.table), "_hash", "left")
        return joined.drop("_hash").fillna(1, ["_salts"])


def hot_keys(df: DataFrame, *key: str) -> HotKeys:
    """Sample ``df`` to find the keys that are skewed enough to need salting."""
    if is_small(df):
        return HotKeys()
    sampled = df.sample(HOT_KEY_SAMPLE, seed=0).groupBy(xxhash64(*key).alias("_hash"))
    sizes = sampled.agg((count("*") / (HOT_KEY_SAMPLE * HOT_KEY_ROWS)).alias("parts"))
    return _compute_salt_counts(sizes.filter("parts >= 1"))


def hot_composite_keys(
    dimension: DataFrame, hot_by_column: Mapping[str, HotKeys]
) -> HotKeys:
    """Estimate hot composite keys from the ``hot_keys`` of each key column.

    A composite key is no more frequent than its rarest component, so no fact table scan is needed.
    """
    if not all(hot_by_column.values()):
        return HotKeys()
    sizes = dimension.select(*hot_by_column, lit(None).cast("long").alias("parts"))
    for column, hot in hot_by_column.items():
        hot_rows = hot.with_salts(sizes, column).filter("_salts > 1")
        sizes = hot_rows.select(
            *hot_by_column, F.least("parts", "_salts").alias("parts")
        )
    return _compute_salt_counts(
        sizes.select(xxhash64(*hot_by_column).alias("_hash"), "parts").distinct()
    )


def target_split_size(
    spark: SparkSession, total_work: float | None, least: float
) -> float:
    """Return the target work per split, given the total for keys above the minimum ``least``."""
    return max(
        least, (total_work or 0) / (PARTS_PER_TASK * get_shuffle_partitions(spark))
    )


def _compute_salt_counts(sizes: DataFrame) -> HotKeys:
    stored = ScratchTable(
        sizes, total=F.sum("parts"), largest=zeroifnull(F.max("parts"))
    )
    split_size = target_split_size(sizes.sparkSession, stored.metrics["total"], least=1)
    if stored.metrics["largest"] <= split_size:
        stored.discard()
        return HotKeys()
    n_salts = ceil(col("parts") / split_size).alias("_salts")
    return HotKeys(stored.rows.select("_hash", n_salts).filter("_salts > 1"))
