"""Skew-tolerant equi-joins that distribute the rows of a hot key across tasks.

Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle,
and it detects skew from input bytes rather than output rows. ``lookup`` and ``tiled_join`` have
neither limitation. Both return exactly the same result as a plain join.
"""

import math
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from kithstars.functions.numbers import hash_bucket
from kithstars.operators.hot_keys import HotKeys, hot_keys, target_split_size
from kithstars.operators.sizing import (
    is_small,
    get_shuffle_partitions,
    repartition_evenly,
    materialize_if_large,
)
from kithstars.sources.scratch import ScratchTable

# The minimum tile size of a many-to-many join, in rows per side.
TILE_ROWS = 1_024


class LargeKeys(NamedTuple):
    """Join keys whose work (approximate output rows) exceeds the minimum tile size.

    Attributes:
        table: the key, its row counts ``n_left`` and ``n_right``, and its ``work``. None if no key
            is large.
        total_work: the sum of ``work`` over these keys.
        most_work: the maximum ``work`` of any one key.
    """

    table: DataFrame | None = None
    total_work: float = 0
    most_work: float = 0

    @classmethod
    def among(cls, sizes: DataFrame) -> "LargeKeys":
        """Materialize the large keys in ``sizes``, which has the same schema as ``table``."""
        large_sizes = sizes.filter(col("work") > TILE_ROWS**2)
        stored = ScratchTable(large_sizes, total=F.sum("work"), most=F.max("work"))
        if stored.metrics["total"] is None:
            stored.discard()
            return cls()
        return cls(stored.rows, stored.metrics["total"], stored.metrics["most"])


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
    *,
    hot: HotKeys | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Join possibly skewed ``facts`` to a ``dimension`` with few rows per key.

    A small dimension is broadcast; ``max_rows`` is a measured upper bound on its row count, if
    known. Otherwise each hot key is salted in proportion to its fact rows, and only the dimension
    rows of hot keys are replicated. Detecting hot keys requires a scan of ``facts``, which callers
    can skip by passing an earlier result of ``hot_keys`` as ``hot``.
    """
    key = [on] if isinstance(on, str) else list(on)
    if is_small(dimension, max_rows):
        return facts.join(broadcast(dimension), key, how)
    hot = hot_keys(facts, *key) if hot is None else hot
    if not hot:
        return facts.join(dimension, key, how)

    # Include the partition id in the hash so that duplicate rows are spread across salts too.
    salt = hash_bucket(col("_salts"), spark_partition_id(), *facts.columns)
    is_hot = col("_salts") > 1
    salted = hot.with_salts(facts, *key).withColumn(
        "_salt", when(is_hot, salt).otherwise(0)
    )
    replicated = hot.with_salts(dimension, *key).withColumn(
        "_salt", explode_range(col("_salts"))
    )
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt", "_salts")


def semi_join(
    left: DataFrame, right: DataFrame, key: str, *, hot: HotKeys | None = None
) -> DataFrame:
    """Return the rows of ``left`` whose ``key`` occurs in ``right``. Either side may be skewed.

    Pass ``hot`` to skip a scan of ``left``, as in ``lookup``.
    """
    keys = materialize_if_large(right.select(key).distinct())
    return lookup(left, keys, key, "left_semi", hot=hot).select(*left.columns)


def find_large_keys(left: DataFrame, right: DataFrame, key: str) -> LargeKeys:
    """Find all keys whose work in a many-to-many join exceeds the minimum tile size."""
    tagged_keys = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    sizes = (
        tagged_keys.filter(isnotnull(key))
        .groupBy(key)
        .agg(
            count_if("is_left").alias("n_left"),
            count_if(~col("is_left")).alias("n_right"),
        )
        .withColumn("work", expr("(n_left + 1D) * (n_right + 1D)"))
    )
    return LargeKeys.among(sizes)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, large_keys: LargeKeys | None = None
) -> DataFrame:
    """Inner join on a key that may be skewed on both sides.

    Each side of a large key is split into blocks, and every pair of left and right blocks (a tile)
    gets its own join key. Pass ``large_keys`` to skip the scan that detects those keys. Partition
    counts are explicit because the output can be far larger than the input. If ``right`` is small,
    only the matching rows of ``left`` are shuffled.
    """
    spark = left.sparkSession
    if is_small(right):
        if not is_small(left):
            left = left.join(broadcast(right.select(key)), key, "left_semi")
        return repartition_evenly(left).join(broadcast(right), key)

    large_keys = find_large_keys(left, right, key) if large_keys is None else large_keys
    join_cols = [key]
    if large_keys.table is not None:
        tile_work = target_split_size(spark, large_keys.total_work, least=TILE_ROWS**2)
        block_counts = [
            ceil(col(name) / math.sqrt(tile_work)) for name in ("n_left", "n_right")
        ]
        join_cols = [key, "_row", "_column"]
        keys_to_split = large_keys.table.filter(col("work") > tile_work)
        grid = broadcast(keys_to_split.select(key, *block_counts).toDF(*join_cols))
        left = _assign_tiles(left, grid, key, own="_row", other="_column")
        right = _assign_tiles(right, grid, key, own="_column", other="_row")
    n_partitions = get_shuffle_partitions(spark)
    joined = left.repartition(n_partitions, *join_cols).join(
        right.repartition(n_partitions, *join_cols), join_cols
    )
    return joined.drop("_row", "_column")


def explode_range(count: Column) -> Column:
    """Generate one row per integer from 0 to ``count - 1``. ``count`` must be positive."""
    return explode(sequence(lit(0).cast("long"), count - 1))


def _assign_tiles(
    df: DataFrame, grid: DataFrame, key: str, own: str, other: str
) -> DataFrame:
    """Hash each row to one block of its own side, and replicate it to every block of the other."""
    with_block_counts = (
        df.join(grid, key, "left").fillna(1, [own, other]).filter(col(other) > 0)
    )
    return with_block_counts.select(
        *df.columns,
        hash_bucket(col(own), *df.columns).alias(own),
        explode_range(col(other)).alias(other),
    )
