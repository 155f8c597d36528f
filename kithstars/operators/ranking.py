"""Top-k selection and full rankings that avoid sorting a table in a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from kithstars.operators.hot_keys import HotKeys
from kithstars.operators.joins import lookup
from kithstars.operators.sizing import materialize_if_large
from kithstars.sources.scratch import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id stores a row's index within its partition in the lower 33 bits.
ROW_INDEX_BITS = 33


def sort_by_key(df: DataFrame, keys: Order) -> DataFrame:
    """Sort by ``keys``, allowing the rows of a hot key to span multiple partitions."""
    salted = df.withColumn("_origin", spark_partition_id())
    return salted.orderBy(*keys, "_origin").drop("_origin")


def sort_by_score(df: DataFrame, score_col: str, tiebreakers: Order) -> DataFrame:
    """Sort by ``score_col`` descending, then by ``tiebreakers``."""
    return df.orderBy(desc(score_col), *tiebreakers)


def top_k(df: DataFrame, score_col: str, tiebreakers: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows of ``sort_by_score``. Each task keeps and sorts only ``k``."""
    return sort_by_score(df, score_col, tiebreakers).limit(k)


def top_k_with_row_number(
    df: DataFrame, score_col: str, tiebreakers: Order, k: int
) -> DataFrame:
    """Return ``top_k`` with a 1-based ``place``. The window runs over only those ``k`` rows."""
    row_number = F.row_number().over(Window.orderBy(desc(score_col), *tiebreakers))
    return top_k(df, score_col, tiebreakers, k).withColumn("place", row_number)


def top_per_group(
    df: DataFrame, group_cols: Order, order_by: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``place``.

    Spark also applies the limit before the shuffle, so a hot group shuffles at most ``k`` rows
    per task. This holds for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def number_rows(df: DataFrame, order_by: Order) -> DataFrame:
    """Add a consecutive, 1-based row number as ``place``. ``order_by`` must have no ties.

    Each sorted partition is numbered independently, then offset by the row count of the
    preceding partitions. Only the per-partition counts are collected to the driver.
    """
    indexed = materialize(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", ROW_INDEX_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=1
    )
    row_number = lit(list(offsets))[partition_id] + col("_id") % (1 << ROW_INDEX_BITS)
    return indexed.select(*df.columns, row_number.alias("place"))


def number_rows_per_group(
    df: DataFrame, group_col: str, order_by: Order, *, hot: HotKeys | None = None
) -> DataFrame:
    """Apply ``number_rows`` within each non-null group, spreading hot groups across tasks.

    This takes several passes. If the hot group keys are known, pass the ``hot_keys`` result as
    ``hot`` so that all other groups are numbered in a single shuffle.
    """
    if hot is None:
        return _number_by_ranges(df, group_col, order_by)
    if not hot:
        return _number_by_window(df, group_col, order_by)
    with_salts = materialize(hot.with_salts(df, group_col))
    regular_df = with_salts.filter("_salts = 1").select(*df.columns)
    hot_df = with_salts.filter("_salts > 1").select(*df.columns)
    return _number_by_window(regular_df, group_col, order_by).union(
        _number_by_ranges(hot_df, group_col, order_by)
    )


def rank_all(df: DataFrame, score_col: str, tiebreakers: Order) -> DataFrame:
    """Add a row number (``place``) and a rank (``shared_place``) by descending non-null score."""
    numbered = number_rows(df, [desc(score_col), *tiebreakers])
    score_ranks = numbered.groupBy(score_col).agg(F.min("place").alias("shared_place"))
    ranked = lookup(numbered, materialize_if_large(score_ranks), score_col)
    return ranked.select(*numbered.columns, "shared_place")


def _number_by_ranges(df: DataFrame, group_col: str, order_by: Order) -> DataFrame:
    numbered = number_rows(df, [group_col, *order_by])
    offsets = materialize_if_large(
        numbered.groupBy(group_col).agg(F.min("place").alias("_first"))
    )
    return lookup(numbered, offsets, group_col).selectExpr(
        *df.columns, "place - _first + 1 AS place"
    )


def _number_by_window(df: DataFrame, group_col: str, order_by: Order) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.filter(isnotnull(group_col)).withColumn("place", row_number.cast("long"))
