"""Deduplication, enrichment and union helpers for keyed tables."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, lit, struct

from kithstars.operators.sizing import is_small


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Keep the greatest row per key, comparing ``by`` and then the other columns, nulls lowest.

    This uses an aggregate, so the rows of a hot key are combined before the shuffle.
    """
    order_cols = [*by, *[name for name in df.columns if name not in (*keys, *by)]]
    max_rows = df.groupBy(*keys).agg(F.max(struct(*order_cols)).alias("_row"))
    return max_rows.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns]
    )


def get_newer_events(
    events: DataFrame,
    state: DataFrame,
    keys: Sequence[str],
    state_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each key's latest event, by ``event_at`` then ``event_id``, if newer than ``state``.

    Events with a null timestamp and events that were already applied are ignored.
    The ``state_cols`` of ``state`` are included as ``previous_<name>``.
    """
    order_cols = ["event_at", "event_id"]
    latest_events = deduplicate_by_key(
        events.filter("event_at IS NOT NULL"), keys, by=order_cols
    )
    previous_cols = [col(name).alias(f"previous_{name}") for name in state_cols]
    applied = state.select(*keys, struct(*order_cols).alias("_applied"), *previous_cols)
    joined = latest_events.join(
        prefilter_by_keys(applied, events.select(*keys)), list(keys), "left"
    )
    is_newer = isnull("_applied") | (struct(*order_cols) > col("_applied"))
    return joined.filter(is_newer).drop("_applied")


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter the right side of a left join by the left side's ``keys``, if those are small.

    Spark cannot broadcast the preserved side of an outer join. A broadcast semi join on its keys
    filters the other side during the scan instead, so only matching rows are shuffled.
    """
    return df.join(broadcast(keys), keys.columns, "left_semi") if is_small(keys) else df


def enrich_left(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join the greatest ``lookup_df`` row per key to ``df``, whose keys must be distinct."""
    return df.join(
        deduplicate_by_key(prefilter_by_keys(lookup_df, df.select(key)), [key]),
        key,
        "left",
    )


def union_all(*tables: DataFrame) -> DataFrame:
    """Union all tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_tagged(
    tables: Mapping[str, DataFrame], tag_col: str = "source_table"
) -> DataFrame:
    """Apply ``union_all``, adding a leading column with each row's source table name."""
    return union_all(
        *[df.select(lit(name).alias(tag_col), "*") for name, df in tables.items()]
    )
