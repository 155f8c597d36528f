"""Array-based co-occurrence counting, with one row per item.

An item co-occurs with a partner in every group that contains both. Shuffling one row per
co-occurrence is expensive. Most items have few co-occurrences, so it is cheaper to collect the
member arrays of their groups, sort the values and run-length encode them. Each item's total is
computed first to bound the size of the collected array. Items over the limits are *hot*, and are
returned separately to be counted row by row.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    collect_list,
    count,
    expr,
    flatten,
    lit,
    sort_array,
)

from kithstars.operators.joins import lookup, semi_join
from kithstars.operators.packed_lists import PackedLists
from kithstars.operators.relational import union_all
from kithstars.operators.sizing import get_shuffle_partitions
from kithstars.sources.scratch import ScratchTable, materialize

# An item is hot if it exceeds the co-occurrence or marked partner limit, or is in a long list.
MAX_MEETINGS = 250_000
MAX_MARKED = 2_048

# Numeric keys sort fastest, so pack the negated count into the bits above a 32-bit index.
RANKING_EXPR = "sort_array(transform(counts, (n, index) -> index - shiftleft(n, 32)))"
KEY_INDEX_EXPR = "CAST(key & 4294967295 AS INT)"


@dataclass(frozen=True)
class HotItemInputs:
    """Inputs for counting the co-occurrences of hot items.

    Attributes:
        members: the ``(group, item)`` rows of the hot items.
        partners: the ``(group, partner)`` rows of those groups.
        marked: the hot items' marked partners as ``(item, partner)`` rows, if provided.
    """

    members: DataFrame
    partners: DataFrame
    marked: DataFrame | None


@dataclass(frozen=True)
class CooccurrenceCounts:
    """Co-occurrence counts for non-hot items, plus the inputs for counting hot items.

    Attributes:
        ordinary: one row per non-hot ``item``, with its ``partners`` in ascending order, their
            ``counts`` in the same order, and its ``marked`` partners.
        crowded: the inputs for hot items, or None if there are none.
    """

    ordinary: DataFrame
    crowded: HotItemInputs | None

    def all_counts(self) -> DataFrame:
        """Return all ``(item, partner, shared)`` rows, including marked partners with count 0."""
        with_zero_count_partners = self.ordinary.withColumn(
            "unmet", array_except("marked", "partners")
        )
        exploded = with_zero_count_partners.selectExpr(
            "item", "counts", "posexplode(concat(partners, unmet)) AS (index, partner)"
        )
        return exploded.selectExpr(
            "item", "partner", "coalesce(get(counts, index), 0L) AS shared"
        )

    def best(self, k: int) -> DataFrame:
        """Return ``(item, partner, shared, place)`` for each item's top ``k`` unmarked partners."""
        unmarked_expr = f"""filter(
            slice(ranking, 1, {k} + size(marked)),
            key -> NOT array_contains(marked, partners[{KEY_INDEX_EXPR}]))"""
        return self._choose(f"slice({unmarked_expr}, 1, {k})")

    def first_of_each_count(self, k: int) -> DataFrame:
        """Return ``(item, partner, shared)`` for the ``k`` smallest partners per item and count."""
        same_count = f"shiftright(get(ranking, i - {k}), 32) <=> shiftright(key, 32)"
        return self._choose(f"filter(ranking, (key, i) -> NOT {same_count})").drop(
            "place"
        )

    def _choose(self, keys_expr: str) -> DataFrame:
        """Decode the selected keys of ``ranking``, which sorts by descending count, then by id."""
        decode_expr = f"""inline(transform({keys_expr}, (key, i) -> named_struct(
            'partner', partners[{KEY_INDEX_EXPR}], 'shared', counts[{KEY_INDEX_EXPR}], 'place', i + 1)))"""
        return self.ordinary.withColumn("ranking", expr(RANKING_EXPR)).selectExpr(
            "item", decode_expr
        )


def count_cooccurrences(
    lists: PackedLists,
    members: DataFrame | None = None,
    marked: DataFrame | None = None,
    only_greater: bool = False,
) -> CooccurrenceCounts:
    """Count co-occurrences for every non-hot item.

    Args:
        lists: the partners in each group.
        members: distinct ``(group, item)`` rows. By default, the partners are also the items and
            are counted against each other.
        marked: rows of an item and an array of partners to include alongside its counts.
        only_greater: when ``members`` is omitted, count each pair only for its smaller item.
    """
    arrays = lists.arrays.toDF("group", "met")
    if members is None:
        members = lists.entries().toDF("group", "item")
        cooccurrences = _explode_cooccurrences(arrays, only_greater)
    else:
        cooccurrences = lookup(members, arrays, "group").selectExpr(
            "item", "met", "size(met) AS n_met"
        )
    if marked is None:
        cooccurrences = cooccurrences.withColumn(
            "marked", lit(None).cast(arrays.schema["met"].dataType)
        )
    else:
        marked = marked.toDF("item", "marked")
        cooccurrences = union_all(cooccurrences, marked)

    hot_items = ScratchTable(
        _find_hot_items(cooccurrences, members, lists), n=count("*")
    )
    if not hot_items.metrics["n"]:
        return CooccurrenceCounts(_count_runs(cooccurrences), None)
    regular_counts = _count_runs(
        lookup(cooccurrences, hot_items.rows, "item", "left_anti")
    )
    members = materialize(semi_join(members, hot_items.rows, "item"))
    partners = materialize(
        semi_join(lists.entries().toDF("group", "partner"), members, "group")
    )
    if marked is not None:
        hot_marked = semi_join(marked, hot_items.rows, "item")
        marked = hot_marked.selectExpr("item", "explode(marked) AS partner")
    return CooccurrenceCounts(regular_counts, HotItemInputs(members, partners, marked))


def _explode_cooccurrences(arrays: DataFrame, only_greater: bool) -> DataFrame:
    """Explode arrays to one row per item, with its partners ``met`` and their count ``n_met``."""
    exploded = arrays.selectExpr("met", "posexplode(met) AS (index, item)")
    if only_greater:
        partner_exprs = (
            "slice(met, index + 2, size(met)) AS met",
            "size(met) - index - 1 AS n_met",
        )
    else:
        partner_exprs = "array_remove(met, item) AS met", "size(met) - 1 AS n_met"
    return exploded.selectExpr("item", *partner_exprs).filter("n_met > 0")


def _find_hot_items(
    cooccurrences: DataFrame, members: DataFrame, lists: PackedLists
) -> DataFrame:
    exceeds_limit = (F.sum("n_met") > MAX_MEETINGS) | (
        F.sum(array_size("marked")) > MAX_MARKED
    )
    hot_items = (
        cooccurrences.groupBy("item")
        .agg(exceeds_limit.alias("crowded"))
        .filter("crowded")
        .select("item")
    )
    if lists.long_users is None:
        return hot_items
    long_groups = lists.long_users.withColumnRenamed("user_id", "group")
    return hot_items.union(
        semi_join(members, long_groups, "group").select("item")
    ).distinct()


def _count_runs(cooccurrences: DataFrame) -> DataFrame:
    by_item = cooccurrences.repartition(
        get_shuffle_partitions(cooccurrences.sparkSession), "item"
    ).groupBy("item")
    aggregated = by_item.agg(
        sort_array(flatten(collect_list("met"))).alias("met"),
        flatten(collect_list("marked")).alias("marked"),
    )
    # End (exclusive) and start (inclusive) offsets of each run of equal values.
    ends_expr = (
        "filter(sequence(0, size(met)), n -> n > 0 AND NOT met[n - 1] <=> get(met, n))"
    )
    starts_expr = "slice(concat(array(0L), ends), 1, size(ends))"
    return aggregated.withColumn("ends", expr(ends_expr)).selectExpr(
        "item",
        "transform(ends, n -> met[n - 1]) AS partners",
        f"zip_with({starts_expr}, ends, (first, last) -> last - first) AS counts",
        "marked",
    )
