"""Exact co-occurrence counts: the number of groups that two items share.

For mutual friends, items are users and groups are friend lists. For common reviewers, items are
businesses and groups are users. Groups are passed as ``PackedLists`` or as ``members``: distinct,
non-null ``(group, item)`` rows that are cheap to read more than once.

Only ``pairs_within_groups`` and ``count_pairs`` expand every group, because they return all pairs.
The rankings and the histogram compute the same counts without expanding the largest groups (see
``hubs``). Items with few partners are counted without one row per pair (see ``tallies``).
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    lit,
    size,
    when,
    zeroifnull,
)

from kithstars.functions.numbers import pairs_among
from kithstars.operators.hubs import (
    HubSplit,
    as_partners,
    join_on_shared_hubs,
    shared_hub_count,
    split_hubs,
)
from kithstars.operators.joins import LargeKeys, lookup, semi_join, tiled_join
from kithstars.operators.packed_lists import PackedLists
from kithstars.operators.ranking import top_k, top_per_group
from kithstars.operators.relational import union_all
from kithstars.operators.sizing import materialize_if_large
from kithstars.operators.tallies import HotItemInputs, count_cooccurrences
from kithstars.sources.scratch import ScratchTable, materialize, tidy

# The number of most frequent items whose pairs set the initial threshold of a top-k search.
SEED_ITEMS = 256

# Extra candidates kept on a hub's shortlist, in case an item excludes some of them.
SPARE_PLACES = 100


def to_memberships(df: DataFrame, group: str, item: str) -> DataFrame:
    """Select two columns and rename them to the ``(group, item)`` schema this module expects."""
    return df.select(group, item).toDF("group", "item")


def pairs_within_groups(
    members: DataFrame, large_keys: LargeKeys | None = None
) -> DataFrame:
    """Return ``(group, item, partner)`` for every pair in a group, with ``item < partner``.

    The result is quadratic in group size, so large groups are tiled across tasks.
    Pass ``large_keys`` to skip the scan that detects them.
    """
    return tiled_join(members, as_partners(members), "group", large_keys).filter(
        "item < partner"
    )


def count_pairs(lists: PackedLists, extra_pairs: DataFrame | None = None) -> DataFrame:
    """Return ``(item, partner, shared)`` for every co-occurring pair, with ``item < partner``.

    ``extra_pairs`` must be ordered the same way, and are included even if they share no group.
    """
    marked = (
        None if extra_pairs is None else extra_pairs.select("item", array("partner"))
    )
    cooccurrences = count_cooccurrences(lists, marked=marked, only_greater=True)
    if (hot_inputs := cooccurrences.crowded) is None:
        return cooccurrences.all_counts()
    pairs = tiled_join(hot_inputs.members, hot_inputs.partners, "group").filter(
        "item < partner"
    )
    if hot_inputs.marked is not None:
        pairs = union_all(pairs, hot_inputs.marked)
    return cooccurrences.all_counts().union(
        pairs.groupBy("item", "partner").agg(count("group"))
    )


@tidy
def top_pairs(members: DataFrame, k: int, tolerance: float = 0.0) -> DataFrame:
    """Return the top ``k`` ``(item, partner, shared)`` rows by count, smaller pair first on ties.

    Pairs of the most frequent items are counted first, and the ``k``-th highest count becomes a
    threshold. Items less frequent than that are pruned, since none of their pairs can reach it.
    ``members`` may contain duplicates: they only inflate frequencies and are removed after pruning.

    ``tolerance`` raises the threshold by that fraction. Counts stay exact, but a pair may be missed
    if its count exceeds that of the last returned pair by no more than that fraction.
    """
    frequencies = materialize_if_large(members.groupBy("item").count())
    seed_items = ScratchTable(
        top_k(frequencies, "count", ["item"], SEED_ITEMS),
        n=count("*"),
        rarest=F.min("count"),
    )
    seed_rows = lookup(
        members, seed_items.rows, "item", "left_semi", max_rows=SEED_ITEMS
    )
    seed_members = materialize(seed_rows.distinct())
    seed_pairs = tiled_join(
        seed_members, as_partners(seed_members), "group", LargeKeys()
    ).filter("item < partner")
    counts = seed_pairs.groupBy("item", "partner").agg(count("*").alias("shared"))
    top_seed_pairs = ScratchTable(
        top_k(counts, "shared", ["item", "partner"], k),
        found=count("*"),
        last=F.min("shared"),
    )

    has_threshold = 0 < k == top_seed_pairs.metrics["found"]
    threshold = (
        math.ceil(top_seed_pairs.metrics["last"] * (1 + tolerance))
        if has_threshold
        else 1
    )
    if seed_items.metrics["n"] < SEED_ITEMS or seed_items.metrics["rarest"] < threshold:
        return top_seed_pairs.rows
    candidates = semi_join(
        members, frequencies.filter(col("count") >= threshold), "item"
    )
    lists = PackedLists.of_rows(materialize(candidates.distinct()), "group", "item")
    cooccurrences = count_cooccurrences(lists, only_greater=True)
    counts = cooccurrences.all_counts()
    if cooccurrences.crowded is not None:
        counts = counts.union(_hot_item_pair_candidates(cooccurrences.crowded, k))
    return materialize(top_k(counts, "shared", ["item", "partner"], k))


def frequent_pairs(lists: PackedLists, min_shared: int) -> DataFrame:
    """Return the rows of ``count_pairs`` with at least ``min_shared`` shared groups."""
    cooccurrences = count_cooccurrences(lists, only_greater=True)
    counts = cooccurrences.all_counts()
    if (hot_inputs := cooccurrences.crowded) is not None:
        split = split_hubs(hot_inputs.members, hot_inputs.partners)
        hub_pairs = None
        if split.has_hubs:
            # A pair that co-occurs only in hubs needs at least min_shared hubs on both sides.
            candidates = materialize(
                split.items.filter(size("item_hubs") >= min_shared)
            )
            hub_pairs = join_on_shared_hubs(candidates, as_partners(candidates))
        counts = counts.union(_count_shared(split, hub_pairs).filter("item < partner"))
    return counts.filter(col("shared") >= min_shared)


def shared_count_histogram(lists: PackedLists) -> DataFrame:
    """Return ``(shared, n_pairs)``: the number of item pairs with each positive shared count."""
    cooccurrences = count_cooccurrences(lists, only_greater=True)
    # A plain explode would make Spark recompute the counts to filter out empty arrays.
    partial_counts = cooccurrences.ordinary.selectExpr(
        "explode_outer(counts) AS shared", "1L AS n"
    )
    if cooccurrences.crowded is not None:
        partial_counts = partial_counts.union(
            _hot_item_histogram(cooccurrences.crowded)
        )
    histogram = partial_counts.groupBy("shared").agg(F.sum("n").alias("n_pairs"))
    return histogram.filter("shared > 0 AND n_pairs > 0")


def top_partners(
    lists: PackedLists,
    k: int,
    members: DataFrame | None = None,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return each item's top ``k`` partners by shared groups: ``(item, partner, shared, place)``.

    Args:
        lists: the partners in each group.
        k: the number of partners to return per item. Ties go to the smaller partner id.
        members: the items in each group. Defaults to the partners.
        excluded: rows of an item and an array of partners to exclude from its results.
    """
    cooccurrences = count_cooccurrences(lists, members, excluded)
    if cooccurrences.crowded is None:
        return cooccurrences.best(k)
    counts = _hot_item_partner_candidates(
        cooccurrences.crowded, k, same_kind=members is None
    )
    return cooccurrences.best(k).union(
        top_per_group(counts, ["item"], [desc("shared"), "partner"], k)
    )


def top_partner_candidates(lists: PackedLists, k: int) -> DataFrame:
    """Return ``(item, partner, shared)`` for a superset of each item's top ``k`` other items.

    This holds for any ranking in which a partner outranks every partner with a larger id and an
    equal or lower shared count. Counts are exact; the caller applies the final ranking and limit.
    """
    cooccurrences = count_cooccurrences(lists)
    if cooccurrences.crowded is None:
        return cooccurrences.first_of_each_count(k)
    counts = _hot_item_partner_candidates(cooccurrences.crowded, k, same_kind=True)
    ranked = top_per_group(counts, ["item", "shared"], ["partner"], k)
    return cooccurrences.first_of_each_count(k).union(ranked.drop("place"))


def _hot_item_pair_candidates(hot_inputs: HotItemInputs, k: int) -> DataFrame:
    """Return exact counts for the top-``k`` candidate pairs whose smaller item is hot."""
    split = split_hubs(hot_inputs.members, hot_inputs.partners)
    hub_pairs = None
    if split.has_hubs:
        # Keep k + 1 items per equivalence class: the rest lose ties to k others for any partner.
        ranked = top_per_group(split.items, ["item_hubs"], ["item"], k + 1)
        representatives = materialize(ranked.drop("place"))
        hub_pairs = join_on_shared_hubs(representatives, as_partners(representatives))
    return _count_shared(split, hub_pairs).filter("item < partner")


def _hot_item_histogram(hot_inputs: HotItemInputs) -> DataFrame:
    """Return ``(shared, n)`` rows that sum to the histogram of pairs whose smaller item is hot."""
    split = split_hubs(hot_inputs.members, hot_inputs.partners)
    pair_counts = (
        split.meetings.filter("item < partner")
        .groupBy("item", "partner")
        .agg(
            count("*").alias("ordinary"),
            F.max(shared_hub_count()).cast("long").alias("hubs"),
        )
        .groupBy("ordinary", "hubs")
        .agg(count("*").alias("n"))
    )
    # The equivalence classes below bin pairs by shared hubs only. Move pairs that also co-occur
    # outside hubs to the bin for their total count.
    adjustments = pair_counts.selectExpr(
        "stack(2, ordinary + hubs, n, hubs, -n) AS (shared, n)"
    )
    if not split.has_hubs:
        return adjustments
    class_sizes = materialize(
        split.items.groupBy("item_hubs").agg(count("*").alias("item_n"))
    )
    same_class_pairs = when(
        expr("item_hubs = partner_hubs"), pairs_among(col("item_n"))
    )
    return adjustments.union(
        join_on_shared_hubs(class_sizes, as_partners(class_sizes))
        .filter("item_hubs <= partner_hubs")
        .select(
            shared_hub_count(), same_class_pairs.otherwise(expr("item_n * partner_n"))
        )
    )


def _hot_item_partner_candidates(
    hot_inputs: HotItemInputs, k: int, same_kind: bool
) -> DataFrame:
    """Return exact counts for hot items, pruning only partners that cannot be in the top ``k``."""
    split = split_hubs(hot_inputs.members, hot_inputs.partners)
    hub_pairs = None
    if split.has_hubs:
        # In a self-join an item can appear among its own candidates, so fetch one extra.
        hub_pairs = _get_hub_candidates(
            split, k + 1 if same_kind else k, hot_inputs.marked
        )
    counts = _count_shared(split, hub_pairs, hot_inputs.marked)
    return counts.filter("item != partner") if same_kind else counts


def _get_hub_candidates(
    split: HubSplit, k: int, excluded: DataFrame | None
) -> DataFrame:
    """Return at least the ``k`` smallest non-excluded partners per item and shared hub count."""
    limit = k if excluded is None else k + SPARE_PLACES
    representatives = materialize(
        top_per_group(split.partners, ["partner_hubs"], ["partner"], limit).drop(
            "place"
        )
    )
    candidates = join_on_shared_hubs(
        split.items.select("item_hubs").distinct(), representatives
    )
    shortlists = materialize(
        top_per_group(candidates, ["item_hubs", shared_hub_count()], ["partner"], limit)
    )
    if excluded is None:
        return lookup(split.items, shortlists, "item_hubs").drop("place")

    exclusion_counts = (
        semi_join(excluded, representatives, "partner").groupBy("item").count()
    )
    required_counts = materialize(
        split.items.join(exclusion_counts, "item", "left").select(
            *split.items.columns, (zeroifnull("count") + k).alias("need")
        )
    )
    shortlist_pairs = lookup(
        required_counts.filter(col("need") <= limit), shortlists, "item_hubs"
    )
    # Items with more than SPARE_PLACES exclusions fall back to joining every member of their hubs.
    fallback_pairs = join_on_shared_hubs(
        required_counts.filter(col("need") > limit), split.partners
    )
    return union_all(shortlist_pairs.filter("place <= need"), fallback_pairs).drop(
        "place", "need"
    )


def _count_shared(
    split: HubSplit, hub_pairs: DataFrame | None, excluded: DataFrame | None = None
) -> DataFrame:
    """Count each pair's shared hub and non-hub groups, applying exclusions in the same shuffle."""
    pairs = split.meetings.withColumn("met", lit(True))
    shared = (count("met") + F.max(shared_hub_count())).alias("shared")
    if hub_pairs is not None:
        pairs = union_all(pairs, hub_pairs)
    if excluded is None:
        return pairs.groupBy("item", "partner").agg(shared)
    pairs = union_all(pairs, excluded.withColumn("veto", lit(True)))
    counts = pairs.groupBy("item", "partner").agg(shared, F.max("veto").alias("veto"))
    return counts.filter("veto IS NULL").drop("veto")
