"""Count co-occurrences in very large groups without enumerating their pairs.

The inputs are ``(group, item)`` and ``(group, partner)`` rows; an item and a partner co-occur in
every group that contains both. A group that would produce millions of pairs is a *hub*. Its rows
are excluded from the join, and each item and partner gets a sorted array of its hubs instead.
A pair's shared hubs are the intersection of the two arrays. Members with equal arrays are
interchangeable with respect to hubs, so they can be counted or ranked as one equivalence class.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, expr
from pyspark.sql.types import ArrayType

from kithstars.functions.lists import collect_ordered_list
from kithstars.operators.joins import LargeKeys, find_large_keys, lookup, tiled_join
from kithstars.operators.packed_lists import MAX_PACKED_IDS
from kithstars.operators.sizing import materialize_if_large
from kithstars.sources.scratch import materialize

# Exceeds the capacity of a packed list, so ``count_cooccurrences`` returns all hub items as hot.
HUB_MEETINGS = (MAX_PACKED_IDS + 1) ** 2


@dataclass(frozen=True)
class HubSplit:
    """Co-occurrences in non-hub groups, plus the hub memberships.

    Attributes:
        meetings: one row per item, partner and non-hub group that contains both, with the
            arrays ``item_hubs`` and ``partner_hubs``.
        items: each item that is in a hub, with ``item_hubs``. None if there are no hubs.
        partners: the same for partners, with ``partner_hubs``.
    """

    meetings: DataFrame
    items: DataFrame | None
    partners: DataFrame | None

    @property
    def has_hubs(self) -> bool:
        """Whether any group is large enough to be a hub."""
        return self.items is not None


def split_hubs(left: DataFrame, right: DataFrame) -> HubSplit:
    """Separate out the hubs, and join ``left`` items to ``right`` partners on the other groups."""
    large_keys = find_large_keys(left, right, "group")
    hubs, is_hub = None, col("work") > HUB_MEETINGS
    if large_keys.most_work > HUB_MEETINGS:
        hubs = materialize_if_large(large_keys.table.filter(is_hub).select("group"))
        large_keys = LargeKeys.among(large_keys.table.filter(~is_hub))
    non_hub_left, items = _separate_hub_members(left, "item", hubs)
    non_hub_right, partners = _separate_hub_members(right, "partner", hubs)
    pairs = tiled_join(non_hub_left, non_hub_right, "group", large_keys)
    return HubSplit(pairs.drop("group"), items, partners)


def as_partners(items: DataFrame) -> DataFrame:
    """Rename columns for a self-join: ``item`` to ``partner`` and ``item_x`` to ``partner_x``."""
    return items.toDF(*[name.replace("item", "partner", 1) for name in items.columns])


def shared_hub_count() -> Column:
    """Return the number of hubs that contain both the item and the partner of a row."""
    return expr("array_size(array_intersect(item_hubs, partner_hubs))")


def join_on_shared_hubs(items: DataFrame, partners: DataFrame) -> DataFrame:
    """Join rows that share a hub, emitting each pair once.

    Intended for equivalence classes and their representatives.
    """
    joined = tiled_join(
        _explode_hubs(items, "item_hubs"),
        _explode_hubs(partners, "partner_hubs"),
        "hub",
    )
    return joined.filter(
        "hub = array_min(array_intersect(item_hubs, partner_hubs))"
    ).drop("hub")


def _separate_hub_members(
    members: DataFrame, member_col: str, hubs: DataFrame | None
) -> tuple[DataFrame, DataFrame | None]:
    """Return the non-hub rows and the hub members, both with each member's array of hubs."""
    hubs_col = f"{member_col}_hubs"
    empty_array = array().cast(ArrayType(members.schema["group"].dataType))
    if hubs is None:
        return members.withColumn(hubs_col, empty_array), None
    by_member = lookup(members, hubs, "group", "left_semi").groupBy(member_col)
    hub_members = materialize(
        by_member.agg(collect_ordered_list("group").alias(hubs_col))
    )
    non_hub_rows = lookup(
        lookup(members, hubs, "group", "left_anti"), hub_members, member_col, "left"
    )
    return (
        non_hub_rows.withColumn(hubs_col, coalesce(hubs_col, empty_array)),
        hub_members,
    )


def _explode_hubs(df: DataFrame, hubs_col: str) -> DataFrame:
    return df.withColumn("hub", explode(hubs_col))
