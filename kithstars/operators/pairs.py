"""Lookup joins and list intersections for ``(user_a, user_b)`` pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr

from kithstars.functions.lists import PAIR_COLUMNS
from kithstars.operators.hot_keys import HotKeys, hot_composite_keys, hot_keys
from kithstars.operators.joins import lookup, tiled_join

SIZE_COLUMNS = ["size_a", "size_b"]


def find_hot_users(pairs: DataFrame, *columns: str) -> HotKeys:
    """Find the user ids that are hot keys across the given columns of ``pairs``."""
    return hot_keys(pairs.select(explode(array(*columns)).alias("user_id")), "user_id")


def lookup_both_users(
    pairs: DataFrame, user_values: DataFrame, hot_users: HotKeys
) -> DataFrame:
    """Left join ``(user_id, x)`` rows for both users as ``x_a`` and ``x_b``, null if unmatched.

    ``hot_users`` is the result of ``find_hot_users``.
    """
    output_cols = [f"{user_values.columns[1]}_{side}" for side in "ab"]
    joined = pairs
    for user_col, output_col in zip(PAIR_COLUMNS, output_cols):
        joined = lookup(
            joined,
            user_values.toDF(user_col, output_col),
            user_col,
            "left",
            hot=hot_users,
        )
    return joined.select(*pairs.columns, *output_cols)


def intersect_entries(
    sized_pairs: DataFrame, entries: DataFrame, item_col: str, hot_users: HotKeys
) -> DataFrame:
    """Return one row per pair and shared item, for lists of any length.

    Items of the shorter list are looked up in the longer one, so the cost per pair depends only
    on the size of the shorter list.

    Args:
        sized_pairs: pairs with ``size_a`` and ``size_b``. On a tie, ``user_a``'s list is treated
            as the longer one.
        entries: the lists as distinct ``(user_id, item)`` rows. Any other column is returned
            twice, as ``<name>_in_shorter`` and ``<name>_in_longer``.
        item_col: the name of the item column.
        hot_users: the result of ``find_hot_users`` for the pairs.
    """
    extra_cols = entries.drop("user_id", item_col).columns

    def rename_entries(role: str) -> DataFrame:
        renames = {name: f"{name}_in_{role}" for name in extra_cols}
        return entries.withColumnsRenamed({"user_id": role, **renames})

    keyed_pairs = sized_pairs.filter("size_a > 0 AND size_b > 0").withColumn(
        "shorter", expr("IF(size_a < size_b, user_a, user_b)")
    )
    shorter_items = tiled_join(keyed_pairs, rename_entries("shorter"), "shorter")
    probes = shorter_items.withColumn(
        "longer", expr("IF(shorter = user_a, user_b, user_a)")
    )
    # The composite key can be skewed: nearly every pair with a hot user may probe that user's
    # list for the same popular item.
    hot_items = hot_keys(entries, item_col) if hot_users else HotKeys()
    hot_probes = hot_composite_keys(
        entries, {"user_id": hot_users, item_col: hot_items}
    )
    matches = lookup(
        probes, rename_entries("longer"), ["longer", item_col], hot=hot_probes
    )
    return matches.drop("shorter", "longer")
