"""Friend lists of unbounded length, stored for efficient intersection.

*Entries* are exploded lists: distinct ``(user_id, friend_id)`` rows, with a ``position`` if order
matters. They support lists of any length, but shuffle one row for every id compared. Arrays are
much cheaper, but must fit in a task's memory. Short lists are therefore packed into arrays, and
only long lists are stored as entries.
"""

from __future__ import annotations

from collections.abc import Callable
from copy import copy
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    explode_outer,
    expr,
    posexplode,
    size,
)

from kithstars.functions.lists import (
    PAIR_COLUMNS,
    canonical_pair,
    intersect_items,
    list_size,
    collect_ordered_list,
)
from kithstars.operators.hot_keys import HotKeys
from kithstars.operators.joins import lookup
from kithstars.operators.pairs import (
    SIZE_COLUMNS,
    find_hot_users,
    intersect_entries,
    lookup_both_users,
)
from kithstars.operators.ranking import number_rows_per_group
from kithstars.operators.relational import union_all
from kithstars.operators.sizing import (
    is_small,
    repartition_evenly,
    materialize_if_large,
)
from kithstars.sources.scratch import materialize

# Maximum number of ids in a list that is packed into a single array.
MAX_PACKED_IDS = 2_048


def gather_lists(entries: DataFrame) -> DataFrame:
    """Aggregate entries to ``(user_id, friends)``, ordered by ``position`` if present, else id."""
    position_col = "position" if "position" in entries.columns else None
    # Repartition first: map-side aggregation would add a sort without reducing the data.
    grouped = entries.repartition("user_id").groupBy("user_id")
    return grouped.agg(collect_ordered_list("friend_id", position_col).alias("friends"))


class PackedLists:
    """Per-user lists, stored as arrays when short and as entries when long.

    Args:
        df: the lists, in any schema with a ``user_id`` column.
        lengths: ``(user_id, n)`` rows with an upper bound on each list's length.
        to_entries: converts the rows of long lists to entries.
        to_arrays: converts the rows of short lists to one ``(user_id, friends)`` row per user.

    Attributes:
        arrays: the short lists.
        long_users: ``(user_id, length)`` for the long lists, or None if there are none.
        long_entries: the entries of the long lists, or None if there are none.
    """

    def __init__(
        self,
        df: DataFrame,
        lengths: DataFrame,
        to_entries: Callable[[DataFrame], DataFrame] = lambda entries: entries,
        to_arrays: Callable[[DataFrame], DataFrame] = gather_lists,
    ):
        lengths = lengths.toDF("user_id", "length")
        long_users = materialize_if_large(
            lengths.filter(col("length") > MAX_PACKED_IDS)
        )
        self.long_users = self.long_entries = None
        if not long_users.isEmpty():
            long_rows = lookup(df, long_users, "user_id", "left_semi")
            self.long_users = long_users
            self.long_entries = materialize(to_entries(long_rows))
            df = lookup(df, long_users, "user_id", "left_anti")
        self.arrays = materialize(to_arrays(df))

    @classmethod
    def of_rows(cls, df: DataFrame, key_col: str, item_col: str) -> PackedLists:
        """Build a list of ``item_col`` values per ``key_col`` from materialized, distinct rows."""
        entries = df.select(key_col, item_col).toDF("user_id", "friend_id")
        return cls(entries, entries.groupBy("user_id").count())

    def filtered(self, predicate: Callable[[Column], Column]) -> PackedLists:
        """Return a copy with only the ids that satisfy ``predicate``, without a shuffle."""
        lists = copy(self)
        lists.arrays = materialize(
            self.arrays.withColumn("friends", F.filter("friends", predicate))
        )
        if self.long_entries is not None:
            lists.long_entries = self.long_entries.filter(predicate(col("friend_id")))
        return lists

    def pieces(self) -> DataFrame:
        """Return all lists as ``(user_id, friends)``, splitting long lists into one row per id."""
        if self.long_entries is None:
            return self.arrays
        non_null_entries = self.long_entries.filter("friend_id IS NOT NULL")
        return self.arrays.union(non_null_entries.select("user_id", array("friend_id")))

    def entries(self) -> DataFrame:
        """Explode all lists into ``(user_id, friend_id)`` rows."""
        return self.pieces().select("user_id", explode("friends").alias("friend_id"))

    def gathered(self) -> DataFrame:
        """Return all lists as ``(user_id, friends)``, for outputs that need one row per user."""
        if self.long_entries is None:
            return self.arrays
        return union_all(self.arrays, gather_lists(self.long_entries))

    def numbered_pieces(self, chunk_size: int) -> DataFrame:
        """Split lists into ordered ``(user_id, piece, friends)`` chunks of ``chunk_size`` ids."""
        starts_expr = f"sequence(1, size(friends), {chunk_size})"
        short_chunks = self.arrays.filter("size(friends) > 0").selectExpr(
            "user_id",
            f"posexplode(transform({starts_expr}, n -> slice(friends, n, {chunk_size}))) AS (piece, friends)",
        )
        if self.long_entries is None:
            return short_chunks
        order_col = (
            "position" if "position" in self.long_entries.columns else "friend_id"
        )
        numbered = number_rows_per_group(
            self.long_entries.filter("friend_id IS NOT NULL"), "user_id", [order_col]
        )
        long_chunks = numbered.groupBy(
            "user_id", expr(f"CAST((place - 1) div {chunk_size} AS INT)")
        )
        return short_chunks.union(
            long_chunks.agg(collect_ordered_list("friend_id", "place"))
        )

    def of_pairs(self, pairs: DataFrame, hot_users: HotKeys) -> ListPairs:
        """Join both lists to distinct ``pairs``, given the pairs' ``find_hot_users`` result."""
        columns, long_pairs = pairs.columns, None
        if self.long_entries is not None:
            with_lengths = lookup_both_users(pairs, self.long_users, hot_users)
            both_short = expr("length_a IS NULL AND length_b IS NULL")
            long_pairs = self._as_entries(
                with_lengths.filter(~both_short).select(*columns), hot_users
            )
            pairs = with_lengths.filter(both_short).select(*columns)
        if is_small(self.arrays):
            return ListPairs(
                lookup_both_users(repartition_evenly(pairs), self.arrays, hot_users),
                long_pairs,
            )
        sizes = self.arrays.select("user_id", size("friends").alias("size"))
        flagged_pairs = lookup_both_users(pairs, sizes, hot_users).selectExpr(
            *columns, "zeroifnull(size_a) <= zeroifnull(size_b) AS a_is_shorter"
        )
        return ListPairs(self._shorter_to_longer(flagged_pairs, hot_users), long_pairs)

    def of_friends(self) -> ListPairs:
        """Return both lists for every pair of users who list each other."""
        link_exprs = (
            "user_id AS user_a",
            "explode(friends) AS user_b",
            "friends AS friends_a",
        )
        if is_small(self.arrays):
            canonical_links = (
                repartition_evenly(self.arrays)
                .selectExpr(*link_exprs)
                .filter("user_a < user_b")
            )
            packed = lookup(
                canonical_links, self.arrays.toDF("user_b", "friends_b"), "user_b"
            )
        else:
            size_diff_expr = "sum(IF(user_a < user_b, 1, -1) * size(friends_a))"
            friend_pairs = materialize(
                self.arrays.selectExpr(*link_exprs)
                .groupBy(*canonical_pair(*PAIR_COLUMNS))
                .agg(
                    count("*").alias("n_sides"),
                    expr(f"{size_diff_expr} <= 0 AS a_is_shorter"),
                )
                .filter("n_sides = 2")
                .drop("n_sides")
            )
            # Users with short lists appear in too few friend pairs to be hot keys.
            packed = self._shorter_to_longer(friend_pairs, HotKeys())
        long_pairs = None
        if self.long_entries is not None:
            links = self.long_entries.filter("user_id != friend_id")
            pairs = links.select(*canonical_pair("user_id", "friend_id"))
            long_pairs = self._as_entries(
                pairs.distinct(), find_hot_users(pairs, *PAIR_COLUMNS)
            )
        return ListPairs(
            packed.select(*PAIR_COLUMNS, "friends_a", "friends_b"), long_pairs
        ).reciprocal()

    def _shorter_to_longer(self, pairs: DataFrame, hot_users: HotKeys) -> DataFrame:
        """Join both arrays, using ``a_is_shorter`` to shuffle only the shorter with each pair."""
        joined = pairs
        for role, user_cols in (
            ("shorter", "user_a, user_b"),
            ("longer", "user_b, user_a"),
        ):
            keyed = joined.withColumn("owner", expr(f"IF(a_is_shorter, {user_cols})"))
            joined = lookup(
                keyed, self.arrays.toDF("owner", role), "owner", "left", hot=hot_users
            )
        return joined.selectExpr(
            *pairs.drop("a_is_shorter").columns,
            "IF(a_is_shorter, shorter, longer) AS friends_a",
            "IF(a_is_shorter, longer, shorter) AS friends_b",
        )

    def _as_entries(self, pairs: DataFrame, hot_users: HotKeys) -> LongPairs:
        """Build ``LongPairs``, exploding any short list that is paired with a long one."""
        long_entries = self.long_entries.filter("friend_id IS NOT NULL")
        paired_users = materialize_if_large(
            pairs.selectExpr("explode(array(user_a, user_b))").distinct()
        )
        short_entries = self.arrays.join(
            paired_users.toDF("user_id"), "user_id", "left_semi"
        ).select("user_id", posexplode("friends").alias("position", "friend_id"))
        entries = materialize(
            long_entries.union(short_entries.select(*long_entries.columns))
        )
        sizes = entries.groupBy("user_id").agg(count("*").alias("size"))
        sized_pairs = materialize(
            lookup_both_users(pairs, sizes, hot_users).fillna(0, SIZE_COLUMNS)
        )
        return LongPairs(sized_pairs, entries, hot_users)


@dataclass(frozen=True)
class LongPairs:
    """Inputs to ``intersect_entries`` for pairs with at least one long list."""

    pairs: DataFrame
    entries: DataFrame
    hot: HotKeys


@dataclass(frozen=True)
class ListPairs:
    """User pairs together with both users' lists.

    The ``common_*`` methods return the pair columns, ``size_a`` and ``size_b`` (0 for a user
    without a list), and one result column.

    Attributes:
        packed: pairs where both lists are short, with the arrays ``friends_a`` and ``friends_b``.
        long: the remaining pairs, or None if no list is long.
    """

    packed: DataFrame
    long: LongPairs | None

    def reciprocal(self) -> ListPairs:
        """Filter to pairs whose users list each other."""
        is_reciprocal = (
            "array_contains(friends_a, user_b) AND array_contains(friends_b, user_a)"
        )
        if self.long is None:
            return ListPairs(self.packed.filter(is_reciprocal), None)
        pairs = self.long.pairs
        links = self.long.entries.select("user_id", "friend_id")
        for direction in (PAIR_COLUMNS, PAIR_COLUMNS[::-1]):
            pairs = pairs.join(links.toDF(*direction), PAIR_COLUMNS, "left_semi")
        return ListPairs(
            self.packed.filter(is_reciprocal), replace(self.long, pairs=pairs)
        )

    def common_lists(self) -> DataFrame:
        """Return ``mutual_friends`` per pair, in the longer list's order (``user_a``'s on ties)."""
        has_position = self.long is not None and "position" in self.long.entries.columns
        entries_agg = collect_ordered_list(
            "friend_id", "position_in_longer" if has_position else None
        )
        array_expr = intersect_items("friends_a", "friends_b")
        return self._intersect("mutual_friends", array_expr, entries_agg)

    def common_counts(self) -> DataFrame:
        """Return every pair with its ``mutual_count``."""
        array_expr = list_size(intersect_items("friends_a", "friends_b"))
        return self._intersect("mutual_count", array_expr, count("friend_id"))

    def common_entries(self) -> DataFrame:
        """Return one row per pair and shared ``friend_id``.

        Some pairs also get a row with a null ``friend_id``, so every pair has at least one row.
        """
        return self._intersect(
            "friend_id", explode_outer(intersect_items("friends_a", "friends_b"))
        )

    def _intersect(
        self, output_col: str, array_expr: Column, entries_agg: Column | None = None
    ) -> DataFrame:
        """Compute ``output_col`` from both arrays, or from the shared entries if a list is long."""
        columns = self.packed.drop("friends_a", "friends_b").columns
        sizes = [list_size(f"friends_{side}").alias(f"size_{side}") for side in "ab"]
        result = self.packed.select(*columns, *sizes, array_expr.alias(output_col))
        if self.long is None:
            return result
        shared_entries = intersect_entries(
            self.long.pairs, self.long.entries, "friend_id", self.long.hot
        )
        long_result = union_all(self.long.pairs, shared_entries)
        if entries_agg is not None:
            long_result = long_result.groupBy(*columns, *SIZE_COLUMNS).agg(
                entries_agg.alias(output_col)
            )
        return result.union(long_result.select(*result.columns))
