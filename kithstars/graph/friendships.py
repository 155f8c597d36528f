"""The undirected graph of confirmed friendships."""

from collections.abc import Callable
from contextvars import copy_context
from functools import cached_property, wraps

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, monotonically_increasing_id

from kithstars.functions.lists import PAIR_COLUMNS, explode_both_directions
from kithstars.graph.lists import (
    explode_friend_lists,
    get_list_owners,
    find_reciprocal_pairs,
)
from kithstars.operators.hot_keys import HotKeys, hot_keys
from kithstars.operators.messages import EdgeBlocks
from kithstars.operators.packed_lists import PackedLists
from kithstars.operators.pairs import lookup_both_users
from kithstars.operators.sizing import materialize_if_large
from kithstars.sources.scratch import ScratchTable, materialize

# Numeric surrogate keys for a friendship's two users, which are cheaper to shuffle than their ids.
SERIAL_COLUMNS = ["serial_a", "serial_b"]


def _graph_scoped_property(build: Callable) -> cached_property:
    """Create a cached property that uses the graph creator's scratch scope, not the caller's."""
    return cached_property(
        wraps(build)(lambda graph: graph._maker.copy().run(build, graph))
    )


class FriendGraph:
    """An undirected graph linking different users who list each other. One-way links are ignored.

    The friendships are materialized once on construction and reused by every analysis.

    Attributes:
        users: the distinct ``user_id`` values that have a row, including users with no friends.
        friendships: ``(user_a, user_b)``, one row per friendship.
        n_friendships: the number of friendships.
        neighbours: ``(user_id, friend_id)``, each friendship in both directions.
    """

    def __init__(self, friend_lists: DataFrame):
        edge_table = ScratchTable(
            find_reciprocal_pairs(explode_friend_lists(friend_lists)), n=count("*")
        )
        self._maker = copy_context()
        self.users = get_list_owners(friend_lists)
        self.friendships = edge_table.rows
        self.n_friendships = edge_table.metrics["n"]
        self.neighbours = self.friendships.select(
            explode_both_directions(*PAIR_COLUMNS)
        ).toDF("user_id", "friend_id")

    @_graph_scoped_property
    def degrees(self) -> DataFrame:
        """``(user_id, degree)`` for users with at least one friend."""
        return materialize_if_large(
            self.neighbours.groupBy("user_id").agg(count("*").alias("degree"))
        )

    @_graph_scoped_property
    def hot(self) -> HotKeys:
        """The hot keys: users with a very high degree."""
        return hot_keys(self.neighbours, "user_id")

    @_graph_scoped_property
    def lists(self) -> PackedLists:
        """The adjacency lists, packed for intersection."""
        return PackedLists(self.neighbours, self.degrees)

    @_graph_scoped_property
    def sized_friendships(self) -> DataFrame:
        """The friendships with both degrees (``size_a``, ``size_b``) and ``SERIAL_COLUMNS``."""
        # Materialize so that both lookups and any retried task see the same surrogate keys.
        users = materialize(
            self.degrees.withColumn("serial", monotonically_increasing_id())
        )
        endpoints = users.selectExpr("user_id", "struct(degree, serial) AS end")
        return lookup_both_users(self.friendships, endpoints, self.hot).selectExpr(
            *PAIR_COLUMNS,
            "end_a.degree AS size_a",
            "end_b.degree AS size_b",
            "end_a.serial AS serial_a",
            "end_b.serial AS serial_b",
        )

    @_graph_scoped_property
    def closed_degrees(self) -> DataFrame:
        """Closed neighbourhood sizes: ``degrees`` plus one for the user themselves."""
        return self.degrees.withColumn("degree", col("degree") + 1)

    @_graph_scoped_property
    def closed_blocks(self) -> EdgeBlocks:
        """Edge blocks with self-loops added, so that users also receive their own value."""
        self_loops = self.degrees.select("user_id", col("user_id").alias("friend_id"))
        return EdgeBlocks(
            self.neighbours.union(self_loops), self.closed_degrees, self.hot
        )

    def for_all_users(self, user_metrics: DataFrame) -> DataFrame:
        """Left join all users to ``user_metrics`` on ``user_id``, filling numeric nulls with 0."""
        return self.users.join(user_metrics, "user_id", "left").fillna(0)
