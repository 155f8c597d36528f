"""Repeatedly join per-user values to both endpoints of directed edges without shuffling the edges.

Users are hash-partitioned into blocks, and each user's outgoing edges stay in that user's block.
The set of friends that one block needs from another never changes, so their values can be sent as
a single list ordered by id. This takes a fraction of the bytes of shuffling one row per edge.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    dense_rank,
    from_json,
    inline,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    to_json,
)

from kithstars.functions.numbers import hash_bucket
from kithstars.operators.hot_keys import HotKeys
from kithstars.operators.joins import lookup

# Upper bound on the average edges per block. The block count is a multiple of the core count.
ARCS_PER_BLOCK = 250_000

ROUTING_KEY = ["block", "friend_block"]


class Neighbourhoods:
    """Directed edges cached on the executors for the duration of a ``with`` block.

    Args:
        edges: materialized ``(user_id, friend_id, ...)`` rows, used to recompute lost partitions.
        n_edges: the number of edges.
        hot_users: users with too many outgoing edges for one block. Their edges use a regular
            ``lookup`` join instead.
    """

    def __init__(self, edges: DataFrame, n_edges: int, hot_users: HotKeys):
        n_cores = edges.sparkSession.sparkContext.defaultParallelism
        self._n_blocks = n_cores * max(
            1, math.ceil(n_edges / (n_cores * ARCS_PER_BLOCK))
        )
        self._hubs, self._of_hubs = hot_users, None
        if hot_users:
            salted = hot_users.with_salts(edges, "user_id")
            self._of_hubs = salted.filter("_salts > 1").drop("_salts")
            edges = salted.filter("_salts = 1").drop("_salts")
        slot = (
            dense_rank().over(Window.partitionBy(*ROUTING_KEY).orderBy("friend_id")) - 1
        )
        partitioned = self._in_blocks(edges).withColumn(
            "friend_block", self._block_of("friend_id")
        )
        self._arcs = partitioned.withColumn("slot", slot)

    def __enter__(self) -> Neighbourhoods:
        self._held: list[DataFrame] = []
        try:
            self._hold(self._arcs)
            routing_table = self._arcs.select(
                *ROUTING_KEY, "slot", "friend_id"
            ).distinct()
            self._needs = self._hold(
                routing_table.repartitionById(self._n_blocks, "friend_block")
            )
            if self._of_hubs is not None:
                self._hold(self._of_hubs)
        except BaseException:
            self.__exit__()
            raise
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self._held:
            self._held.pop().unpersist()

    def with_both_ends(self, values: DataFrame, n_values: int) -> list[DataFrame]:
        """Join each value ``x`` to all edges, as ``x`` for the user and ``friend_x`` for the friend.

        ``values`` must have exactly one ``(user_id, x, ...)`` row per endpoint, containing only
        integers and valid UTF-8. Returns one DataFrame for regular users and one for hot users, if
        any. Each has a ``block`` column, and grouping by ``block`` and ``user_id`` requires a
        shuffle only for hot users.
        """
        friend_cols = {
            name: f"friend_{name}" for name in values.drop("user_id").columns
        }
        renames = {**friend_cols, "user_id": "friend_id", "block": "friend_block"}
        partitioned = self._in_blocks(values).hint("shuffle_hash")
        outgoing = self._needs.join(
            partitioned.withColumnsRenamed(renames), ["friend_block", "friend_id"]
        )
        received = self._addressed(self._deliver(outgoing, list(friend_cols.values())))
        joined = self._addressed(self._arcs).join(
            received.hint("shuffle_hash"), ["block", "slot"]
        )
        results = [joined.join(partitioned, ["block", "user_id"]).drop("slot")]
        if (hot_edges := self._of_hubs) is not None:
            friend_values = values.withColumnsRenamed(renames)
            hot_edges = lookup(
                hot_edges, friend_values, "friend_id", hot=HotKeys(), max_rows=n_values
            )
            hot_edges = lookup(
                hot_edges, values, "user_id", hot=self._hubs, max_rows=n_values
            )
            results.append(hot_edges.withColumn("block", lit(-1)))
        return results

    def _deliver(self, outgoing: DataFrame, columns: list[str]) -> DataFrame:
        """Shuffle values to their ``block``, as JSON to avoid the padding in Spark's arrays."""
        sorted_values = sort_array(collect_list(struct("slot", *columns))).alias(
            "values"
        )
        lists = struct(*[col("values")[name].alias(name) for name in columns]).alias(
            "lists"
        )
        batches = (
            outgoing.groupBy(*ROUTING_KEY)
            .agg(sorted_values)
            .select(*ROUTING_KEY, lists)
        )
        serialized = batches.withColumn("lists", to_json("lists"))
        parsed = serialized.repartitionById(self._n_blocks, "block").select(
            *ROUTING_KEY,
            inline(array(from_json("lists", batches.schema["lists"].dataType))),
        )
        entries = posexplode_outer(arrays_zip(*columns)).alias("slot", "entry")
        return parsed.select(*ROUTING_KEY, entries).select(
            *ROUTING_KEY, "slot", "entry.*"
        )

    def _addressed(self, df: DataFrame) -> DataFrame:
        """Make ``slot`` unique within a block, since a two-integer join key is fastest."""
        slot = col("slot") * self._n_blocks + col("friend_block")
        return df.withColumn("slot", slot).drop("friend_block")

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        keyed = df.withColumn("block", self._block_of("user_id"))
        return keyed.repartitionById(self._n_blocks, "block")

    def _block_of(self, user_col: str) -> Column:
        return hash_bucket(self._n_blocks, user_col).cast("int")

    def _hold(self, df: DataFrame) -> DataFrame:
        self._held.append(df.persist())
        # Spark's planner only uses a cache's partitioning once the cache is populated.
        df.count()
        return df
