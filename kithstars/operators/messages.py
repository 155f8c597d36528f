"""Message passing along edges, the core step of iterative graph algorithms."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, ceil, col, collect_list, explode

from kithstars.functions.numbers import hash_bucket
from kithstars.operators.hot_keys import HotKeys
from kithstars.operators.joins import explode_range, lookup
from kithstars.operators.sizing import is_small, get_shuffle_partitions
from kithstars.sources.scratch import materialize

# The target number of edges per block when a user's edges span several blocks.
BLOCK_EDGES = 1_024

# Converged rows are removed from the active set once they make up this fraction of it.
RETIRED_FRACTION = 0.25

BLOCK_KEY = ["user_id", "block"]


class EdgeBlocks:
    """Directed edges, packed once into short adjacency lists keyed by ``(user_id, block)``.

    A join then shuffles one row per user rather than one per edge, and a high-degree user is
    spread over one join key per block.

    Args:
        edges: distinct ``(user_id, friend_id)`` rows.
        degrees: ``(user_id, degree)`` with the out-degree of each user.
        hot_users: the users with a very high out-degree.
    """

    def __init__(self, edges: DataFrame, degrees: DataFrame, hot_users: HotKeys):
        self._blocks = materialize(
            lookup(edges, degrees, "user_id", hot=hot_users)
            .select(
                "user_id",
                hash_bucket(_n_blocks(), "friend_id").alias("block"),
                "friend_id",
            )
            .repartition(*BLOCK_KEY)
            .groupBy(*BLOCK_KEY)
            .agg(collect_list("friend_id").alias("receivers"))
        )

    @contextmanager
    def held_in_place(self) -> Iterator[None]:
        """Cache the blocks partitioned and sorted by join key, so that only senders are shuffled.

        A lost partition is recomputed from the materialized blocks. Caching is skipped if the
        blocks are small enough to broadcast.
        """
        stored = self._blocks
        if is_small(stored):
            yield
            return
        partitioned = stored.repartition(
            get_shuffle_partitions(stored.sparkSession), *BLOCK_KEY
        )
        self._blocks = partitioned.sortWithinPartitions(*BLOCK_KEY).persist()
        try:
            # Spark's planner only uses a cache's partitioning once the cache is populated.
            self._blocks.count()
            yield
        finally:
            self._blocks.unpersist()
            self._blocks = stored

    def send(self, senders: DataFrame, max_rows: int | None = None) -> DataFrame:
        """Send each ``(user_id, degree, ...)`` row to all out-neighbours of its user.

        In the result, ``user_id`` is the receiver and ``degree`` is dropped. ``max_rows`` is a
        measured upper bound on the row count of ``senders``, whose rows must be narrow. If it is
        given and the senders are small enough, they are broadcast and no edges are shuffled.
        """
        payload_cols = senders.drop("user_id", "degree").columns
        per_block = senders.filter("degree > 0").withColumn(
            "block", explode_range(_n_blocks())
        )
        if max_rows is not None and is_small(senders, max_rows):
            per_block = broadcast(per_block)
        messages = self._blocks.join(per_block, BLOCK_KEY)
        return messages.select(explode("receivers").alias("user_id"), *payload_cols)


def _n_blocks() -> Column:
    return ceil(col("degree") / BLOCK_EDGES)
