"""Centrality measures: PageRank and k-core decomposition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    col,
    count,
    count_if,
    expr,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from kithstars.graph.friendships import FriendGraph
from kithstars.graph.lists import distinct_links, get_list_owners
from kithstars.operators.hot_keys import HotKeys, hot_keys
from kithstars.operators.joins import lookup
from kithstars.operators.messages import BLOCK_EDGES, RETIRED_FRACTION, EdgeBlocks
from kithstars.operators.relational import union_all
from kithstars.operators.sizing import is_small
from kithstars.sources.scratch import ScratchTable, materialize, tidy

# Write budget for the partial passes between two full passes, as a fraction of active users.
PARTIAL_PASS_FRACTION = 0.5

# The h-index of a sorted histogram: the largest k such that k friends have a bound of at least k.
H_INDEX_SQL = """
    aggregate(
        tally,
        named_struct('friends', 0L, 'best', 0L),
        (so_far, entry) -> named_struct(
            'friends', so_far.friends - entry.net_left,
            'best', greatest(so_far.best, least(entry.bound, so_far.friends - entry.net_left))
        )
    ).best
"""

# The histogram with all entries at or above the user's own bound merged into one.
MERGED_HISTOGRAM_SQL = """
    array_prepend(
        filter(tally, entry -> entry.bound < bound),
        named_struct(
            'bound', bound,
            'net_left', aggregate(tally, 0L, (n, e) -> n + IF(e.bound >= bound, e.net_left, 0))
        )
    )
"""


@tidy
def pagerank(
    friend_lists: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute ``(user_id, pagerank)`` over directed links, including one-way links. The mean is 1.

    Every user and every listed id is a node. Dangling nodes (those with no outgoing links)
    distribute their rank evenly across all nodes.
    """
    links = materialize(distinct_links(friend_lists).filter("user_id != friend_id"))
    endpoints = links.selectExpr(
        "stack(2, user_id, friend_id, friend_id, NULL) AS (user_id, friend_id)"
    )
    degrees = (
        union_all(endpoints, get_list_owners(friend_lists))
        .groupBy("user_id")
        .agg(count("friend_id").alias("degree"))
    )
    # Each node's share of the total rank held by dangling nodes.
    dangling_share = expr("zeroifnull(avg(IF(degree = 0, pagerank, 0)))")
    ranks = ScratchTable(
        degrees.withColumn("pagerank", lit(1.0)), unlinked=dangling_share
    )
    blocks = EdgeBlocks(links, ranks.rows.drop("pagerank"), hot_keys(links, "user_id"))
    with blocks.held_in_place():
        for _ in range(iterations):
            contributions = ranks.rows.withColumn(
                "pagerank", try_divide("pagerank", "degree")
            )
            incoming_rank = zeroifnull(F.sum("pagerank")) + ranks.metrics["unlinked"]
            received = union_all(
                ranks.rows.drop("pagerank"), blocks.send(contributions)
            )
            updated = received.groupBy("user_id").agg(
                F.max("degree").alias("degree"),
                (1 - damping + damping * incoming_rank).alias("pagerank"),
            )
            ranks = ranks.replace(updated, unlinked=dangling_share)
    return ranks.rows.drop("degree")


@tidy
def core_numbers(graph: FriendGraph) -> DataFrame:
    """Compute each user's ``core_number``: the largest k for which they belong to a k-core.

    A k-core is a subgraph in which every user has at least k friends. A user's degree is an upper
    bound on their core number, as is the h-index of their friends' bounds. Tightening the bounds
    until convergence gives the exact values (Montresor, De Pellegrini and Miorandi, 2013). Each
    user keeps a histogram (``tally``) of their friends' bounds, so a pass sends only the bounds
    that changed. An entry ``(bound, net_left)`` counts the friends removed from that bin minus
    those added to it, so histogram size scales with distinct bounds rather than with degree.

    No bound can fall below the lowest one that just changed. Users at or below it have converged,
    and later passes neither read nor rewrite them. Once few bounds change, partial passes write
    only the users who received messages since the last full pass. These are merged into the full
    state when their cumulative write cost approaches the cost of the merge, so a long cascade
    does not rewrite all users on every iteration.
    """
    bound_changed = col("bound") < col("previous")
    metrics = {
        "n": count("*"),
        "n_moved": count_if(bound_changed),
        "n_told": F.sum(when(bound_changed, col("degree"))),
        "lowest_moved": F.min(when(bound_changed, col("bound"))),
        "retiring_bound": approx_percentile("bound", RETIRED_FRACTION, accuracy=100),
    }

    blocks = EdgeBlocks(graph.neighbours, graph.degrees, graph.hot)
    degree_messages = blocks.send(
        graph.degrees.selectExpr("*", "degree AS bound", "-1L AS net_left")
    )
    initial_state = graph.degrees.selectExpr("*", "degree AS bound", "array() AS tally")
    initial_deltas = _aggregate_messages(
        _partition_by_receiver(degree_messages, graph.hot)
    )
    state = latest = ScratchTable(
        _tighten_bounds(initial_state.join(initial_deltas, "user_id")), **metrics
    )
    active = _get_current_state(state, latest)
    n_partial_rows = 0
    converged = []
    with blocks.held_in_place():
        while latest.metrics["n_moved"]:
            n_messages, min_changed_bound = (
                latest.metrics["n_told"],
                latest.metrics["lowest_moved"],
            )
            is_partial = (
                n_partial_rows + n_messages < PARTIAL_PASS_FRACTION * state.metrics["n"]
            )
            if not is_partial and min_changed_bound >= state.metrics["retiring_bound"]:
                has_converged = col("bound") <= min_changed_bound
                converged.append(
                    materialize(active.filter(has_converged).drop("tally"))
                )
                active = active.filter(~has_converged)
            deltas = _aggregate_messages(
                _build_bound_messages(blocks, latest, graph.hot)
            )
            with_deltas = lookup(
                active,
                deltas,
                "user_id",
                "left",
                hot=HotKeys(),
                max_rows=2 * n_messages,
            )
            if is_partial:
                with_deltas = with_deltas.filter("recent OR news IS NOT NULL")
            updated = ScratchTable(
                _tighten_bounds(with_deltas.drop("recent")), **metrics
            )
            if latest is not state:
                latest.discard()
            if is_partial:
                n_partial_rows += updated.metrics["n"]
            else:
                state.discard()
                state, n_partial_rows = updated, 0
            latest, active = updated, _get_current_state(state, updated)
    final_state = union_all(*converged, active)
    return graph.for_all_users(
        final_state.selectExpr(
            "user_id", "degree AS n_friends", "CAST(bound AS INT) AS core_number"
        )
    )


def _get_current_state(state: ScratchTable, latest: ScratchTable) -> DataFrame:
    """Return ``state`` with the rows of any later partial pass upserted and flagged ``recent``."""
    base_rows = state.rows.withColumn("recent", lit(False))
    if latest is state:
        return base_rows
    updated_ids = latest.rows.select("user_id")
    n = latest.metrics["n"]
    base_rows = lookup(
        base_rows, updated_ids, "user_id", "left_anti", hot=HotKeys(), max_rows=n
    )
    return union_all(base_rows, latest.rows.withColumn("recent", lit(True)))


def _build_bound_messages(
    blocks: EdgeBlocks, latest: ScratchTable, hot_users: HotKeys
) -> DataFrame:
    """Build histogram deltas for the friends of users whose bound changed in the latest pass."""
    n_messages = latest.metrics["n_told"]
    changed = latest.rows.filter("bound < previous").drop("tally")
    messages = blocks.send(
        changed, latest.metrics["n_moved"] + n_messages // BLOCK_EDGES
    )
    if is_small(messages, n_messages):
        messages = messages.coalesce(
            messages.sparkSession.sparkContext.defaultParallelism
        )
    deltas_sql = "stack(2, previous, 1L, bound, -1L) AS (bound, net_left)"
    return _partition_by_receiver(messages, hot_users).selectExpr("user_id", deltas_sql)


def _partition_by_receiver(messages: DataFrame, hot_users: HotKeys) -> DataFrame:
    """Repartition by receiver so both steps of ``_aggregate_messages`` share one shuffle.

    Skipped when there are hot keys, since all messages for a hot key would go to a single task.
    """
    return messages if hot_users else messages.repartition("user_id")


def _aggregate_messages(messages: DataFrame) -> DataFrame:
    deltas = messages.groupBy("user_id", "bound").agg(
        F.sum("net_left").alias("net_left")
    )
    return deltas.groupBy("user_id").agg(
        expr("collect_list(struct(bound, net_left)) AS news")
    )


def _tighten_bounds(state: DataFrame) -> DataFrame:
    """Apply the deltas in ``news`` to each histogram and set the bound to its h-index.

    The descending sort puts removals before additions at each bound, so that the running count of
    friends never overshoots.
    """
    histogram_sql = "IF(news IS NULL, tally, sort_array(concat(tally, news), false))"
    return (
        state.withColumns({"tally": expr(histogram_sql), "previous": col("bound")})
        .withColumn("bound", expr(f"IF(news IS NULL, bound, {H_INDEX_SQL})"))
        .withColumn("tally", expr(f"IF(news IS NULL, tally, {MERGED_HISTOGRAM_SQL})"))
        .drop("news")
    )
