"""Shortest paths and reachability in the friend graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    lit,
    xxhash64,
    zeroifnull,
)

from kithstars.functions.lists import PAIR_COLUMNS, canonical_pair
from kithstars.graph.friendships import FriendGraph
from kithstars.graph.requests import (
    get_requested_pairs,
    find_hot_requested_users,
    filter_valid_requests,
)
from kithstars.operators.hot_keys import HotKeys
from kithstars.operators.joins import lookup, tiled_join
from kithstars.operators.messages import RETIRED_FRACTION
from kithstars.operators.relational import prefilter_by_keys, union_all
from kithstars.sources.scratch import ScratchTable, materialize, tidy


@tidy
def connection_degrees(requests: DataFrame, graph: FriendGraph) -> DataFrame:
    """Return ``hops`` (1 to 3, else null) and the number of shortest paths for each valid request.

    Each path length is checked only for pairs that have no shorter path.
    """
    hot_users = graph.hot | find_hot_requested_users(requests)
    pairs = get_requested_pairs(requests)
    pairs_with_hops = materialize(
        pairs.join(
            prefilter_by_keys(graph.friendships, pairs).withColumn("hops", lit(1)),
            PAIR_COLUMNS,
            "left",
        )
    )
    non_friend_pairs = pairs_with_hops.filter("hops IS NULL").drop("hops")
    mutual_counts = materialize(
        graph.lists.of_pairs(non_friend_pairs, hot_users).common_counts()
    )
    path_counts = union_all(
        pairs_with_hops.filter("hops = 1").selectExpr("*", "1L AS n_paths"),
        mutual_counts.selectExpr(*PAIR_COLUMNS, "2 AS hops", "mutual_count AS n_paths"),
        _count_three_hop_paths(
            mutual_counts.filter("mutual_count = 0"), graph, hot_users
        ),
    )
    return lookup(
        filter_valid_requests(requests),
        path_counts.filter("n_paths > 0"),
        PAIR_COLUMNS,
        "left",
    ).select("request_id", "hops", zeroifnull("n_paths").alias("n_paths"))


@tidy
def hops_from(graph: FriendGraph, start: str) -> DataFrame:
    """Return each user's ``hops`` from ``start`` and smallest predecessor id on a shortest path.

    Runs a breadth-first search that writes each level once. A user's neighbours are in the same,
    previous or next level, so the last two levels are enough to identify unvisited users. Edges of
    expanded users are pruned periodically, so later levels scan only the remaining edges.
    """
    origin = graph.users.filter(col("user_id") == start).selectExpr(
        "user_id", "0 AS hops", "CAST(NULL AS STRING) AS via_user"
    )
    levels = [ScratchTable(origin, n=count("*"))]
    edges = graph.neighbours
    n_edges = 2 * graph.n_friendships
    expanded, n_traversed = [], 0
    while n_frontier := levels[-1].metrics["n"]:
        if n_traversed > RETIRED_FRACTION * n_edges:
            untraversed = lookup(
                edges, _read_levels(expanded), "user_id", "left_anti", hot=graph.hot
            )
            remaining = ScratchTable(untraversed, n=count("*"))
            edges = remaining.rows
            n_edges = remaining.metrics["n"]
            expanded = []
            n_traversed = 0
        expanded.append(levels[-1])
        frontier = levels[-1].rows.select("user_id")
        reached = (
            lookup(edges, frontier, "user_id", hot=graph.hot, max_rows=n_frontier)
            .selectExpr("friend_id AS user_id", "user_id AS via_user")
            .withColumn("hops", lit(len(levels)))
        )
        distances = (
            union_all(*[level.rows for level in levels[-2:]], reached)
            .groupBy("user_id")
            .agg(
                *map(
                    expr,
                    ["min(hops) AS hops", "min(via_user) AS via_user", "count(*) AS n"],
                )
            )
        )
        next_level = distances.filter(col("hops") == len(levels))
        levels.append(
            ScratchTable(next_level, n=count("*"), n_followed=zeroifnull(F.sum("n")))
        )
        n_traversed += levels[-1].metrics["n_followed"]
    return graph.users.join(_read_levels(levels), "user_id", "left")


def estimate_reach(
    graph: FriendGraph, hops: int = 3, sketch_bits: int = 9
) -> DataFrame:
    """Return each user's exact ``n_friends`` and the estimated number of users within ``hops``.

    Each user merges their friends' HyperLogLog sketches once per hop (Boldi, Rosa and Vigna,
    WWW 2011), so the cost is linear in the number of edges regardless of how many users are
    reached. The standard error is 1.04 / sqrt(2 ** sketch_bits), and small counts are nearly exact.
    """
    if hops < 1:
        raise ValueError("hops must be at least 1")
    reached = graph.closed_degrees.withColumn("seen", xxhash64("user_id"))
    sketch_agg = hll_sketch_agg("seen", sketch_bits)
    for _ in range(hops):
        received = graph.closed_blocks.send(reached).groupBy("user_id")
        reached = received.agg(count("*").alias("degree"), sketch_agg.alias("seen"))
        sketch_agg = hll_union_agg("seen")
    estimates = reached.selectExpr(
        "user_id",
        "degree - 1 AS n_friends",
        "greatest(hll_sketch_estimate(seen), degree) - 1 AS reach_estimate",
    )
    return graph.for_all_users(estimates)


def _read_levels(levels: list[ScratchTable]) -> DataFrame:
    reader = levels[0].rows.sparkSession.read.schema(levels[0].rows.schema)
    return reader.parquet(*[level.path for level in levels])


def _count_three_hop_paths(
    pairs_with_degrees: DataFrame, graph: FriendGraph, hot_users: HotKeys
) -> DataFrame:
    """Count the three-hop paths between the two users of each pair.

    Expands one hop from the lower-degree user and intersects each neighbour's friend list with the
    other user's. The cost of a path through a hub therefore depends on the other user's degree
    rather than the hub's.
    """
    oriented_pairs = pairs_with_degrees.selectExpr(
        "IF(size_a < size_b, user_a, user_b) AS start",
        "IF(size_a < size_b, user_b, user_a) AS user_a",
    )
    first_hops = materialize(
        tiled_join(graph.neighbours.toDF("start", "user_b"), oriented_pairs, "start")
    )
    mutual_counts = graph.lists.of_pairs(first_hops, hot_users).common_counts()
    by_pair = mutual_counts.groupBy(*canonical_pair("start", "user_a"))
    return by_pair.agg(lit(3).alias("hops"), F.sum("mutual_count").alias("n_paths"))
