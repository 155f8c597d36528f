"""Triangle enumeration and triangle-based metrics for the friend graph."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    stack,
)

from kithstars.functions.lists import PAIR_COLUMNS, canonical_pair
from kithstars.functions.numbers import pairs_among, ratio_or_zero
from kithstars.graph.friendships import SERIAL_COLUMNS, FriendGraph
from kithstars.operators import joins
from kithstars.operators.components import connected_components
from kithstars.operators.cooccurrence import pairs_within_groups
from kithstars.operators.hot_keys import HotKeys, hot_composite_keys, hot_keys
from kithstars.operators.joins import find_large_keys, lookup
from kithstars.operators.pairs import find_hot_users
from kithstars.operators.relational import union_all
from kithstars.operators.sizing import is_small, get_shuffle_partitions
from kithstars.sources.scratch import ScratchTable, materialize, tidy

VERTEX_COLUMNS = ["first", "second", "third"]
TRIANGLE_EDGES = list(combinations(VERTEX_COLUMNS, 2))


def find_triangles(
    graph: FriendGraph, relabelled_edges: DataFrame | None = None
) -> DataFrame:
    """Return each triangle once, as the ascending ids ``first``, ``second`` and ``third``.

    Each triangle is enumerated from its lowest-degree vertex (Suri and Vassilvitskii, WWW 2011).
    With m edges, no vertex has more than sqrt(2m) higher-degree neighbours, so the friend lists of
    hubs are never expanded into pairs.

    ``relabelled_edges`` is a materialized copy of ``sized_friendships`` with alternative unique ids
    in ``user_a`` and ``user_b``. If provided, triangles are computed and returned using those ids.
    """
    edges = (
        materialize(graph.sized_friendships.drop(*SERIAL_COLUMNS))
        if relabelled_edges is None
        else relabelled_edges
    )
    hot_users = graph.hot
    if hot_users and relabelled_edges is not None:
        hot_users = find_hot_users(relabelled_edges, *PAIR_COLUMNS)
    # Only users with a degree of at least TILE_ROWS can need tiling, so skip counting the rest.
    high_degree_edges = _orient_by_degree(
        edges.filter(least("size_a", "size_b") >= joins.TILE_ROWS)
    )
    wedges = pairs_within_groups(
        _orient_by_degree(edges),
        find_large_keys(high_degree_edges, high_degree_edges, "group"),
    )
    join_keys = ["item", "partner"]
    closing_edges = edges.select(*canonical_pair(*PAIR_COLUMNS)).toDF(*join_keys)
    hot_edges = hot_composite_keys(closing_edges, dict.fromkeys(join_keys, hot_users))
    if not hot_edges and not is_small(closing_edges):
        # Wedges need far more memory than their shuffle size, so prevent partition coalescing.
        closing_edges = closing_edges.repartition(
            get_shuffle_partitions(closing_edges.sparkSession), *join_keys
        )
    closed_wedges = lookup(wedges, closing_edges, join_keys, "left_semi", hot=hot_edges)
    return closed_wedges.selectExpr(
        "least(group, item) AS first",
        "greatest(item, least(group, partner)) AS second",
        "greatest(group, partner) AS third",
    )


def compute_edge_support(triangles: DataFrame) -> DataFrame:
    """Count triangles per edge as ``(user_a, user_b, support)``, omitting edges with none."""
    return (
        _explode_triangle_edges(triangles)
        .groupBy(*PAIR_COLUMNS)
        .agg(count("*").alias("support"))
    )


def count_triangles_per_friendship(graph: FriendGraph) -> DataFrame:
    """Return each friendship with both users' degrees and its triangle count, ``mutual_count``.

    No friend lists are shuffled, and the many wedges and triangle edges use serial numbers as ids.
    """
    edges = materialize(graph.sized_friendships)
    relabelled_edges = edges.selectExpr(
        "serial_a AS user_a", "serial_b AS user_b", "size_a", "size_b"
    )
    support = compute_edge_support(find_triangles(graph, relabelled_edges)).toDF(
        "low", "high", "mutual_count"
    )
    keyed_edges = edges.withColumns(
        {"low": least(*SERIAL_COLUMNS), "high": greatest(*SERIAL_COLUMNS)}
    )
    with_counts = keyed_edges.join(support, ["low", "high"], "left").fillna(
        0, ["mutual_count"]
    )
    return with_counts.select(*PAIR_COLUMNS, "size_a", "size_b", "mutual_count")


def tie_strength(graph: FriendGraph) -> DataFrame:
    """Compute each friendship's overlap: the fraction of its neighbours adjacent to both users."""
    return count_triangles_per_friendship(graph).selectExpr(
        *PAIR_COLUMNS,
        "mutual_count",
        "size_a + size_b - 2 - mutual_count AS n_around",
        "try_divide(mutual_count, n_around) AS overlap",
    )


def clustering_coefficients(graph: FriendGraph) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    endpoints = count_triangles_per_friendship(graph).select(
        explode(array(*PAIR_COLUMNS)).alias("user_id"), "mutual_count"
    )
    # Each triangle is counted twice per vertex, once for each incident edge.
    n_triangles = expr("zeroifnull(sum(mutual_count)) div 2")
    n_friends = count("mutual_count")
    per_user = union_all(graph.users, endpoints).groupBy("user_id")
    return per_user.agg(
        n_friends.alias("n_friends"),
        n_triangles.alias("n_triangles"),
        ratio_or_zero(n_triangles, pairs_among(n_friends)).alias("coefficient"),
    )


@tidy
def truss(graph: FriendGraph, least_support: int = 3) -> DataFrame:
    """Return the maximal subgraph in which every edge is in at least ``least_support`` triangles.

    Triangles are enumerated and counted once. Each iteration then subtracts those with a newly weak
    edge (support below the threshold), until no more edges become weak. While the set of weak edges
    is small, only that set is rewritten. ``group_id`` is the smallest user id in the edge's
    connected component of the truss.
    """
    if least_support < 1:
        raise ValueError("least_support must be at least 1")
    n_weak = count_if(col("support") < least_support)
    triangles = ScratchTable(find_triangles(graph).withColumn("broken", lit(False)))
    hot_edges = hot_keys(_explode_triangle_edges(triangles.rows), *PAIR_COLUMNS)
    edges = ScratchTable(compute_edge_support(triangles.rows), n_weak=n_weak)
    while edges.metrics["n_weak"]:
        active_triangles = triangles.rows.filter("NOT broken").select(*VERTEX_COLUMNS)
        weak_edges = _peel_weak_edges(active_triangles, edges.rows, least_support)
        triangles = triangles.replace(
            _mark_broken(active_triangles, weak_edges, hot_edges)
        )
        weak_edges.discard()
        updated_edges = edges.rows.join(
            _compute_support_losses(triangles.rows), PAIR_COLUMNS, "left"
        ).selectExpr(*PAIR_COLUMNS, "support - zeroifnull(loss) AS support")
        edges = edges.replace(updated_edges.filter("support > 0"), n_weak=n_weak)
    triangles.discard()

    truss_edges = edges.rows
    components = connected_components(graph.users, truss_edges).select(
        "user_id", "component_id"
    )
    return lookup(
        truss_edges, components.toDF("user_a", "group_id"), "user_a", hot=graph.hot
    )


def summarize_triangles(graph: FriendGraph) -> DataFrame:
    """Return one row with the wedge count, the fraction of closed wedges and the triangle count.

    All three are exact. ``find_triangles`` checks only a small fraction of the wedges, and never
    those centred on a hub, so sampling is unnecessary.
    """
    n_wedges = graph.degrees.agg(F.sum(pairs_among(col("degree")))).first()[0] or 0
    return find_triangles(graph).agg(
        lit(n_wedges).cast("long").alias("n_wedges"),
        ratio_or_zero(3 * count("*"), lit(n_wedges)).alias("closed_share"),
        count("*").alias("triangle_estimate"),
    )


def _orient_by_degree(edges: DataFrame) -> DataFrame:
    """Orient each edge from its lower-degree endpoint (``group``) to the other (``item``)."""
    return edges.selectExpr(
        "IF(size_a <= size_b, user_a, user_b) AS group",
        "IF(size_a <= size_b, user_b, user_a) AS item",
    )


def _peel_weak_edges(
    triangles: DataFrame, edges: DataFrame, min_support: int
) -> ScratchTable:
    """Find edges below ``min_support``, cascading removals while the updates fit in a broadcast."""
    weak_edges = ScratchTable(
        edges.filter(col("support") < min_support).select(*PAIR_COLUMNS), n=count("*")
    )
    prev_n_weak = 0
    # Removing an edge breaks fewer than ``min_support`` triangles, each with two other edges.
    while (n_weak := weak_edges.metrics["n"]) > prev_n_weak and is_small(
        edges, n_weak * (2 * min_support - 1)
    ):
        losses = _compute_support_losses(_mark_broken(triangles, weak_edges, HotKeys()))
        peeled_edges = edges.join(broadcast(losses), PAIR_COLUMNS).filter(
            expr("support - loss") < min_support
        )
        weak_edges = weak_edges.replace(
            peeled_edges.select(*PAIR_COLUMNS), n=count("*")
        )
        prev_n_weak = n_weak
    return weak_edges


def _mark_broken(
    triangles: DataFrame, weak_edges: ScratchTable, hot_edges: HotKeys
) -> DataFrame:
    """Flag triangles that contain any of the ``weak_edges`` as ``broken``.

    ``weak_edges`` must have its row count in the ``n`` metric.
    """
    flag_columns = ["_".join(edge_columns) for edge_columns in TRIANGLE_EDGES]
    for edge_columns, flag_column in zip(TRIANGLE_EDGES, flag_columns):
        flagged_edges = weak_edges.rows.toDF(*edge_columns).withColumn(
            flag_column, lit(True)
        )
        triangles = lookup(
            triangles,
            flagged_edges,
            edge_columns,
            "left",
            hot=hot_edges,
            max_rows=weak_edges.metrics["n"],
        )
    return triangles.select(
        *VERTEX_COLUMNS, coalesce(*flag_columns, lit(False)).alias("broken")
    )


def _compute_support_losses(flagged_triangles: DataFrame) -> DataFrame:
    return compute_edge_support(flagged_triangles.filter("broken")).toDF(
        *PAIR_COLUMNS, "loss"
    )


def _explode_triangle_edges(triangles: DataFrame) -> DataFrame:
    endpoint_columns = [vertex for edge in TRIANGLE_EDGES for vertex in edge]
    return triangles.select(stack(lit(len(TRIANGLE_EDGES)), *endpoint_columns)).toDF(
        *PAIR_COLUMNS
    )
