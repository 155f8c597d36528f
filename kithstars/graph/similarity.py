"""Similarity metrics and similarity joins over friend lists."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import ceil, col, count, expr, row_number, zeroifnull

from kithstars.functions.lists import PAIR_COLUMNS, canonical_pair
from kithstars.functions.numbers import hash_bucket, jaccard
from kithstars.graph.friendships import FriendGraph
from kithstars.graph.requests import (
    get_requested_pairs,
    find_hot_requested_users,
    filter_valid_requests,
)
from kithstars.operators.joins import lookup, tiled_join
from kithstars.operators.pairs import SIZE_COLUMNS, find_hot_users
from kithstars.sources.scratch import materialize

# Lists longer than this are split into hash buckets so that ranking is spread across tasks.
SLICE_FRIENDS = 100_000

# Guards against floating-point error pushing a product such as 0.7 * 10 above its exact value.
ROUNDING_TOLERANCE = 1e-6


def score_requests(requests: DataFrame, graph: FriendGraph) -> DataFrame:
    """Compute link prediction metrics for every valid request, even if the users are not friends."""
    pair_lists = graph.lists.of_pairs(
        get_requested_pairs(requests), find_hot_requested_users(requests)
    )
    mutual_friends = materialize(pair_lists.common_entries())
    pair_metrics = (
        lookup(
            mutual_friends,
            graph.degrees.toDF("friend_id", "degree"),
            "friend_id",
            "left",
        )
        .groupBy(*PAIR_COLUMNS, *SIZE_COLUMNS)
        .agg(
            count("degree").alias("mutual_count"), expr("sum(1 / ln(degree)) AS weight")
        )
    )
    return lookup(filter_valid_requests(requests), pair_metrics, PAIR_COLUMNS).select(
        "request_id",
        "mutual_count",
        friend_jaccard().alias("jaccard"),
        zeroifnull("weight").alias("adamic_adar"),
        expr("size_a * size_b AS degree_product"),
    )


def friend_jaccard() -> Column:
    """Compute a pair's Jaccard similarity from ``mutual_count``, ``size_a`` and ``size_b``."""
    return jaccard(col("mutual_count"), col("size_a"), col("size_b"))


def find_similar_lists(
    graph: FriendGraph, least_similarity: float = 0.7, min_friends: int = 5
) -> DataFrame:
    """Find all pairs that meet a Jaccard threshold among users with at least ``min_friends``.

    This is an exact similarity join with prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008).
    Sufficiently similar lists must share one of their lowest-degree friends, so only those are used
    as join keys, which avoids hubs. Each candidate pair is then verified against both full lists.
    """
    if not 0 < least_similarity <= 1:
        raise ValueError("least_similarity must be above 0 and at most 1")
    ranked = _rank_friends_by_degree(graph, min_friends)
    probe_prefixes = materialize(ranked.filter(_is_in_prefix(least_similarity)))
    index_prefixes = probe_prefixes.filter(
        _is_in_prefix(2 * least_similarity / (1 + least_similarity))
    )
    prefix_matches = tiled_join(
        index_prefixes.selectExpr("friend_id", "user_id AS user_a", "size AS size_a"),
        probe_prefixes.selectExpr("friend_id", "user_id AS user_b", "size AS size_b"),
        "friend_id",
    )
    candidates = materialize(
        prefix_matches.filter(
            "size_a < size_b OR (size_a = size_b AND user_a < user_b)"
        )
        .filter(expr("size_a / size_b") >= least_similarity)
        .select(*canonical_pair(*PAIR_COLUMNS))
        .distinct()
    )
    pair_lists = graph.lists.of_pairs(
        candidates, find_hot_users(candidates, *PAIR_COLUMNS)
    )
    # Materialize so the filter does not recompute the intersection for each use of the count.
    mutual_counts = materialize(pair_lists.common_counts())
    scored = mutual_counts.withColumn("jaccard", friend_jaccard()).drop(*SIZE_COLUMNS)
    return scored.filter(col("jaccard") >= least_similarity)


def _rank_friends_by_degree(graph: FriendGraph, min_friends: int) -> DataFrame:
    """Rank the friends in each list by ascending degree, returning the rank as ``place``.

    A rank within a bucket never exceeds the rank within the full list, so bucketing a large list
    can only add candidates.
    """
    entries = graph.sized_friendships.selectExpr("""
        stack(2, user_a, size_a, user_b, size_b, user_b, size_b, user_a, size_a)
        AS (user_id, size, friend_id, friend_size)
    """)
    bucket = hash_bucket(ceil(col("size") / SLICE_FRIENDS), "friend_id")
    degree_window = Window.partitionBy("user_id", bucket).orderBy(
        "friend_size", "friend_id"
    )
    return entries.filter(col("size") >= min_friends).select(
        "user_id", "size", "friend_id", row_number().over(degree_window).alias("place")
    )


def _is_in_prefix(min_overlap_ratio: float) -> Column:
    """Check whether entries from this rank onward cover at least the given fraction of the list."""
    return (
        expr("size - place + 1") >= col("size") * min_overlap_ratio - ROUNDING_TOLERANCE
    )
