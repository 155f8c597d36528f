"""Mutual friend counts for pairs of users.

Functions that take a ``FriendGraph`` count confirmed friends. The others count the lists that
contain both ids of a pair, without symmetrizing one-way links. ``links`` must hold non-null
``(user_id, friend_id)`` rows and be cheap to scan repeatedly. The rows must be distinct, except
for the ``find_top_*`` functions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, zeroifnull

from kithstars.functions.lists import PAIR_COLUMNS, canonical_pair
from kithstars.graph.friendships import FriendGraph
from kithstars.graph.triangles import compute_edge_support, find_triangles
from kithstars.operators import cooccurrence
from kithstars.operators.joins import lookup
from kithstars.operators.packed_lists import PackedLists
from kithstars.operators.ranking import top_k
from kithstars.operators.relational import union_all


def with_pair_score(counts: DataFrame) -> DataFrame:
    """Add the published ``pair_score`` metric, which counts each shared list once per user."""
    return counts.withColumn("pair_score", col("mutual_count") * 2)


def get_linked_pairs(links: DataFrame) -> DataFrame:
    """Drop self-links and key the rest by canonical pair, as ``(user_id, user_a, user_b)``."""
    return links.filter("user_id != friend_id").select(
        "user_id", *canonical_pair("user_id", "friend_id")
    )


def generate_cooccurring_pairs(links: DataFrame) -> DataFrame:
    """Return ``(via_user, user_a, user_b)`` for each pair of distinct ids in a user's list."""
    pairs = cooccurrence.pairs_within_groups(_to_members(links))
    return pairs.select("group", "item", "partner").toDF("via_user", *PAIR_COLUMNS)


def generate_weighted_pairs(links: DataFrame) -> DataFrame:
    """Return candidate pairs with ``weight`` 1 per co-occurrence and 0 per direct link."""
    return union_all(
        generate_cooccurring_pairs(links).select(
            *PAIR_COLUMNS, lit(1).cast("long").alias("weight")
        ),
        get_linked_pairs(links).select(
            *PAIR_COLUMNS, lit(0).cast("long").alias("weight")
        ),
    )


def compute_pair_counts(lists: PackedLists, with_linked: bool = True) -> DataFrame:
    """Return ``(user_a, user_b, mutual_count)`` for co-occurring and, by default, linked pairs.

    The output is quadratic in list size. Prefer ``find_top_pairs`` if only the top pairs are needed.
    """
    linked_pairs = (
        get_linked_pairs(lists.entries()).select(*PAIR_COLUMNS).toDF("item", "partner")
    )
    counts = cooccurrence.count_pairs(lists, linked_pairs if with_linked else None)
    return counts.toDF(*PAIR_COLUMNS, "mutual_count")


def find_top_pairs(links: DataFrame, k: int = 10, tolerance: float = 0.0) -> DataFrame:
    """Return the top ``k`` pairs by non-zero co-occurrence count, breaking ties by ascending pair.

    See ``cooccurrence.top_pairs`` for details on pruning and ``tolerance``.
    """
    top_pairs = cooccurrence.top_pairs(_to_members(links), k, tolerance)
    return top_pairs.select("item", "partner", "shared").toDF(
        *PAIR_COLUMNS, "mutual_count"
    )


def find_top_candidate_pairs(links: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows of ``compute_pair_counts``.

    Uses ``find_top_pairs`` and pads the result with zero-count linked pairs if needed.
    """
    top_pairs = find_top_pairs(links, k)
    if top_pairs.count() == k:
        return top_pairs
    candidates = union_all(top_pairs, get_linked_pairs(links)).groupBy(*PAIR_COLUMNS)
    counts = candidates.agg(zeroifnull(F.max("mutual_count")).alias("mutual_count"))
    return top_k(counts, "mutual_count", PAIR_COLUMNS, k)


def find_top_pair_mutual_friends(links: DataFrame, k: int = 10) -> DataFrame:
    """Return each ``via_user`` who lists both users of a top pair, and whether both reciprocate."""
    endpoints = find_top_pairs(links, k).withColumn(
        "end", explode(array(*PAIR_COLUMNS))
    )
    incident_links = links.selectExpr(
        "stack(2, friend_id, user_id, true, user_id, friend_id, false) AS (end, via_user, incoming)"
    )
    return (
        lookup(incident_links, endpoints, "end", max_rows=2 * k)
        .distinct()
        .groupBy(*PAIR_COLUMNS, "via_user", "mutual_count")
        .agg(
            expr("count_if(incoming) = 2 AS is_witness"),
            expr("count_if(NOT incoming) = 2 AS listed_back"),
        )
        .filter("is_witness")
        .drop("is_witness")
    )


def friend_suggestions(graph: FriendGraph, k: int = 10) -> DataFrame:
    """Return each user's top ``k`` non-friends by mutual count, breaking ties by ascending id."""
    suggestions = cooccurrence.top_partners(
        graph.lists, k, excluded=graph.lists.pieces()
    )
    return suggestions.toDF("user_id", "suggested_id", "mutual_count", "place")


def compute_mutual_count_distribution(graph: FriendGraph) -> DataFrame:
    """Count the pairs with each mutual friend count, and how many of those pairs are friends."""
    pair_histogram = cooccurrence.shared_count_histogram(graph.lists)
    friend_histogram = (
        compute_edge_support(find_triangles(graph)).groupBy("support").count()
    )
    return (
        pair_histogram.toDF("mutual_count", "n_pairs")
        .join(
            friend_histogram.toDF("mutual_count", "n_friend_pairs"),
            "mutual_count",
            "left",
        )
        .fillna(0)
        .withColumn("friend_share", expr("n_friend_pairs / n_pairs"))
    )


def _to_members(links: DataFrame) -> DataFrame:
    return cooccurrence.to_memberships(links, group="user_id", item="friend_id")
