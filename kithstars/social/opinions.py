"""Member-level ratings, agreement between friends and friend-based recommendations.

``account_links`` is a many-to-many mapping from graph users (``member_id``) to review accounts
(``reviewer_id``). A member's *opinion* of a business is the mean of all their accounts' ratings
of it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr

from kithstars.functions.lists import PAIR_COLUMNS
from kithstars.graph.friendships import FriendGraph
from kithstars.operators.cooccurrence import to_memberships, top_partners
from kithstars.operators.joins import tiled_join
from kithstars.operators.packed_lists import PackedLists
from kithstars.operators.pairs import intersect_entries, lookup_both_users
from kithstars.operators.sizing import materialize_if_large
from kithstars.ratings.users import aggregate_user_business_ratings
from kithstars.sources.scratch import materialize


def member_accounts(account_links: DataFrame) -> DataFrame:
    """Return distinct ``(member_id, user_id)`` links, dropping rows with a null id."""
    return (
        account_links.selectExpr("member_id", "reviewer_id AS user_id")
        .dropna()
        .distinct()
    )


def member_opinions(accounts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Materialize ``(user_id, business_id, opinion)``, where ``user_id`` is the member id."""
    opinions = (
        tiled_join(aggregate_user_business_ratings(reviews), accounts, "user_id")
        .groupBy("member_id", "business_id")
        .agg(expr("sum(sum_stars) / sum(n)"))
    )
    return materialize(opinions.toDF("user_id", "business_id", "opinion"))


def shared_opinions(graph: FriendGraph, opinions: DataFrame) -> DataFrame:
    """Find the businesses rated by both friends in each pair, using ``intersect_entries``."""
    opinion_counts = opinions.groupBy("user_id").agg(count("*").alias("size"))
    pairs_with_counts = lookup_both_users(
        graph.friendships, materialize_if_large(opinion_counts), graph.hot
    )
    return intersect_entries(pairs_with_counts, opinions, "business_id", graph.hot)


def rating_agreement(graph: FriendGraph, opinions: DataFrame) -> DataFrame:
    """Return each friend pair's co-rated business count and mean absolute opinion difference."""
    abs_diff = F.abs(col("opinion_in_shorter") - col("opinion_in_longer"))
    by_pair = shared_opinions(graph, opinions).groupBy(*PAIR_COLUMNS)
    return by_pair.agg(count("*").alias("n_shared"), avg(abs_diff).alias("mean_gap"))


def liked_by_friends(
    graph: FriendGraph, opinions: DataFrame, k: int = 10, min_opinion: float = 4.0
) -> DataFrame:
    """Return each member's top ``k`` unrated businesses by friend likes, then by lowest id."""
    likes = opinions.filter(col("opinion") >= min_opinion)
    recommendations = top_partners(
        PackedLists.of_rows(likes, "user_id", "business_id"),
        k,
        members=to_memberships(graph.neighbours, group="friend_id", item="user_id"),
        excluded=opinions.select("user_id", array("business_id")),
    )
    return recommendations.toDF("member_id", "business_id", "n_friends", "place")
