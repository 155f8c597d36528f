"""Mutual friend lists for pairs of friends.

A pair has a result only if the users are distinct and list each other. The result,
``mutual_friends``, is the intersection of their lists. It follows the order of the longer list, or
of ``user_a``'s list if both have the same length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    when,
)

from kithstars.functions.lists import (
    PAIR_COLUMNS,
    canonical_pair,
    join_items,
    list_size,
)
from kithstars.graph.lists import (
    build_sorted_lists,
    build_ordered_lists,
    positioned_entries,
    find_reciprocal_pairs,
)
from kithstars.graph.requests import (
    get_requested_pairs,
    filter_requested_users,
    find_hot_requested_users,
    filter_valid_requests,
)
from kithstars.operators.hot_keys import hot_keys
from kithstars.operators.joins import lookup, tiled_join
from kithstars.operators.packed_lists import PackedLists
from kithstars.operators.pairs import SIZE_COLUMNS, lookup_both_users
from kithstars.sources.scratch import materialize, tidy

# Maximum number of ids per list in each row of ``lists_side_by_side``.
IDS_PER_CHUNK = 1_000


def find_mutual_friends_for_pair(
    records: DataFrame, user_1: str, user_2: str
) -> DataFrame:
    """Return a pair's mutual friends in at most one row, filtering out other users at scan time."""
    user_a, user_b = sorted((user_1, user_2))
    entries = positioned_entries(records.filter(col("user_id").isin(user_a, user_b)))
    is_user_a = col("user_id") == user_a
    positions = entries.groupBy("friend_id").agg(
        F.min(when(is_user_a, col("position"))).alias("in_a"),
        F.min(when(~is_user_a, col("position"))).alias("in_b"),
    )
    pair_summary = positions.filter("friend_id IS NOT NULL").agg(
        bool_or((col("friend_id") == user_b) & isnotnull("in_a")).alias("a_lists_b"),
        bool_or((col("friend_id") == user_a) & isnotnull("in_b")).alias("b_lists_a"),
        expr("count(in_a) >= count(in_b) AS a_leads"),
        expr("collect_list(IF(in_a + in_b IS NULL, NULL, struct(*))) AS shared"),
    )
    positioned_ids_sql = (
        "transform(shared, s -> struct(IF(a_leads, s.in_a, s.in_b), s.friend_id AS id))"
    )
    return pair_summary.filter("a_lists_b AND b_lists_a").select(
        lit(user_a).alias("user_a"),
        lit(user_b).alias("user_b"),
        expr(f"sort_array({positioned_ids_sql}).id AS mutual_friends"),
    )


@tidy
def shared_by_all_pairs(records: DataFrame) -> DataFrame:
    """Return the mutual friends of every pair of users who list each other."""
    return build_ordered_lists(records).of_friends().common_lists().drop(*SIZE_COLUMNS)


@tidy
def lists_side_by_side(records: DataFrame, piece_ids: int = IDS_PER_CHUNK) -> DataFrame:
    """Return ``(user_a, user_b, piece, friends_a, friends_b)`` for every reciprocal pair.

    Both lists are returned in full and in order, in chunks of at most ``piece_ids`` ids. Longer
    lists continue in rows with ``piece`` 1, 2 and so on, where the other list may be empty.
    """
    lists = build_ordered_lists(records)
    chunks = materialize(lists.numbered_pieces(piece_ids))
    endpoints = materialize(find_reciprocal_pairs(lists.entries())).withColumn(
        "user_id", explode(array(*PAIR_COLUMNS))
    )
    list_aggs = [
        expr(
            f"flatten(collect_list(IF(user_id = user_{suffix}, friends, NULL))) AS friends_{suffix}"
        )
        for suffix in "ab"
    ]
    return (
        tiled_join(endpoints, chunks, "user_id")
        .groupBy(*PAIR_COLUMNS, "piece")
        .agg(*list_aggs)
    )


@tidy
def answer_requests(requests: DataFrame, friend_lists: DataFrame) -> DataFrame:
    """Return ``(request_id, user_a, user_b, mutual_friends)`` for requests whose users are friends.

    Stored lists are unordered, so ``mutual_friends`` is sorted in ascending order.
    """
    lists = build_sorted_lists(
        materialize(filter_requested_users(friend_lists, requests))
    )
    results = lookup(
        filter_valid_requests(requests),
        _find_mutual_friends(requests, lists),
        PAIR_COLUMNS,
    )
    return results.select("request_id", *PAIR_COLUMNS, "mutual_friends")


@tidy
def explain_requests(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Return ``(request_id, status, mutual_friends)`` for every request.

    The status is the first match among ``invalid``, ``unknown_user``, ``not_friends`` and
    ``friends``. ``mutual_friends`` is null unless the status is ``friends``.
    """
    requested_records = materialize(filter_requested_users(records, requests))
    known_users = requested_records.selectExpr("user_id", "true AS known").distinct()
    request_pairs = requests.select("request_id", *canonical_pair("user_1", "user_2"))
    results = lookup(
        lookup_both_users(
            request_pairs, known_users, find_hot_requested_users(requests)
        ),
        _find_mutual_friends(requests, build_ordered_lists(requested_records)),
        PAIR_COLUMNS,
        "left",
        hot=hot_keys(request_pairs, *PAIR_COLUMNS),
    )
    status = expr("""
        CASE WHEN user_a <=> user_b THEN 'invalid'
             WHEN known_a IS NULL OR known_b IS NULL THEN 'unknown_user'
             WHEN mutual_friends IS NULL THEN 'not_friends'
             ELSE 'friends' END
    """)
    return results.select("request_id", status.alias("status"), "mutual_friends")


def format_mutual_friends(results: DataFrame) -> DataFrame:
    """Add ``mutual_count`` and format ``mutual_friends`` as a comma-separated string."""
    with_counts = results.withColumn("mutual_count", list_size("mutual_friends"))
    return with_counts.withColumn("mutual_friends", join_items("mutual_friends"))


def _find_mutual_friends(requests: DataFrame, lists: PackedLists) -> DataFrame:
    pair_lists = lists.of_pairs(
        get_requested_pairs(requests), find_hot_requested_users(requests)
    )
    return pair_lists.reciprocal().common_lists().drop(*SIZE_COLUMNS)
