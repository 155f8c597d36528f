"""Profiling and data quality checks for stored friend lists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    lit,
)

from kithstars.functions.lists import list_size
from kithstars.functions.numbers import pairs_among
from kithstars.graph.lists import (
    explode_friend_lists,
    get_list_owners,
    build_undirected_edges,
)
from kithstars.operators.hot_keys import hot_keys
from kithstars.operators.joins import lookup
from kithstars.operators.relational import union_all, union_tagged

# Maps each issue type to the SQL aggregate that counts its occurrences per user.
QUALITY_CHECKS = {
    "extra_rows": "count(n_entries) - 1",
    "null_entries": "sum(n_entries - n_ids)",
    "repeated_entries": "sum(n_ids) - count(returned) - max(self_listed)",
    "self_listed": "max(self_listed)",
    "unknown_ids": "count_if(NOT has_row)",
    "one_way": "count_if(has_row)",
}


def compute_user_degrees(friend_lists: DataFrame) -> DataFrame:
    """Compute the out-degree, in-degree and reciprocal degree of every id, ignoring self-links."""
    owners = friend_lists.filter("user_id IS NOT NULL").select(
        "user_id", lit(True).alias("owns")
    )
    return (
        union_all(owners, _explode_edge_endpoints(friend_lists))
        .groupBy("user_id")
        .agg(
            expr("count(owns) > 0 AS has_row"),
            count_if("listed").alias("n_listed"),
            count_if("returned").alias("n_listed_by"),
            expr("count_if(listed AND returned) AS n_friends"),
        )
    )


def compute_degree_distribution(friend_lists: DataFrame) -> DataFrame:
    """For each list size, count its users, users with at least that size, and within-list pairs."""
    entries = explode_friend_lists(friend_lists).distinct()
    sizes = entries.groupBy("user_id").agg(count("friend_id").alias("list_size"))
    histogram = sizes.groupBy("list_size").agg(count("*").alias("n_users"))
    # m entries yield at most about sqrt(2m) distinct sizes, so the unpartitioned window is small.
    cumulative_users = F.sum("n_users").over(Window.orderBy(desc("list_size")))
    return histogram.select(
        "*",
        cumulative_users.alias("n_users_at_least"),
        (col("n_users") * pairs_among(col("list_size"))).alias("n_list_pairs"),
    )


def audit_friend_lists(friend_lists: DataFrame) -> DataFrame:
    """Return ``(user_id, issue, n_cases)`` for each of the ``QUALITY_CHECKS`` a user fails."""
    row_stats = friend_lists.filter("user_id IS NOT NULL").select(
        "user_id",
        list_size("friends").alias("n_entries"),
        list_size(array_compact("friends")).alias("n_ids"),
        expr("IF(array_contains(friends, user_id), 1L, 0L) AS self_listed"),
    )
    links = _explode_edge_endpoints(friend_lists).filter("listed")
    owners = get_list_owners(friend_lists).selectExpr(
        "user_id AS friend_id", "true AS owns"
    )
    one_way_links = lookup(
        links.filter("NOT returned").select("user_id", "friend_id"),
        owners,
        "friend_id",
        "left",
        hot=hot_keys(explode_friend_lists(friend_lists), "friend_id"),
    )
    check_inputs = union_all(
        row_stats,
        links.select("user_id", "returned"),
        one_way_links.select("user_id", isnotnull("owns").alias("has_row")),
    )
    issue_counts = check_inputs.groupBy("user_id").agg(
        *[expr(sql).alias(name) for name, sql in QUALITY_CHECKS.items()]
    )
    return issue_counts.unpivot(
        "user_id", list(QUALITY_CHECKS), "issue", "n_cases"
    ).filter("n_cases > 0")


def diff_links(old_lists: DataFrame, new_lists: DataFrame) -> DataFrame:
    """Return the directed links that were ``added`` or ``removed`` between two snapshots."""
    snapshots = {
        "removed": explode_friend_lists(old_lists),
        "added": explode_friend_lists(new_lists),
    }
    return (
        union_tagged(snapshots, "side")
        .filter("friend_id IS NOT NULL")
        .groupBy("user_id", "friend_id")
        .agg(
            expr("bool_or(side = 'removed') AS old"),
            expr("bool_or(side = 'added') AS new"),
        )
        .filter("old != new")
        .selectExpr(
            "user_id", "friend_id", "IF(new, 'added', 'removed') AS change_kind"
        )
    )


def _explode_edge_endpoints(friend_lists: DataFrame) -> DataFrame:
    """Emit one row per edge endpoint with ``listed`` (outgoing) and ``returned`` (incoming) flags."""
    return build_undirected_edges(explode_friend_lists(friend_lists)).selectExpr("""
        stack(2, user_a, user_b, a_lists_b, b_lists_a, user_b, user_a, b_lists_a, a_lists_b)
        AS (user_id, friend_id, listed, returned)
    """)
