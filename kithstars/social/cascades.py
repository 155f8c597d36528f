"""Review cascades: how reviewing a business propagates through the friend graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from kithstars.graph.friendships import FriendGraph
from kithstars.operators.joins import lookup, tiled_join
from kithstars.operators.relational import union_all
from kithstars.social.opinions import shared_opinions
from kithstars.sources.scratch import ScratchTable, materialize, tidy

POST_KEY = ["business_id", "member_id"]


@tidy
def trace_cascades(
    graph: FriendGraph, accounts: DataFrame, events: DataFrame
) -> DataFrame:
    """Find the cascade parent and root for each business and member with a post.

    ``posted_at`` is the time of the member's first post. The parent, ``via_member``, is the friend
    who posted most recently before it, with ties broken by lowest id. The root, ``origin_member``,
    is ``depth`` hops away, and ``cascade_size`` counts the members with that root.
    """
    posts = _get_first_posts(accounts, events)
    post_pairs = shared_opinions(graph, posts.withColumn("user_id", col("member_id")))
    endpoint_exprs = [
        f"struct(posted_at_in_{side} AS at, member_id_in_{side} AS id)"
        for side in ("shorter", "longer")
    ]
    parents = (
        post_pairs.filter("posted_at_in_shorter != posted_at_in_longer")
        .selectExpr(
            "business_id", f"sort_array(array({', '.join(endpoint_exprs)})) AS ends"
        )
        .groupBy("business_id", expr("ends[1].id AS member_id"))
        .agg(
            expr(
                "min(struct(-unix_micros(ends[0].at), ends[0].id AS id)).id AS via_member"
            )
        )
    )
    resolved = _resolve_origins(posts.join(parents, POST_KEY, "left"))
    cascade_key = ["business_id", "origin_member"]
    cascade_sizes = resolved.groupBy(*cascade_key).agg(count("*").alias("cascade_size"))
    return lookup(resolved, cascade_sizes, cascade_key).select(
        *resolved.columns, "cascade_size"
    )


def _get_first_posts(accounts: DataFrame, events: DataFrame) -> DataFrame:
    posts = events.filter("event_kind = 'post'").dropna(
        subset=["business_id", "event_at"]
    )
    by_account = posts.groupBy("user_id", "business_id").agg(
        F.min("event_at").alias("at")
    )
    by_member = tiled_join(by_account, accounts, "user_id").groupBy(*POST_KEY)
    return materialize(by_member.agg(F.min("at").alias("posted_at")))


def _resolve_origins(posts: DataFrame) -> DataFrame:
    """Resolve each post's cascade root and depth by pointer jumping.

    Each iteration doubles the hop distance and rewrites only the unresolved rows.
    """
    initial_state = posts.selectExpr(
        "*",
        "coalesce(via_member, member_id) AS origin_member",
        "IF(via_member IS NULL, 0, 1) AS depth",
        "via_member IS NULL AS finished",
    )
    n_unresolved = count_if(~col("finished"))
    state = ScratchTable(initial_state, n_open=n_unresolved)
    resolved_dfs = []
    while state.metrics["n_open"]:
        ancestors = union_all(*resolved_dfs, state.rows).selectExpr(
            "business_id",
            "member_id AS origin_member",
            "struct(origin_member, depth, finished) AS its",
        )
        joined = lookup(
            state.rows.filter("NOT finished"),
            ancestors,
            ["business_id", "origin_member"],
        )
        next_state = joined.selectExpr(
            *posts.columns,
            "its.origin_member",
            "depth + its.depth AS depth",
            "its.finished",
        )
        resolved_dfs.append(state.rows.filter("finished"))
        state = ScratchTable(next_state, n_open=n_unresolved)
    return union_all(*resolved_dfs, state.rows).drop("finished")
