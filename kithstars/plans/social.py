"""Queries that join the friend graph to the reviews through the account links."""

from pyspark.sql import DataFrame, SparkSession

from kithstars.plans import common_sql as sql
from kithstars.plans.inputs import load_friend_graph
from kithstars.social import cascades, opinions, rings
from kithstars.sources.scratch import tidy
from kithstars.sources.tables import load, load_all

OPINIONS = f"""{sql.FRIENDS}, {sql.RATINGS},
opinions AS (
    SELECT member_id, business_id, sum(stars) / count(*) AS opinion
    FROM (SELECT DISTINCT * FROM account_links WHERE member_id IS NOT NULL)
    JOIN ratings ON user_id = reviewer_id GROUP BY ALL)"""


@tidy
def friend_recommended_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten businesses each member has not rated, ranked by how many friends like them."""
    return opinions.liked_by_friends(
        load_friend_graph(spark, data_dir), _load_opinions(spark, data_dir)
    )


FRIEND_RECOMMENDED_BUSINESSES_SQL = f"""WITH {OPINIONS}
SELECT *,
       row_number() OVER (PARTITION BY member_id ORDER BY n_friends DESC, business_id)::INT AS place
FROM (SELECT f.user_id AS member_id, business_id, count(*) AS n_friends
      FROM friends f JOIN opinions o ON o.member_id = f.friend_id WHERE opinion >= 4 GROUP BY 1, 2)
ANTI JOIN opinions USING (member_id, business_id)
QUALIFY place <= 10"""


@tidy
def friend_rating_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each friend pair's mean absolute rating difference on businesses both have rated."""
    return opinions.rating_agreement(
        load_friend_graph(spark, data_dir), _load_opinions(spark, data_dir)
    )


FRIEND_RATING_AGREEMENT_SQL = f"""WITH {OPINIONS}
SELECT user_id AS user_a, friend_id AS user_b, count(*) AS n_shared,
       avg(abs(x.opinion - y.opinion)) AS mean_gap
FROM friends JOIN opinions x ON x.member_id = user_id
JOIN opinions y ON y.member_id = friend_id AND y.business_id = x.business_id
WHERE user_id < friend_id GROUP BY ALL"""


@tidy
def suspicious_review_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect friend groups that rate the same businesses up or down more than expected by chance."""
    reviews = load(spark, data_dir, "reviews")
    return rings.find_rings(
        load_friend_graph(spark, data_dir), _load_accounts(spark, data_dir), reviews
    )


@tidy
def held_review_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect review rings in reviews held for moderation and report the impact of accepting them."""
    graph = load_friend_graph(spark, data_dir)
    accounts = _load_accounts(spark, data_dir)
    held_reviews, published_reviews = load_all(
        spark, data_dir, "held_reviews", "reviews"
    )
    return rings.find_rings(graph, accounts, held_reviews, published_reviews)


@tidy
def review_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each business's review cascades through the friend graph to their originating members."""
    graph = load_friend_graph(spark, data_dir)
    events = load(spark, data_dir, "review_events")
    return cascades.trace_cascades(graph, _load_accounts(spark, data_dir), events)


REVIEW_CASCADES_SQL = f"""WITH RECURSIVE {sql.FRIENDS},
posts AS (
    SELECT business_id, member_id, min(event_at) AS posted_at
    FROM review_events JOIN account_links ON user_id = reviewer_id
    WHERE event_kind = 'post' AND business_id IS NOT NULL AND member_id IS NOT NULL
      AND event_at IS NOT NULL GROUP BY ALL),
followed AS (
    SELECT x.business_id, x.member_id,
           first(y.member_id ORDER BY y.posted_at DESC, y.member_id) AS via_member
    FROM posts x JOIN friends ON user_id = x.member_id
    JOIN posts y ON y.member_id = friend_id AND y.business_id = x.business_id
    WHERE y.posted_at < x.posted_at GROUP BY ALL),
chains AS (
    SELECT business_id, member_id, NULL::VARCHAR AS via_member, member_id AS origin_member,
           0 AS depth
    FROM posts ANTI JOIN followed USING (business_id, member_id)
    UNION ALL
    SELECT f.*, origin_member, depth + 1
    FROM chains c JOIN followed f ON f.business_id = c.business_id AND f.via_member = c.member_id)
SELECT *, count(*) OVER (PARTITION BY business_id, origin_member) AS cascade_size
FROM posts JOIN chains USING (business_id, member_id)"""


def _load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return opinions.member_accounts(load(spark, data_dir, "account_links"))


def _load_opinions(spark: SparkSession, data_dir: str) -> DataFrame:
    return opinions.member_opinions(
        _load_accounts(spark, data_dir), load(spark, data_dir, "reviews")
    )
