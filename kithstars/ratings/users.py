"""User-level rating statistics. Ratings with a null user id are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    least,
    when,
    xxhash64,
)

from kithstars.operators.hot_keys import hot_keys
from kithstars.operators.joins import lookup
from kithstars.operators.sizing import materialize_if_large
from kithstars.ratings.scores import get_valid_ratings


def ratings_with_user(reviews: DataFrame) -> DataFrame:
    """Return valid ratings with a non-null user id."""
    return get_valid_ratings(reviews).filter("user_id IS NOT NULL")


def aggregate_user_business_ratings(reviews: DataFrame) -> DataFrame:
    """Aggregate ratings per user and business into ``(user_id, business_id, n, sum_stars)``."""
    grouped = ratings_with_user(reviews).groupBy("user_id", "business_id")
    return grouped.agg(count("*").alias("n"), F.sum("stars").alias("sum_stars"))


def user_profiles(reviews: DataFrame) -> DataFrame:
    """Summarize each user's activity and compare their ratings with peers' on the same businesses.

    The peer mean subtracts the user's own ratings from the business totals, avoiding a self-join.
    """
    ratings = ratings_with_user(reviews)
    totals = ratings.groupBy("business_id").agg(
        count("*").alias("all_n"), F.sum("stars").alias("all_stars")
    )
    hot_ids = hot_keys(ratings, "business_id")
    with_totals = lookup(
        aggregate_user_business_ratings(reviews),
        materialize_if_large(totals),
        "business_id",
        hot=hot_ids,
    )
    with_peer_stats = with_totals.selectExpr(
        "*",
        "try_divide(all_stars - sum_stars, all_n - n) AS peer_stars",
        "IF(all_n > n, n, 0) AS n_compared",
    )
    return with_peer_stats.groupBy("user_id").agg(
        expr("sum(n) AS n_reviews"),
        expr("count(*) AS n_businesses"),
        expr("sum(sum_stars) / sum(n) AS avg_stars"),
        expr("sum(n_compared) AS n_compared"),
        expr(
            "try_divide(sum(IF(all_n > n, sum_stars, 0)), sum(n_compared)) AS own_avg_stars"
        ),
        expr("try_divide(sum(n * peer_stars), sum(n_compared)) AS peer_avg_stars"),
    )


def measure_repeat_rating_effect(reviews: DataFrame) -> DataFrame:
    """For businesses with repeat reviewers, compare the mean with one weighting users equally."""
    return (
        aggregate_user_business_ratings(reviews)
        .groupBy("business_id")
        .agg(
            expr("sum(n) AS n_reviews"),
            expr("count(*) AS n_reviewers"),
            expr("count_if(n > 1) AS n_repeaters"),
            expr("sum(sum_stars) / sum(n) AS avg_stars"),
            expr("avg(sum_stars / n) AS one_vote_stars"),
        )
        .filter("n_repeaters > 0")
    )


def estimate_audiences(reviews: DataFrame, sketch_bits: int = 13) -> DataFrame:
    """Return exact ``n_rows`` and approximate distinct users per business, regardless of stars.

    The HyperLogLog sketch is sparse and almost exact at low cardinality. At high cardinality it
    uses ``2 ** sketch_bits`` bytes, with a standard error of ``1.04 / sqrt(2 ** sketch_bits)``.
    """
    # Hash first so that empty ids are counted; the sketch skips empty strings.
    user_hash = when(isnotnull("user_id"), xxhash64("user_id"))
    estimate = hll_sketch_estimate(hll_sketch_agg(user_hash, sketch_bits))
    return (
        reviews.filter("business_id IS NOT NULL")
        .groupBy("business_id")
        .agg(
            count("*").alias("n_rows"),
            least(estimate, count("user_id")).alias("reviewer_estimate"),
        )
    )
