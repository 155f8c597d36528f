"""Average ratings and business rankings.

A *rating* is a review with a non-null business id and finite stars. Reviews are not deduplicated,
and stars outside the 1 to 5 range are used as is.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, sqrt, when

from kithstars.functions.numbers import is_finite
from kithstars.operators.ranking import rank_all, top_k, top_k_with_row_number

STAR_LEVELS = (1, 2, 3, 4, 5)


def get_valid_ratings(reviews: DataFrame) -> DataFrame:
    """Return ``(user_id, business_id, stars)`` for reviews with a business id and finite stars."""
    valid_reviews = reviews.filter(isnotnull("business_id") & is_finite(col("stars")))
    return valid_reviews.select("user_id", "business_id", "stars")


def average_ratings(reviews: DataFrame) -> DataFrame:
    """Return ``(business_id, sum_stars, n_reviews, avg_stars)`` for every rated business."""
    by_business = get_valid_ratings(reviews).groupBy("business_id")
    return by_business.agg(
        F.sum("stars").alias("sum_stars"), count("*").alias("n_reviews")
    ).withColumn("avg_stars", expr("sum_stars / n_reviews"))


def highest_scores(scores: DataFrame) -> DataFrame:
    """Return the maximum score per business in a score file as ``(business_id, score)``."""
    return scores.groupBy("business_id").agg(F.max("score").alias("score"))


def best_rated(averages: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows of ``average_ratings``, breaking ties by lowest id."""
    return top_k(averages, "avg_stars", ["business_id"], k)


def top_by_bayesian_average(
    reviews: DataFrame, k: int = 10, prior_weight: float = 10
) -> DataFrame:
    """Return the top ``k`` businesses by Bayesian average rating.

    Each business gets ``prior_weight`` pseudo-ratings at the global mean. This shrinks businesses
    with few ratings towards that mean, where a simple average would leave them tied at 5.
    """
    averages = average_ratings(reviews)
    global_mean = averages.agg(F.sum("sum_stars") / F.sum("n_reviews")).scalar()
    bayesian_avg = (col("sum_stars") + prior_weight * global_mean) / (
        col("n_reviews") + prior_weight
    )
    scored = averages.withColumn("weighted_stars", bayesian_avg).drop("sum_stars")
    return top_k_with_row_number(scored, "weighted_stars", ["business_id"], k)


def rank_businesses(reviews: DataFrame) -> DataFrame:
    """Rank all rated businesses, returning ``(business_id, avg_stars, place, shared_place)``."""
    averages = average_ratings(reviews).select("business_id", "avg_stars")
    return rank_all(averages, "avg_stars", ["business_id"])


def ranking_changes(old_scores: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare current scores and ranks with an earlier score file. Ties share a rank."""
    old_ranks = rank_all(highest_scores(old_scores), "score", ["business_id"]).drop(
        "place"
    )
    new_ranks = rank_businesses(reviews).drop("place")
    joined = old_ranks.toDF("business_id", "old_score", "old_place").join(
        new_ranks.toDF("business_id", "new_score", "new_place"), "business_id", "full"
    )
    return joined.select(
        "business_id", "old_score", "new_score", "old_place", "new_place"
    ).withColumn("places_gained", expr("old_place - new_place"))


def star_distribution(reviews: DataFrame) -> DataFrame:
    """Compute the rating count per star level, exact median and standard deviation per business.

    Ratings are pre-aggregated to one row per business and distinct star value, so window
    partitions stay small even for the most reviewed business.
    """
    business_window = Window.partitionBy("business_id")
    histogram = (
        get_valid_ratings(reviews)
        .groupBy("business_id", "stars")
        .agg(count("*").alias("n"))
        .withColumns(
            {
                "up_to": F.sum("n").over(business_window.orderBy("stars")),
                "total": F.sum("n").over(business_window),
                "sum_stars": expr("sum(n * stars)").over(business_window),
            }
        )
    )
    bins = {f"n_{level}": col("stars") == level for level in STAR_LEVELS}
    bins["n_other"] = ~col("stars").isin(*STAR_LEVELS)
    lower_median = expr("min(IF(2 * up_to >= total, stars, NULL))")
    upper_median = expr("min(IF(2 * up_to > total, stars, NULL))")
    variance = expr(
        "IF(count(*) = 1, 0, sum(n * pow(stars - sum_stars / total, 2)) / sum(n))"
    )
    return histogram.groupBy("business_id").agg(
        *[
            F.sum(when(in_bin, col("n")).otherwise(0)).alias(name)
            for name, in_bin in bins.items()
        ],
        ((lower_median + upper_median) / 2).alias("median_stars"),
        sqrt(variance).alias("stddev_stars"),
    )
