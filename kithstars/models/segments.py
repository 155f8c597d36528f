"""User segmentation by star rating distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
)

from kithstars.ratings.scores import STAR_LEVELS
from kithstars.ratings.users import ratings_with_user
from kithstars.sources.scratch import ScratchTable

# Effectively unlimited: every k-means iteration lowers the cost, so it always converges.
MAX_ITERATIONS = 2**31 - 1


def build_star_profiles(reviews: DataFrame, min_reviews: int) -> DataFrame:
    """Return each user's distribution of rounded ratings as ``(user_id, n_reviews, profile)``."""
    clamped = least(greatest("stars", lit(min(STAR_LEVELS))), lit(max(STAR_LEVELS)))
    rounded = ratings_with_user(reviews).withColumn("level", floor(clamped + 0.5))
    fractions = [count_if(col("level") == level) / count("*") for level in STAR_LEVELS]
    profiles = rounded.groupBy("user_id").agg(
        count("*").alias("n_reviews"), array(*fractions).alias("profile")
    )
    return profiles.filter(col("n_reviews") >= min_reviews)


def segment_users(
    reviews: DataFrame, n_segments: int = 5, min_reviews: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster active users by star profile with k-means. Return ``(user_id, n_reviews, segment)``.

    Many users share a profile, so the model is fitted on distinct profiles weighted by user count.
    """
    profiles = ScratchTable(build_star_profiles(reviews, min_reviews), n=count("*"))
    if not profiles.metrics["n"]:
        return profiles.rows.select("user_id", "n_reviews", lit(0).alias("segment"))
    features = array_to_vector(col("profile"))
    distinct_profiles = (
        profiles.rows.groupBy("profile").count().withColumn("features", features)
    )
    kmeans = KMeans(k=n_segments, weightCol="count", predictionCol="segment", seed=seed)
    model = kmeans.setTol(1e-3).setMaxIter(MAX_ITERATIONS).fit(distinct_profiles)
    segmented = model.transform(profiles.rows.withColumn("features", features))
    return segmented.select("user_id", "n_reviews", "segment")
