"""Baseline rating model: a global mean plus per-business and per-user offsets (bias terms)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, zeroifnull

from kithstars.operators.hot_keys import hot_keys
from kithstars.operators.joins import lookup
from kithstars.ratings.scores import STAR_LEVELS
from kithstars.ratings.users import aggregate_user_business_ratings
from kithstars.sources.scratch import ScratchTable, materialize

# Iterations between materializations. They run as one query and reuse the shuffled ratings.
ITERATIONS_PER_QUERY = 5


@dataclass(frozen=True)
class OffsetModel:
    """A fitted model. Both tables have an id, ``n_reviews``, ``avg_stars`` and ``offset``."""

    mean: float
    businesses: DataFrame
    users: DataFrame

    def adjusted_ratings(self) -> DataFrame:
        """Return each business's raw mean rating and its predicted rating from an average user."""
        adjusted_stars = col("offset") + self.mean
        return self.businesses.withColumn("adjusted_stars", adjusted_stars).drop(
            "offset"
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_stars`` to ``(user_id, business_id)`` rows. Unseen ids get offset 0."""
        scored = pairs
        for key, offsets in (("business_id", self.businesses), ("user_id", self.users)):
            offset_lookup = offsets.select(key, col("offset").alias(f"{key}_offset"))
            scored = lookup(
                scored, offset_lookup, key, "left", hot=hot_keys(pairs, key)
            )
        stars = (
            self.mean + zeroifnull("business_id_offset") + zeroifnull("user_id_offset")
        )
        clamped = least(greatest(stars, lit(min(STAR_LEVELS))), lit(max(STAR_LEVELS)))
        return scored.select(*pairs.columns, clamped.alias("predicted_stars"))


def fit_offsets(
    reviews: DataFrame, iterations: int = 10, damping: float = 5
) -> OffsetModel:
    """Fit business and user offsets by alternating least squares, each on the other's residuals.

    ``damping`` regularizes like that many extra ratings with zero residual, which shrinks the
    offsets of ids with few ratings toward 0.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    ratings_table = ScratchTable(
        aggregate_user_business_ratings(reviews),
        mean=expr("zeroifnull(sum(sum_stars) / sum(n))"),
    )
    ratings = ratings_table.rows
    mean = ratings_table.metrics["mean"]
    hot_keys_by_column = {
        key: hot_keys(ratings, key) for key in ("user_id", "business_id")
    }

    def solve_offsets(key: str, ratings_with_offsets: DataFrame) -> DataFrame:
        residual = F.sum(col("sum_stars") - col("n") * (col("offset") + mean))
        return ratings_with_offsets.groupBy(key).agg(
            expr("sum(n) AS n_reviews"),
            expr("sum(sum_stars) / sum(n) AS avg_stars"),
            (residual / (F.sum("n") + damping)).alias("offset"),
        )

    def join_offsets(key: str, offsets: DataFrame) -> DataFrame:
        return lookup(
            ratings, offsets.select(key, "offset"), key, hot=hot_keys_by_column[key]
        )

    ratings_with_offsets = ratings.withColumn("offset", lit(0.0))
    for remaining in reversed(range(iterations)):
        businesses = solve_offsets("business_id", ratings_with_offsets)
        if remaining % ITERATIONS_PER_QUERY == 0:
            businesses = materialize(businesses)
        users = solve_offsets("user_id", join_offsets("business_id", businesses))
        ratings_with_offsets = join_offsets("user_id", users)
    return OffsetModel(mean, businesses, users)
