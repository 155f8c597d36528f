"""Ratings by geographic area.

A business is in an *area* if any of its addresses contains the area text as a literal,
case-sensitive substring, so street names match too. ``areas`` holds ``(area_id, area_text)`` rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    percentile_approx,
    try_divide,
)

from kithstars.functions.text import extract_state_and_zip
from kithstars.operators.joins import lookup, semi_join
from kithstars.operators.ranking import top_per_group
from kithstars.operators.relational import union_all
from kithstars.operators.sizing import materialize_if_large
from kithstars.operators.substrings import join_containing
from kithstars.ratings.scores import average_ratings, get_valid_ratings

DEFAULT_AREA = "Palo Alto"

PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def filter_by_area(businesses: DataFrame, area: str) -> DataFrame:
    """Return the business rows whose address contains ``area``."""
    return businesses.filter(col("full_address").contains(area))


def business_ids_in_area(businesses: DataFrame, area: str) -> DataFrame:
    """Return the distinct non-null ``business_id`` values in an area."""
    return filter_by_area(businesses, area).select("business_id").dropna().distinct()


def reviews_in_area(
    reviews: DataFrame, businesses: DataFrame, area: str = DEFAULT_AREA
) -> DataFrame:
    """Return an area's reviews, keeping duplicates. Duplicate business rows cause no fan-out."""
    return semi_join(reviews, business_ids_in_area(businesses, area), "business_id")


def compare_inside_and_outside(
    reviews: DataFrame, businesses: DataFrame, area: str = DEFAULT_AREA
) -> DataFrame:
    """Compare rating counts and averages inside and outside an area for each of its reviewers."""
    area_flags = materialize_if_large(
        business_ids_in_area(businesses, area)
    ).withColumn("inside", lit(True))
    ratings = get_valid_ratings(reviews).filter("user_id IS NOT NULL")
    return (
        lookup(ratings, area_flags, "business_id", "left")
        .groupBy("user_id")
        .agg(
            expr("count(inside) AS n_inside"),
            expr("avg(IF(inside, stars, NULL)) AS avg_inside"),
            expr("count_if(inside IS NULL) AS n_outside"),
            expr("avg(IF(inside, NULL, stars)) AS avg_outside"),
        )
        .filter("n_inside > 0")
    )


def match_businesses_to_areas(areas: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return one row per area and business in it, with the lexicographic max matching address."""
    addresses = businesses.filter("business_id IS NOT NULL").select(
        "business_id", "full_address"
    )
    matches = join_containing(addresses, "full_address", areas, "area_text")
    return matches.groupBy("area_id", "business_id").agg(
        F.max("full_address").alias("full_address")
    )


def summarize_areas(
    areas: DataFrame, businesses: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute each area's business, rating and distinct reviewer counts and its average rating."""
    area_businesses = materialize_if_large(
        match_businesses_to_areas(areas, businesses).drop("full_address")
    )
    area_ratings = lookup(
        get_valid_ratings(reviews), area_businesses, "business_id"
    ).drop("business_id")
    user_totals = (
        union_all(area_ratings, area_businesses, areas.select("area_id"))
        .groupBy("area_id", "user_id")
        .agg(
            count("business_id").alias("n_businesses"),
            count("stars").alias("n_reviews"),
            F.sum("stars").alias("sum_stars"),
        )
    )
    area_totals = user_totals.groupBy("area_id").agg(
        F.sum("n_businesses").alias("n_businesses"),
        F.sum("n_reviews").alias("n_reviews"),
        count("user_id").alias("n_reviewers"),
        try_divide(F.sum("sum_stars"), F.sum("n_reviews")).alias("avg_stars"),
    )
    return areas.join(area_totals, "area_id")


def best_per_area(
    areas: DataFrame, businesses: DataFrame, reviews: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` top-rated businesses per area, breaking ties by ascending id."""
    rated_businesses = match_businesses_to_areas(areas, businesses).join(
        average_ratings(reviews), "business_id"
    )
    top_businesses = top_per_group(
        rated_businesses, ["area_id"], [desc("avg_stars"), "business_id"], k
    )
    return top_businesses.select(
        "area_id", "business_id", "place", "full_address", "n_reviews", "avg_stars"
    )


def estimate_percentiles(
    areas: DataFrame, businesses: DataFrame, reviews: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the ``PERCENTILES`` of average business ratings in each area.

    The relative rank error is at most ``1 / accuracy``.
    """
    rated_businesses = match_businesses_to_areas(areas, businesses).join(
        average_ratings(reviews), "business_id"
    )
    estimates = percentile_approx("avg_stars", list(PERCENTILES.values()), accuracy)
    return rated_businesses.groupBy("area_id").agg(
        count("*").alias("n_businesses"),
        *[estimates[index].alias(name) for index, name in enumerate(PERCENTILES)],
    )


def summarize_postal_codes(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Roll up ratings by postal code, by state and overall.

    A business with several addresses is assigned to the lexicographically greatest one.
    """
    addresses = businesses.groupBy("business_id").agg(
        F.max("full_address").alias("address")
    )
    state, postal_code = extract_state_and_zip(col("address"))
    locations = addresses.select(
        "business_id", state.alias("state"), postal_code.alias("zip")
    )
    ratings_with_location = average_ratings(reviews).join(
        locations, "business_id", "left"
    )
    totals = (
        ratings_with_location.fillna("unknown", ["state", "zip"])
        .rollup("state", "zip")
        .agg(
            count("*").alias("n_businesses"),
            F.sum("n_reviews").alias("n_reviews"),
            F.sum("sum_stars").alias("sum_stars"),
        )
    )
    return totals.selectExpr(
        "IF(state IS NULL, 'total', IF(zip IS NULL, 'state', 'zip')) AS grain",
        "coalesce(state, 'all') AS state_code",
        "coalesce(zip, 'all') AS zip_code",
        "n_businesses",
        "n_reviews",
        "sum_stars / n_reviews AS avg_stars",
    )
