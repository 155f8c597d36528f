"""Business details, which may contain duplicate and conflicting rows.

Deduplication keeps the maximum ``(full_address, categories)`` row per business, with nulls sorted
first. The result is deterministic regardless of row order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, struct

from kithstars.functions.text import category_names
from kithstars.operators.ranking import top_per_group
from kithstars.operators.relational import enrich_left, deduplicate_by_key, union_all
from kithstars.ratings.scores import average_ratings

DETAIL_COLUMNS = ["full_address", "categories"]


def business_details(businesses: DataFrame) -> DataFrame:
    """Deduplicate to one ``(business_id, full_address, categories)`` row per non-null id."""
    return deduplicate_by_key(_drop_null_ids(businesses), ["business_id"])


def with_details(scores: DataFrame, businesses: DataFrame) -> DataFrame:
    """Left join business details, placing the detail columns right after ``business_id``."""
    enriched = enrich_left(scores, _drop_null_ids(businesses), "business_id")
    return enriched.select(
        "business_id", *DETAIL_COLUMNS, *scores.drop("business_id").columns
    )


def count_detail_versions(businesses: DataFrame) -> DataFrame:
    """Return ``business_details`` with counts of source rows and distinct versions per business."""
    version_counts = (
        _drop_null_ids(businesses).groupBy("business_id", *DETAIL_COLUMNS).count()
    )
    aggregated = version_counts.groupBy("business_id").agg(
        F.max(struct(*DETAIL_COLUMNS)).alias("details"),
        F.sum("count").alias("n_rows"),
        count("*").alias("n_versions"),
    )
    return aggregated.select("business_id", "details.*", "n_rows", "n_versions")


def find_coverage_gaps(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Find businesses missing details, reviews or an address, reporting the first ``issue``."""
    presence_flags = union_all(
        reviews.selectExpr("business_id", "true AS reviewed"),
        businesses.selectExpr(
            "business_id", "coalesce(full_address, '') != '' AS addressed"
        ),
    )
    issue = expr("""
        CASE WHEN count(addressed) = 0 THEN 'no_details'
             WHEN count(reviewed) = 0 THEN 'no_reviews'
             WHEN NOT bool_or(addressed) THEN 'no_address' END
    """)
    return (
        presence_flags.filter("business_id IS NOT NULL")
        .groupBy("business_id")
        .agg(
            issue.alias("issue"),
            count("reviewed").alias("n_review_rows"),
            count("addressed").alias("n_business_rows"),
        )
        .filter("issue IS NOT NULL")
    )


def best_per_category(
    reviews: DataFrame, businesses: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` businesses per category by mean rating, breaking ties by lowest id."""
    rated_businesses = business_details(businesses).join(
        average_ratings(reviews), "business_id"
    )
    category_ratings = rated_businesses.select(
        explode(category_names(col("categories"))).alias("category"),
        "business_id",
        "n_reviews",
        "avg_stars",
    )
    top_rated = top_per_group(
        category_ratings, ["category"], [desc("avg_stars"), "business_id"], k
    )
    return top_rated.select(
        "category", "business_id", "place", "n_reviews", "avg_stars"
    )


def _drop_null_ids(businesses: DataFrame) -> DataFrame:
    return businesses.filter("business_id IS NOT NULL").select(
        "business_id", *DETAIL_COLUMNS
    )
