"""Audience overlap between businesses.

A business's audience is its set of distinct reviewers, regardless of star rating.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, col, count, desc, explode

from kithstars.functions.numbers import jaccard
from kithstars.operators.cooccurrence import (
    to_memberships,
    top_partner_candidates,
    top_pairs,
)
from kithstars.operators.joins import lookup
from kithstars.operators.packed_lists import PackedLists
from kithstars.operators.ranking import (
    number_rows,
    top_k_with_row_number,
    top_per_group,
)
from kithstars.sources.scratch import materialize, tidy


def to_user_item_rows(reviews: DataFrame) -> DataFrame:
    """Convert reviews to rows of a user ``group`` and a business ``item``, keeping duplicates."""
    valid_reviews = reviews.filter("user_id IS NOT NULL AND business_id IS NOT NULL")
    return to_memberships(valid_reviews, group="user_id", item="business_id")


def index_businesses(
    reviews: DataFrame, order_by: Column
) -> tuple[DataFrame, PackedLists]:
    """Assign integer indices to businesses, sorted by ``order_by`` on audience ``size``, then id.

    Returns ``(business_id, size, item)`` rows and each user's list of reviewed business indices.
    Indices are cheaper to aggregate than ids, and breaking ties by index follows ``order_by``.
    """
    memberships = materialize(to_user_item_rows(reviews).distinct()).toDF(
        "group", "business_id"
    )
    audience_sizes = memberships.groupBy("business_id").agg(count("*").alias("size"))
    business_index = number_rows(
        audience_sizes, [order_by, "business_id"]
    ).withColumnRenamed("place", "item")
    indexed_memberships = lookup(
        memberships, business_index.drop("size"), "business_id"
    )
    entries = indexed_memberships.select("group", "item").toDF("user_id", "friend_id")
    return business_index, PackedLists(entries, memberships.groupBy("group").count())


@tidy
def top_co_reviewed(
    reviews: DataFrame, businesses: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` business pairs with the most reviewers in common.

    Each business is reported with its lexicographically greatest address.
    """
    top_business_pairs = top_pairs(to_user_item_rows(reviews), k)
    business_ids = top_business_pairs.select(
        explode(array("item", "partner")).alias("business_id")
    )
    addresses = (
        lookup(businesses, business_ids, "business_id", "left_semi", max_rows=2 * k)
        .groupBy("business_id")
        .agg(F.max("full_address"))
    )
    return (
        top_k_with_row_number(top_business_pairs, "shared", ["item", "partner"], k)
        .join(addresses.toDF("item", "address_a"), "item", "left")
        .join(addresses.toDF("partner", "address_b"), "partner", "left")
        .select("item", "partner", "place", "shared", "address_a", "address_b")
        .withColumnsRenamed(
            {"item": "business_a", "partner": "business_b", "shared": "n_shared"}
        )
    )


@tidy
def most_similar(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Return each business's top ``k`` neighbors by Jaccard similarity of their audiences.

    Ties are broken by ascending id.
    """
    # For equal overlap, the smaller audience has the higher Jaccard similarity.
    business_index, user_items = index_businesses(reviews, asc("size"))
    candidate_pairs = materialize(top_partner_candidates(user_items, k))
    pairs_with_ids = lookup(
        candidate_pairs,
        business_index.toDF("similar_id", "other_size", "partner"),
        "partner",
    )
    scored_pairs = pairs_with_ids.join(business_index, "item").select(
        "business_id",
        "similar_id",
        col("shared").alias("n_shared"),
        jaccard(col("shared"), col("size"), col("other_size")).alias("jaccard"),
    )
    top_neighbors = top_per_group(
        scored_pairs, ["business_id"], [desc("jaccard"), "similar_id"], k
    )
    return top_neighbors.select(
        "business_id", "similar_id", "place", "n_shared", "jaccard"
    )
