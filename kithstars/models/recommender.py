"""An item-based nearest-neighbour recommender (Deshpande and Karypis, TOIS 2004)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    expr,
    get,
    least,
    posexplode,
    sequence,
)

from kithstars.operators.cooccurrence import top_partners
from kithstars.operators.joins import explode_range, lookup
from kithstars.operators.ranking import top_per_group
from kithstars.operators.relational import union_all
from kithstars.operators.sizing import get_shuffle_partitions
from kithstars.ratings.audiences import index_businesses
from kithstars.sources.scratch import materialize, tidy

# Each user's popularity-based candidates are generated in chunks of this many ranks.
RUN_LENGTH = 1_024

# Approximate limit on the weights aggregated per task, so that its scores fit in memory.
MAX_WEIGHTS_PER_TASK = 1_000_000


@tidy
def recommend(
    reviews: DataFrame, k: int = 10, neighbours: int = 30, damping: float = 10
) -> DataFrame:
    """Recommend ``k`` unreviewed businesses per user, as ``(user_id, place, business_id)``.

    The model holds the exact nearest ``neighbours`` of each business, weighted by the fraction of
    its reviewers who also reviewed the neighbour. ``damping`` shrinks the weights of businesses
    with few reviewers. A candidate's score is the sum of its weights over all businesses the user
    reviewed. Popularity breaks ties and backfills the list, so a user gets fewer than ``k`` results
    only if they have reviewed nearly every business.
    """
    popularity, reviewed = index_businesses(reviews, desc("size"))
    model = materialize(
        _build_neighbour_lists(top_partners(reviewed, neighbours), popularity)
    )

    members = reviewed.arrays.selectExpr("user_id AS group", "explode(friends) AS item")
    n_weights = members.count() * (neighbours + 2)
    n_partitions = max(
        get_shuffle_partitions(reviews.sparkSession), n_weights // MAX_WEIGHTS_PER_TASK
    )
    by_user = lookup(members, model, "item", "left").repartition(n_partitions, "group")
    ranked = _top_k_unreviewed(_compute_local_evidence(by_user, k, damping), k)
    if reviewed.long_entries is not None:
        hot_members = reviewed.long_entries.selectExpr(
            "user_id AS group", "friend_id AS item"
        )
        ranked = ranked.union(
            _top_k_unreviewed(
                _compute_distributed_evidence(hot_members, model, k, damping), k
            )
        )

    business_ids = popularity.selectExpr("item AS partner", "business_id")
    recommendations = lookup(materialize(ranked), business_ids, "partner")
    return recommendations.selectExpr("group AS user_id", "place", "business_id")


def _build_neighbour_lists(nearest: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return one row per ``item`` with its ``size``, ``partners`` and co-occurrence ``counts``."""
    entry = (
        "struct(place, CAST(partner AS INT) AS partner, CAST(shared AS INT) AS shared)"
    )
    lists = nearest.groupBy("item").agg(
        expr(f"sort_array(collect_list({entry})) AS nearest")
    )
    return lists.join(popularity, "item").selectExpr(
        "item", "size", "nearest.partner AS partners", "nearest.shared AS counts"
    )


def _compute_local_evidence(by_user: DataFrame, k: int, damping: float) -> DataFrame:
    """Explode neighbour lists within each user's partition to avoid shuffling individual weights.

    Each review also emits its own business, flagged for exclusion, and the next most popular one.
    A user's first review emits ``k`` extra popular businesses, so at least ``k`` are unreviewed.
    """
    row_number = F.row_number().over(Window.partitionBy("group").orderBy("item"))
    popular_ranks = f"sequence(IF(nth = 1, 1, nth + {k}), nth + {k})"
    candidates = expr(
        f"concat(coalesce(partners, array()), array(item), {popular_ranks})"
    )
    evidence = _explode_weighted_candidates(
        by_user.withColumn("nth", row_number), candidates, damping
    )
    return evidence.withColumn("reviewed", expr("IF(partner = item, true, NULL)"))


def _compute_distributed_evidence(
    members: DataFrame, model: DataFrame, k: int, damping: float
) -> DataFrame:
    """Build candidate rows across partitions, for users with too many reviews for one task."""
    return union_all(
        _explode_weighted_candidates(
            lookup(members, model, "item"), col("partners"), damping
        ),
        _get_popular_candidates(members, k),
        members.selectExpr("group", "item AS partner", "true AS reviewed"),
    )


def _explode_weighted_candidates(
    lists: DataFrame, candidates: Column, damping: float
) -> DataFrame:
    """Return one row per candidate. ``weight`` is null for those with no entry in ``counts``."""
    exploded = lists.select("*", posexplode(candidates).alias("index", "partner"))
    weight = get("counts", col("index")) / (col("size") + damping)
    return exploded.select("group", "item", "partner", weight.alias("weight"))


def _top_k_unreviewed(evidence: DataFrame, k: int) -> DataFrame:
    scores = evidence.groupBy("group", "partner").agg(
        F.sum("weight").alias("score"), F.max("reviewed").alias("reviewed")
    )
    order = [desc_nulls_last("score"), "partner"]
    ranked = top_per_group(scores.filter("reviewed IS NULL"), ["group"], order, k)
    return ranked.select("group", "place", "partner")


def _get_popular_candidates(members: DataFrame, k: int) -> DataFrame:
    """Generate enough top popularity ranks per user to include ``k`` unreviewed businesses.

    Ranks beyond the last business sort last and are dropped by the final join to business ids.
    """
    depths = members.groupBy("group").agg((count("*") + k).alias("depth"))
    chunks = depths.withColumn("run", explode_range(ceil(col("depth") / RUN_LENGTH)))
    offset = col("run") * RUN_LENGTH
    ranks = explode(sequence(offset + 1, least(offset + RUN_LENGTH, "depth")))
    return chunks.repartition("group", "run").select("group", ranks.alias("partner"))
