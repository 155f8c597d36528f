"""Association rule mining over businesses reviewed by the same users.

Frequent itemsets are extended one business at a time using their supporting users (Zaki,
"Scalable Algorithms for Association Mining", TKDE 2000). Businesses are indexed by ascending
support, and an itemset is extended only with higher indices. A popular business therefore comes
last, and its own reviewer set is never expanded. A user's candidate extensions of an itemset are
stored in one array, which shrinks as the itemset grows. Only users with very many reviews are
checked row by row.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    asc,
    col,
    collect_list,
    count,
    explode,
    size,
)

from kithstars.functions.lists import ITEM_SEPARATOR, join_items, collect_ordered_list
from kithstars.operators.cooccurrence import frequent_pairs, pairs_within_groups
from kithstars.operators.joins import lookup, tiled_join
from kithstars.operators.packed_lists import PackedLists
from kithstars.operators.relational import union_all
from kithstars.operators.sizing import materialize_if_large
from kithstars.ratings.audiences import index_businesses
from kithstars.sources.scratch import ScratchTable, materialize, tidy


@tidy
def association_rules(
    reviews: DataFrame, least_support: int = 10, least_confidence: float = 0.5
) -> DataFrame:
    """Mine association rules with an antecedent of any size and one business as the consequent.

    ``n_reviewers`` is the support count: the number of users who reviewed every business in the
    rule. ``confidence`` is that count divided by the antecedent's support count, and ``lift`` is
    the confidence divided by the fraction of all users who reviewed the consequent.
    ``given_ids`` holds the comma-separated antecedent, so ids containing a comma are excluded.
    Star ratings and duplicate reviews do not affect the result.
    """
    if least_support < 1:
        raise ValueError("least_support must be at least 1")
    eligible_reviews = reviews.filter(~col("business_id").contains(ITEM_SEPARATOR))
    business_index, user_items = index_businesses(eligible_reviews, asc("size"))
    n_users = user_items.pieces().select("user_id").distinct().count()
    frequent_items = business_index.filter(col("size") >= least_support)
    n_infrequent = business_index.filter(col("size") < least_support).count()
    itemsets = _find_frequent_itemsets(
        user_items.filtered(lambda item: item > n_infrequent), least_support
    )

    support_counts = itemsets.union(frequent_items.select(array("item"), "size")).toDF(
        "given", "n_of_given"
    )
    candidate_rules = itemsets.selectExpr("*", "explode(items) AS item").selectExpr(
        "array_remove(items, item) AS given", "item", "n AS n_reviewers"
    )
    confidence = col("n_reviewers") / col("n_of_given")
    rules = lookup(candidate_rules, support_counts, "given").withColumn(
        "confidence", confidence
    )
    rules = rules.filter(confidence >= least_confidence).withColumn(
        "part", explode("given")
    )
    rules_with_ids = (
        lookup(
            rules,
            business_index.selectExpr("item AS part", "business_id AS part_id"),
            "part",
        )
        .groupBy("given", "item", "n_reviewers", "confidence")
        .agg(join_items(collect_ordered_list("part_id")).alias("given_ids"))
    )
    return lookup(materialize(rules_with_ids), business_index, "item").select(
        "given_ids",
        "business_id",
        size("given").alias("n_given"),
        "n_reviewers",
        "confidence",
        (col("confidence") * n_users / col("size")).alias("lift"),
    )


def _find_frequent_itemsets(user_items: PackedLists, min_support: int) -> DataFrame:
    """Return ``(items, n)`` for each sorted itemset of two or more items meeting ``min_support``."""
    pairs = frequent_pairs(user_items, min_support)
    candidates = ScratchTable(
        pairs.selectExpr("array(item) AS items", "partner"), n=count("*")
    )
    baskets = user_items.arrays.selectExpr(
        "slice(friends, 1, 0) AS items", "friends AS partners"
    )
    memberships, levels = None, []
    if user_items.long_entries is not None:
        memberships = user_items.long_entries.selectExpr(
            "user_id AS group", "friend_id AS partner"
        )
        supporting_users = memberships.selectExpr("array(partner) AS items", "group")
    extended_itemset = array_append("items", col("partner")).alias("items")
    while not levels or candidates.metrics["n"]:
        baskets = materialize(_extend_baskets(baskets, candidates.rows))
        occurrences = baskets.withColumn("partner", explode("partners")).select(
            extended_itemset
        )
        if memberships is not None:
            user_candidates = tiled_join(supporting_users, candidates.rows, "items")
            matched_candidates = lookup(
                user_candidates, memberships, ["group", "partner"]
            )
            supporting_users = materialize(
                matched_candidates.select(extended_itemset, "group")
            )
            occurrences = occurrences.union(supporting_users.select("items"))
        support_counts = occurrences.groupBy("items").agg(count("*").alias("n"))
        levels.append(materialize(support_counts.filter(col("n") >= min_support)))

        # Apriori property: a larger itemset can be frequent only if both subsets formed by
        # dropping one of its last two items are frequent.
        items_by_prefix = levels[-1].selectExpr(
            "slice(items, 1, size(items) - 1) AS group", "element_at(items, -1) AS item"
        )
        next_candidates = pairs_within_groups(items_by_prefix).selectExpr(
            "array_append(group, item) AS items", "partner"
        )
        candidates = candidates.replace(next_candidates, n=count("*"))
    return union_all(*levels)


def _extend_baskets(baskets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extend each itemset by each partner, pruning later partners to the new itemset's candidates.

    A basket holds an itemset supported by one user (``items``) and the ascending array of that
    user's possible extensions (``partners``).
    """
    exploded = baskets.selectExpr("*", "posexplode(partners) AS (index, partner)")
    extended = exploded.filter("index + 1 < size(partners)").selectExpr(
        "array_append(items, partner) AS items",
        "slice(partners, index + 2, size(partners)) AS later",
    )
    allowed_extensions = candidates.groupBy("items").agg(
        collect_list("partner").alias("allowed")
    )
    joined = lookup(extended, materialize_if_large(allowed_extensions), "items")
    pruned = joined.selectExpr("items", "array_intersect(later, allowed) AS partners")
    return pruned.filter("size(partners) > 0")
