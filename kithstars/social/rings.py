"""Review ring detection: groups of friends whose ratings appear coordinated."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr

from kithstars.functions.lists import PAIR_COLUMNS
from kithstars.graph.friendships import FriendGraph
from kithstars.operators.components import connected_components
from kithstars.operators.hot_keys import hot_keys
from kithstars.operators.joins import lookup, semi_join
from kithstars.operators.pairs import lookup_both_users
from kithstars.operators.relational import union_all
from kithstars.ratings.scores import average_ratings
from kithstars.ratings.users import ratings_with_user
from kithstars.social.opinions import shared_opinions
from kithstars.sources.scratch import ScratchTable, materialize, tidy

# Classify extreme opinions by whether they raise or lower a business's ranking.
DIRECTION_EXPR = "CASE WHEN sum_stars / n >= 4.5 THEN 'lift' WHEN sum_stars / n <= 1.5 THEN 'sink' END"

TARGET_KEY = ["business_id", "direction"]


@tidy
def find_rings(
    graph: FriendGraph,
    accounts: DataFrame,
    reviews: DataFrame,
    published: DataFrame | None = None,
    least_targets: int = 2,
    chance: float = 0.01,
    least_effect: float = 0.1,
) -> DataFrame:
    """Detect suspected review rings, returning one row per ring member and targeted business.

    A friendship is suspicious if both friends hold extreme opinions in the same direction on at
    least ``least_targets`` businesses, and the probability of that with any of their friends is
    below ``chance``, given each opinion's base rate and how many businesses they rate.

    Suspicious friendships are grouped into connected components. A component is a ring if the
    probability of its evidence occurring anywhere in the graph is below ``chance``, so false
    positives do not grow with graph size, and if it shifts some business's mean by at least
    ``least_effect`` stars. The ``published`` reviews count towards those means but are not
    screened. Results are candidates for investigation, not proof of fraud.

    Returns:
        ``ring_id`` (the ring's lowest member id), ``ring_size``, ``business_id``, ``direction``
        (``lift`` or ``sink``), ``member_id``, ``surprise`` (the negative natural log probability of
        the member's least likely agreement on that business), ``n_pushing`` (the number of members
        involved), and ``stars_moved`` (the business's mean minus its mean without those members,
        or null if it has no other ratings).
    """
    extreme_opinions = _get_extreme_opinions(accounts, reviews)
    agreements = materialize(
        shared_opinions(
            graph, extreme_opinions.select("user_id", *TARGET_KEY, "surprise")
        )
        .filter("direction_in_shorter = direction_in_longer")
        .selectExpr(
            *PAIR_COLUMNS,
            "business_id",
            "least(size_a, size_b) AS n_pushes",
            "least(surprise_in_shorter, surprise_in_longer) AS part",
        )
    )
    suspicious_pairs = materialize(
        _find_suspicious_friendships(graph, agreements, least_targets, chance)
    )
    exploded_user_id = explode(array(*PAIR_COLUMNS)).alias("user_id")
    components = connected_components(
        suspicious_pairs.select(exploded_user_id).distinct(), suspicious_pairs
    )
    rings = _filter_significant_groups(
        components, suspicious_pairs, math.log(max(graph.n_friendships, 1) / chance)
    )
    suspicious_opinions = (
        lookup(agreements, suspicious_pairs, PAIR_COLUMNS)
        .select(exploded_user_id, "business_id", "surprise")
        .groupBy("user_id", "business_id")
        .agg(F.max("surprise").alias("surprise"))
        .join(extreme_opinions.drop("surprise"), ["user_id", "business_id"])
    )
    ring_opinions = materialize(
        lookup(
            suspicious_opinions,
            rings,
            "user_id",
            hot=hot_keys(extreme_opinions, "user_id"),
        )
    )
    all_reviews = reviews if published is None else union_all(reviews, published)
    candidates = materialize(_with_rating_impact(ring_opinions, all_reviews))
    effect = expr("IF(direction = 'lift', stars_moved, -stars_moved)")
    return semi_join(
        candidates,
        candidates.filter(effect.isNull() | (effect >= least_effect)),
        "ring_id",
    )


def _find_suspicious_friendships(
    graph: FriendGraph, agreements: DataFrame, least_targets: int, chance: float
) -> DataFrame:
    """Return friendships whose ``surprise`` is significant after multiple-testing correction.

    The correction accounts for any ``n`` of a member's extreme opinions matching any friend's.
    """
    pair_totals = agreements.groupBy(*PAIR_COLUMNS, "n_pushes").agg(
        count("*").alias("n"), F.sum("part").alias("parts")
    )
    pairs = lookup_both_users(
        pair_totals.filter(col("n") >= least_targets), graph.degrees, graph.hot
    )
    # Upper bound on the log of the binomial coefficient.
    log_binomial_sql = " + ".join(
        f"zeroifnull(-({k}) * ln(({k}) / n_pushes))" for k in ("n", "n_pushes - n")
    )
    surprise = expr(
        f"parts - ({log_binomial_sql}) - ln(greatest(degree_a, degree_b)) - 1"
    )
    return pairs.filter(surprise >= -math.log(chance)).select(
        *PAIR_COLUMNS, surprise.alias("surprise")
    )


def _filter_significant_groups(
    components: DataFrame, suspicious_pairs: DataFrame, min_surprise: float
) -> DataFrame:
    """Return the members of components whose evidence is at least ``min_surprise``.

    Evidence is a lower bound on the total surprise of the component's maximum spanning tree.
    """
    members = materialize(components.toDF("user_id", "ring_id", "ring_size"))
    ring_edges = lookup(
        suspicious_pairs, members.withColumnRenamed("user_id", "user_a"), "user_a"
    )
    evidence = expr("max(surprise) + (ring_size - 2) * min(surprise) AS evidence")
    ring_scores = ring_edges.groupBy("ring_id", "ring_size").agg(evidence)
    return semi_join(
        members, ring_scores.filter(col("evidence") >= min_surprise), "ring_id"
    )


def _get_extreme_opinions(accounts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each member's extreme opinions with their ``surprise`` (negative log probability)."""
    # Assign a shared account to a single member so it cannot count as agreeing with itself.
    account_owners = accounts.groupBy("user_id").agg(
        F.min("member_id").alias("member_id")
    )
    opinions = ScratchTable(
        lookup(ratings_with_user(reviews), account_owners, "user_id")
        .groupBy(col("member_id").alias("user_id"), "business_id")
        .agg(count("*").alias("n"), F.sum("stars").alias("sum_stars"))
        .withColumn("direction", expr(DIRECTION_EXPR)),
        n=count("*"),
    )
    extreme_opinions = opinions.rows.filter("direction IS NOT NULL")
    opinion_counts = opinions.rows.groupBy("user_id").agg(
        count("*").alias("n_opinions")
    )
    base_rates = extreme_opinions.groupBy(*TARGET_KEY).agg(
        (count("*") / opinions.metrics["n"]).alias("share")
    )
    enriched = lookup(
        lookup(extreme_opinions, opinion_counts, "user_id"),
        base_rates,
        TARGET_KEY,
        hot=hot_keys(extreme_opinions, *TARGET_KEY),
    )
    # Based on the probability that at least one of n_opinions random draws from all opinions
    # has this business and direction.
    surprise = expr("-ln(1 - pow(1 - share, n_opinions))")
    return materialize(
        enriched.select(
            "user_id", *TARGET_KEY, "n", "sum_stars", surprise.alias("surprise")
        )
    )


def _with_rating_impact(ring_opinions: DataFrame, reviews: DataFrame) -> DataFrame:
    ring_totals = ring_opinions.groupBy("ring_id", *TARGET_KEY).agg(
        count("*").alias("n_pushing"),
        F.sum("n").alias("ring_n"),
        F.sum("sum_stars").alias("ring_stars"),
    )
    effects = lookup(ring_totals, average_ratings(reviews), "business_id").selectExpr(
        "ring_id",
        *TARGET_KEY,
        "n_pushing",
        "avg_stars - try_divide(sum_stars - ring_stars, n_reviews - ring_n) AS stars_moved",
    )
    enriched = lookup(
        ring_opinions, effects, ["ring_id", *TARGET_KEY]
    ).withColumnRenamed("user_id", "member_id")
    return enriched.select(
        "ring_id",
        "ring_size",
        *TARGET_KEY,
        "member_id",
        "surprise",
        "n_pushing",
        "stars_moved",
    )
