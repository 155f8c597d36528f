"""Link prediction on the friend graph."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    exp,
    expr,
    lead,
    lit,
    log1p,
    sqrt,
    when,
    xxhash64,
)

from kithstars.functions.lists import PAIR_COLUMNS, canonical_pair
from kithstars.functions.numbers import hash_bucket
from kithstars.graph.friendships import FriendGraph
from kithstars.graph.similarity import friend_jaccard
from kithstars.graph.triangles import count_triangles_per_friendship
from kithstars.operators.pairs import find_hot_users
from kithstars.operators.relational import union_tagged
from kithstars.sources.scratch import ScratchTable, materialize, tidy

# Edge endpoints are swapped within random batches of about this size.
REWIRING_BATCH_SIZE = 1_000

# Fallback score for all pairs when there are no positive or no negative training examples.
DEFAULT_SCORE = 0.5


@tidy
def score_strangers(
    graph: FriendGraph, pairs: DataFrame, penalty: float = 0.01
) -> DataFrame:
    """Return a ``score`` from 0 to 1 for each of the distinct ``pairs`` that are not yet friends.

    Trains a logistic regression with an L2 ``penalty`` on mutual-friend features, using all
    friendships as positives and about as many randomly rewired pairs as negatives. Rewiring
    preserves degrees, so popularity alone does not raise a score. The score ranks pairs; it is not
    the probability that they will become friends.
    """
    non_edges = union_tagged(
        {"asked": pairs, "rewired": _sample_rewired_pairs(graph)}, "role"
    ).join(graph.friendships, PAIR_COLUMNS, "left_anti")
    adjacency_lists = graph.lists.of_pairs(
        materialize(non_edges), graph.hot | find_hot_users(pairs, *PAIR_COLUMNS)
    )
    positives = count_triangles_per_friendship(graph).withColumn("role", lit("friends"))
    pair_stats = ScratchTable(
        adjacency_lists.common_counts().unionByName(positives),
        learnable=expr("bool_or(role = 'friends') AND bool_or(role = 'rewired')"),
    )

    examples = _with_features(pair_stats.rows)
    candidates = examples.filter("role = 'asked'")
    if not pair_stats.metrics["learnable"]:
        return candidates.select(*PAIR_COLUMNS, lit(DEFAULT_SCORE).alias("score"))
    # Most examples are duplicates, so train on the distinct ones, weighted by count.
    training = examples.filter("role != 'asked'").groupBy("label", "features").count()
    model = LogisticRegression(weightCol="count", regParam=penalty, tol=1e-4).fit(
        training.withColumn("features", array_to_vector(col("features")))
    )
    terms = [
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    ]
    return candidates.select(
        *PAIR_COLUMNS, (1 / (1 + exp(-sum(terms, model.intercept)))).alias("score")
    )


def _sample_rewired_pairs(graph: FriendGraph) -> DataFrame:
    """Sample distinct pairs by combining endpoints from two different friendships."""
    sort_key = xxhash64(*PAIR_COLUMNS, lit("order"))
    is_flipped = hash_bucket(2, *PAIR_COLUMNS, lit("side")) == 1
    batch_id = hash_bucket(
        max(1, math.ceil(graph.n_friendships / REWIRING_BATCH_SIZE)), *PAIR_COLUMNS
    )
    src = when(is_flipped, col("user_b")).otherwise(col("user_a"))
    dst = when(is_flipped, col("user_a")).otherwise(col("user_b"))
    rewired = graph.friendships.select(
        src.alias("kept"),
        lead(dst)
        .over(Window.partitionBy(batch_id).orderBy(sort_key))
        .alias("received"),
    )
    return (
        rewired.filter("kept != received")
        .select(*canonical_pair("kept", "received"))
        .distinct()
    )


def _with_features(pair_stats: DataFrame) -> DataFrame:
    """Add ``label`` and ``features``, excluding each pair's own edge to avoid label leakage."""
    labelled = pair_stats.withColumn(
        "label", expr("IF(role = 'friends', 1, 0)")
    ).withColumns(
        {
            size_column: col(size_column) - col("label")
            for size_column in ("size_a", "size_b")
        }
    )
    features = array(
        log1p("mutual_count"),
        sqrt(friend_jaccard()),
        expr("IF(mutual_count > 0, 1D, 0D)"),
    )
    return labelled.withColumn("features", features)
