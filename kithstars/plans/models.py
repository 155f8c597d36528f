"""Queries that fit a model to the stored tables. Later events are used only for evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kithstars.functions.lists import PAIR_COLUMNS
from kithstars.graph.mutual_counts import get_linked_pairs
from kithstars.graph.requests import get_requested_pairs
from kithstars.models.embeddings import embed_users
from kithstars.models.link_prediction import score_strangers
from kithstars.models.offsets import fit_offsets
from kithstars.models.recommender import recommend
from kithstars.models.segments import segment_users
from kithstars.plans.inputs import load_friend_graph
from kithstars.ratings.users import ratings_with_user
from kithstars.sources.scratch import tidy
from kithstars.sources.tables import load


@tidy
def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's rating adjusted for user bias."""
    return fit_offsets(load(spark, data_dir, "reviews")).adjusted_ratings()


@tidy
def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rating of each newly posted review with a model fitted to the stored reviews."""
    model = fit_offsets(load(spark, data_dir, "reviews"), damping=3)
    targets = ratings_with_user(_load_posts(spark, data_dir)).select(
        "user_id", "business_id"
    )
    return model.predict(targets.distinct())


@tidy
def recommend_businesses(
    spark: SparkSession, data_dir: str, neighbours: int = 30
) -> DataFrame:
    """Recommend ten new businesses per user and flag those the user later reviewed.

    ``neighbours`` sets the model size: the number of nearest neighbours kept per business.
    """
    recommendations = recommend(load(spark, data_dir, "reviews"), neighbours=neighbours)
    posts = _load_posts(spark, data_dir).select("user_id", "business_id")
    return _with_outcome(recommendations, posts, "was_posted")


@tidy
def predict_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each requested pair of non-friends and flag whether either later added the other."""
    pairs = get_requested_pairs(load(spark, data_dir, "pair_requests"))
    add_events = load(spark, data_dir, "friend_events").filter("event_kind = 'add'")
    added_pairs = get_linked_pairs(add_events).select(*PAIR_COLUMNS)
    return _with_outcome(
        score_strangers(load_friend_graph(spark, data_dir), pairs),
        added_pairs,
        "was_added",
    )


@tidy
def reviewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users with at least five ratings into five segments by rating distribution."""
    return segment_users(load(spark, data_dir, "reviews"))


@tidy
def user_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed users as 32-dimensional unit vectors that preserve proximity in the friend graph."""
    return embed_users(load_friend_graph(spark, data_dir))


def _load_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "review_events").filter("event_kind = 'post'")


def _with_outcome(predictions: DataFrame, actuals: DataFrame, name: str) -> DataFrame:
    labels = actuals.distinct().withColumn(name, lit(True))
    labelled = predictions.join(labels, actuals.columns, "left").fillna(False, [name])
    return labelled.select(*predictions.columns, name)
