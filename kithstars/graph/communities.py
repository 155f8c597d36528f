"""Connected components and community detection on the friend graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from kithstars.graph.friendships import FriendGraph
from kithstars.operators.components import connected_components
from kithstars.operators.joins import lookup
from kithstars.sources.scratch import ScratchTable, tidy

# Number of label propagation iterations to run in one query before truncating the lineage.
VOTES_PER_QUERY = 5


def find_connected_components(graph: FriendGraph) -> DataFrame:
    """Return each user's connected component as ``(user_id, component_id, component_size)``."""
    return connected_components(graph.users, graph.friendships)


@tidy
def circles(graph: FriendGraph, iterations: int = 10) -> DataFrame:
    """Compute ``(user_id, circle_id, circle_size)`` using synchronous label propagation.

    Each user starts with their own id as the label and repeatedly adopts the most frequent label
    among themselves and their friends, with ties going to the smallest. Votes are pre-aggregated
    by label, so the labels around a high-degree user are never collected into one list.
    """
    labels = ScratchTable(graph.closed_degrees.withColumn("label", col("user_id")))
    for n_completed in range(0, iterations, VOTES_PER_QUERY):
        current = labels.rows
        for _ in range(min(VOTES_PER_QUERY, iterations - n_completed)):
            votes = (
                graph.closed_blocks.send(current).groupBy("user_id", "label").count()
            )
            current = votes.groupBy("user_id").agg(
                F.sum("count").alias("degree"),
                expr("min(struct(-count, label)).label AS label"),
            )
        labels = labels.replace(current)
    sizes = labels.rows.groupBy("label").count()
    return graph.users.join(
        lookup(labels.rows, sizes, "label"), "user_id", "left"
    ).selectExpr(
        "user_id",
        "coalesce(label, user_id) AS circle_id",
        "coalesce(count, 1) AS circle_size",
    )
