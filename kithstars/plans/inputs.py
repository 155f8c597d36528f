"""Input loaders shared by several named queries."""

from pyspark.sql import DataFrame, SparkSession

from kithstars.graph.friendships import FriendGraph
from kithstars.graph.lists import distinct_links
from kithstars.sources.scratch import materialize
from kithstars.sources.tables import load


def load_friend_graph(spark: SparkSession, data_dir: str) -> FriendGraph:
    """Load the graph of reciprocal friendships from the stored friend lists."""
    return FriendGraph(load(spark, data_dir, "friend_lists"))


def load_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct links from the stored friend lists and materialize them for reuse."""
    return materialize(distinct_links(load(spark, data_dir, "friend_lists")))
