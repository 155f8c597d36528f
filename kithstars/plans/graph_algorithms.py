"""Iterative and approximate algorithms over the stored friend lists."""

from pyspark.sql import DataFrame, SparkSession

from kithstars.graph import centrality, communities, distance, modularity, triangles
from kithstars.plans.inputs import load_friend_graph
from kithstars.sources.scratch import tidy
from kithstars.sources.tables import load


@tidy
def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's connected component and its size."""
    return communities.find_connected_components(load_friend_graph(spark, data_dir))


@tidy
def user_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank over the directed friend links, using 20 iterations."""
    return centrality.pagerank(load(spark, data_dir, "friend_lists"))


@tidy
def hops_from_user(spark: SparkSession, data_dir: str, start: str = "0") -> DataFrame:
    """Return each user's hop distance from ``start`` and their predecessor on a shortest path."""
    return distance.hops_from(load_friend_graph(spark, data_dir), start)


@tidy
def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's core number in the k-core decomposition of the friend graph."""
    return centrality.core_numbers(load_friend_graph(spark, data_dir))


@tidy
def mutual_friend_truss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the truss subgraph in which every friendship has at least three mutual friends."""
    return triangles.truss(load_friend_graph(spark, data_dir))


@tidy
def friend_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect small communities using ten iterations of label propagation."""
    return communities.circles(load_friend_graph(spark, data_dir))


@tidy
def modularity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect large connected communities by optimizing modularity."""
    return modularity.modularity_communities(load_friend_graph(spark, data_dir))


@tidy
def approx_three_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users reachable within three hops of each user."""
    return distance.estimate_reach(load_friend_graph(spark, data_dir))


@tidy
def approx_triangle_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact global clustering coefficient and total triangle count."""
    return triangles.summarize_triangles(load_friend_graph(spark, data_dir))
