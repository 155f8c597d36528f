"""Tests for graph algorithms on topologies that are rare in social graphs."""

import random
from itertools import combinations

import pytest

from kithstars.graph import centrality, communities, distance, modularity, triangles
from kithstars.graph.friendships import FriendGraph
from kithstars.graph.similarity import find_similar_lists
from tests import brute_force
from tests.comparison import assert_same_rows, rows_of
from tests.inputs import make_symmetric_friend_lists, make_dataframe


def build_graph(spark, edges):
    return FriendGraph(
        make_dataframe(spark, make_symmetric_friend_lists(edges), "friend_lists")
    )


def make_path_edges(length):
    return [(n, n + 1) for n in range(length)]


def test_connected_components_converge_on_long_path(spark):
    result_df = communities.find_connected_components(
        build_graph(spark, make_path_edges(2000))
    )
    assert_same_rows(result_df, [(str(n), "0", 2001) for n in range(2001)])


def test_no_users_are_reachable_from_unknown_source(spark):
    result_df = distance.hops_from(build_graph(spark, make_path_edges(1)), "unknown")
    assert_same_rows(result_df, [("0", None, None), ("1", None, None)])


def test_core_numbers_match_reference_on_path_attached_to_clique(spark):
    edges = [*make_path_edges(8), *combinations(range(8, 13), 2)]
    expected = brute_force.core_numbers(
        brute_force.build_confirmed_graph(make_symmetric_friend_lists(edges))
    )
    assert_same_rows(centrality.core_numbers(build_graph(spark, edges)), expected)


def test_truss_prunes_triangle_strip_and_keeps_clique(spark):
    strip_edges = [(n, n + step) for n in range(10) for step in (1, 2, 3)]
    edges = {*strip_edges, *combinations(range(10, 15), 2)}
    expected = [(str(a), str(b), 3, "10") for a, b in combinations(range(10, 15), 2)]
    assert_same_rows(triangles.truss(build_graph(spark, edges)), expected)


def test_similarity_threshold_is_inclusive(spark):
    edges = [("a", n) for n in range(10)] + [("b", n) for n in range(7)]
    edges += [("c", n) for n in range(4, 10)]
    assert_same_rows(
        find_similar_lists(build_graph(spark, edges)), [("a", "b", 7, 0.7)]
    )


@pytest.mark.parametrize("seed, inside", [(0, 0.45), (1, 0.45), (2, 0.45), (0, 0.55)])
def test_modularity_is_comparable_to_sequential_louvain_on_weak_communities(
    spark, seed, inside
):
    rng = random.Random(seed)

    def sample_friend(user):
        in_community = rng.random() < inside
        return (
            user // 200 * 200 + rng.randrange(200)
            if in_community
            else rng.randrange(2000)
        )

    edges = [(user, sample_friend(user)) for user in range(2000) for _ in range(8)]
    graph = brute_force.build_confirmed_graph(make_symmetric_friend_lists(edges))
    result_df = modularity.modularity_communities(build_graph(spark, edges)).drop(
        "community_size"
    )
    actual_modularity = brute_force.modularity(graph, dict(rows_of(result_df)))
    sequential_modularity = brute_force.modularity(graph, brute_force.louvain(graph))
    print(
        f"modularity: {actual_modularity:.3f}, sequentially {sequential_modularity:.3f}"
    )
    assert actual_modularity >= sequential_modularity - 0.05
