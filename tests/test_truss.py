"""Tests for write amplification caused by cascading edge removal in k-truss."""

from itertools import combinations

from kithstars.graph.friendships import FriendGraph
from kithstars.graph.triangles import truss
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.inputs import make_symmetric_friend_lists, make_dataframe
from tests.writes import recorded_writes, get_written_rows


def test_cascading_removal_does_not_rewrite_all_supports_each_iteration(spark):
    strip_edges = [(n, n + offset) for n in range(12) for offset in (1, 2)]
    edges = {*strip_edges, *combinations(range(12, 42), 2)}
    # Add a common neighbor so that peeling the triangle strip takes several iterations.
    edges |= {(n, 41) for n in range(12)}
    friend_lists = make_symmetric_friend_lists(edges)
    with recorded_writes() as writes:
        result_df = truss(
            FriendGraph(make_dataframe(spark, friend_lists, "friend_lists"))
        )
    assert_same_rows(
        result_df, brute_force.truss(brute_force.build_confirmed_graph(friend_lists))
    )
    assert get_written_rows(writes, "support") <= 2 * len(edges)
