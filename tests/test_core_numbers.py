"""Test that cascading core number updates do not repeatedly rewrite unaffected users."""

from itertools import combinations

from kithstars.graph.centrality import core_numbers
from kithstars.graph.friendships import FriendGraph
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.inputs import make_symmetric_friend_lists, make_dataframe
from tests.writes import recorded_writes, get_written_rows


def test_peeling_a_path_does_not_rewrite_all_users_per_edge(spark):
    edges = [(n, n + 1) for n in range(14)]
    edges += [
        edge for n in range(14, 114, 5) for edge in combinations(range(n, n + 5), 2)
    ]
    friend_lists = make_symmetric_friend_lists(edges)
    with recorded_writes() as writes:
        result_df = core_numbers(
            FriendGraph(make_dataframe(spark, friend_lists, "friend_lists"))
        )
    assert_same_rows(
        result_df,
        brute_force.core_numbers(brute_force.build_confirmed_graph(friend_lists)),
    )
    assert get_written_rows(writes, "tally") <= 4 * 114
