"""Tests for joining changing vertex values to directed edges without reshuffling the edges."""

from itertools import combinations

from kithstars.graph.friendships import FriendGraph
from kithstars.graph.modularity import modularity_communities
from kithstars.operators.hot_keys import hot_keys
from kithstars.operators.neighbourhoods import Neighbourhoods
from kithstars.operators.relational import union_all
from tests.comparison import assert_same_rows, rows_of
from tests.inputs import make_symmetric_friend_lists, make_dataframe
from tests.plans import recorded_plans, get_shuffle_columns


def test_joins_values_to_both_endpoints_with_edge_case_ids_and_hubs(spark, huge):
    users = ["hub", "", " ", "a,b", '"\\', "\n\0", "é😀", "null", *map(str, range(30))]
    edges = {
        *[("hub", user) for user in users],
        *zip(users, users[1:]),
        *zip(users[3:], users),
    }
    values = {user: (users[-n], n << 40) for n, user in enumerate(users)}
    edges_df = make_dataframe(spark, sorted(edges), "user_id STRING, friend_id STRING")
    rows = [(user, *value) for user, value in values.items()]
    values_df = make_dataframe(spark, rows, "user_id STRING, name STRING, total BIGINT")
    with Neighbourhoods(
        edges_df, len(edges), hot_keys(edges_df, "user_id")
    ) as neighbourhoods:
        non_hub_df, hub_df = neighbourhoods.with_both_ends(values_df, len(users))
        result_df = union_all(non_hub_df, hub_df).select(
            "user_id", "friend_id", "name", "total", "friend_name", "friend_total"
        )
        assert_same_rows(result_df, [(a, b, *values[a], *values[b]) for a, b in edges])


def test_modularity_iteration_does_not_shuffle_candidate_communities(spark, huge):
    edges = [*combinations(range(4), 2), *combinations(range(4, 8), 2), (3, 4)]
    graph = FriendGraph(
        make_dataframe(spark, make_symmetric_friend_lists(edges), "friend_lists")
    )
    with recorded_plans() as plans:
        actual = rows_of(modularity_communities(graph))
    assert_same_rows(actual, [(str(n), str(n // 4 * 4), 4) for n in range(8)])
    assert not any(
        columns >= {"user_id", "option"} for columns in get_shuffle_columns(plans)
    )
