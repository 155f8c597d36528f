"""Tests for per-edge triangle counting: shuffle behavior and edge-case friend lists."""

import re
from collections import defaultdict
from itertools import combinations

import pytest

from kithstars.graph.friendships import FriendGraph
from kithstars.graph.triangles import tie_strength
from kithstars.session import configured
from tests.comparison import assert_same_rows, physical_plan
from tests.inputs import make_symmetric_friend_lists, make_dataframe
from tests.plans import count_operators, recorded_plans

CLIQUE = list(combinations(sorted(map(str, range(14))), 2))


def ties(spark, friend_lists):
    return tie_strength(
        FriendGraph(make_dataframe(spark, friend_lists, "friend_lists"))
    )


@pytest.fixture(scope="module")
def unbroadcast_plans(spark):
    no_broadcast = configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with no_broadcast, recorded_plans() as plans:
        ties(spark, make_symmetric_friend_lists(CLIQUE)).collect()
    return plans


def test_degrees_are_joined_once_per_endpoint(unbroadcast_plans):
    # One join per endpoint, one to build wedges, one to close them and one to attach the counts.
    assert count_operators(unbroadcast_plans, "SortMergeJoin") == 5


def test_wedges_and_edges_are_shuffled_as_bigints(unbroadcast_plans):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", unbroadcast_plans[-1]
    )
    # BIGINT columns have an L suffix in the plan. Only the result rows need the string IDs.
    non_bigint_inputs = [
        columns
        for columns in shuffle_inputs
        if not all(name.endswith("L") for name in columns.split(", "))
    ]
    assert len(non_bigint_inputs) == 1 and "size_a" in non_bigint_inputs[0]


def test_clique_is_tiled_and_hub_to_hub_edge_is_salted(spark, huge):
    edges = CLIQUE + [(hub, f"fan{n}") for hub in "01" for n in range(100)]
    result_df = ties(spark, make_symmetric_friend_lists(edges))
    plan = physical_plan(result_df)
    assert "_column" in plan and "_salt" in plan
    friends = defaultdict(set)
    for user, friend_ids in make_symmetric_friend_lists(edges):
        friends[user].update(friend_ids)
    counts = [
        (len(friends[a] & friends[b]), len(friends[a] | friends[b]) - 2)
        for a, b in edges
    ]
    assert_same_rows(
        result_df,
        [
            (*edge, mutual, total, mutual / total)
            for edge, (mutual, total) in zip(edges, counts)
        ],
    )


@pytest.mark.parametrize("as_if_huge", [False, True])
def test_ignores_nulls_duplicates_and_one_way_edges(spark, request, as_if_huge):
    if as_if_huge:
        request.getfixturevalue("huge")
    friend_lists = (
        make_symmetric_friend_lists(
            [("", "10"), ("", "9"), ("10", "9"), ("9", "é"), ("x", "y")]
        )
        * 2
    )
    friend_lists += [
        (None, ["9"]),
        ("9", [None, "9", "x", "nobody"]),
        ("10", None),
        ("alone", []),
    ]
    expected = [
        ("", "10", 1, 1, 1.0),
        ("", "9", 1, 2, 0.5),
        ("10", "9", 1, 2, 0.5),
        ("9", "é", 0, 2, 0.0),
        ("x", "y", 0, 0, None),
    ]
    assert_same_rows(ties(spark, friend_lists), expected)
    assert_same_rows(ties(spark, []), [])
