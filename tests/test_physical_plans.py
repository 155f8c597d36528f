"""Tests for the physical plan properties that queries rely on at scale."""

import re

import pytest

from kithstars.plans.catalog import QUERIES
from kithstars.sources.scratch import materialize
from tests.comparison import physical_plan
from tests.plans import (
    UNSCALABLE_OPERATOR_PATTERN,
    count_operators,
    recorded_plans,
    get_shuffle_columns,
)


@pytest.fixture
def plan_of(spark, test_data):
    return lambda name: physical_plan(QUERIES[name](spark, str(test_data / "sf0.001")))


@pytest.fixture
def all_plans_of(spark, test_data):
    def capture_plans(name):
        with recorded_plans() as plans:
            QUERIES[name](spark, str(test_data / "sf0.001")).collect()
        return plans

    return capture_plans


def count_shuffles(plan):
    return count_operators([plan], "Exchange")


def test_top_k_prunes_columns_pushes_down_filters_and_avoids_global_sort(plan_of):
    plan = plan_of("top_k")
    assert "ReadSchema: struct<business_id:string,stars:double>" in plan
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(stars", plan)
    assert "partial_sum" in plan and "TakeOrderedAndProject" in plan
    assert count_shuffles(plan) == 1


def test_area_filter_is_pushed_down_and_ratings_are_not_shuffled(plan_of):
    plan = plan_of("broadcast_semi_join")
    assert "StringContains(full_address,Palo Alto)" in plan
    assert "BroadcastHashJoin LeftSemi" in plan and count_shuffles(plan) == 1


@pytest.mark.parametrize(
    "name", ["friend_edges", "friend_graph_diff", "business_id_coverage"]
)
def test_query_uses_single_shuffle(plan_of, name):
    assert count_shuffles(plan_of(name)) == 1


@pytest.mark.parametrize("name", ["malformed_lines", "union_tagged", "read_scores"])
def test_narrow_transformations_do_not_shuffle(plan_of, name):
    assert count_shuffles(plan_of(name)) == 0


def test_read_scores_splits_and_parses_each_line_once(plan_of):
    plan = plan_of("read_scores")
    assert plan.count("split(") == 1 and plan.count("RLIKE(") == 1


@pytest.mark.parametrize(
    "name", ["top_rated_per_area", "top_rated_per_category", "friend_suggestions"]
)
def test_hot_key_rankings_apply_group_limit_before_shuffle(huge, plan_of, name):
    assert "row_number(), 10, Partial" in plan_of(name)


def test_friend_suggestions_use_single_shuffle_for_non_hub_users(plan_of):
    plan = plan_of("friend_suggestions")
    assert count_shuffles(plan) == 1 and "Window" not in plan and "Join" not in plan


def test_detects_cross_join_upstream_of_materialized_table(spark):
    with recorded_plans() as plans:
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other"))).collect()
    assert [bool(UNSCALABLE_OPERATOR_PATTERN.search(plan)) for plan in plans] == [
        True,
        False,
    ]


@pytest.mark.parametrize(
    "name, step",
    [
        ("top_mutual_pairs", "TakeOrderedAndProject"),
        ("top_rated_businesses", "TakeOrderedAndProject"),
        ("ratings_in_area", "BroadcastHashJoin LeftSemi"),
    ],
)
def test_main_jobs_use_expected_operator_in_expensive_stage(all_plans_of, name, step):
    expensive_plans = [
        plan
        for plan in all_plans_of(name)
        if "partial_count" in plan or "Scan text" in plan
    ]
    assert any(step in plan for plan in expensive_plans)


@pytest.mark.parametrize(
    "name",
    [
        "top_mutual_pairs",
        "mutual_friends_all_pairs",
        "read_adjacency",
        "read_reviews",
        "read_businesses",
    ],
)
def test_text_is_scanned_once(all_plans_of, name):
    assert count_operators(all_plans_of(name), "Scan text") == 1


@pytest.mark.parametrize("name", ["tie_strength", "clustering_coefficients"])
def test_friendship_counts_do_not_shuffle_friend_lists(huge, all_plans_of, name):
    assert not any("collect_list" in plan for plan in all_plans_of(name))


def test_only_shorter_friend_list_is_shuffled_with_each_pair(huge, all_plans_of):
    shuffle_columns = get_shuffle_columns(all_plans_of("mutual_friends_all_pairs"))
    pair_columns = set().union(
        *[columns for columns in shuffle_columns if "a_is_shorter" in columns]
    )
    assert pair_columns == {"user_a", "user_b", "a_is_shorter", "owner", "shorter"}
    assert not any("friends_a" in columns for columns in shuffle_columns)


def test_pagerank_iterations_do_not_shuffle_or_sort_edges(huge, all_plans_of):
    iteration_plans = [
        plan for plan in all_plans_of("user_pagerank") if "explode(receivers" in plan
    ]
    assert len(iteration_plans) == 20
    for plan in iteration_plans:
        edge_subplan = plan[plan.index("Join Inner") : plan.index("InMemoryTableScan")]
        assert "Exchange" not in edge_subplan and "Sort " not in edge_subplan
