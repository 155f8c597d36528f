"""Test co-occurrence counts against brute force, and on groups too large to expand into pairs."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import array, explode, expr

from kithstars.operators import cooccurrence, hubs
from kithstars.operators.packed_lists import PackedLists
from kithstars.operators.tallies import count_cooccurrences
from kithstars.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.inputs import make_dataframe

ITEMS = [str(n) for n in range(90)]
MEMBERSHIP_SCHEMA = "group STRING, item STRING"
PAIR_SCHEMA = "item STRING, partner STRING"

# Sizes of the large random groups. With the low thresholds, groups of over 14 items are hubs.
GROUP_SIZE_CASES = {
    "overlapping hubs": [50, 40, 25, 16, 12],
    "many hubs": [15] * 67,
}

LARGE_GROUP_SIZE = 200_000


@pytest.fixture(params=GROUP_SIZE_CASES)
def groups(request):
    """Sample large groups from two thirds of the items, and small groups from all items."""
    rng = random.Random(request.param)
    large_groups = [
        rng.sample(ITEMS[0::3] + ITEMS[1::3], size)
        for size in GROUP_SIZE_CASES[request.param]
    ]
    small_groups = [rng.sample(ITEMS, size) for size in [1, 2, 3, 5, 8] * 10]
    return [sorted(items) for items in large_groups + small_groups + small_groups[:12]]


@pytest.fixture
def members(spark, huge, groups):
    rows = [
        (f"g{group_id}", item)
        for group_id, items in enumerate(groups)
        for item in items
    ]
    return make_dataframe(spark, rows, MEMBERSHIP_SCHEMA)


@pytest.fixture
def counts(groups):
    return Counter(pair for items in groups for pair in combinations(items, 2))


@pytest.fixture
def some_pairs():
    """Return random pairs, plus nearly all pairs for a single item."""
    rng = random.Random(0)
    return {tuple(rng.sample(ITEMS, 2)) for _ in range(300)} | {
        ("3", n) for n in ITEMS[4:80]
    }


@pytest.fixture(scope="module")
def giants(spark):
    """Build one group of all items and one of the even items, giving 25 billion co-occurrences."""
    items_df = spark.range(LARGE_GROUP_SIZE).selectExpr(
        "format_string('%06d', id) AS item", "id % 2 AS odd"
    )
    groups = explode(expr("IF(odd = 1, array('all'), array('all', 'even'))"))
    return materialize(items_df.select(groups.alias("group"), "item"))


def packed(members_df):
    return PackedLists.of_rows(members_df, "group", "item")


def test_aggregates_only_items_within_size_limits(spark, huge):
    rows = [(f"g{n}", item) for n in range(41) for item in ("busy", f"calm{n}")]
    rows += [("long", f"member{n}") for n in range(10)]
    result = count_cooccurrences(packed(make_dataframe(spark, rows, MEMBERSHIP_SCHEMA)))
    assert_same_rows(
        result.ordinary, [(f"calm{n}", ["busy"], [1], []) for n in range(41)]
    )
    assert_same_rows(
        result.crowded.members, [row for row in rows if "calm" not in row[1]]
    )


def test_count_pairs(spark, members, counts, some_pairs):
    extra_pairs = [tuple(sorted(pair)) for pair in some_pairs]
    result_df = cooccurrence.count_pairs(
        packed(members), make_dataframe(spark, extra_pairs, PAIR_SCHEMA)
    )
    assert_same_rows(
        result_df, [(*pair, counts[pair]) for pair in {*counts, *extra_pairs}]
    )


def test_top_pairs(members, counts):
    expected_pairs = sorted(counts, key=lambda pair: (-counts[pair], pair))[:12]
    assert_same_rows(
        cooccurrence.top_pairs(members, 12),
        [(*pair, counts[pair]) for pair in expected_pairs],
    )


def test_frequent_pairs(members, counts):
    expected = [(*pair, n) for pair, n in counts.items() if n >= 3]
    assert_same_rows(cooccurrence.frequent_pairs(packed(members), 3), expected)


def test_histogram(members, counts):
    histogram_df = cooccurrence.shared_count_histogram(packed(members))
    assert_same_rows(histogram_df, Counter(counts.values()).items())


def test_top_partners_with_exclusions(spark, members, counts, some_pairs):
    expected = []
    for item in ITEMS:
        allowed = [other for other in ITEMS if (item, other) not in some_pairs]
        ranked = sorted(
            (-counts[min(item, other), max(item, other)], other) for other in allowed
        )
        expected += [
            (item, other, -n, rank)
            for rank, (n, other) in enumerate(ranked[:3], 1)
            if n
        ]
    excluded_df = make_dataframe(spark, some_pairs, PAIR_SCHEMA).select(
        "item", array("partner")
    )
    assert_same_rows(
        cooccurrence.top_partners(packed(members), 3, excluded=excluded_df), expected
    )


def test_finds_top_pair_outside_most_frequent_items(spark, huge):
    singleton_rows = [(f"{item}-{n}", item) for item in "abcdefgh" for n in range(9)]
    rows = singleton_rows + [("all", item) for item in "abcdefgh"]
    rows += [(f"both-{n}", item) for n in range(2) for item in "xy"]
    result_df = cooccurrence.top_pairs(
        make_dataframe(spark, rows, MEMBERSHIP_SCHEMA), 2
    )
    assert_same_rows(result_df, [("x", "y", 2), ("a", "b", 1)])


def test_duplicate_rows_do_not_inflate_pair_counts(spark, huge):
    rows = [("copied", item) for item in "abcdefgh"] * 20
    rows += [(f"both-{n}", item) for n in range(2) for item in "xy"]
    result_df = cooccurrence.top_pairs(
        make_dataframe(spark, rows, MEMBERSHIP_SCHEMA), 2
    )
    assert_same_rows(result_df, [("x", "y", 2), ("a", "b", 1)])


def test_top_pairs_on_large_groups(giants):
    expected = [("000000", "000002", 2), ("000000", "000004", 2)]
    assert_same_rows(cooccurrence.top_pairs(giants, 2), expected)


def test_histogram_on_large_groups(giants):
    n_even_pairs = math.comb(LARGE_GROUP_SIZE // 2, 2)
    expected = [(1, math.comb(LARGE_GROUP_SIZE, 2) - n_even_pairs), (2, n_even_pairs)]
    assert_same_rows(cooccurrence.shared_count_histogram(packed(giants)), expected)


def test_top_partners_on_large_groups(giants):
    result_df = (
        cooccurrence.top_partners(packed(giants), 1)
        .groupBy("partner", "shared")
        .count()
    )
    expected = [
        ("000000", 1, LARGE_GROUP_SIZE // 2),
        ("000000", 2, LARGE_GROUP_SIZE // 2 - 1),
        ("000002", 2, 1),
    ]
    assert_same_rows(result_df, expected)


def test_counts_many_hubs_without_pair_expansion(spark):
    hub_size = 2_100
    hubs_df = spark.range(200 * hub_size).selectExpr(
        f"id div {hub_size}", f"id % {100 * hub_size}"
    )
    members_df = materialize(
        hubs_df.union(spark.range(2).selectExpr("-1L", "id")).toDF("group", "item")
    )
    split = hubs.split_hubs(members_df, cooccurrence.as_partners(members_df))
    assert (
        split.meetings.count() == 4
        and split.items.select("item_hubs").distinct().count() == 100
    )
    expected = [(2, 100 * math.comb(hub_size, 2) - 1), (3, 1)]
    assert_same_rows(cooccurrence.shared_count_histogram(packed(members_df)), expected)
