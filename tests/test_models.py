"""Tests for models and estimates: quality on held-out events and detection of injected patterns."""

import random
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from kithstars.models.recommender import recommend
from kithstars.plans.catalog import QUERIES
from tests import laws
from tests.comparison import assert_same_rows, rows_of
from tests.inputs import make_symmetric_friend_lists, write_data_folder, make_dataframe


@pytest.mark.parametrize(
    "name",
    [
        "recommend_businesses",
        "predict_friendships",
        "approx_triangle_total",
        "approx_distinct_reviewers",
    ],
)
def test_result_quality_on_larger_dataset(spark, test_data, name):
    data_dir = str(test_data / "sf0.1")
    getattr(laws, name)(rows_of(QUERIES[name](spark, data_dir)), data_dir)


def test_co_reviewed_business_outranks_popular_business(spark):
    visits = [(f"fan{n}", "popular") for n in range(9)]
    visits += [("me", "tea"), ("you", "tea"), ("you", "cake")]
    reviews_df = make_dataframe(
        spark, [(None, user, business, None) for user, business in visits], "reviews"
    )
    recommendations_df = recommend(reviews_df).filter("user_id = 'me'")
    assert_same_rows(recommendations_df, [("me", 1, "cake"), ("me", 2, "popular")])


def test_detects_injected_review_ring_and_ignores_organic_agreement(spark, tmp_path):
    # The review ring and all other users are synthetic.
    ring_members = ["r1", "r2", "r3"]
    organic_users = [f"c{n}" for n in range(100)]
    ratings = [(user, "own", 5.0) for user in ring_members] + [
        (user, "rival", 1.0) for user in ring_members
    ]
    ratings += [
        (user, business, 5.0)
        for user in organic_users
        for business in ("park", "museum")
    ]
    ratings += [("c0", "rival", 5.0), ("shared", "x", 5.0), ("shared", "y", 5.0)]
    data_dir = write_data_folder(
        tmp_path,
        friend_lists=make_symmetric_friend_lists(
            [
                *combinations(ring_members, 2),
                *zip(organic_users, organic_users[1:]),
                ("t1", "t2"),
            ]
        ),
        account_links=[(u, u) for u in ring_members + organic_users]
        + [("t1", "shared"), ("t2", "shared")],
        reviews=[(None, *rating) for rating in ratings],
    )
    result_df = QUERIES["suspicious_review_rings"](spark, data_dir).drop("surprise")
    expected = [("r1", 3, "own", "lift", member, 3, None) for member in ring_members]
    expected += [("r1", 3, "rival", "sink", member, 3, -3.0) for member in ring_members]
    assert_same_rows(result_df, expected)


def test_detects_only_injected_ring_when_account_links_are_permuted(
    spark, test_data, tmp_path
):
    table_names = ("friend_lists", "account_links", "reviews")
    tables = [
        pq.read_table(test_data / "sf0.1" / f"{name}.parquet") for name in table_names
    ]
    friend_lists, account_links, reviews = map(rows_of, tables)
    members, reviewers = zip(*account_links)
    permuted_links = list(
        zip(members, random.Random(0).sample(reviewers, len(reviewers)))
    )
    # Inject a synthetic ring that gives one star to three businesses with ten reviews each.
    ring_members = ["r1", "r2", "r3", "r4"]
    review_counts = Counter(business for _, _, business, _ in reviews)
    targets = [business for business, n in review_counts.items() if n == 10][:3]
    data_dir = write_data_folder(
        tmp_path,
        friend_lists=friend_lists
        + make_symmetric_friend_lists(zip(ring_members, ring_members[1:])),
        account_links=permuted_links + [(user, user) for user in ring_members],
        reviews=reviews
        + [
            (None, user, business, 1.0) for user in ring_members for business in targets
        ],
    )
    result_df = QUERIES["suspicious_review_rings"](spark, data_dir).select(
        "member_id", "business_id"
    )
    assert_same_rows(
        result_df, [(user, business) for user in ring_members for business in targets]
    )
