"""Test association rules for users with short and long item lists."""

from kithstars.ratings.associations import association_rules
from tests.comparison import assert_same_rows, rows_of
from tests.inputs import make_dataframe
from tests.plans import recorded_plans, get_shuffle_columns

VISITS_BY_USER = {"u1": "abcx", "u2": "abc", "u3": "ab", "u4": "y"}

EXPECTED_RULES = [
    ("a", "b", 1, 3, 1.0, 4 / 3),
    ("b", "a", 1, 3, 1.0, 4 / 3),
    ("c", "a", 1, 2, 1.0, 4 / 3),
    ("c", "b", 1, 2, 1.0, 4 / 3),
    ("a,c", "b", 2, 2, 1.0, 4 / 3),
    ("b,c", "a", 2, 2, 1.0, 4 / 3),
]


def get_full_confidence_rules(spark):
    rows = [
        (None, user, business, None)
        for user, visits in VISITS_BY_USER.items()
        for business in visits
    ]
    return rows_of(association_rules(make_dataframe(spark, rows, "reviews"), 2, 1.0))


def test_short_lists_are_not_shuffled_per_candidate_itemset(spark, huge):
    with recorded_plans() as plans:
        assert_same_rows(get_full_confidence_rules(spark), EXPECTED_RULES)
    assert not any(
        columns >= {"items", "group", "partner"}
        for columns in get_shuffle_columns(plans)
    )


def test_support_is_summed_across_short_and_long_lists(spark, monkeypatch):
    monkeypatch.setattr("kithstars.operators.packed_lists.MAX_PACKED_IDS", 3)
    assert_same_rows(get_full_confidence_rules(spark), EXPECTED_RULES)
