"""Compare recommendations with a reference implementation and check shuffles during scoring."""

import random
from collections import Counter

from kithstars.models.recommender import recommend
from tests.comparison import assert_same_rows, rows_of
from tests.inputs import make_dataframe
from tests.plans import recorded_plans, get_shuffle_columns


def compute_reference_recommendations(visits_by_user, k, neighbours, damping=10):
    visit_counts = Counter(
        business for visited in visits_by_user.values() for business in visited
    )
    by_popularity = sorted(
        visit_counts, key=lambda business: (-visit_counts[business], business)
    )
    for user, visited in visits_by_user.items():
        scores = Counter()
        for business in sorted(visited, key=by_popularity.index):
            cooccurrences = Counter(
                b
                for v in visits_by_user.values()
                if business in v
                for b in v
                if b != business
            )
            for neighbour in sorted(
                cooccurrences, key=lambda b: (-cooccurrences[b], by_popularity.index(b))
            )[:neighbours]:
                scores[neighbour] += cooccurrences[neighbour] / (
                    visit_counts[business] + damping
                )
        candidates = sorted(
            (b for b in by_popularity if b not in visited), key=lambda b: -scores[b]
        )
        yield from (
            (user, rank, business) for rank, business in enumerate(candidates[:k], 1)
        )


def generate_random_visits(history_lengths):
    rng = random.Random(0)
    businesses = [f"b{n}" for n in range(25)]
    visits_by_user = {
        f"u{n}": rng.sample(businesses, length)
        for n, length in enumerate(history_lengths)
    }
    return visits_by_user | {"loner": ["remote"]}


def make_reviews_df(spark, visits_by_user):
    rows = [
        (None, user, business, None)
        for user, visited in visits_by_user.items()
        for business in visited
    ]
    return make_dataframe(spark, rows, "reviews")


def test_short_histories_are_scored_without_shuffling_candidates(spark, huge):
    visits_by_user = generate_random_visits([1, 2, 3, 4] * 6)
    with recorded_plans() as plans:
        actual = rows_of(
            recommend(make_reviews_df(spark, visits_by_user), k=6, neighbours=3)
        )
    assert_same_rows(
        actual, list(compute_reference_recommendations(visits_by_user, 6, 3))
    )
    assert not any(
        columns >= {"group", "partner", "sum"} for columns in get_shuffle_columns(plans)
    )


def test_recommendations_match_reference_for_long_histories(spark, monkeypatch):
    monkeypatch.setattr("kithstars.operators.packed_lists.MAX_PACKED_IDS", 9)
    visits_by_user = generate_random_visits([1, 2, 3, 4] * 6 + [12, 23])
    result_df = recommend(make_reviews_df(spark, visits_by_user), k=6, neighbours=3)
    assert_same_rows(
        result_df, list(compute_reference_recommendations(visits_by_user, 6, 3))
    )
