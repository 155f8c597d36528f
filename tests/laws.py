"""Invariant checks for the named queries that have no reference SQL.

Each public function is named after its query and takes the result rows and the data directory.
"""

import math
import random
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd

from kithstars.plans import common_sql as sql
from kithstars.plans.ratings import AREA_MEMBERS
from tests import brute_force
from tests.comparison import assert_same_rows, connect


def write_partitioned(rows, data_dir):
    expected = _run_sql(
        data_dir,
        rf"""WITH {sql.RATINGS} SELECT business_id, count(*), sum(stars) FROM ratings
        WHERE NOT regexp_matches(concat(business_id, user_id), '[\t\r\n]') GROUP BY ALL""",
    )
    assert_same_rows([(business, n, stars) for business, _, n, stars in rows], expected)
    files = {file_name for _, file_name, _, _ in rows}
    assert len(files) <= 16 and None not in files


def friend_components(rows, data_dir):
    assert_same_rows(
        rows, brute_force.with_sizes(brute_force.connected_components(_graph(data_dir)))
    )


def user_pagerank(rows, data_dir):
    graph = brute_force.build_directed_graph(_run_sql(data_dir, "FROM friend_lists"))
    assert_same_rows(rows, brute_force.pagerank(graph))


def hops_from_user(rows, data_dir):
    assert_same_rows(rows, brute_force.shortest_paths(_graph(data_dir), "0"))


def core_numbers(rows, data_dir):
    assert_same_rows(rows, brute_force.core_numbers(_graph(data_dir)))


def mutual_friend_truss(rows, data_dir):
    assert_same_rows(rows, brute_force.truss(_graph(data_dir)))


def friend_circles(rows, data_dir):
    assert_same_rows(rows, brute_force.label_propagation(_graph(data_dir)))


def bias_adjusted_ratings(rows, data_dir):
    assert_same_rows(rows, brute_force.adjusted_ratings(_load_ratings(data_dir)))


def modularity_communities(rows, data_dir):
    graph = _graph(data_dir)
    community = {user: label for user, label, _ in rows}
    intra_edges = {
        u: {v for v in graph[u] if community[v] == community[u]} for u in graph
    }
    assert_same_rows(
        rows, brute_force.with_sizes(brute_force.connected_components(intra_edges))
    )
    if any(graph.values()):
        baseline = brute_force.modularity(graph, brute_force.louvain(graph))
        _assert_at_least(
            "modularity", brute_force.modularity(graph, community), baseline - 0.05
        )


def approx_top_mutual_pairs(rows, data_dir):
    counts = _run_sql(
        data_dir, f"WITH {sql.LINKS} FROM {sql.shared_list_counts_sql('links')}"
    )
    omitted = set(counts) - set(rows)
    assert len(rows) == min(10, len(counts)) == len(counts) - len(omitted)
    if omitted:
        assert max(n for _, _, n in omitted) <= 1.2 * min(n for _, _, n in rows)


def approx_three_hop_reach(rows, data_dir):
    graph = _graph(data_dir)
    assert_same_rows([row[:2] for row in rows], [(u, len(graph[u])) for u in graph])
    n_within_tolerance = 0
    for user, n_friends, estimate in rows:
        reach = len(brute_force.distances(graph, user, limit=3)) - 1
        assert n_friends <= estimate and (n_friends or not estimate)
        assert abs(estimate - reach) <= max(0.5 * reach, 5)
        n_within_tolerance += abs(estimate - reach) <= max(0.15 * reach, 2)
    _assert_at_least(
        "users with a close estimate", n_within_tolerance, 0.95 * len(rows)
    )


def approx_triangle_total(rows, data_dir):
    graph = _graph(data_dir)
    wedges = sum(math.comb(len(friends), 2) for friends in graph.values())
    transitivity = (
        sum(len(graph[u] & graph[v]) for u in graph for v in graph[u])
        / 2
        / max(wedges, 1)
    )
    [(n_wedges, closed_fraction, triangles)] = rows
    assert n_wedges == wedges
    assert math.isclose(closed_fraction, transitivity)
    assert abs(triangles - closed_fraction * wedges / 3) <= 0.5


def approx_distinct_reviewers(rows, data_dir):
    exact = _run_sql(
        data_dir,
        """SELECT business_id, count(*), count(DISTINCT user_id) FROM reviews
        WHERE business_id IS NOT NULL GROUP BY ALL""",
    )
    assert_same_rows([row[:2] for row in rows], [row[:2] for row in exact])
    n_within_tolerance = 0
    for (_, n_rows, estimate), (_, _, n_reviewers) in zip(sorted(rows), sorted(exact)):
        assert estimate <= n_rows and (n_reviewers or not estimate)
        assert abs(estimate - n_reviewers) <= max(0.15 * n_reviewers, 2)
        n_within_tolerance += abs(estimate - n_reviewers) <= max(0.05 * n_reviewers, 1)
    _assert_at_least(
        "businesses with a close estimate", n_within_tolerance, 0.99 * len(rows)
    )


def approx_rating_percentiles(rows, data_dir):
    query = f"""WITH {sql.RATINGS}, {AREA_MEMBERS}
        SELECT area_id, list(avg_stars ORDER BY avg_stars)
        FROM area_members JOIN averages USING (business_id) GROUP BY ALL"""
    means = dict(_run_sql(data_dir, query))
    assert_same_rows(
        [row[:2] for row in rows], [(area, len(means[area])) for area in means]
    )
    for area, n, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            low = math.floor((quantile - 0.01) * n)
            high = math.ceil((quantile + 0.01) * n)
            assert (
                means[area][max(low, 1) - 1]
                <= estimate
                <= means[area][min(high, n) - 1]
            )


def predict_ratings(rows, data_dir):
    targets = _run_sql(
        data_dir,
        f"""WITH {sql.RATINGS}
        SELECT user_id, business_id, stars, coalesce(mean, (SELECT avg(stars) FROM signed_ratings))
        FROM (SELECT DISTINCT * FROM review_events)
        LEFT JOIN (SELECT business_id, avg(stars) AS mean FROM signed_ratings GROUP BY ALL)
        USING (business_id)
        WHERE event_kind = 'post' AND user_id IS NOT NULL AND business_id IS NOT NULL
          AND isfinite(stars)""",
    )
    assert_same_rows([row[:2] for row in rows], {target[:2] for target in targets})
    predicted = {(user, business): stars for user, business, stars in rows}
    assert all(1 <= stars <= 5 for stars in predicted.values())
    if len(targets) >= 1000:
        model_error = math.hypot(
            *[stars - predicted[u, b] for u, b, stars, _ in targets]
        )
        baseline_error = math.hypot(*[stars - mean for _, _, stars, mean in targets])
        _assert_at_least(
            "error saved against the business mean",
            1 - model_error / baseline_error,
            0.03,
        )


def recommend_businesses(rows, data_dir):
    reviewed = defaultdict(set)
    for user, business in _run_sql(
        data_dir, "SELECT user_id, business_id FROM reviews"
    ):
        if user is not None and business is not None:
            reviewed[user].add(business)
    reviewer_counts = Counter(
        business for seen in reviewed.values() for business in seen
    )
    query = "SELECT user_id, business_id FROM review_events WHERE event_kind = 'post'"
    posts = _run_sql(data_dir, query)
    posted_pairs = set(posts)

    expected_counts = {
        user: min(10, len(reviewer_counts) - len(seen))
        for user, seen in reviewed.items()
    }
    expected_ranks = [
        (user, rank + 1) for user in reviewed for rank in range(expected_counts[user])
    ]
    assert_same_rows([row[:2] for row in rows], expected_ranks)
    assert len({(user, business) for user, _, business, _ in rows}) == len(rows)
    for user, _, business, was_posted in rows:
        assert business in reviewer_counts and business not in reviewed[user]
        assert was_posted == ((user, business) in posted_pairs)
    if len(posts) >= 10_000:
        popular = sorted(
            reviewer_counts, key=lambda business: (-reviewer_counts[business], business)
        )
        baseline_hits = sum(
            (user, business) in posted_pairs
            for user, seen in reviewed.items()
            for business in islice((b for b in popular if b not in seen), 10)
        )
        _assert_at_least(
            "recommendations taken up", sum(row[3] for row in rows), 1.2 * baseline_hits
        )


def predict_friendships(rows, data_dir):
    expected = _run_sql(
        data_dir,
        f"""WITH {sql.FRIENDS}
        SELECT a, b, EXISTS (SELECT 1 FROM friend_events WHERE event_kind = 'add'
                             AND least(user_id, friend_id) = a AND greatest(user_id, friend_id) = b)
        FROM (SELECT least(user_1, user_2) AS a, greatest(user_1, user_2) AS b
              FROM pair_requests WHERE user_1 <> user_2 EXCEPT FROM friends)""",
    )
    assert_same_rows([(a, b, was_added) for a, b, _, was_added in rows], expected)
    assert all(0 <= score <= 1 for _, _, score, _ in rows)
    positives = [score for _, _, score, was_added in rows if was_added]
    negatives = [score for _, _, score, was_added in rows if not was_added]
    if min(len(positives), len(negatives)) >= 300:
        _assert_at_least(
            "chance that an added pair scores higher",
            _compute_auc(positives, negatives),
            0.7,
        )


def reviewer_segments(rows, data_dir):
    histograms = defaultdict(lambda: np.zeros(5))
    for user, _, stars in _load_ratings(data_dir):
        histograms[user][min(max(math.floor(stars + 0.5), 1), 5) - 1] += 1
    active_users = [
        (user, int(counts.sum()))
        for user, counts in histograms.items()
        if counts.sum() >= 5
    ]
    assert_same_rows([row[:2] for row in rows], active_users)
    if not rows:
        return
    profiles = np.array([histograms[user] / n for user, n, _ in rows])
    segments = np.array([segment for _, _, segment in rows])
    segment_ids, assignments = np.unique(segments, return_inverse=True)
    assert set(segment_ids) <= set(range(5))
    assert len(np.unique(profiles, axis=0)) == len(
        np.unique(np.c_[profiles, segments], axis=0)
    )
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in segment_ids]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), assignments]
    _assert_at_least(
        "share at the nearest centre",
        np.mean(assigned_distances <= distances.min(axis=1) + 1e-12),
        0.95,
    )
    assert (
        assigned_distances.sum()
        <= ((profiles - profiles.mean(axis=0)) ** 2).sum() / 2 + 1e-12
    )


def user_embeddings(rows, data_dir):
    graph = {user: friends for user, friends in _graph(data_dir).items() if friends}
    assert_same_rows([row[:2] for row in rows], [(u, len(graph[u])) for u in graph])
    vectors = {user: np.array(embedding) for user, _, embedding in rows}
    assert all(len(v) == 32 and math.isclose(v @ v, 1) for v in vectors.values())
    if len(rows) >= 1000:
        users, rng = sorted(graph), random.Random(0)
        sampled_pairs = [rng.sample(users, 2) for _ in range(20_000)]
        non_friend_scores = [
            vectors[u] @ vectors[v] for u, v in sampled_pairs if v not in graph[u]
        ]
        friend_scores = [
            vectors[u] @ vectors[v] for u in users for v in graph[u] if u < v
        ]
        _assert_at_least(
            "chance that friends are closer",
            _compute_auc(friend_scores, non_friend_scores),
            0.9,
        )


def suspicious_review_rings(rows, data_dir):
    graph = _graph(data_dir)
    members = defaultdict(set)
    target_counts = Counter()
    for ring, _, _, _, member, _, _, _ in rows:
        members[ring].add(member)
        target_counts[member] += 1
    campaign_sizes = Counter(
        (ring, business, direction) for ring, _, business, direction, *_ in rows
    )
    for ring, size, business, direction, member, surprisal, n_participants, _ in rows:
        assert ring == min(members[ring]) and size == len(members[ring])
        assert graph[member] & members[ring] and target_counts[member] >= 2
        assert n_participants == campaign_sizes[ring, business, direction] >= 2
        assert direction in ("lift", "sink") and surprisal >= -math.log(0.01)


held_review_rings = suspicious_review_rings


def business_association_rules(rows, data_dir):
    interactions = _run_sql(data_dir, "SELECT user_id, business_id FROM reviews")
    assert_same_rows(rows, brute_force.association_rules(interactions))


def _run_sql(data_dir, query):
    with connect(data_dir) as connection:
        return connection.sql(query).fetchall()


def _graph(data_dir):
    return brute_force.build_confirmed_graph(_run_sql(data_dir, "FROM friend_lists"))


def _load_ratings(data_dir):
    query = f"WITH {sql.RATINGS} SELECT user_id, business_id, stars FROM signed_ratings"
    return _run_sql(data_dir, query)


def _compute_auc(positives, negatives):
    """Return the ROC AUC for the positive and negative scores, counting ties as half."""
    ranks = pd.Series(positives + negatives).rank()[: len(positives)]
    return (
        (ranks.sum() - math.comb(len(positives) + 1, 2))
        / len(positives)
        / len(negatives)
    )


def _assert_at_least(metric, value, threshold):
    """Assert that a quality metric meets its threshold, and print it for ``pytest -rP``."""
    print(f"{metric}: {value:.3f}, needs {threshold:.3f}")
    assert value >= threshold, f"{metric} is {value}, below {threshold}"
