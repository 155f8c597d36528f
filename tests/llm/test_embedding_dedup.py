"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from kithstars.llm import binary_codes, embedding_dedup, queries
from kithstars.llm.embedding_dedup import group_similar_vectors
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpus import (
    reference_components,
    read_stored_rows,
    table,
    with_conflicting_columns,
)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(unit_vectors, cosine, rng):
    """Return random unit vectors whose cosine similarity to the inputs is exactly ``cosine``."""
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def reference_groups(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    groups = reference_components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    return [
        (v, int(n), groups[v], v == groups[v])
        for v, n in zip(groups, adjacency.sum(axis=1))
    ]


def to_embedding_rows(vectors, n_labels=1):
    return [
        (n, v.astype(np.float32).tolist(), n % n_labels) for n, v in enumerate(vectors)
    ]


def test_query_matches_brute_force(spark, data_dir):
    rows = read_stored_rows(data_dir, "embeddings", "vec_id", "embedding", "label")
    assert_same_rows(
        queries.embedding_near_dedup(spark, data_dir), reference_groups(rows)
    )


def test_dense_clusters_count_each_edge_once(spark, any_scale):
    rng = np.random.default_rng(0)
    centroids = normalize_vectors(rng.standard_normal((40, 64)))
    cluster = rotate_to_cosine(centroids[[0] * 120], 0.9975, rng)
    near = rotate_to_cosine(centroids, 0.995, rng)
    far = rotate_to_cosine(centroids, 0.96, rng)
    rows = to_embedding_rows(
        np.vstack(
            [centroids, 3 * near, far, cluster, cluster[:10], centroids[[1] * 30]]
        ),
        2,
    )
    assert_same_rows(
        group_similar_vectors(table(spark, rows, "embeddings")), reference_groups(rows)
    )


def test_counts_are_exact_for_cluster_with_five_billion_edges(spark):
    size = 100_000
    cluster_df = spark.range(size + 1).selectExpr(
        "id AS vec_id",
        f"array(1, IF(id < {size}, id / 1e7, 0.21), 0) AS embedding",
        "0 AS label",
    )
    outlier_degree = size - math.ceil(1e7 * math.tan(math.atan(0.21) - math.acos(0.98)))
    result_df = (
        group_similar_vectors(cluster_df).groupBy("component_id", "n_links").count()
    )
    expected = [
        (0, outlier_degree, 1),
        (0, size, outlier_degree),
        (0, size - 1, size - outlier_degree),
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("level_directions", [4_096, 64, 16])
def test_high_recall_and_no_false_positives_near_threshold(
    spark, monkeypatch, level_directions
):
    monkeypatch.setattr(
        "kithstars.llm.direction_cells.LEVEL_DIRECTIONS", level_directions
    )
    monkeypatch.setattr("kithstars.llm.direction_cells.CELL_VECTORS", 1)
    rng = np.random.default_rng(1)
    above = normalize_vectors(rng.standard_normal((1_200, 64)))
    below = normalize_vectors(rng.standard_normal((200, 64)))
    vectors = np.vstack(
        [
            above,
            rotate_to_cosine(above, 0.9801, rng),
            below,
            rotate_to_cosine(below, 0.9799, rng),
        ]
    )
    actual = sorted(
        rows_of(
            group_similar_vectors(
                table(spark, to_embedding_rows(vectors), "embeddings")
            )
        )
    )
    n_links = [n for _, n, _, _ in actual]
    print(f"recall: {np.mean(n_links[:2_400]):.4f}")
    assert np.mean(n_links[:2_400]) >= 0.98 and not any(n_links[2_400:])


def test_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(2)
    unit_vectors = normalize_vectors(rng.standard_normal((2_000, 100)))
    codes, factors = binary_codes.encode(unit_vectors, seed=0)
    estimates, errors = binary_codes.estimate_inner_products(
        codes, factors, rotate_to_cosine(unit_vectors, 0.6, rng), seed=0
    )
    deviations = np.diag(estimates) - 0.6
    assert abs(deviations.mean()) < 0.005
    assert np.mean(np.abs(deviations) <= 2 * errors.ravel()) > 0.95
    assert np.mean(estimates + 4 * errors >= 0.98) < 0.001


@pytest.mark.parametrize("n_pairs", [0, 1, 5_000])
def test_computes_exact_cosines_for_candidate_pairs(n_pairs):
    rng = np.random.default_rng(3)
    left = normalize_vectors(rng.standard_normal((50, 64)))
    right = normalize_vectors(rng.standard_normal((70, 64)))
    rows = rng.integers(50, size=n_pairs)
    columns = rng.integers(70, size=n_pairs)
    actual = embedding_dedup.compute_exact_cosines(left, right, rows, columns)
    assert actual == pytest.approx((left @ right.T)[rows, columns], abs=1e-14)


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, invalid_vectors[n % 6], 0) for n in range(12)] + [
        (n, [1.0, 1.0], None) for n in (12, 13)
    ]
    singletons = [(n, 0, n, True) for n in range(15)]
    rows += [(14, [1.0, 1.0, 0.0], 0), (None, [1e-30, 1e-30], 0), (16, [3e38, 3e38], 0)]
    rows += [(15, [1.0, 1.0], 0)] * 2
    duplicates = [
        (None, 3, 15, False),
        (16, 3, 15, False),
        (15, 3, 15, True),
        (15, 3, 15, True),
    ]
    result_df = group_similar_vectors(
        with_conflicting_columns(table(spark, rows, "embeddings"))
    )
    assert_same_rows(result_df, singletons + duplicates)
    assert rows_of(group_similar_vectors(table(spark, [], "embeddings"))) == []
