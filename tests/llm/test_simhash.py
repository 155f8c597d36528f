"""Test SimHash groups against a brute-force comparison of all pairs."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from kithstars.llm import queries, simhash
from kithstars.llm.covering_code import covering_code
from kithstars.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tests.comparison import assert_same_rows, rows_of
from tests.llm import corpus
from tests.llm.corpus import make_documents, prose, reference_components


def plain_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_groups(fingerprints):
    pairs = combinations(fingerprints.items(), 2)
    near_pairs = [
        (a, b) for (a, x), (b, y) in pairs if ((x ^ y) % 2**64).bit_count() <= 3
    ]
    return reference_components(fingerprints, near_pairs)


def flip_random_bits(value, n_bits, rng):
    mask = sum(1 << bit for bit in rng.sample(range(64), n_bits))
    return ((value ^ mask) + 2**63) % 2**64 - 2**63


def test_query_matches_brute_force(spark, data_dir):
    texts = corpus.read_stored_rows(data_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in texts}
    groups = reference_groups(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(queries.simhash_near_dedup(spark, data_dir), expected)


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_probed_buckets_include_neighbour_bucket_exactly_once(distance):
    rng = random.Random(distance)
    code = covering_code(distance)
    values = [flip_random_bits(0, 32, rng) for _ in range(3_000)]
    neighbours = [flip_random_bits(value, distance, rng) for value in values]
    value_indices, buckets = code.nearby(np.array(values))
    matched_indices = value_indices[
        buckets == code.homes(np.array(neighbours))[value_indices]
    ]
    assert matched_indices.tolist() == list(range(len(values)))


def test_links_preserve_components_of_dense_cluster_and_sparse_pairs(spark, any_scale):
    rng = random.Random(1)
    values = {flip_random_bits(-5, rng.randint(0, 4), rng) for _ in range(150)}
    for centre in [flip_random_bits(0, 32, rng) for _ in range(100)]:
        values |= {centre, flip_random_bits(centre, rng.choice([3, 4]), rng)}
    fingerprints_df = corpus.table(
        spark, [(value,) for value in values], "fingerprint BIGINT"
    )
    links = rows_of(link_fingerprints(fingerprints_df, 3))
    assert reference_components(values, links) == reference_groups(
        {value: value for value in values}
    )


def test_fingerprint_replication_factor_is_below_twenty(spark):
    fingerprints_df = spark.range(2_000).selectExpr("xxhash64(id) AS fingerprint")
    assert simhash._replicate_fingerprints(fingerprints_df, 3).count() < 20 * 2_000


def test_links_pairs_for_every_three_bit_difference(spark):
    rng = random.Random(2)
    masks = [sum(1 << bit for bit in bits) for bits in combinations(range(64), 3)]
    centres = [rng.getrandbits(64) for _ in masks]
    pairs = [
        (value - 2**63, (value ^ mask) - 2**63) for value, mask in zip(centres, masks)
    ]
    rows = [(value,) for pair in pairs for value in pair]
    links = rows_of(
        link_fingerprints(corpus.table(spark, rows, "fingerprint BIGINT"), 3)
    )
    assert set(links) == {(max(pair), min(pair)) for pair in pairs}


@pytest.mark.parametrize("distance", [0, 1, 2, 4, 5])
def test_links_exactly_the_pairs_within_hamming_distance(spark, distance):
    rng = random.Random(distance)
    centres = [flip_random_bits(0, 32, rng) for _ in range(600)]
    near_pairs = [
        (value, flip_random_bits(value, distance, rng)) for value in centres[:400]
    ]
    far_pairs = [
        (value, flip_random_bits(value, distance + 1, rng)) for value in centres[400:]
    ]
    rows = [(value,) for pair in near_pairs + far_pairs + near_pairs for value in pair]
    links = rows_of(
        link_fingerprints(corpus.table(spark, rows, "fingerprint BIGINT"), distance)
    )
    assert set(links) == {(max(a, b), min(a, b)) for a, b in near_pairs if a != b}


def test_groups_near_duplicates_transitively(spark, any_scale):
    words = prose(0, 900).split()
    texts = [" ".join(words[start : start + 700]) for start in range(0, 80, 2)] + [
        prose(1)
    ] * 40
    expected = reference_groups(dict(enumerate(map(plain_fingerprint, texts))))
    result_df = group_near_duplicates(make_documents(spark, texts)).drop("fingerprint")
    assert_same_rows(result_df, expected.items())


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = corpus.make_edge_case_documents(spark)
    signed_rows = rows_of(group_near_duplicates(docs_df))
    actual = [(doc_id, value % 2**64, group) for doc_id, value, group in signed_rows]
    expected = [
        (doc_id, plain_fingerprint(text), 1 if doc_id in (2, 3) else doc_id)
        for doc_id, text, *_ in corpus.make_edge_case_rows()
    ]
    assert_same_rows(actual, expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(n,) for n in (1, None, 5, 6, 6, 8, 9, 10, -1)],
    )
    for operator in (group_near_duplicates, drop_near_duplicates):
        assert rows_of(operator(make_documents(spark, []))) == []
