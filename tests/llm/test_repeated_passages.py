"""Test repeated passage removal against a brute-force count of every window."""

import random
import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kithstars.llm import queries
from kithstars.llm.arrays import to_byte_buffers
from kithstars.llm.minimizers import split_into_segments
from kithstars.llm.repeated_passages import remove_repeated_passages
from kithstars.llm.run_length_index import RunLengthIndex
from kithstars.llm.suffix_arrays import suffix_array
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
    read_stored_rows,
)
from tests.writes import recorded_writes, get_written_rows

STRINGS = st.lists(st.sampled_from(b"aab\x00\xff"), max_size=40).map(bytes)


def reference_removal(texts, window):
    """Yield the encoded bytes, removed spans and remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + window])
        for data in encoded
        for i in range(len(data) - window + 1)
    )
    for data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if counts[hash(data[i : i + window])] > 1:
                mask[i : i + window] = b"x" * window
        kept_bytes = bytes(byte for byte, masked in zip(data, mask) if not masked)
        yield data, [match.span() for match in re.finditer(b"x+", mask)], kept_bytes


def assert_removes_exactly(docs_df, doc_ids, texts, window):
    result_df = remove_repeated_passages(docs_df, window).select(
        "doc_id", "removed_spans", "kept_bytes"
    )
    assert_same_rows(
        [
            (doc_id, [tuple(s.values()) for s in spans], kept_bytes)
            for doc_id, spans, kept_bytes in rows_of(result_df)
        ],
        [
            (doc_id, spans, kept_bytes)
            for doc_id, (_, spans, kept_bytes) in zip(
                doc_ids, reference_removal(texts, window)
            )
        ],
    )


def test_query_matches_brute_force(spark, data_dir):
    doc_ids, texts = zip(*read_stored_rows(data_dir, "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            len(data),
            len(data) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (data, spans, kept_bytes) in zip(
            doc_ids, reference_removal(texts, 200)
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)


def test_handles_common_passages_near_duplicates_and_periodic_text(spark, any_scale):
    rng = random.Random(0)
    common = prose("common", 8)
    original = prose("original", 50)
    texts = [
        f"{prose(n, 5)}{common[: rng.randint(15, 60)]}{prose(-n, 5)}"
        for n in range(1, 40)
    ]
    texts += [original[:i] + "#" + original[i:] for i in range(0, 300, 17)]
    texts += ["".join(rng.choices("ab", [9, 1], k=70)) for _ in range(10)]
    texts += ["z" * 24, "y" * 25, "abc" * 200, "q" * 12, "q" * 12]
    assert_removes_exactly(make_documents(spark, texts), range(len(texts)), texts, 24)


def test_frequent_passage_does_not_write_one_row_per_window(spark, monkeypatch):
    monkeypatch.setattr("kithstars.llm.repeated_passages.MAX_SHARD_BYTES", 5_000)
    rng = random.Random(0)
    common = prose("common", 200)[:400]
    texts = [
        f"{rng.randbytes(50).hex()}{common}{rng.randbytes(50).hex()}"
        for _ in range(100)
    ]
    with recorded_writes() as writes:
        assert_removes_exactly(
            make_documents(spark, texts), range(len(texts)), texts, 200
        )
    assert get_written_rows(writes, "start", "data") <= 20 * len(texts)


def test_variable_length_periodic_runs_do_not_write_one_row_per_window(
    spark, monkeypatch
):
    monkeypatch.setattr("kithstars.llm.repeated_passages.MAX_SHARD_BYTES", 5_000)
    texts = ["On again. " * n for n in range(100, 120)]
    with recorded_writes() as writes:
        assert_removes_exactly(
            make_documents(spark, texts), range(len(texts)), texts, 200
        )
    assert get_written_rows(writes, "start", "data") <= 50 * len(texts)


def test_splitting_multibyte_character_leaves_valid_utf8(spark):
    result_df = remove_repeated_passages(
        make_documents(spark, ["aé-shared-èb", "cũ-shared-êd"]), 8
    )
    expected = [(b"a\xc3\xa8b", "ab"), (b"c\xc5\xaad", "cd")]
    assert_same_rows(result_df.select("kept_bytes", "kept_text"), expected)


def test_handles_edge_cases_and_empty_input(spark):
    doc_ids, texts, *_ = zip(*make_edge_case_rows())
    assert_removes_exactly(make_edge_case_documents(spark), doc_ids, texts, 200)
    assert rows_of(remove_repeated_passages(make_documents(spark, []))) == []


@settings(deadline=None)
@given(STRINGS)
def test_suffixes_are_sorted(data):
    order = suffix_array(np.frombuffer(data, np.uint8))
    assert order.tolist() == sorted(range(len(data)), key=lambda start: data[start:])


@settings(deadline=None)
@given(st.lists(STRINGS, min_size=1, max_size=4))
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(passages):
    suffixes = [passage[i:] for passage in passages for i in range(len(passage))]
    lcp_lengths = np.array(
        [[len(commonprefix([a, b])) for a in suffixes] for b in suffixes]
    )
    expected = [np.delete(row, n).max(initial=0) for n, row in enumerate(lcp_lengths)]
    assert (
        RunLengthIndex(*to_byte_buffers(pa.array(passages)))
        .matching_statistics()
        .tolist()
        == expected
    )


def test_duplicates_add_no_runs_to_index():
    single_index, duplicated_index = (
        RunLengthIndex(*to_byte_buffers(pa.array([prose(0)] * n))) for n in (1, 50)
    )
    assert duplicated_index.n_runs == single_index.n_runs


@settings(deadline=None)
@given(st.lists(STRINGS, min_size=1, max_size=4), st.integers(1, 6))
def test_every_window_is_in_one_segment_and_has_one_seed(texts, seed_length):
    segments = zip(
        *split_into_segments(*to_byte_buffers(pa.array(texts)), 6, seed_length)
    )
    windows = []
    for text_idx, start, n_windows, seed, may_repeat in segments:
        windows += [(text_idx, i, seed) for i in range(start, start + n_windows)]
        assert (
            may_repeat
            or len(
                {texts[text_idx][i : i + 6] for i in range(start, start + n_windows)}
            )
            == n_windows
        )
    assert [w[:2] for w in windows] == [
        (text_idx, i)
        for text_idx, text in enumerate(texts)
        for i in range(len(text) - 5)
    ]
    window_seeds = {(texts[text_idx][i : i + 6], seed) for text_idx, i, seed in windows}
    assert len(window_seeds) == len(dict(window_seeds))
