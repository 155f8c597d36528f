"""Test piece IDs against the ``sentencepiece`` package, and the encode/decode round trip."""

import math
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from kithstars.llm import queries
from kithstars.llm.piece_lattice import PieceLattice
from kithstars.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from kithstars.llm.tokenizing import get_tokenizer_path
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    read_stored_rows,
    table,
)


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def package(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model(path):
    return PieceModel(path)


def test_query_ids_match_sentencepiece(spark, data_dir, package):
    doc_ids, texts = zip(*read_stored_rows(data_dir, "documents", "doc_id", "text"))
    expected = [
        (doc_id, len(ids), ids, True)
        for doc_id, ids in zip(doc_ids, package.encode(list(texts)))
    ]
    assert_same_rows(queries.sentence_pieces(spark, data_dir), expected)


@settings(deadline=None, max_examples=40)
@given(
    st.lists(
        st.text() | st.text("aeinrst    ▁=-*.\n1", max_size=80), min_size=1, max_size=20
    )
)
def test_encode_and_decode_match_sentencepiece(model, package, texts):
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == package.encode(texts)
    assert model.decode(ids).to_pylist() == [
        package.decode(piece_ids) for piece_ids in ids.to_pylist()
    ]


@settings(deadline=None)
@given(st.lists(st.text("ab?", min_size=1, max_size=12), min_size=1, max_size=5))
def test_unigram_model_selects_most_probable_segmentation(words):
    scores = {
        "a": -2.1,
        "b": -2.3,
        "ab": -3.7,
        "ba": -2.9,
        "aab": -6.5,
        "bab": -3.1,
        "aa": -4.9,
    }
    pieces = {
        piece.encode(): (256 + n, scores[piece]) for n, piece in enumerate(scores)
    }
    id_to_piece = {
        piece_id: piece.decode() for piece, (piece_id, _) in pieces.items()
    } | {ord("?"): "?"}

    @cache
    def get_best_score(suffix):
        candidates = [p for p in id_to_piece.values() if suffix.startswith(p)]
        return max(
            (scores.get(p, 0) + get_best_score(suffix[len(p) :]) for p in candidates),
            default=0,
        )

    ids, offsets = PieceLattice(pieces, list(range(256)), by_merges=False).encode(words)
    for word, piece_ids in zip(words, np.split(ids, offsets[1:-1])):
        segmentation = [id_to_piece[piece_id] for piece_id in piece_ids]
        assert "".join(segmentation) == word
        assert math.isclose(
            sum(scores.get(piece, 0) for piece in segmentation), get_best_score(word)
        )


def test_round_trip_handles_edge_cases_and_empty_input(spark, path, package):
    encoded_df = encode_pieces(make_edge_case_documents(spark), path)
    result_df = decode_pieces(encoded_df.drop("text"), path).select(
        "doc_id", "piece_ids", "text"
    )
    expected = [
        (doc_id, package.encode(text or ""), text or "")
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_same_rows(result_df, expected)
    assert (
        rows_of(decode_pieces(encode_pieces(make_documents(spark, []), path), path))
        == []
    )


def test_decode_handles_null_special_and_invalid_ids(spark, path, package):
    hello_ids = package.encode("hello")
    unknown_text = package.decode([package.unk_id()])
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None, -4, 10**6],
        [package.piece_to_id("<0xFF>")],
    ]
    df = table(spark, enumerate(id_lists), "n INT, piece_ids ARRAY<INT>")
    expected = ["", "", "hello", "hello" + 3 * unknown_text, "�"]
    assert_same_rows(decode_pieces(df, path).drop("piece_ids"), enumerate(expected))


def test_text_with_whitespace_marker_is_flagged_as_lossy(spark, path):
    assert not encode_pieces(make_documents(spark, ["a▁b"]), path).first().lossless
