"""Test sequence packing against a token-by-token deficit round-robin reference."""

import random
import zlib
from collections import Counter, defaultdict, deque
from fractions import Fraction

import numpy as np
import pytest
from tokenizers import Tokenizer

from kithstars.llm import queries
from kithstars.llm.packing import assemble_sequences, pack_documents
from kithstars.llm.tokenizing import get_tokenizer_path, with_token_ids
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
    read_stored_rows,
    table,
)

END, PAD = 2, 0


@pytest.fixture(scope="module")
def vocabulary():
    return get_tokenizer_path(queries.PACKING_TOKENIZER)


def reference_token_ids(tokenizer_path, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        for text in texts
    ]


def reference_schedule(queues, weights, sequence_length):
    scheduled, deficits = [], Counter()
    while any(queues.values()):
        for source, queue in sorted(queues.items()):
            deficits[source] += Fraction(
                sequence_length * weights[source], sum(weights.values())
            )
            while queue and deficits[source] >= 1:
                scheduled.append(queue.popleft())
                deficits[source] -= 1
    return scheduled


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def test_query_packs_each_token_once_and_preserves_source_mixture(
    spark, data_dir, vocabulary
):
    doc_ids, texts = zip(*read_stored_rows(data_dir, "documents", "doc_id", "text"))
    token_ids = dict(zip(doc_ids, reference_token_ids(vocabulary, texts)))
    chunks = rows_of(queries.packing(spark, data_dir))
    packed_counts = Counter()
    sequence_lengths = Counter()
    mixture = defaultdict(Counter)
    for doc_id, start, length, checksum, n_tokens, *_ in sorted(chunks):
        assert (start, n_tokens) == (
            packed_counts[doc_id],
            len(token_ids[doc_id]),
        ) and length > 0
        assert checksum == zlib.crc32(
            np.array(token_ids[doc_id][start : start + length], "<u4")
        )
        packed_counts[doc_id] += length
    for _, _, length, _, _, sequence, offset, source in sorted(
        chunks, key=lambda row: row[5:7]
    ):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
        mixture[source][sequence] += length
    assert packed_counts == {doc_id: len(token_ids[doc_id]) for doc_id in doc_ids}
    for sequence in range(len(sequence_lengths) - 1):
        assert sequence_lengths[sequence] == 4_096
        for counts in mixture.values():
            assert abs(
                counts[sequence] - 4_096 * counts.total() / sequence_lengths.total()
            ) <= len(mixture)


@pytest.mark.parametrize(
    "weights", [None, {"a": 5, "b": 2}, {"a": 60, "b": 40, "c": 1}]
)
def test_schedule_matches_sequential_reference(spark, vocabulary, weights, huge):
    rows = [(n, prose(n, 3 * n), "en", "abc"[n % 2 + (n == 5)]) for n in range(20)]
    queues = defaultdict(deque)
    for row, ids in zip(
        rows, reference_token_ids(vocabulary, [row[1] for row in rows])
    ):
        queues[row[3]] += ids
    source_weights = {
        source: weights.get(source, 1) if weights else len(queues[source])
        for source in queues
    }
    docs_df = table(spark, rows, "documents").repartition(5)
    sequences_df = assemble_sequences(
        pack_documents(docs_df, vocabulary, END, 48, weights), PAD, 48
    )
    packed = [
        token
        for _, n, ids in sorted(rows_of(sequences_df))
        for token in unpack_token_ids(ids)[:n]
    ]
    assert packed == reference_schedule(queues, source_weights, 48)


@pytest.mark.parametrize("n_documents, n_padding", [(3, 5), (4, 0)])
def test_pads_short_sequence_unless_length_is_power_of_two(
    spark, vocabulary, n_documents, n_padding
):
    chunks_df = pack_documents(
        make_documents(spark, [""] * n_documents), vocabulary, END, 8
    )
    [(_, _, ids)] = rows_of(assemble_sequences(chunks_df, 7, 8))
    assert unpack_token_ids(ids) == [END] * n_documents + [7] * n_padding


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_whole_text_tokenization(spark, name):
    texts = [
        "It's  ΟΔΟΣ e\u0301 \u0301x\xa0y\x1cz\x85",
        "a<|endoftext|>b 12,5\r\n",
        " ",
        None,
    ]
    texts += [".a.,'s b...c,\u0338 é. x", ",", "a \x01 b\x01"]
    fragments = (
        "Th e J \u030c \u0338 's 'S ! #* . é 7 <|endoftext|> <|ENDOFTEXT|>".split()
        + [" "] * 3
    )
    rng = random.Random(0)
    texts += ["".join(rng.choices(fragments, k=n % 30)) for n in range(2_000)]
    result_df = with_token_ids(
        make_documents(spark, texts), get_tokenizer_path(name), END
    )
    assert_same_rows(
        [
            (doc_id, unpack_token_ids(ids))
            for doc_id, ids in rows_of(result_df.select("doc_id", "ids"))
        ],
        enumerate(reference_token_ids(get_tokenizer_path(name), texts)),
    )


def test_handles_edge_case_rows_and_empty_input(spark, vocabulary):
    doc_ids, texts, *_ = zip(*make_edge_case_rows())
    chunks = rows_of(
        pack_documents(make_edge_case_documents(spark), vocabulary, END).select(
            "doc_id", "ids"
        )
    )
    tokenized_docs = zip(doc_ids, reference_token_ids(vocabulary, texts))
    expected = Counter(
        (doc_id, token) for doc_id, ids in tokenized_docs for token in ids
    )
    assert (
        Counter(
            (doc_id, token) for doc_id, ids in chunks for token in unpack_token_ids(ids)
        )
        == expected
    )
    assert rows_of(pack_documents(make_documents(spark, []), vocabulary, END)) == []


def test_rejects_zero_source_weight(spark, vocabulary):
    with pytest.raises(ValueError, match="positive"):
        pack_documents(
            make_documents(spark, ["a"]), vocabulary, END, weights={"web": 0}
        )
