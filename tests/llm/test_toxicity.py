"""Test toxicity scoring on held-out data, and sentence detection using only document labels."""

import zlib

import numpy as np
import pytest

from kithstars.llm import queries
from kithstars.llm.toxicity import fit_toxicity, score_toxicity
from tests.comparison import rows_of
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
    read_stored_rows,
    table,
)

# Made-up words used as placeholders for insults.
INSULTS = ["grumbolt", "snarkle", "Fizzwit"]


@pytest.fixture(scope="module")
def model(spark):
    texts = [prose(n, 20 + n) for n in range(240)]
    for n in range(0, 240, 4):
        texts[n] += f".\n{prose(-n, 3)} {INSULTS[n % 3]} {prose(n + 999, 30)}"
    labels_df = table(spark, [(n, None, int(n % 4 == 0)) for n in range(240)], "labels")
    return fit_toxicity(make_documents(spark, texts), labels_df)


def test_query_meets_precision_and_recall_on_held_out_documents(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    labels = dict(read_stored_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = rows_of(queries.toxicity(spark, data_dir))
    assert len(rows) == len(read_stored_rows(data_dir, "documents", "doc_id"))
    for doc_id, held_out, score, predicted, _ in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    ground_truth, predicted = np.array(
        [(labels[r[0]], r[3]) for r in rows if r[1] and r[0] in labels]
    ).T
    assert (
        predicted[ground_truth == 1].mean() >= 0.85
        and ground_truth[predicted == 1].mean() >= 0.9
    )


def test_locates_toxic_sentence_at_end_of_long_text(spark, model):
    sentence = "Él dijo «SNARKLE», fizzwit!"
    texts = [f"{prose('x', 3_000)}. {sentence} {prose('y', 9)}", prose("x", 30_000)]
    toxic, clean = (
        score_toxicity(make_documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert toxic.score > 0.9 and clean.score < 0.1 and not clean.offending
    assert [texts[0][span.start : span.end] for span in toxic.offending] == [sentence]


def test_word_sharing_prefix_with_insult_is_not_toxic(spark, model):
    texts = [
        f"{prose('x')} {word} {prose('y')}" for word in ("grumble", "fizzy", "grumbolt")
    ]
    scored = (
        score_toxicity(make_documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert scored[0].score < 0.1 and scored[1].score < 0.1 and scored[2].score > 0.9


def test_generalizes_to_unseen_inflection_of_known_stem(spark):
    texts = [prose(n) for n in range(240)]
    for n in range(0, 240, 4):
        texts[n] += f" snarkle{['s', 'd', 'ry'][n % 3]}"
    labels_df = table(spark, [(n, None, int(n % 4 == 0)) for n in range(240)], "labels")
    inflection_model = fit_toxicity(make_documents(spark, texts), labels_df)
    unseen_df = make_documents(spark, [f"{prose('x')} snarkleish"])
    assert score_toxicity(unseen_df, inflection_model).first().score > 0.9


def test_handles_edge_cases_and_empty_input(spark, model):
    scores = rows_of(
        score_toxicity(make_edge_case_documents(spark), model).select("doc_id", "score")
    )
    assert len(scores) == len(make_edge_case_rows())
    assert all(
        score == 0 if doc_id in (1, 2, 3) else 0 < score < 0.1
        for doc_id, score in scores
    )
    assert rows_of(score_toxicity(make_documents(spark, []), model)) == []


@pytest.mark.parametrize(
    "labels", [[], [(None, 0, 1), (1, 0, 1), (5, 0, None), (6, 0, 0), (99, 0, 1)]]
)
def test_flags_no_documents_with_insufficient_labels(spark, labels):
    docs_df = make_edge_case_documents(spark)
    model = fit_toxicity(docs_df, table(spark, labels, "labels"))
    assert (
        score_toxicity(docs_df, model).filter("NOT score BETWEEN 0 AND 0.5").isEmpty()
    )
