"""Test the secret scanner. All credentials in this file are fake and grant no access."""

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from kithstars.llm import queries
from kithstars.llm.char_network import CharNetwork
from kithstars.llm.secret_candidates import find_candidates_in_text, find_candidates
from kithstars.llm.secret_examples import generate_synthetic_findings
from kithstars.llm.secret_scan import (
    FINDING_SCHEMA,
    bootstrap_findings,
    fit_secret_model,
    scan_secrets,
)
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
    read_stored_rows,
    table,
)

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_fuzz_texts(n_parts):
    parts = "token ApiKey toKen ſecret = : ' AKIA Q7Q7Q7Q7 0a1b2c3d4e5f abcdefab 😀 - . x".split()
    rng = random.Random(0)
    return ["".join(rng.choices([*parts, " "], k=n_parts)) for _ in range(3_000)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_secret_model(bootstrap_findings(make_documents(spark, [])))


def test_query_reports_all_rule_matches_and_ignores_prose(spark, data_dir):
    expected = []
    for doc_id, text in read_stored_rows(data_dir, "documents", "doc_id", "text"):
        serialized_spans = ",".join(
            "{}:{}:{}".format(*span) for span in plain_spans(text)
        )
        counts = map(serialized_spans.count, REFERENCE_RULES)
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_same_rows(queries.secret_scan(spark, data_dir), expected)


def test_rule_spans_match_reference_on_fuzzed_text(spark, model):
    texts = generate_fuzz_texts(25)
    rows = scan_secrets(make_documents(spark, texts), model).orderBy("doc_id").collect()
    actual = [
        [span[:3] for span in row.secrets if span.kind != "model"] for row in rows
    ]
    assert actual == list(map(plain_spans, texts))


def test_prefilter_keeps_every_text_with_a_candidate():
    texts = generate_fuzz_texts(4)
    candidate_rows = {row for row, _, _ in find_candidates(pa.array(texts))}
    assert candidate_rows == {
        row for row, text in enumerate(texts) if find_candidates_in_text(text)
    }


def test_model_detects_additional_secrets_using_context(spark, model):
    fake_token = "Zk3vQ9xLm2Rt7YwB4nHc8JpD5sGf1KaE6uVo"
    secrets = [
        f"ghp_{fake_token}",
        f"private_key: {fake_token}",
        f"Authorization: Bearer {fake_token}",
    ]
    non_secrets = [
        f"checksum: {fake_token}",
        "9000000000000002",
        "note: remember",
        "my_long_file_name_2",
    ]
    texts = [
        f"{prose(0, 9)} {snippet} {prose(1, 9)}" for snippet in secrets + non_secrets
    ]
    rows = scan_secrets(make_documents(spark, texts), model).orderBy("doc_id").collect()
    assert [len(row.secrets) for row in rows] == [1] * len(secrets) + [0] * len(
        non_secrets
    )
    assert rows[1].redacted_text == texts[1].replace(fake_token, "[SECRET]")


def test_recall_and_calibration_hold_on_unseen_findings(model):
    findings = generate_synthetic_findings(4_000, seed=1)
    labels = np.array([finding[3] for finding in findings])
    probabilities = model.probabilities([finding[:3] for finding in findings])
    predicted = probabilities >= model.threshold
    assert predicted[labels].mean() >= 0.98 and labels[predicted].mean() >= 0.95
    assert abs(probabilities.mean() - labels.mean()) < 0.01


def test_threshold_is_lowered_to_meet_min_recall(spark):
    findings = generate_synthetic_findings(1_200)
    noisy_findings = [
        (*finding[:3], finding[3] or n % 10 == 1) for n, finding in enumerate(findings)
    ]
    assert (
        fit_secret_model(
            table(spark, noisy_findings, FINDING_SCHEMA), min_recall=0.99
        ).threshold
        < 0.4
    )
    with pytest.raises(ValueError, match="at least two"):
        fit_secret_model(
            table(
                spark, [(None, None, None, True), ("", "a", "", None)], FINDING_SCHEMA
            )
        )


def test_gradients_match_finite_differences():
    network = CharNetwork()
    rng = np.random.default_rng(0)
    network.parameters = [parameter.astype(float) for parameter in network.parameters]
    examples = [("key=", "aB3x", " é"), ("", "hello", "")]
    labels = np.array([1, 0])
    for parameter, gradient in zip(
        network.parameters, network.gradients(examples, labels)
    ):
        delta = 1e-6 * rng.standard_normal(parameter.shape)
        losses = []
        for sign in (1, -1):
            parameter += sign * delta
            logits = network.logits(examples)
            losses.append(np.mean(np.logaddexp(0, logits) - labels * logits))
        assert np.isclose(
            losses[0] - losses[1], (gradient * delta).sum(), rtol=1e-3, atol=1e-12
        )


def test_long_value_is_scored_and_fully_redacted(spark, model):
    [row] = scan_secrets(
        make_documents(spark, [f"é token = '{'a1' * 100_000}' end"]), model
    ).collect()
    assert [span.kind for span in row.secrets] == ["assign", "hex"]
    assert row.redacted_text == "é token = '[SECRET]' end"


def test_handles_edge_cases_and_empty_input(spark, model):
    result_df = scan_secrets(make_edge_case_documents(spark), model).select(
        "doc_id", "secrets", "redacted_text"
    )
    assert_same_rows(
        result_df,
        [(doc_id, [], text or "") for doc_id, text, *_ in make_edge_case_rows()],
    )
    assert rows_of(scan_secrets(make_documents(spark, []), model)) == []
