"""Test PII detection against reference regexes. All names and numbers are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np

from kithstars.llm import label_model, queries
from kithstars.llm.personal_data import find_personal_data
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    read_stored_rows,
    table,
)
from tests.plans import recorded_plans


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def detect_spans(spark, texts):
    result_df = find_personal_data(make_documents(spark, texts)).orderBy("doc_id")
    return [row.personal_data for row in result_df.collect()]


def test_query_reports_all_rule_matches_without_python_udfs(spark, data_dir):
    with recorded_plans() as plans:
        actual = {
            row[0]: row[1:] for row in rows_of(queries.personal_data(spark, data_dir))
        }
    for doc_id, text in read_stored_rows(data_dir, "documents", "doc_id", "text"):
        *counts, digest, spans = actual.pop(doc_id)
        expected_spans = ["{}:{}:{}".format(*span) for span in plain_spans(text)]
        assert counts == [
            sum(span.startswith(pii_type) for span in expected_spans)
            for pii_type in REFERENCE_RULES
        ]
        assert digest == sha256(",".join(expected_spans).encode()).hexdigest()
        assert set(expected_spans) <= set(spans.split(","))
        assert not spans or re.search("@|[0-9]{2}", text)
    assert (
        not actual
        and len(plans) > 1
        and not re.search("Python|Arrow|Pandas", "".join(plans))
    )


def test_rules_match_reference_on_fuzzed_text(spark):
    fragments = (
        "a@b.c _d @ . - + 1 25 256 007 1.2.3.4 😀 é (12) 4111111111111111 +49".split()
        + [" "]
    )
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    actual = [
        [span[:3] for span in spans if span.by_rule]
        for spans in detect_spans(spark, texts)
    ]
    assert actual == list(map(plain_spans, texts))


def test_classifier_detects_additional_spans_using_context(spark):
    positive_cases = {
        "Please call (415) 555-0132 today": "(415) 555-0132",
        "Her SSN is 219-09-9999.": "219-09-9999",
        "pay to DE89 3704 0044 0532 0130 00 soon": "DE89 3704 0044 0532 0130 00",
        "write to jo [at] example [dot] org now": "jo [at] example [dot] org",
        "he lives at 12 Maple Street, upstairs": "12 Maple Street",
        "signed by Maria Exampleton in May": "Maria Exampleton",
        "card 3782 822463 10005 expires": "3782 822463 10005",
    }
    negative_cases = [
        "order 9000000000000002 shipped",
        "the Apache License",
        "serial x219-09-9999",
    ]
    texts = [*positive_cases, *negative_cases]
    actual = [
        [t[s.start : s.end] for s in spans]
        for t, spans in zip(texts, detect_spans(spark, texts))
    ]
    assert actual == [[value] for value in positive_cases.values()] + [[]] * len(
        negative_cases
    )


def test_label_model_recovers_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random((50_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((50_000, 4)) < reliabilities, true_labels, -true_labels)
    votes[rng.random(votes.shape) < 0.3] = 0
    fitted = label_model.fit_reliabilities(
        *np.unique(votes, axis=0, return_counts=True), 0.3
    )
    assert np.allclose(fitted, reliabilities, atol=0.02)


def test_long_repetitive_text_does_not_hang_or_overflow(spark):
    texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 100_000,
        "x@" + "y." * 100_000 + "z",
    ]
    actual = detect_spans(spark, [*texts, "a@b.de " * 20_000])
    assert [len(spans) for spans in actual] == [0, 0, 0, 1, 20_000]


def test_overlapping_spans_and_duplicate_rows_are_redacted_once(spark):
    rows = [(None, "😀 10.0.0.1@example.com\ufeff, 10.0.0.2")] * 2
    result_df = find_personal_data(table(spark, rows, "documents")).select(
        "redacted_text"
    )
    assert rows_of(result_df) == [("😀 [PERSONAL]\ufeff, [PERSONAL]",)] * 2


def test_handles_edge_case_rows_and_empty_input(spark):
    result_df = find_personal_data(make_edge_case_documents(spark))
    expected = [(doc_id, [], text or "") for doc_id, text, *_ in make_edge_case_rows()]
    assert_same_rows(
        result_df.select("doc_id", "personal_data", "redacted_text"), expected
    )
    assert rows_of(find_personal_data(make_documents(spark, []))) == []
