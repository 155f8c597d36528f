"""Test quality rules against a Python reference implementation and hand-built host examples."""

import random
import re
from collections import Counter

import duckdb

from kithstars.llm import queries
from kithstars.llm.quality_rules import apply_quality_rules, with_text_statistics
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    prose,
    read_stored_rows,
    table,
)
from tests.plans import recorded_plans

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {
        start + n
        for start, window in enumerate(windows)
        if counts[window] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def test_query_computes_metrics_without_python_udfs(spark, data_dir):
    with recorded_plans() as plans:
        result = rows_of(
            queries.quality_rules(spark, data_dir).select("doc_id", *METRIC_COLUMNS)
        )
    texts = read_stored_rows(data_dir, "documents", "doc_id", "text")
    assert_same_rows(
        result, [(doc_id, *reference_metrics(text)) for doc_id, text in texts]
    )
    assert len(plans) > 1 and not re.search("Python|Arrow|Pandas", "".join(plans))


def test_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.QUALITY_RULES_SQL).fetchall()
    assert any(n_removed_lines for *_, n_removed_lines, _ in expected)
    assert_same_rows(queries.quality_rules(spark, data_dir), expected)


def test_metrics_handle_overlapping_repeated_windows(spark):
    rng, parts = random.Random(0), ["a ", "b ", "a\n", "#\x0b"]
    texts = ["".join(rng.choices(parts, [8, 3, 2, 1], k=n)) for n in range(90)]
    result_df = with_text_statistics(make_documents(spark, texts)).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert_same_rows(
        result_df, [(n, *reference_metrics(text)) for n, text in enumerate(texts)]
    )


def test_removes_boilerplate_lines_per_host(spark):
    rows = [
        (n, f"{prose(n)}\n\n  COPYRIGHT\t{2000 + n} Us \r", "en", "shop")
        for n in range(6)
    ]
    rows += [(n, f"{prose(n)}\ncopyright 1 us", "en", "blog") for n in range(6, 11)]
    result_df = apply_quality_rules(table(spark, rows, "documents"))
    expected = [(n, f"{prose(n)}\n", 1, True) for n in range(6)]
    expected += [(n, text, 0, True) for n, text, _, _ in rows[6:]]
    assert_same_rows(
        result_df.select("doc_id", "clean_text", "n_removed_lines", "kept"), expected
    )


def test_rejects_depleted_documents_and_keeps_exact_duplicates(spark, any_scale):
    notice = prose("notice", 50)
    texts = (
        [f"{notice}\n{prose(n)}" for n in range(6)]
        + [f"{notice}\nhello"]
        + [prose(9)] * 30
    )
    result_df = apply_quality_rules(make_documents(spark, texts))
    assert rows_of(
        result_df.where("NOT kept").select("doc_id", "depleted", "clean_text")
    ) == [(6, True, "hello")]


def test_boilerplate_threshold_scales_with_host_size(spark):
    texts = [prose(n) + "\nshared line" * (n < 6) for n in range(60)]
    result_df = apply_quality_rules(make_documents(spark, texts), max_share=0.1)
    assert result_df.where("n_removed_lines > 0").isEmpty()


def test_handles_edge_cases_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark)
    result_df = apply_quality_rules(docs_df)
    assert set(docs_df.columns) < set(result_df.columns)
    expected = [
        (row[0], row[1] or "", *reference_metrics(row[1]))
        for row in make_edge_case_rows()
    ]
    assert_same_rows(
        result_df.select("doc_id", "clean_text", *METRIC_COLUMNS), expected
    )
    assert result_df.where("kept = base_failed OR key_id != 'extra'").isEmpty()
    assert rows_of(apply_quality_rules(make_documents(spark, []))) == []
