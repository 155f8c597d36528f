"""Tests for text readers and load jobs. All malformed lines are synthetic test data."""

import gzip

import pytest
from pyspark.errors import SparkRuntimeException

from kithstars.jobs import loads
from kithstars.sources import text
from kithstars.sources.paths import OutputOverlapsInput
from tests.comparison import assert_same_rows
from tests.inputs import read_output_lines, write_text_file

VALID_REVIEW = 'r1::"u1::b1:: 4 ::ignored'
MALFORMED_REVIEWS = ["", "r2::u1::b1", " r3::u1::b1::five\t", "r2::u1::b1"]


def test_reads_directory_with_gzip_and_mixed_line_endings(spark, tmp_path):
    (tmp_path / "plain.txt").write_bytes(b"a\r\n\nb")
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress("é\n".encode()))
    assert_same_rows(
        text.read_lines(spark, str(tmp_path)), [("a",), ("",), ("b",), ("é",)]
    )


@pytest.mark.parametrize(
    ("read", "line", "fault"),
    [
        (text.read_reviews, "", "empty_line"),
        (text.read_reviews, "r::u::b", "too_few_fields"),
        (text.read_reviews, "r::u::b::NaN", "bad_number"),
        (text.read_businesses, "b: 1 Main St", "too_few_fields"),
        (text.read_scores, "b\t", "bad_number"),
        (text.read_adjacency, "\t1,2", "no_user"),
    ],
)
def test_malformed_line_raises_even_when_all_columns_are_pruned(
    spark, tmp_path, read, line, fault
):
    with pytest.raises(SparkRuntimeException, match=fault):
        read(spark, write_text_file(tmp_path / "in.txt", [line]), "fail").count()


def test_rejects_unknown_error_policy(spark, tmp_path):
    with pytest.raises(ValueError, match="on_error"):
        text.read_reviews(spark, write_text_file(tmp_path / "in.txt", []), "ignore")


def test_load_quarantines_malformed_lines_unchanged(spark, tmp_path):
    input_path = write_text_file(
        tmp_path / "in.txt", [VALID_REVIEW, *MALFORMED_REVIEWS, VALID_REVIEW]
    )
    table_dir = str(tmp_path / "table")
    quarantine_dir = str(tmp_path / "quarantine")
    for _ in range(2):
        loads.load_reviews(
            spark, input_path, table_dir, quarantine_dir, on_error="drop"
        )
    assert_same_rows(spark.read.parquet(table_dir), [("r1", '"u1', "b1", 4.0)] * 2)
    assert read_output_lines(quarantine_dir) == MALFORMED_REVIEWS


def test_strict_load_quarantines_malformed_lines_and_preserves_existing_table(
    spark, tmp_path
):
    table_dir = str(tmp_path / "table")
    quarantine_dir = str(tmp_path / "quarantine")
    valid_path = write_text_file(
        tmp_path / "clean.txt", ["b1::1 Main St", "b2::::", "b3:::a::List()::x"]
    )
    loads.load_businesses(spark, valid_path, table_dir, quarantine_dir)
    with pytest.raises(loads.MalformedInput):
        loads.load_businesses(
            spark,
            write_text_file(tmp_path / "bad.txt", ["b4"]),
            table_dir,
            quarantine_dir,
        )
    assert read_output_lines(quarantine_dir) == ["b4"]
    expected = [("b1", "1 Main St", None), ("b2", "", None), ("b3", ":a", "List()")]
    assert_same_rows(spark.read.parquet(table_dir), expected)


def test_validation_reports_file_and_error_for_each_malformed_line(spark, tmp_path):
    valid_path = write_text_file(tmp_path / "in" / "good.txt", [VALID_REVIEW])
    malformed_path = write_text_file(
        tmp_path / "in" / "bad.txt", [VALID_REVIEW, "r2::u1"]
    )
    loads.check_text(spark, "review_lines", valid_path, str(tmp_path / "faults"))
    with pytest.raises(loads.MalformedInput):
        loads.check_text(
            spark, "review_lines", str(tmp_path / "in"), str(tmp_path / "faults")
        )
    assert read_output_lines(tmp_path / "faults") == [
        f"file:{malformed_path}\ttoo_few_fields\tr2::u1"
    ]


def test_rejects_quarantine_dir_inside_table_dir(spark, tmp_path):
    input_path = write_text_file(tmp_path / "in.txt", [VALID_REVIEW])
    with pytest.raises(OutputOverlapsInput):
        loads.load_reviews(
            spark, input_path, str(tmp_path / "table"), str(tmp_path / "table/bad")
        )


def test_adjacency_lines_merge_in_lexicographic_order(spark, tmp_path):
    lines = ["1\t9,2,2,", "1\t10,9\tignored", "", "\t4", "5", "2\t 3,,3", "1\t9,2,2,"]
    loads.load_adjacency(
        spark, write_text_file(tmp_path / "in.txt", lines), str(tmp_path / "table")
    )
    expected = [("1", ["10", "9", "2"]), ("2", [" 3", "3"]), ("5", [])]
    assert_same_rows(spark.read.parquet(str(tmp_path / "table")), expected)
