"""Tests for merge jobs: idempotency, crash recovery and out-of-order batches."""

import pytest
from pyspark.sql.functions import lit

from kithstars.jobs import merges
from kithstars.ratings.history import reviews_as_of
from kithstars.sources.versioned import VersionedTable
from tests.comparison import assert_same_rows
from tests.inputs import timestamp_at_hour, write_parquet_file, write_text_file


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


def make_event(event_id, event_type, *payload, at):
    return (
        event_id,
        event_type,
        *payload,
        timestamp_at_hour(at),
        timestamp_at_hour(99),
    )


def test_business_export_merge_is_idempotent(spark, tmp_path, store):
    initial_rows = [
        ("kept", "a", None),
        ("same", "b", None),
        ("moved", "c", "List()"),
        (None, "d", None),
    ]
    table_path = write_parquet_file(
        tmp_path / "stored.parquet", "businesses", initial_rows
    )
    export_path = write_text_file(
        tmp_path / "export.txt", ["same::b::", "moved::a", "new::e::f"]
    )
    merged_rows = [
        ("kept", "a", None),
        ("same", "b", None),
        ("moved", "a", None),
        ("new", "e", "f"),
    ]
    for statuses in (
        ["kept", "unchanged", "updated", "inserted"],
        ["kept", *["unchanged"] * 3],
    ):
        merges.store_businesses(spark, table_path, store)
        report_df = merges.merge_business_export(spark, export_path, store)
        assert_same_rows(
            report_df, [(*row, status) for row, status in zip(merged_rows, statuses)]
        )
        assert_same_rows(merges.business_store(spark, store).read(), merged_rows)


def test_partial_append_is_completed_without_duplicates(spark, tmp_path, store):
    existing = ("r1", "u", "b", 1.0)
    appended = ("r2", "u", "b", 2.0)
    pending = ("r3", "u", "b", 10.0)
    write_parquet_file(f"{store}/stored.parquet", "reviews", [existing])
    write_parquet_file(f"{store}/left-by-a-stopped-run.parquet", "reviews", [appended])
    lines = ["r1::u::b::5", "r2::u::b::2", "r3::u::b::9", "r3::u::b::10", "::u::b::3"]
    batch_path = write_text_file(tmp_path / "delivery.txt", lines)
    assert_same_rows(merges.append_new_reviews(spark, batch_path, store), [pending])
    assert_same_rows(merges.append_new_reviews(spark, batch_path, store), [])
    assert_same_rows(spark.read.parquet(store), [existing, appended, pending])


def test_late_edit_does_not_restore_deleted_review(spark, tmp_path, store):
    initial_rows = [("r1", "u", "b", 1.0), ("r2", "u", "b", 2.0)]
    merges.store_reviews(
        spark, write_parquet_file(tmp_path / "stored", "reviews", initial_rows), store
    )
    early_events = [
        make_event(1, "delete", "r1", "u", "b", None, at=5),
        make_event(2, "edit", "r2", "u", "b", 3, at=5),
    ]
    late_events = [
        make_event(3, "edit", "r1", "u", "b", 4, at=4),
        make_event(4, "edit", "r2", "u", "c", 5, at=5),
    ]
    merges.apply_review_events(
        spark, write_parquet_file(tmp_path / "0", "review_events", early_events), store
    )
    for name, events in (("1", late_events), ("2", early_events), ("3", late_events)):
        batch_path = write_parquet_file(tmp_path / name, "review_events", events)
        current_df = merges.apply_review_events(spark, batch_path, store)
        assert_same_rows(current_df, [("r2", "u", "c", 5.0, 4)])


def test_applying_friend_events_is_idempotent(spark, tmp_path, store):
    initial_rows = [("1", ["2"]), ("2", ["1"]), ("3", None)]
    table_path = write_parquet_file(tmp_path / "stored", "friend_lists", initial_rows)
    events = [
        make_event(1, "remove", "1", "2", at=2),
        make_event(2, "add", "1", "2", at=1),
        make_event(3, "add", "2", "10", at=1),
        make_event(4, "remove", "4", "1", at=1),
    ]
    expected = [("1", []), ("2", ["1", "10"]), ("3", []), ("4", [])]
    for name, batch_events in (
        ("all", events),
        ("again", events),
        ("stale", events[1:2]),
    ):
        merges.store_friend_lists(spark, table_path, store)
        batch_path = write_parquet_file(tmp_path / name, "friend_events", batch_events)
        assert_same_rows(merges.apply_friend_events(spark, batch_path, store), expected)


def test_pair_counts_recover_from_crash_between_commits(
    spark, tmp_path, store, monkeypatch
):
    initial_rows = [("1", ["a", "b", "c"]), ("2", ["a", "b"])]
    table_path = write_parquet_file(tmp_path / "stored", "friend_lists", initial_rows)
    merges.store_pair_counts(spark, table_path, store)
    events = [
        make_event(1, "remove", "1", "b", at=1),
        make_event(2, "add", "1", "d", at=1),
    ]
    batch_path = write_parquet_file(tmp_path / "events", "friend_events", events)
    original_upsert = VersionedTable.upsert

    def upsert_then_fail(table, changes, version):
        original_upsert(table, changes, version)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "upsert", upsert_then_fail)
        merges.refresh_pair_counts(spark, batch_path, store)

    expected_changes = [
        ("a", "b", 2, 1),
        ("b", "c", 1, 0),
        ("a", "d", 0, 1),
        ("c", "d", 0, 1),
    ]
    expected_counts = [("a", "b", 1), ("a", "c", 1), ("a", "d", 1), ("c", "d", 1)]
    for expected in (expected_changes, []):
        assert_same_rows(merges.refresh_pair_counts(spark, batch_path, store), expected)
        assert_same_rows(merges.pair_count_store(spark, store).read(), expected_counts)


def test_late_event_splits_validity_interval(spark, tmp_path, store):
    table_path = write_parquet_file(
        tmp_path / "stored", "reviews", [("r", "u", "b", 1.0)]
    )
    merges.store_review_history(spark, table_path, store)
    early_events = [
        make_event(1, "delete", "r", "u", "b", None, at=5),
        make_event(2, "post", "r", "u", "c", 3, at=7),
    ]
    late_events = [make_event(3, "edit", "r", "u", "b", 2, at=4)]
    for name, events in (
        ("early", early_events),
        ("late", late_events),
        ("again", early_events + late_events),
    ):
        batch_path = write_parquet_file(tmp_path / name, "review_events", events)
        history_df = merges.extend_review_history(spark, batch_path, store)
    expected = [
        ("r", 1, "u", "b", 1.0, None, timestamp_at_hour(4)),
        ("r", 2, "u", "b", 2.0, timestamp_at_hour(4), timestamp_at_hour(5)),
        ("r", 3, "u", "c", 3.0, timestamp_at_hour(7), None),
    ]
    assert_same_rows(history_df, expected)
    for hour, expected_snapshot in (
        (0, expected[:1]),
        (4, expected[1:2]),
        (6, []),
        (9, expected[2:]),
    ):
        assert_same_rows(
            reviews_as_of(history_df, lit(timestamp_at_hour(hour))), expected_snapshot
        )


@pytest.mark.parametrize(
    "merge",
    [
        merges.merge_business_export,
        merges.apply_review_events,
        merges.extend_review_history,
        merges.apply_friend_events,
        merges.refresh_pair_counts,
    ],
)
def test_merge_raises_when_store_is_missing(spark, tmp_path, store, merge):
    batch_path = write_text_file(tmp_path / "delivery", [])
    with pytest.raises(FileNotFoundError, match="no committed table"):
        merge(spark, batch_path, store)
    assert not (tmp_path / "store").exists()
