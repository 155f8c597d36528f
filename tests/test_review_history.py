"""Tests for incremental review history updates: query plans and edge-case rows."""

import re

import pytest

from kithstars.jobs import merges
from kithstars.plans.merges import REVIEW_HISTORY_SQL
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.inputs import write_data_folder, timestamp_at_hour, write_parquet_file
from tests.plans import recorded_plans


def make_review_event(event_id, event_type, review_id, stars, at):
    return (
        event_id,
        event_type,
        review_id,
        "u",
        "b",
        stars,
        None if at is None else timestamp_at_hour(at),
        timestamp_at_hour(999),
    )


@pytest.fixture
def history_after(spark, tmp_path):
    def build_history(initial_rows, *batches):
        store_path = str(tmp_path / "store")
        merges.store_review_history(
            spark,
            write_parquet_file(tmp_path / "old", "reviews", initial_rows),
            store_path,
        )
        for batch_id, events in enumerate(batches):
            batch_path = write_parquet_file(
                tmp_path / str(batch_id), "review_events", events
            )
            history_df = merges.extend_review_history(spark, batch_path, store_path)
        return history_df

    return build_history


def test_update_scans_stored_versions_once(huge, history_after):
    with recorded_plans() as plans:
        history_after(
            [("r", "u", "b", 1.0)], [make_review_event(1, "edit", "r", 2, at=1)]
        )
    scans = re.findall(r"\) Scan parquet.*?ReadSchema", "".join(plans), re.DOTALL)
    store_scans = [scan for scan in scans if "/store/" in scan]
    assert sum("Not(EqualTo(entry,stored))" not in scan for scan in store_scans) == 1


def test_non_skewed_reviews_are_range_partitioned_once(history_after):
    with recorded_plans() as plans:
        history_after(
            [("r", "u", "b", 1.0)], [make_review_event(1, "edit", "r", 2, at=1)]
        )
    assert "".join(plans).count("rangepartitioning") == 1


def test_handles_late_events_and_deletes_for_hot_key(
    spark, tmp_path, huge, history_after
):
    initial_rows = [
        ("hot", "u", "b", 1.0),
        ("cold", "u", "b", 1.0),
        ("idle", "u", "b", 1.0),
    ]
    events = [
        make_review_event(n, "edit" if n % 4 else "delete", "hot", n, at=n % 7)
        for n in range(60)
    ]
    events += [
        make_review_event(60, "delete", "cold", None, at=1),
        make_review_event(61, "post", "cold", 2, at=2),
    ]
    history_df = history_after(initial_rows, events[::3], events)
    data_dir = write_data_folder(
        tmp_path / "tables", reviews=initial_rows, review_events=events
    )
    assert_matches_sql(history_df.toArrow(), REVIEW_HISTORY_SQL, data_dir)
    tombstones_df = (
        merges.history_store(spark, str(tmp_path / "store")).read().filter("removed")
    )
    assert_same_rows(tombstones_df.select("version_no"), [(None,)] * 16)


def test_handles_nulls_duplicates_and_empty_batch(history_after):
    initial_rows = [
        ("r", "u", "b", float("nan")),
        ("r", None, "z", 5.0),
        (None, "u", "b", 1.0),
    ]
    initial_rows += [("", None, None, None)] * 2
    events = [
        make_review_event(10, "edit", "r", 3, at=1),
        make_review_event(9, "edit", "r", float("inf"), at=1),
        make_review_event(1, "edit", None, 2, at=1),
        make_review_event(2, "edit", "r", 2, at=None),
        make_review_event(3, None, "r", 2, at=2),
        make_review_event(4, "delete", "gone", None, at=2),
        make_review_event(5, "delete", "back", None, at=2),
        make_review_event(6, "post", "back", 4, at=3),
    ]
    expected = [
        ("", 1, None, None, None, None, None),
        ("r", 1, "u", "b", None, None, timestamp_at_hour(1)),
        ("r", 2, "u", "b", None, timestamp_at_hour(1), timestamp_at_hour(1)),
        ("r", 3, "u", "b", 3.0, timestamp_at_hour(1), None),
        ("back", 1, "u", "b", 4.0, timestamp_at_hour(3), None),
    ]
    assert_same_rows(history_after(initial_rows, events * 2, [], events), expected)
