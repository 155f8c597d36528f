"""Streaming tests: each stream fails between writing and committing a batch, then restarts."""

import random
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from kithstars import cli
from kithstars.plans.catalog import get_query_sql
from kithstars.sources.tables import LINES_SCHEMA, REVIEW_SCHEMA, SCHEMAS, table_path
from kithstars.streaming import batches, friends, ratings
from tests.awkward_tables import generate_edge_case_tables
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.inputs import (
    make_symmetric_friend_lists,
    write_data_folder,
    timestamp_at_hour,
    write_parquet_file,
    write_text_file,
)
from tests.plans import UNSCALABLE_OPERATOR_PATTERN, recorded_plans


class StreamCase(NamedTuple):
    start: Callable
    source: str
    fixed: list[str]
    output: Callable | str


# Maps each query name to its stream and its output table (or output schema, if append-only).
STREAM_CASES = {
    "stream_ratings_in_area": StreamCase(
        ratings.stream_ratings_in_area, "review_lines", ["businesses"], REVIEW_SCHEMA
    ),
    "stream_top_rated_businesses": StreamCase(
        ratings.stream_top_rated,
        "review_lines",
        ["businesses"],
        ratings.top_rated_table,
    ),
    "stream_daily_ratings": StreamCase(
        ratings.stream_daily_ratings, "review_events", [], ratings.daily_table
    ),
    "stream_current_ratings": StreamCase(
        ratings.stream_current_ratings, "review_events", [], ratings.current_table
    ),
    "stream_top_mutual_pairs": StreamCase(
        friends.stream_top_pairs, "adjacency_lines", [], friends.top_pairs_table
    ),
    "stream_mutual_friend_requests": StreamCase(
        friends.stream_requests, "pair_requests", ["friend_lists"], friends.ANSWER
    ),
    "stream_friendships": StreamCase(
        friends.stream_friendships, "friend_events", [], friends.friendship_table
    ),
}


@pytest.fixture
def stop_once_in_second_batch(monkeypatch):
    pending_errors = [InterruptedError("stopped for the test")]

    def for_each_batch(stream, batch_handler, *args):
        def process_batch_with_failure(batch_df, batch_id):
            with recorded_plans() as plans:
                batch_handler(batch_df, batch_id)
            assert not UNSCALABLE_OPERATOR_PATTERN.findall("".join(plans))
            if batch_id == 1 and pending_errors:
                raise pending_errors.pop()

        return batches.for_each_batch(stream, process_batch_with_failure, *args)

    for module in (friends, ratings):
        monkeypatch.setattr(module, "for_each_batch", for_each_batch)


def write_source_file(path: Path, table_name, rows):
    if SCHEMAS[table_name] == LINES_SCHEMA:
        write_text_file(path, [line for _, line in rows])
    else:
        write_parquet_file(path, table_name, rows)


@pytest.mark.parametrize("name", STREAM_CASES)
def test_restart_from_checkpoint_is_exactly_once(
    spark, tmp_path, stop_once_in_second_batch, name
):
    stream_case = STREAM_CASES[name]
    tables = generate_edge_case_tables(seed=1)
    data_dir = write_data_folder(tmp_path / "data", **tables)
    output_dir = str(tmp_path / "output")
    rows = random.Random(0).sample(
        tables[stream_case.source], len(tables[stream_case.source])
    )

    def run_stream():
        static_paths = [table_path(data_dir, table) for table in stream_case.fixed]
        options = batches.StreamOptions(str(tmp_path / "checkpoint"), files_per_batch=1)
        stream_case.start(
            spark, str(tmp_path / "inbox"), *static_paths, output_dir, options
        ).awaitTermination()

    write_source_file(tmp_path / "inbox" / "first", stream_case.source, rows[0::3])
    write_source_file(tmp_path / "inbox" / "second", stream_case.source, rows[1::3])
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        run_stream()
    write_source_file(tmp_path / "inbox" / "third", stream_case.source, rows[2::3])
    run_stream()

    if isinstance(stream_case.output, str):
        result_df = batches.read_appended(spark, output_dir, stream_case.output)
    else:
        result_df = stream_case.output(spark, output_dir).read()
    assert_matches_sql(result_df.toArrow(), get_query_sql(name), data_dir)


def test_friendship_is_added_and_removed_across_cli_runs(
    spark, tmp_path, shared_folder
):
    input_dir, output_dir, checkpoint_dir, export_dir = (
        str(tmp_path / name) for name in "abcd"
    )

    def apply_event_and_export(event_id, event_type, user, friend, hour):
        event = (
            event_id,
            event_type,
            user,
            friend,
            timestamp_at_hour(hour),
            timestamp_at_hour(99),
        )
        write_parquet_file(f"{input_dir}/{event_id}.parquet", "friend_events", [event])
        parser = cli.build_parser()
        cli.run(
            spark,
            parser.parse_args(
                ["stream-friendships", input_dir, output_dir, checkpoint_dir]
            ),
        )
        cli.run(
            spark,
            parser.parse_args(["export-store", "friendships", output_dir, export_dir]),
        )
        return spark.read.parquet(export_dir)

    assert_same_rows(apply_event_and_export(1, "add", "9", "10", hour=5), [])
    assert_same_rows(
        apply_event_and_export(2, "add", "10", "9", hour=3),
        [("10", "9", timestamp_at_hour(5))],
    )
    assert_same_rows(apply_event_and_export(3, "remove", "10", "9", hour=4), [])
    assert not list(shared_folder.iterdir())


def test_single_review_batch_reads_only_affected_buckets(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"

    def ingest_events(filename, rows):
        write_source_file(input_dir / filename, "review_events", rows)
        options = batches.StreamOptions(str(tmp_path / "checkpoint"))
        ratings.stream_current_ratings(
            spark, str(input_dir), str(output_dir), options
        ).awaitTermination()

    ingest_events(
        "bulk",
        [
            (
                n,
                "post",
                f"r{n}",
                "u",
                f"b{n}",
                3,
                timestamp_at_hour(0),
                timestamp_at_hour(0),
            )
            for n in range(400)
        ],
    )
    for store, key in (("reviews", "r0"), ("tallies", "b0")):
        files = list((output_dir / store).rglob("*.parquet"))
        (target_bucket,) = {
            file.parent for file in files if key in pq.read_table(file)[0].to_pylist()
        }
        other_bucket_files = [file for file in files if file.parent != target_bucket]
        assert other_bucket_files
        for file in other_bucket_files:
            # Deliberately corrupt the other buckets so that reading any of them fails.
            file.write_bytes(b"not Parquet")
    ingest_events(
        "one",
        [(400, "edit", "r0", "u", "b0", 5, timestamp_at_hour(1), timestamp_at_hour(1))],
    )
    avg_ratings_df = (
        ratings.current_table(spark, str(output_dir))
        .read()
        .select("business_id", "avg_stars")
    )
    assert_same_rows(avg_ratings_df, [(f"b{n}", 3.0 if n else 5.0) for n in range(400)])


@pytest.mark.parametrize(
    "name", ["stream_top_mutual_pairs", "stream_mutual_friend_requests"]
)
def test_single_row_batch_reads_only_affected_buckets(
    spark, tmp_path, monkeypatch, name
):
    stream_case, ids = STREAM_CASES[name], range(400)
    tables = {
        "review_events": [
            (
                n,
                "post",
                f"r{n}",
                "u",
                f"b{n}",
                3,
                timestamp_at_hour(0),
                timestamp_at_hour(0),
            )
            for n in ids
        ],
        "adjacency_lines": [(n, f"{n}\t{n + 1}") for n in ids],
        "pair_requests": [(n, str(n), str(n + 1)) for n in ids],
        "friend_lists": make_symmetric_friend_lists((n, n + 1) for n in ids),
    }
    data_dir = write_data_folder(tmp_path / "data", **tables)
    recorded_reads = []
    original_read = DataFrameReader.parquet

    def record_parquet_read(reader, *paths):
        recorded_reads.append(
            [path for path in paths if "bucket_of" in path or "/output/" in path]
        )
        return original_read(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", record_parquet_read)
    for filename, rows in (
        ("bulk", tables[stream_case.source]),
        ("one", tables[stream_case.source][:1]),
    ):
        recorded_reads.clear()
        write_source_file(tmp_path / "inbox" / filename, stream_case.source, rows)
        input_paths = [
            tmp_path / "inbox",
            *(table_path(data_dir, table) for table in stream_case.fixed),
        ]
        options = batches.StreamOptions(str(tmp_path / "checkpoint"))
        stream_case.start(
            spark, *map(str, [*input_paths, tmp_path / "output"]), options
        ).awaitTermination()
    state_reads = [
        paths for paths in recorded_reads if paths and "/ranking/" not in paths[0]
    ]
    assert state_reads and all(
        len(paths) <= 2 and "bucket_of" in paths[0] for paths in state_reads
    )
