"""Tests for output sinks, intermediate tables and versioned tables."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kithstars.session import configured
from kithstars.sources import scratch, versioned
from kithstars.sources.paths import OutputOverlapsInput
from kithstars.sources.sinks import OutputSink
from kithstars.sources.versioned import VersionedTable
from tests.comparison import assert_same_rows, physical_plan
from tests.inputs import (
    make_dataframe,
    read_lines_by_file,
    read_output_lines,
    write_text_file,
)

SCHEMA = "key STRING, value BIGINT"


class TestOutput:
    @pytest.mark.parametrize(
        ("output", "source"),
        [
            ("{}/in", "{}/in"),
            ("file://{}/in/", "{}/elsewhere/../in"),
            ("{}/in", "{}/in/a.txt"),
            ("{}/in/result", "{}/in"),
            ("{}/link", "{}/in"),
            ("{}/in", "{}/i*/*.txt"),
        ],
    )
    def test_rejects_output_path_overlapping_input(
        self, spark, tmp_path, output, source
    ):
        write_text_file(tmp_path / "in" / "a.txt", ["a"])
        (tmp_path / "link").symlink_to(tmp_path / "in")
        with pytest.raises(OutputOverlapsInput):
            OutputSink(spark, output.format(tmp_path), [source.format(tmp_path)])

    def test_rejects_checkpoint_dir_as_output(self, spark, shared_folder):
        with pytest.raises(OutputOverlapsInput):
            OutputSink(spark, str(shared_folder), [])

    def test_tsv_is_unquoted_and_overwrites_existing_output(self, spark, tmp_path):
        write_text_file(tmp_path / "in2" / "part-earlier", ["earlier"])
        df = make_dataframe(spark, [(' "a", ', None), (None, 1)], SCHEMA)
        OutputSink(spark, str(tmp_path / "in2"), [str(tmp_path / "in")]).write_tsv(df)
        assert read_output_lines(tmp_path / "in2") == [' "a", \t', "\t1"]

    def test_partitioned_files_are_sorted_with_disjoint_keys(self, spark, tmp_path):
        rows = [(str(n % 23), n) for n in range(200)]
        OutputSink(spark, str(tmp_path), []).write_partitioned(
            make_dataframe(spark, rows, SCHEMA), ["key"], 3
        )
        keys_by_file = [
            [line.split("\t")[0] for line in lines]
            for lines in read_lines_by_file(tmp_path)
        ]
        assert 1 < len(keys_by_file) <= 3 and all(
            keys == sorted(keys) for keys in keys_by_file
        )
        assert sum(len(set(keys)) for keys in keys_by_file) == 23
        assert sorted(read_output_lines(tmp_path)) == sorted(
            f"{key}\t{value}" for key, value in rows
        )


class TestScratch:
    def test_scope_cleans_up_only_its_own_tables(self, spark, shared_folder):
        (shared_folder / "foreign").mkdir()
        unscoped_df = scratch.materialize(spark.range(3))
        with scratch.scratch_scope(spark):
            scoped_df = scratch.materialize(spark.range(3))
            assert all(str(shared_folder) in file for file in scoped_df.inputFiles())
            assert len(list(shared_folder.iterdir())) == 3
        assert len(list(shared_folder.iterdir())) == 2
        assert unscoped_df.count() == 3

    def test_staged_table_is_cleaned_up_on_failure(self, spark, shared_folder):
        with pytest.raises(KeyError), scratch.staged(spark.range(3)) as staged_df:
            assert staged_df.count() == 3
            raise KeyError
        assert not list(shared_folder.iterdir())

    def test_replace_retains_only_latest_state(self, spark, shared_folder):
        state = scratch.ScratchTable(spark.range(3))
        for _ in range(2):
            state = state.replace(
                state.rows.selectExpr("id * 2 AS id"), total=F.sum("id")
            )
        assert state.metrics == {"total": 12}
        assert list(shared_folder.iterdir()) == [Path(state.path)]

    @pytest.mark.parametrize(
        "master", ["yarn", "spark://host:7077", "k8s://https://host"]
    )
    def test_cluster_requires_checkpoint_dir(self, master):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_checkpoint_dir(self.unconfigured(master))

    def test_local_mode_defaults_to_temp_dir(self):
        assert scratch.get_checkpoint_dir(self.unconfigured("local[8]")).startswith(
            "file:"
        )

    @staticmethod
    def unconfigured(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)


class TestVersionedTable:
    @pytest.fixture
    def reopen(self, spark, tmp_path):
        return lambda: VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])

    @pytest.fixture
    def table(self, spark, reopen):
        reopen().create(make_dataframe(spark, [("a", 1), ("b", 2)], SCHEMA))
        return reopen()

    def test_read_applies_latest_change_per_key(self, spark, table):
        change_schema = f"{SCHEMA}, deleted BOOLEAN"
        table.upsert(
            make_dataframe(
                spark,
                [("a", None, True), ("b", 3, False), ("c", 4, False)],
                change_schema,
            )
        )
        table.upsert(
            make_dataframe(spark, [("a", 0, False), ("c", 9, True)], change_schema)
        )
        assert_same_rows(table.read(), [("a", 0), ("b", 3)])
        assert_same_rows(table.read(as_of=1), [("b", 3), ("c", 4)])
        assert_same_rows(table.read(as_of=-1), [])

    def test_key_lookup_prunes_buckets_in_every_version(self, spark, tmp_path):
        table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"], bucketed=True)
        table.create(make_dataframe(spark, [("a", 1), ("b", 2), ("c", 3)], SCHEMA))
        with configured(spark, {"spark.sql.shuffle.partitions": "128"}):
            table.upsert(make_dataframe(spark, [("b", 4)], SCHEMA))
        table.upsert(make_dataframe(spark, [], SCHEMA))
        result_df = table.read(only=make_dataframe(spark, [("a", 0), ("b", 0)], SCHEMA))
        assert (
            len(
                re.findall(r"PartitionFilters: \[.*bucket_of", physical_plan(result_df))
            )
            >= 2
        )
        assert_same_rows(result_df, [("a", 1), ("b", 4)])
        assert_same_rows(table.read(), [("a", 1), ("b", 4), ("c", 3)])

    def test_create_is_noop_when_table_exists(self, spark, table):
        table.create(make_dataframe(spark, [("z", 0)], SCHEMA))
        assert_same_rows(table.read(), [("a", 1), ("b", 2)])

    def test_uncommitted_version_is_ignored_and_overwritten(
        self, spark, tmp_path, table
    ):
        write_text_file(
            tmp_path / "0000000001-delta" / "part-0.parquet", ["cut off by a stop"]
        )
        assert_same_rows(table.read(), [("a", 1), ("b", 2)])
        table.upsert(make_dataframe(spark, [("b", 5)], SCHEMA))
        assert_same_rows(table.read(), [("a", 1), ("b", 5)])

    def test_only_latest_version_can_be_rewritten(self, spark, table):
        table.upsert(make_dataframe(spark, [("x", 1)], SCHEMA), version=1)
        table.upsert(make_dataframe(spark, [("y", 1)], SCHEMA), version=1)
        assert_same_rows(table.read(), [("a", 1), ("b", 2), ("y", 1)])
        with pytest.raises(ValueError, match="cannot take version 0"):
            table.upsert(make_dataframe(spark, [], SCHEMA), version=0)

    def test_compaction_preserves_versions_from_other_runs(
        self, spark, tmp_path, table, monkeypatch
    ):
        monkeypatch.setattr(versioned, "MAX_DELTAS", 1)
        for n in range(1, 5):
            table.upsert(make_dataframe(spark, [("b", n), (f"new{n % 2}", n)], SCHEMA))
        assert_same_rows(table.read(), [("a", 1), ("b", 4), ("new0", 4), ("new1", 3)])
        retained_versions = sorted(
            version_dir.name[9:] for version_dir in tmp_path.iterdir()
        )
        assert retained_versions == ["0-full", "2-full", "3-delta", "4-full"]


def test_cleanup_removes_intermediate_tables_not_backing_result(spark, shared_folder):
    @scratch.tidy
    def double_ids(df, fail):
        result_df = scratch.materialize(
            scratch.materialize(df).selectExpr("2 * id AS id")
        )
        if fail:
            raise InterruptedError
        return result_df

    input_df = scratch.materialize(spark.range(2))
    with pytest.raises(InterruptedError):
        double_ids(input_df, fail=True)
    assert len(list(shared_folder.iterdir())) == 1
    assert_same_rows(double_ids(input_df, fail=False), [(0,), (2,)])
    assert len(list(shared_folder.iterdir())) == 2
