"""Tests that joins and rankings match their plain equivalents and split hot keys across tasks."""

import math
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from kithstars.operators import joins, ranking, relational, substrings
from kithstars.operators.hot_keys import (
    PARTS_PER_TASK,
    HotKeys,
    hot_composite_keys,
    hot_keys,
)
from kithstars.operators.sizing import get_shuffle_partitions
from kithstars.sources.scratch import materialize
from tests.comparison import assert_same_rows, physical_plan, rows_of
from tests.inputs import make_dataframe


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so small shuffles are partitioned like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def get_max_partition_fraction(df):
    partition_sizes = [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
    return max(partition_sizes) / sum(partition_sizes)


def make_skewed_join_inputs(spark):
    left_rows = (
        [("hot", n % 9) for n in range(40)] + [(None, 1)] * 15 + [("unmatched", 1)] * 40
    )
    right_rows = [("hot", n % 5) for n in range(14)] + [
        (None, 2),
        ("cold", 3),
        ("unused", 4),
    ]
    return (
        make_dataframe(spark, [*left_rows, ("cold", 1)], "key STRING, x BIGINT"),
        make_dataframe(spark, right_rows, "key STRING, y BIGINT"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, huge, how):
    fact_df, dim_df = make_skewed_join_inputs(spark)
    salted_df = joins.lookup(fact_df, dim_df, "key", how)
    assert "_salt" in physical_plan(salted_df) and "SortMergeJoin" in physical_plan(
        salted_df
    )
    assert_same_rows(salted_df, rows_of(fact_df.join(dim_df, "key", how)))


def test_hot_composite_keys_match_full_fact_table_scan(spark, huge):
    rows = [("hub", "star")] * 20 + [("hub", "rare"), ("loner", "star")]
    fact_df = make_dataframe(spark, rows, "user STRING, item STRING")
    hot_keys_by_column = {
        column: hot_keys(fact_df, column) for column in fact_df.columns
    }
    [composite_key_row] = rows_of(
        hot_composite_keys(fact_df.distinct(), hot_keys_by_column).table
    )
    assert rows_of(hot_keys(fact_df, "user", "item").table) == [composite_key_row]


def test_salt_count_scales_with_frequency_for_thousands_of_hot_keys(
    spark, huge, monkeypatch
):
    monkeypatch.setattr("kithstars.operators.hot_keys.PARTS_PER_TASK", 1_000)
    fact_df = spark.range(2_000 * 24 + 1_200).selectExpr(
        "least(id div 24, 2000) AS key"
    )
    assert_same_rows(
        hot_keys(fact_df, "key").table.groupBy("_salts").count(), [(2, 2_000), (100, 1)]
    )


def test_salting_is_limited_by_shuffle_partition_count(spark, huge):
    fact_df = spark.range(2_000 * 24 + 24_000).selectExpr(
        "least(id div 24, 2000) AS key"
    )
    [(_, num_salts)] = rows_of(hot_keys(fact_df, "key").table)
    assert num_salts == math.ceil(PARTS_PER_TASK * get_shuffle_partitions(spark) / 3)


def test_tiled_join_applies_broadcast_semi_join_before_shuffle(spark):
    plan = physical_plan(joins.tiled_join(spark.range(10**9), spark.range(9), "id"))
    assert plan.index("- Exchange") < plan.index("BroadcastHashJoin LeftSemi")


def test_tiled_join_matches_plain_join(spark, huge):
    left_df, right_df = make_skewed_join_inputs(spark)
    assert_same_rows(
        joins.tiled_join(left_df, right_df, "key"),
        rows_of(left_df.join(right_df, "key")),
    )


def test_lookup_distributes_duplicate_rows_across_partitions(spark, huge, uncoalesced):
    duplicates_df = spark.range(0, 6400, numPartitions=64).selectExpr(
        "id div 6400 AS key"
    )
    assert (
        get_max_partition_fraction(
            joins.lookup(duplicates_df, spark.range(9).toDF("key"), "key")
        )
        < 0.4
    )


def test_tiled_join_distributes_single_key_across_partitions(spark, huge):
    df = spark.range(120).selectExpr("id div 120 AS key", "id")
    assert (
        get_max_partition_fraction(joins.tiled_join(df, df.toDF("key", "other"), "key"))
        < 0.25
    )


def test_lookup_broadcasts_dimension_only_within_threshold(spark):
    fact_df = spark.range(10**12)
    large_dim_df = spark.range(10**9)
    assert "BroadcastHashJoin" in physical_plan(
        joins.lookup(fact_df, spark.range(9), "id")
    )
    assert "Broadcast" not in physical_plan(
        joins.lookup(fact_df, large_dim_df, "id", hot=HotKeys())
    )
    size_hinted_df = joins.lookup(
        fact_df, large_dim_df.filter("id < 9"), "id", max_rows=9
    )
    assert "BroadcastHashJoin" in physical_plan(size_hinted_df)


@pytest.mark.parametrize("inline_needles", [0, 100])
def test_substring_join_matches_literally_with_or_without_inlining(
    spark, monkeypatch, inline_needles
):
    monkeypatch.setattr(substrings, "MAX_INLINE_NEEDLES", inline_needles)
    texts = [
        "",
        "a.c",
        "abc abc",
        "ABC",
        "line\nbreak \U0001d4b6 and more",
        "long prefix 1",
        None,
    ]
    search_terms = [
        "",
        ".",
        "abc",
        "abc",
        "%",
        "e\nb",
        "\U0001d4b6 and mo",
        "long prefix 2",
        None,
    ]
    result_df = substrings.join_containing(
        make_dataframe(spark, [(text,) for text in texts], "text STRING"),
        "text",
        make_dataframe(spark, [(term,) for term in search_terms], "needle STRING"),
        "needle",
    )
    expected = [
        (text, term)
        for text in texts[:-1]
        for term in search_terms[:-1]
        if term in text
    ]
    assert_same_rows(result_df.select("text", "needle"), expected)


def test_ranking_handles_ties_across_partitions(spark, uncoalesced):
    rng = random.Random(0)
    rows = [(str(n), rng.choice([5.0, 5.0, 4.5, rng.random()])) for n in range(300)]
    ranked_df = ranking.rank_all(
        make_dataframe(spark, rows, "key STRING, score DOUBLE"), "score", ["key"]
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    expected = [
        (
            key,
            score,
            row_number,
            1 + sum(other_score > score for _, other_score in rows),
        )
        for row_number, (key, score) in enumerate(sorted_rows, start=1)
    ]
    assert len(ranked_df.inputFiles()) > 1 and "SinglePartition" not in physical_plan(
        ranked_df
    )
    assert_same_rows(ranked_df, expected)


def test_sort_distributes_equal_keys_across_partitions(spark, uncoalesced):
    df = spark.range(0, 800, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, id, 400) AS key"
    )
    sorted_df = ranking.sort_by_key(df, ["key"])
    assert rows_of(sorted_df) == sorted(rows_of(df))
    rows_per_file_df = materialize(sorted_df).groupBy("_metadata.file_name").count()
    assert max(n for _, n in rows_per_file_df.collect()) < 300


def test_deduplicate_keeps_entire_max_row_with_nulls_lowest(spark):
    rows = [
        ("k", "a", "z"),
        ("k", "b", None),
        ("k", None, "zz"),
        ("j", None, "x"),
        ("j", "", None),
    ]
    df = make_dataframe(spark, rows, "key STRING, x STRING, y STRING")
    expected = [("k", "b", None), ("j", "", None)]
    assert_same_rows(relational.deduplicate_by_key(df, ["key"]), expected)


def test_row_numbering_splits_known_hot_key_across_partitions(spark, huge, uncoalesced):
    rows = [("hot", n) for n in range(400)] + [
        (f"cold{n % 40}", n // 40) for n in range(120)
    ]
    df = make_dataframe(spark, [*rows, (None, 0)], "key STRING, n BIGINT")
    numbered_df = ranking.number_rows_per_group(
        df, "key", ["n"], hot=hot_keys(df, "key")
    )
    rows_with_partition = rows_of(numbered_df.withColumn("task", spark_partition_id()))
    assert_same_rows(
        [row[:3] for row in rows_with_partition], [(key, n, n + 1) for key, n in rows]
    )
    assert (
        len(
            {
                partition_id
                for key, *_, partition_id in rows_with_partition
                if key == "hot"
            }
        )
        > 1
    )
