"""Exact substring deduplication using run-length indexes over shards of the corpus.

A full corpus is too large to index on one machine, so it is partitioned such that identical byte
windows are always assigned to the same shard:

1. Split texts into segments with content-defined seeds. A segment with a unique seed contains no
   repeat, so its bytes are never sent to an index.
2. Assign each repeated seed a shard key derived from one of its locations. Most segments of a
   duplicated text then share a shard, where they are merged back into *passages*.
3. Build a run-length index for each shard and use its matching statistics to find long matches.
   At most two copies of a passage are indexed, which is enough to detect the repeat.
4. Recursively repartition shards that are too large for one index, using longer seeds. The final
   pass uses whole windows as seeds. Each shard then holds only short passages for the windows in
   one short range of text, so its size is bounded regardless of how many texts share them.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    inline,
    least,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from kithstars.llm.arrays import (
    to_byte_buffers,
    lengths_to_offsets,
    find_run_starts,
    slice_by_budget,
)
from kithstars.llm.batches import (
    Columns,
    split_batches,
    map_batches,
    align_batches_to_groups,
)
from kithstars.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    document_key,
    let,
    text_or_empty,
    with_findings,
)
from kithstars.llm.minimizers import split_into_segments
from kithstars.llm.run_length_index import RunLengthIndex
from kithstars.llm.tables import CompressedScratchTable
from kithstars.operators.joins import lookup
from kithstars.operators.sizing import get_shuffle_partitions
from kithstars.sources.scratch import tidy

# Approximate maximum number of windows per passage.
PASSAGE_WINDOWS = 2_048

# Small shards share an index of about INDEX_BYTES. Shards above MAX_SHARD_BYTES are repartitioned.
INDEX_BYTES = 1 << 19
MAX_SHARD_BYTES = 1 << 21

SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


class _ShardingConfig(NamedTuple):
    """Settings for assigning windows to shards in one pass.

    Attributes:
        seed_length: seed length in bytes.
        stretch: number of consecutive window positions in a text that map to one shard key.
        passage_windows: number of windows after which a passage is split.
    """

    seed_length: int
    stretch: int
    passage_windows: int


@tidy
def remove_repeated_passages(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Remove every byte covered by a duplicate substring of at least ``min_length`` bytes.

    Texts are processed in full as UTF-8. Occurrences may be in the same document and may overlap,
    but never cross a document boundary. All occurrences are removed, including the first, so
    duplicate rows all have their text removed. Null, empty and short texts have nothing removed,
    and an empty input produces an empty result.

    Returns:
        ``docs`` with ``removed_spans`` (the maximal removed ranges, as ascending byte offsets),
        ``kept_bytes`` (exactly the remaining bytes) and ``kept_text`` (the remaining text, without
        partial characters at span boundaries).
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    third_length = -(-min_length // 3)
    sharding_configs = [
        _ShardingConfig(third_length, PASSAGE_WINDOWS, PASSAGE_WINDOWS),
        _ShardingConfig(-(-2 * min_length // 3), 1, PASSAGE_WINDOWS),
        # Keep adjacent windows in one shard to avoid extracting a full copy of each window's bytes.
        _ShardingConfig(min_length, third_length, third_length),
    ]
    data = text_or_empty().cast("binary")
    matches_df = _find_long_matches(
        docs.select(*document_key(), data.alias("data")), min_length, sharding_configs
    )

    def build_output_columns(findings: Column) -> dict[str, Column]:
        spans = findings["spans"]
        return {
            "removed_spans": coalesce(spans, array().cast(SPANS_TYPE)),
            "kept_bytes": _remove_spans(data, spans, whole_characters=False).cast(
                "binary"
            ),
            "kept_text": _remove_spans(data, spans, whole_characters=True),
        }

    return with_findings(
        docs,
        CompressedScratchTable(_merge_overlapping_ranges(matches_df)).rows,
        build_output_columns,
    )


def _find_long_matches(
    texts: DataFrame, window: int, sharding_configs: Sequence[_ShardingConfig]
) -> DataFrame:
    """Return ``(*KEY_COLUMNS, start, end)`` ranges covering all repeats in the ``data`` column."""
    passages_df = _find_candidate_passages(texts, window, sharding_configs[0])
    capped_count = least(count("*"), lit(2)).alias("n_witnesses")
    distinct_df = CompressedScratchTable(
        passages_df.groupBy("shard", "digest", "data").agg(capped_count)
    ).rows

    shard_sizes_df = distinct_df.groupBy("shard").agg(
        expr("sum(length(data) * n_witnesses) AS n_bytes")
    )
    oversized_df = shard_sizes_df.filter(
        (col("n_bytes") > MAX_SHARD_BYTES) & lit(len(sharding_configs) > 1)
    )
    oversized_table = CompressedScratchTable(oversized_df.select("shard"), n=count("*"))
    join_oversized = partial(
        lookup,
        distinct_df,
        oversized_table.rows,
        "shard",
        max_rows=oversized_table.metrics["n"],
    )

    shards_df = join_oversized("left_anti").repartition(
        get_shuffle_partitions(texts.sparkSession), "shard"
    )
    matches_df = map_batches(
        shards_df.sortWithinPartitions("shard"),
        partial(_find_shard_matches, window=window),
        "shard BIGINT, digest BIGINT, low BIGINT, high BIGINT",
    )
    if oversized_table.metrics["n"]:
        copies = explode(array_repeat("data", col("n_witnesses").cast("int")))
        remaining_df = CompressedScratchTable(
            join_oversized("left_semi").select("shard", "digest", copies)
        ).rows
        matches_df = matches_df.union(
            _find_long_matches(
                remaining_df.toDF(*KEY_COLUMNS, "data"), window, sharding_configs[1:]
            )
        )
    joined_df = lookup(
        passages_df.drop("data"),
        CompressedScratchTable(matches_df).rows,
        ["shard", "digest"],
    )
    return joined_df.selectExpr(
        *KEY_COLUMNS, "start + low AS start", "start + high AS end"
    )


@tidy
def _find_candidate_passages(
    texts: DataFrame, window: int, dealing: _ShardingConfig
) -> DataFrame:
    """Return ``(*KEY_COLUMNS, start, shard, digest, data)``, covering each candidate window once."""
    segment_batches = partial(
        _segment_texts, window=window, seed_length=dealing.seed_length
    )
    schema = f"{KEY_SCHEMA}, start INT, n_windows INT, seed BIGINT, recurs BOOLEAN"
    segments_table = CompressedScratchTable(map_batches(texts, segment_batches, schema))

    location_hash = xxhash64(*KEY_COLUMNS, floor(col("start") / dealing.stretch))
    seeds_df = segments_table.rows.groupBy("seed").agg(
        expr("sum(IF(recurs, 2, 1)) AS n"), F.min(location_hash).alias("shard")
    )
    repeated_seeds_df = CompressedScratchTable(seeds_df.filter("n > 1").drop("n")).rows
    sharded_df = (
        lookup(segments_table.rows.drop("recurs"), repeated_seeds_df, "seed")
        .repartition(*KEY_COLUMNS)
        .distinct()
    )

    # Gaps and islands: segment end minus the running total is constant across contiguous segments.
    running_total = F.sum("n_windows").over(
        Window.partitionBy(*KEY_COLUMNS, "shard").orderBy("start")
    )
    ranges_df = (
        sharded_df.withColumn(
            "skipped", col("start") + col("n_windows") - running_total
        )
        .groupBy(
            *KEY_COLUMNS,
            "shard",
            "skipped",
            floor(col("start") / dealing.passage_windows),
        )
        .agg(
            F.min("start").alias("start"),
            (F.sum("n_windows") + window - 1).alias("length"),
        )
        .groupBy(*KEY_COLUMNS)
        .agg(collect_list(struct("start", "length", "shard")).alias("wanted"))
    )

    def extract_passages(data: Column) -> Column:
        return transform(
            "wanted",
            lambda p: p.withField("data", substring(data, p["start"] + 1, p["length"])),
        )

    passages_df = texts.join(ranges_df, KEY_COLUMNS).select(
        *KEY_COLUMNS, inline(let(col("data"), extract_passages))
    )
    return CompressedScratchTable(
        passages_df.withColumn("digest", xxhash64("data")).drop("length")
    ).rows


def _segment_texts(
    batches: Iterator[pa.RecordBatch], window: int, seed_length: int
) -> Iterator[Columns]:
    for batch in split_batches(batches, "data"):
        row_indices, *segments = split_into_segments(
            *to_byte_buffers(batch["data"]), window, seed_length
        )
        yield *batch.select(KEY_COLUMNS).take(row_indices).columns, *segments


def _find_shard_matches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[Columns]:
    """Index complete shards and yield a range for each run of positions that start a long match."""
    for batch, shard_offsets in align_batches_to_groups(
        split_batches(batches, "data"), ["shard"]
    ):
        n_copies = batch["n_witnesses"].to_numpy()
        byte_offsets = lengths_to_offsets(
            np.diff(to_byte_buffers(batch["data"])[1]) * n_copies
        )
        for shard_slice in slice_by_budget(
            np.diff(byte_offsets[shard_offsets]), INDEX_BYTES
        ):
            rows = np.arange(
                shard_offsets[shard_slice.start], shard_offsets[shard_slice.stop]
            )
            rows = np.repeat(rows, n_copies[rows])
            data, offsets = to_byte_buffers(batch["data"].take(rows))
            match_starts = np.flatnonzero(
                RunLengthIndex(data, offsets).matching_statistics() >= window
            )

            passage_indices = np.repeat(np.arange(len(rows)), np.diff(offsets))[
                match_starts
            ]
            run_starts = find_run_starts(
                passage_indices, match_starts - np.arange(len(match_starts))
            )
            starts = match_starts[run_starts] - offsets[passage_indices[run_starts]]
            ends = starts + np.diff(run_starts, append=len(match_starts)) + window - 1
            matched_rows, starts, ends = np.unique(
                [rows[passage_indices[run_starts]], starts, ends], axis=1
            )
            yield *batch.select(["shard", "digest"]).take(
                matched_rows
            ).columns, starts, ends


def _merge_overlapping_ranges(ranges_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into a sorted ``spans`` array."""
    window_spec = Window.partitionBy(*KEY_COLUMNS).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = when(previous_max_end >= col("start"), 0).otherwise(1)
    merged_df = (
        ranges_df.withColumn("opens", is_new_span)
        .withColumn("span", F.sum("opens").over(window_spec))
        .groupBy(*KEY_COLUMNS, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    spans = sort_array(collect_list(struct("start", "end")))
    return merged_df.groupBy(*KEY_COLUMNS).agg(spans.alias("spans"))


def _remove_spans(data: Column, spans: Column, whole_characters: bool) -> Column:
    """Concatenate the bytes outside ``spans`` as a string, optionally dropping split characters."""

    def align_offset(data: Column, offset: Column, direction: int) -> Column:
        if not whole_characters:
            return offset
        candidate_offsets = sequence(offset, offset + 3 * direction)
        return get(
            F.filter(candidate_offsets, lambda pos: ~_is_continuation_byte(data, pos)),
            0,
        )

    def join_gaps(data: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            start = align_offset(data, start, 1)
            end = align_offset(data, end, -1)
            return substring(data, start + 1, end - start).cast("string")

        gap_starts = array_prepend(spans["end"], lit(0).cast("long"))
        gap_ends = array_append(spans["start"], length(data).cast("long"))
        return array_join(zip_with(gap_starts, gap_ends, extract_gap), "")

    return when(spans.isNull(), data.cast("string")).otherwise(let(data, join_gaps))


def _is_continuation_byte(data: Column, offset: Column) -> Column:
    return substring(data, offset + 1, 1).between(lit(b"\x80"), lit(b"\xbf"))
