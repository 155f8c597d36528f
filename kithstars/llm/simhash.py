"""SimHash near-duplicate detection, using the anchors of a covering code as blocking keys."""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, floor, isnull, struct, when
from xxhash import xxh64_intdigest

from kithstars.functions.numbers import hash_bucket
from kithstars.llm.arrays import expand_ranges, to_python_values, slice_by_budget
from kithstars.llm.batches import (
    Columns,
    map_batches,
    align_batches_to_groups,
    with_computed_columns,
)
from kithstars.llm.covering_code import (
    ANCHORS_PER_HALF,
    HALF_BITS,
    N_ANCHORS,
    covering_code,
)
from kithstars.llm.documents import KEY_COLUMNS, document_key, text_or_empty
from kithstars.llm.linking import LINK_SCHEMA, smallest_reachable, build_spanning_stars
from kithstars.llm.tables import CompressedScratchTable
from kithstars.operators.joins import explode_range, lookup
from kithstars.operators.sizing import get_shuffle_partitions
from kithstars.sources.scratch import tidy

HASH_SEED = 42

# Approximate resident and visitor limits for the tiles that a skewed anchor is split into. Anchor
# sizes are estimated from 1 in LOAD_SAMPLING fingerprints; this affects tiling but never the links.
TILE_RESIDENTS = 4_096
TILE_VISITORS = 1_000_000
LOAD_SAMPLING = 64

# Batch sizes that bound per-task memory usage.
SHINGLES_PER_BATCH = 50_000
REPLICATION_BATCH_SIZE = 2_000
COMPARISONS_PER_BATCH = 1_000_000


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a ``fingerprint`` column with the SimHash of the full ``text`` as a signed 64-bit value.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A bit is set if it is
    set in more than half of the shingles' XXH64 hashes, so a tie gives 0. A text with fewer than
    ``shingle_words`` words is a single shingle. Null or blank text has fingerprint 0.
    """
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_computed_columns(docs, text_or_empty(), compute, "fingerprint BIGINT")


@tidy
def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, with no
    false negatives. ``component_id`` is the minimum ``doc_id`` in the connected component, and is
    null only if all of its ids are null. Exact duplicates share a fingerprint, which is searched
    only once. Empty input returns an empty result.
    """
    grouped = CompressedScratchTable(
        _group_near_duplicates(docs, shingle_words, max_distance).drop(*KEY_COLUMNS)
    ).rows
    component_ids = CompressedScratchTable(
        grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    ).rows
    return lookup(grouped, component_ids, "group").select(
        "doc_id", "fingerprint", "component_id"
    )


@tidy
def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``group_near_duplicates`` group.

    Null ids sort last. If rows tie, as exact duplicates do, only one is kept.
    """
    grouped = _group_near_duplicates(docs, shingle_words, max_distance)
    min_key = F.min(struct(isnull("doc_id"), *KEY_COLUMNS)).alias("first")
    canonical_keys = CompressedScratchTable(
        grouped.groupBy("group").agg(min_key).select("first.*").select(*KEY_COLUMNS)
    ).rows
    keyed = docs.select(*document_key(), struct("*").alias("row"))
    return (
        keyed.join(canonical_keys, KEY_COLUMNS, "left_semi")
        .dropDuplicates(KEY_COLUMNS)
        .select("row.*")
    )


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(node, root)`` edges with the same connected components as the near-duplicate graph.

    Each distinct ``fingerprint`` is indexed at the home anchor of each half (as a resident) and
    probes nearby anchors (as a visitor). Within each anchor, visitors are compared with residents
    on all 64 bits, and a spanning forest of the matches is emitted.
    """
    n_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    distinct = fingerprints.select("fingerprint").distinct().repartition(n_partitions)
    sample = fingerprints.select("fingerprint").filter(
        hash_bucket(LOAD_SAMPLING, "fingerprint") == 0
    )
    skewed_anchors = CompressedScratchTable(
        _find_skewed_anchors(_replicate_fingerprints(sample.distinct(), max_distance))
    ).rows
    replicas = lookup(
        _replicate_fingerprints(distinct, max_distance),
        skewed_anchors,
        "anchor",
        "left",
    ).fillna(1)

    is_resident = col("is_resident")
    n_own_blocks = when(is_resident, col("resident_blocks")).otherwise(
        col("visitor_blocks")
    )
    n_other_blocks = when(is_resident, col("visitor_blocks")).otherwise(
        col("resident_blocks")
    )
    own_block = hash_bucket(n_own_blocks, "anchor", "fingerprint")
    other_block = col("other")
    salt = when(is_resident, own_block * n_other_blocks + other_block).otherwise(
        other_block * n_own_blocks + own_block
    )
    tiled = replicas.withColumn("other", explode_range(n_other_blocks)).select(
        (salt * N_ANCHORS + col("anchor")).alias("tile"), "is_resident", "fingerprint"
    )
    partitioned = tiled.repartition(n_partitions, "tile").sortWithinPartitions("tile")
    return map_batches(
        partitioned,
        partial(_compare_fingerprints, max_distance=max_distance),
        LINK_SCHEMA,
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, fingerprint and ``group`` (its component's minimum fingerprint)."""
    keyed = docs.select(*document_key(), "doc_id", "text")
    fingerprints = CompressedScratchTable(
        with_fingerprints(keyed, shingle_words).drop("text")
    ).rows
    links = CompressedScratchTable(link_fingerprints(fingerprints, max_distance)).rows
    roots = smallest_reachable(links).toDF("fingerprint", "group")
    grouped = lookup(fingerprints, roots, "fingerprint", "left")
    return grouped.withColumn("group", coalesce("group", "fingerprint"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    majority_bits = np.zeros((len(texts), 64), dtype=bool)
    for row, text in enumerate(to_python_values(texts.cast(pa.large_binary()))):
        if words := text.lower().split():
            shifted = [words[shift:] for shift in range(min(shingle_words, len(words)))]
            hash_iter = map(
                xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
            )
            hashes = np.fromiter(hash_iter, "<u8")
            majority_bits[row] = _count_bits(hashes) > len(hashes) // 2
    return [np.packbits(majority_bits, bitorder="little").view("<i8")]


def _count_bits(hashes: np.ndarray) -> np.ndarray:
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        chunk = hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8)
        counts += (
            np.unpackbits(chunk, bitorder="little")
            .reshape(-1, 64)
            .sum(0, dtype=np.uint16)
        )
    return counts


def _replicate_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Emit each fingerprint as a resident of each half's home anchor and a visitor of nearby ones.

    A matching pair differs by at most ``max_distance // 2`` bits in one of its halves, so that is
    the search radius. The pair only needs one comparison for that half, which happens at the
    higher of its two home anchors.
    """

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        code = covering_code(max_distance // 2)
        for batch in batches:
            for start in range(0, len(batch), REPLICATION_BATCH_SIZE):
                values = (
                    batch["fingerprint"].slice(start, REPLICATION_BATCH_SIZE).to_numpy()
                )
                for halves, anchor_offset in (
                    (values, 0),
                    (values >> HALF_BITS, ANCHORS_PER_HALF),
                ):
                    row_indices, anchors = code.nearby(halves)
                    home_anchors = code.homes(halves)
                    should_probe = anchors >= home_anchors[row_indices]
                    yield anchor_offset + home_anchors, np.ones(
                        len(values), bool
                    ), values
                    yield anchor_offset + anchors[should_probe], np.zeros(
                        should_probe.sum(), bool
                    ), values[row_indices[should_probe]]

    schema = "anchor BIGINT, is_resident BOOLEAN, fingerprint BIGINT"
    return map_batches(fingerprints, replicate, schema)


def _find_skewed_anchors(sampled_replicas: DataFrame) -> DataFrame:
    def estimate_block_count(condition: Column, block_size: int) -> Column:
        return floor(count_if(condition) * LOAD_SAMPLING / block_size) + 1

    block_counts = sampled_replicas.groupBy("anchor").agg(
        estimate_block_count(col("is_resident"), TILE_RESIDENTS).alias(
            "resident_blocks"
        ),
        estimate_block_count(~col("is_resident"), TILE_VISITORS).alias(
            "visitor_blocks"
        ),
    )
    return block_counts.filter("resident_blocks > 1 OR visitor_blocks > 1")


def _compare_fingerprints(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[Columns]:
    for batch, _ in align_batches_to_groups(batches, ["tile"]):
        tiles = batch["tile"].to_numpy()
        values = batch["fingerprint"].to_numpy()
        is_resident = batch["is_resident"].to_numpy(zero_copy_only=False)
        residents = values[is_resident]
        visitors = values[~is_resident]
        visitor_tiles = tiles[~is_resident]
        visitor_starts = np.searchsorted(visitor_tiles, tiles[is_resident], "left")
        n_visitors = (
            np.searchsorted(visitor_tiles, tiles[is_resident], "right") - visitor_starts
        )
        nodes = roots = values[:0]
        for chunk in slice_by_budget(n_visitors, COMPARISONS_PER_BATCH):
            resident_indices, visitor_indices = expand_ranges(
                visitor_starts[chunk], n_visitors[chunk]
            )
            left = residents[chunk][resident_indices]
            right = visitors[visitor_indices]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            if (is_match := is_match & (left != right)).any():
                nodes, roots = build_spanning_stars(
                    np.r_[nodes, left[is_match]], np.r_[roots, right[is_match]]
                )
        yield nodes, roots
