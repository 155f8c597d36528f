"""Near-duplicate detection for embeddings, using a binary-code prefilter and exact cosine checks.

Exact duplicates are removed first. Each distinct vector is then assigned to the cells of its
nearest random directions, and only vectors that share a cell are compared. Binary codes estimate
each inner product, and the exact value is computed only if the upper confidence bound reaches the
threshold. Each tile emits link counts and a spanning forest instead of every pair in a dense group.

Vectors within half the threshold angle of a pivot are all linked to each other. In an oversized
cell they form a *clique*: its internal links are counted without pairwise comparison, and its
members are compared only with vectors outside it.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from kithstars.functions.numbers import hash_bucket, is_finite
from kithstars.llm import binary_codes
from kithstars.llm.arrays import to_byte_buffers
from kithstars.llm.batches import (
    Columns,
    split_batches,
    map_batches,
    align_batches_to_groups,
)
from kithstars.llm.direction_cells import DirectionCells
from kithstars.llm.linking import smallest_reachable, build_spanning_stars
from kithstars.llm.tables import CompressedScratchTable
from kithstars.operators.joins import explode_range, lookup
from kithstars.operators.sizing import get_shuffle_partitions
from kithstars.sources.scratch import tidy

# Large cells are split into blocks of about this size. Each pair of blocks forms a tile.
BLOCK_VECTORS = 1_024

# Number of vector elements that a task encodes or multiplies per batch.
ELEMENTS_PER_BATCH = 1 << 15

CELL_COLUMNS = ["space", "cell"]
ENCODED_SCHEMA = (
    "node BIGINT, space BIGINT, copies BIGINT, vector {}, "
    "norm DOUBLE, code BINARY, factor DOUBLE, cells ARRAY<BIGINT>"
)


@tidy
def group_similar_vectors(
    vectors: DataFrame, threshold: float = 0.98, confidence: float = 4.0, seed: int = 0
) -> DataFrame:
    """Cluster near-duplicate vectors and return ``(vec_id, n_links, component_id, kept)`` per row.

    Two rows can be linked only if they have the same non-null label and embedding dimension.
    Embeddings that are null, empty or all zero, or that contain a null or non-finite value, are
    never linked. Otherwise, identical vectors are always linked, including duplicate rows. No pair
    below the threshold is linked, and recall is about 99% or higher for pairs at or above it.
    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if
    that is the row's own id. Empty input gives an empty result, and extra columns are ignored.

    Args:
        vectors: DataFrame with ``vec_id``, ``embedding`` and ``label`` columns.
        threshold: Minimum cosine similarity for a link, computed in double precision.
        confidence: Number of standard errors an estimate may fall below the threshold and still
            be checked exactly.
        seed: Random seed for the rotation and the directions.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    hashed = _with_digests(vectors)
    copies = count("*").alias("copies")
    distinct = (
        hashed.filter("digest IS NOT NULL")
        .groupBy("digest", "space", "vector")
        .agg(copies)
    )
    nodes = CompressedScratchTable(
        distinct.withColumn("node", monotonically_increasing_id())
    ).rows

    max_space_size = nodes.groupBy("space").count().agg(F.max("count")).first()[0] or 1
    encode = partial(
        _encode_vectors, cells=DirectionCells.sized_for(max_space_size, threshold, seed)
    )
    schema = ENCODED_SCHEMA.format(nodes.schema["vector"].dataType.simpleString())
    encoded = CompressedScratchTable(
        map_batches(nodes.drop("digest"), encode, schema)
    ).rows
    encoded = _with_cliques(encoded, threshold)
    compare = partial(
        _compare_tiles, threshold=threshold, confidence=confidence, seed=seed
    )
    matches = map_batches(
        _assign_tiles(encoded), compare, "node BIGINT, root BIGINT, n_linked BIGINT"
    )
    pivot_links = encoded.filter("node != clique").selectExpr("node", "clique", "0L")
    matches = CompressedScratchTable(matches.union(pivot_links)).rows

    roots = smallest_reachable(matches)
    link_counts = matches.groupBy("node").agg(F.sum("n_linked").alias("n_linked"))
    clique_sizes = encoded.groupBy("clique").agg(F.sum("copies").alias("n_clique"))
    components = (
        lookup(encoded.select("node", "clique"), clique_sizes, "clique")
        .join(nodes.select("node", "digest"), "node")
        .join(link_counts, "node", "left")
        .join(roots, "node", "left")
        .withColumn("n_links", expr("n_clique - 1 + coalesce(n_linked, 0)"))
        .filter("n_links > 0")
        .select("digest", "n_links", coalesce("root", "node").alias("root"))
    )
    return _build_dedup_report(hashed, CompressedScratchTable(components).rows)


def _build_dedup_report(hashed: DataFrame, components: DataFrame) -> DataFrame:
    """Join link counts to the rows by digest, and label each component with its smallest id."""
    members = lookup(hashed.select("vec_id", "digest"), components, "digest", "left")
    members = CompressedScratchTable(members.drop("digest")).rows
    component_ids = (
        members.filter("root IS NOT NULL")
        .groupBy("root")
        .agg(F.min("vec_id").alias("name"))
    )
    return lookup(
        members, CompressedScratchTable(component_ids).rows, "root", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(name, vec_id) AS component_id",
        "vec_id <=> coalesce(name, vec_id) AS kept",
    )


def _with_digests(vectors: DataFrame) -> DataFrame:
    """Add ``space``, a hash of label and dimension, and a content ``digest`` for valid rows."""
    vector = col("embedding")
    all_finite = forall(vector, lambda x: coalesce(is_finite(x), lit(False)))
    is_valid = isnotnull("label") & all_finite & exists(vector, lambda x: x != 0)
    digest = struct(
        *[xxhash64(lit(salt), "label", vector).alias(salt) for salt in "ab"]
    )
    return vectors.select(
        "vec_id",
        vector.alias("vector"),
        xxhash64("label", size(vector)).alias("space"),
        when(is_valid, digest).alias("digest"),
    )


def _with_cliques(encoded: DataFrame, threshold: float) -> DataFrame:
    """Add ``clique``: the first pivot in range among a vector's cells, or else its own node id."""
    exploded = encoded.withColumn("cell", explode("cells"))
    cell_stats = exploded.groupBy(*CELL_COLUMNS).agg(
        count("*").alias("n"), min_by("node", xxhash64("node")).alias("node")
    )
    oversized_cells = CompressedScratchTable(
        cell_stats.filter(col("n") > BLOCK_VECTORS), n=count("*")
    )
    if not oversized_cells.metrics["n"]:
        return encoded.withColumn("clique", col("node"))
    pivots = oversized_cells.rows.join(
        encoded.select("node", "vector", "norm"), "node"
    ).selectExpr(
        *CELL_COLUMNS, "node AS clique", "transform(vector, x -> x / norm) AS pivot"
    )
    pivots = CompressedScratchTable(pivots).rows
    products = "zip_with(vector, pivot, (a, b) -> a * b)"
    cosine = expr(f"aggregate({products}, 0D, (sum, x) -> sum + x) / norm")
    near_pivot = lookup(exploded, pivots, CELL_COLUMNS).filter(
        cosine > math.sqrt((1 + threshold) / 2) + 1e-12
    )
    assignments = near_pivot.groupBy("node").agg(
        min_by("clique", xxhash64("clique")).alias("clique")
    )
    joined = encoded.join(CompressedScratchTable(assignments).rows, "node", "left")
    return CompressedScratchTable(
        joined.withColumn("clique", coalesce("clique", "node"))
    ).rows


def _assign_tiles(encoded: DataFrame) -> DataFrame:
    """Replicate each vector to its block's tiles in every cell, then partition and sort by tile.

    The largest clique of an oversized cell goes in the last blocks, which are never paired with
    each other.
    """
    exploded = encoded.withColumn("cell", explode("cells"))
    cell_stats = (
        exploded.groupBy(*CELL_COLUMNS, "clique")
        .count()
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.sum("count").alias("n"), F.max(struct("count", "clique")).alias("largest")
        )
    )
    oversized_cells = cell_stats.filter(col("n") > BLOCK_VECTORS).selectExpr(
        *CELL_COLUMNS,
        "largest.clique AS inner_clique",
        f"ceil(largest.count / {BLOCK_VECTORS}) AS n_inner",
        f"ceil((n - largest.count) / {BLOCK_VECTORS}) AS n_outer",
    )
    with_block_counts = lookup(
        exploded, CompressedScratchTable(oversized_cells).rows, CELL_COLUMNS, "left"
    )
    is_inner = expr("clique = inner_clique")
    n_inner = col("n_inner")
    n_outer = col("n_outer")
    inner_block = when(is_inner, n_outer + hash_bucket(n_inner, "node"))
    tile_keys = [*CELL_COLUMNS, "low_block", "high_block"]
    return (
        with_block_counts.fillna({"n_inner": 0, "n_outer": 1})
        .filter(n_outer > 0)
        .withColumn("block", inner_block.otherwise(hash_bucket(n_outer, "node")))
        .withColumn(
            "other", explode_range(when(is_inner, n_outer).otherwise(n_outer + n_inner))
        )
        .withColumn("low_block", least("block", "other"))
        .withColumn("high_block", greatest("block", "other"))
        .drop("inner_clique", "n_inner", "n_outer", "other")
        .repartition(get_shuffle_partitions(encoded.sparkSession), *tile_keys)
        .sortWithinPartitions(*tile_keys, "block", "node")
    )


def _encode_vectors(
    batches: Iterator[pa.RecordBatch], cells: DirectionCells
) -> Iterator[Columns]:
    for chunk in split_batches(batches, "vector", budget=ELEMENTS_PER_BATCH):
        dimensions = pc.list_value_length(chunk["vector"])
        for dimension in dimensions.unique():
            batch = chunk.filter(pc.equal(dimensions, dimension))
            vectors = _to_matrix(batch["vector"])
            norms = np.hypot.reduce(np.abs(vectors), axis=1)
            unit_vectors = vectors / norms[:, None]
            codes, factors = binary_codes.encode(unit_vectors, cells.seed)
            yield (
                *batch.select(["node", "space", "copies", "vector"]).columns,
                norms,
                list(map(bytes, codes)),
                factors,
                cells.of(unit_vectors),
            )


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1).astype(np.float64)


def _to_unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    return _to_matrix(batch["vector"]) / batch["norm"].to_numpy()[:, None]


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float, confidence: float, seed: int
) -> Iterator[Columns]:
    """Yield each linked node with its smallest reachable node and link count within each tile."""
    for batch, offsets in align_batches_to_groups(
        batches, [*CELL_COLUMNS, "low_block", "high_block"]
    ):
        for start, stop in zip(offsets, offsets[1:]):
            tile = batch[start:stop]
            left = tile.filter(pc.equal(tile["block"], tile["low_block"]))
            right = tile.filter(pc.equal(tile["block"], tile["high_block"]))
            if len(tile) < 2 or not len(left) or not len(right):
                continue
            src, dst = _find_linked_pairs(left, right, threshold, confidence, seed)
            dst += len(tile) - len(right)
            src, dst = src[src < dst], dst[src < dst]
            if len(src):
                nodes = tile["node"].to_numpy()
                copies = tile["copies"].to_numpy()
                n_linked = np.zeros(len(tile), np.int64)
                roots = np.arange(len(tile))
                np.add.at(n_linked, src, copies[dst])
                np.add.at(n_linked, dst, copies[src])
                roots.put(*build_spanning_stars(src, dst))
                is_linked = n_linked > 0
                yield nodes[is_linked], nodes[roots[is_linked]], n_linked[is_linked]


def _find_linked_pairs(
    left: pa.RecordBatch,
    right: pa.RecordBatch,
    threshold: float,
    confidence: float,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of linked pairs, skipping those sharing a clique or earlier cell."""
    codes = to_byte_buffers(left["code"])[0].reshape(len(left), -1)
    right_vectors = _to_unit_vectors(right)
    estimates, errors = binary_codes.estimate_inner_products(
        codes, left["factor"].to_numpy(), right_vectors, seed
    )
    is_candidate = estimates + confidence * errors >= threshold
    is_candidate &= left["clique"].to_numpy()[:, None] != right["clique"].to_numpy()
    rows = np.flatnonzero(is_candidate.any(axis=1))
    columns = np.flatnonzero(is_candidate.any(axis=0))
    if not len(rows):
        return rows, columns

    left, right = left.take(rows), right.take(columns)
    left_idx, right_idx = np.nonzero(
        is_candidate[np.ix_(rows, columns)] & ~_shares_earlier_cell(left, right)
    )
    is_linked = (
        compute_exact_cosines(
            _to_unit_vectors(left), right_vectors, left_idx, columns[right_idx]
        )
        >= threshold
    )
    return rows[left_idx[is_linked]], columns[right_idx[is_linked]]


def compute_exact_cosines(
    left_vectors: np.ndarray,
    right_vectors: np.ndarray,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
) -> np.ndarray:
    """Compute double-precision inner products for only the indexed pairs of unit vectors."""
    cosines = np.empty(len(left_idx))
    chunk_size = max(1, ELEMENTS_PER_BATCH // left_vectors.shape[1])
    for start in range(0, len(left_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        cosines[chunk] = np.einsum(
            "ij,ij->i", left_vectors[left_idx[chunk]], right_vectors[right_idx[chunk]]
        )
    return cosines


def _shares_earlier_cell(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the pairs that share a cell with a lower id than the current cell."""
    cell_lists = pa.concat_arrays([left["cells"], right["cells"]])
    row_idx = pc.list_parent_indices(cell_lists).to_numpy()
    cells = cell_lists.flatten().to_numpy()
    is_earlier = cells < left["cell"][0].as_py()
    distinct_cells, cell_idx = np.unique(cells[is_earlier], return_inverse=True)
    membership = np.zeros((len(cell_lists), len(distinct_cells)), np.float32)
    membership[row_idx[is_earlier], cell_idx] = 1
    return membership[: len(left)] @ membership[len(left) :].T > 0
