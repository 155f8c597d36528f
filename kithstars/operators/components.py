"""Connected components by randomised contraction (after Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, xxhash64

from kithstars.functions.lists import (
    PAIR_COLUMNS,
    explode_both_directions,
    canonical_pair,
)
from kithstars.operators.hot_keys import HotKeys
from kithstars.operators.joins import lookup
from kithstars.operators.pairs import find_hot_users, lookup_both_users
from kithstars.operators.sizing import materialize_if_large
from kithstars.sources.scratch import ScratchTable, materialize, tidy


@tidy
def connected_components(users: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(user_id, component_id, component_size)``, identifying each component by its minimum user ID.

    In each iteration, every vertex selects its neighbour with the lowest hash. The vertex is then
    labelled with that neighbour or the one that neighbour selected, whichever has the lower hash,
    and vertices with the same label are merged. A star contracts in one iteration and a path
    shrinks by a constant factor, so the iteration count is logarithmic in the component's size,
    regardless of its diameter.

    Args:
        users: the distinct ``user_id`` values, including both endpoints of every edge.
        edges: undirected ``(user_a, user_b)`` rows that are cheap to read more than once.
    """
    label_tables: list[ScratchTable] = []
    remaining_edges = None
    while remaining_edges is None or remaining_edges.metrics["n"]:
        current_edges = (
            edges.select(*PAIR_COLUMNS)
            if remaining_edges is None
            else remaining_edges.rows
        )
        hot_keys = find_hot_users(current_edges, *PAIR_COLUMNS)
        label_tables.append(
            ScratchTable(
                _assign_labels(current_edges, hot_keys, seed=len(label_tables)),
                n=count("*"),
            )
        )
        write_edges = (
            ScratchTable if remaining_edges is None else remaining_edges.replace
        )
        remaining_edges = write_edges(
            _contract_edges(current_edges, label_tables[-1].rows, hot_keys),
            n=count("*"),
        )

    labelled_users = materialize(
        users.join(resolve_component_labels(label_tables), "user_id", "left").select(
            "user_id", coalesce("name", "user_id").alias("name")
        )
    )
    for table in (*label_tables, remaining_edges):
        table.discard()
    components = labelled_users.groupBy("name").agg(
        F.min("user_id").alias("component_id"), count("*").alias("component_size")
    )
    return lookup(labelled_users, materialize_if_large(components), "name").drop("name")


def resolve_component_labels(label_tables: list[ScratchTable]) -> DataFrame:
    """Resolve each user's final label across all iterations, joining the smallest tables first.

    Each table holds one iteration's ``(user_id, name)`` labels, with its row count in the metric ``n``.
    """
    final_labels = label_tables[-1].rows.select("user_id", "name")
    label_count = label_tables[-1].metrics["n"]
    for table in reversed(label_tables[:-1]):
        joined = lookup(
            table.rows,
            final_labels.toDF("name", "later"),
            "name",
            "left",
            max_rows=label_count,
        )
        final_labels = joined.select("user_id", coalesce("later", "name").alias("name"))
        label_count = table.metrics["n"]
    return final_labels


def _assign_labels(edges: DataFrame, hot_keys: HotKeys, seed: int) -> DataFrame:
    """Return a ``(user_id, name)`` label row for every vertex in ``edges``."""
    hashed_neighbour = struct(
        xxhash64(lit(seed), "user_b").alias("lot"), col("user_b").alias("name")
    )
    min_neighbours = (
        edges.select(explode_both_directions(*PAIR_COLUMNS))
        .groupBy("user_a")
        .agg(F.min(hashed_neighbour).alias("pick"))
    )
    min_neighbours = materialize_if_large(min_neighbours)
    candidate_labels = lookup(
        min_neighbours.selectExpr("user_a AS user_id", "pick", "pick.name AS picked"),
        min_neighbours.toDF("picked", "next_pick"),
        "picked",
        hot=hot_keys,
    )
    return candidate_labels.selectExpr("user_id", "least(pick, next_pick).name AS name")


def _contract_edges(
    edges: DataFrame, labels: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace edge endpoints with their labels, dropping self-loops and duplicate edges."""
    cross_label_edges = lookup_both_users(edges, labels, hot_keys).filter(
        "name_a != name_b"
    )
    return cross_label_edges.select(*canonical_pair("name_a", "name_b")).distinct()
