"""Connected components over links between near duplicates."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode

from kithstars.llm.tables import CompressedScratchTable
from kithstars.operators.components import connected_components
from kithstars.sources.scratch import tidy

LINK_SCHEMA = "node BIGINT, root BIGINT"


def build_spanning_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to its root, the smallest node in its component.

    The result preserves connectivity and has fewer edges than nodes, however dense the input is.
    """
    nodes, node_idx = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = node_idx.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots][is_non_root]


@tidy
def smallest_reachable(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each node that is not the smallest in its connected component.

    ``links`` should already be materialised. Edges are contracted in distributed passes even for
    small inputs, so no task holds a whole component. Duplicate edges and self-loops have no effect.
    """
    edges = links.filter("node != root").selectExpr("node AS user_a", "root AS user_b")
    nodes = edges.select(explode(array(*edges.columns)).alias("user_id")).distinct()
    roots = connected_components(nodes, edges).selectExpr(
        "user_id AS node", "component_id AS root"
    )
    return CompressedScratchTable(roots.filter("node != root")).rows
