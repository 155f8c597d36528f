"""Community detection using a parallel Louvain method with refinement.

Each node moves to the neighbouring community with the highest modularity gain, and communities are
aggregated into the nodes of the next level (Lu, Halappanavar and Kalyanaraman, 2015). Once no more
communities merge, the process restarts at the user level from the current assignments. Every loop
runs until the measured modularity stops improving.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, make_valid_utf8, when

from kithstars.functions.lists import PAIR_COLUMNS
from kithstars.functions.numbers import hash_bucket
from kithstars.graph.friendships import FriendGraph
from kithstars.operators.components import (
    connected_components,
    resolve_component_labels,
)
from kithstars.operators.hot_keys import HotKeys, hot_keys
from kithstars.operators.joins import lookup
from kithstars.operators.neighbourhoods import Neighbourhoods
from kithstars.operators.relational import union_all
from kithstars.sources.scratch import ScratchTable, materialize, tidy

# Fraction of nodes allowed to move in one sweep. Simultaneous moves can cancel each other's gains,
# so the fraction is halved whenever a sweep fails to improve modularity.
INITIAL_MOVE_FRACTION = 0.7

ARC_COLUMNS = ["user_id", "friend_id"]


@tidy
def modularity_communities(graph: FriendGraph, tolerance: float = 0.001) -> DataFrame:
    """Find connected, high-modularity communities as ``(user_id, community_id, community_size)``.

    A gain below ``tolerance`` is treated as no improvement. Disconnected communities are split into
    their connected components, which can only increase modularity.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be positive")
    internal_edges = graph.friendships
    if graph.n_friendships:
        internal_edges = _CommunitySearch(graph, tolerance).friendships_inside()
    components = connected_components(graph.users, internal_edges)
    return components.toDF("user_id", "community_id", "community_size")


class _CommunitySearch:
    """Louvain modularity optimizer for a friend graph.

    Node tables hold ``user_id``, ``strength`` (weighted degree) and ``name`` (community label).
    """

    def __init__(self, graph: FriendGraph, tolerance: float):
        self._graph = graph
        self._tolerance = tolerance
        self._volume = 2.0 * graph.n_friendships
        self._sweeps = count()

    def friendships_inside(self) -> DataFrame:
        """Run community detection and return the intra-community edges."""
        arcs = self._graph.neighbours.withColumn("weight", lit(1).cast("long"))
        users = _init_singleton_communities(arcs)
        with _build_level(
            arcs, 2 * self._graph.n_friendships, users, self._graph.hot
        ) as friendships:
            labelled_arcs = _with_communities(
                friendships, self._run(friendships, users)
            )
            internal_edges = labelled_arcs.filter(
                "user_id < friend_id AND name = friend_name"
            )
            return materialize(internal_edges.select(*ARC_COLUMNS).toDF(*PAIR_COLUMNS))

    def _run(self, friendships: Neighbourhoods, users: ScratchTable) -> ScratchTable:
        while True:
            nodes, modularity = self._move_nodes(friendships, users)
            levels = [nodes]
            arcs = _aggregate_communities(friendships, nodes)
            while True:
                nodes = _init_singleton_communities(arcs.rows)
                prev_modularity = modularity
                hot_nodes = hot_keys(arcs.rows, "user_id")
                with _build_level(
                    arcs.rows, arcs.metrics["n"], nodes, hot_nodes
                ) as level:
                    nodes, modularity = self._move_nodes(level, nodes)
                    levels.append(nodes)
                    if modularity - prev_modularity < self._tolerance:
                        break
                    arcs = _aggregate_communities(level, nodes)
            relabelled = (
                levels[0]
                .rows.drop("name")
                .join(resolve_component_labels(levels), "user_id")
            )
            users = ScratchTable(relabelled, n=F.count("*"))
            if len(levels) == 2:
                return users

    def _move_nodes(
        self, arcs: Neighbourhoods, nodes: ScratchTable
    ) -> tuple[ScratchTable, float]:
        """Run one level's local moving phase and return the best assignment and its modularity."""
        best_nodes = None
        best_modularity = -1.0
        move_fraction = INITIAL_MOVE_FRACTION
        while True:
            updated_nodes = ScratchTable(
                self._sweep(arcs, nodes, move_fraction),
                n=F.count("*"),
                modularity=F.sum("modularity"),
                promised=F.sum("gain"),
            )
            if updated_nodes.metrics["modularity"] - best_modularity < self._tolerance:
                move_fraction /= 2
            if updated_nodes.metrics["modularity"] > best_modularity:
                best_nodes, nodes, best_modularity = (
                    nodes,
                    best_nodes,
                    updated_nodes.metrics["modularity"],
                )
            if nodes is not None:
                nodes.discard()
            if updated_nodes.metrics["promised"] * move_fraction < self._tolerance:
                updated_nodes.discard()
                return best_nodes, best_modularity
            nodes = updated_nodes

    def _sweep(
        self, arcs: Neighbourhoods, nodes: ScratchTable, move_fraction: float
    ) -> DataFrame:
        """Move a sampled fraction of the nodes to their best community in parallel.

        ``modularity`` is each node's contribution before the sweep, and ``gain`` is the increase
        its best move would produce.
        """
        n_nodes = nodes.metrics["n"]
        sweep_index = next(self._sweeps)
        assignments = nodes.rows.select("user_id", "strength", "name")
        totals = assignments.groupBy("name").agg(F.sum("strength").alias("total"))
        nodes_with_totals = lookup(
            assignments.drop("strength"), totals, "name", max_rows=n_nodes
        )
        arc_parts = arcs.with_both_ends(nodes_with_totals, n_nodes)
        candidate_moves = union_all(
            *[self._choices(part, sweep_index) for part in arc_parts]
        )

        sample_value = hash_bucket(1 << 30, lit(sweep_index), "user_id") / (1 << 30)
        should_move = expr("best.value > own") & (sample_value < move_fraction)
        if sweep_index % 2 == 0:
            # Singletons may only move to a higher (total, hash), so two cannot just swap labels.
            should_move &= expr(f"""total > strength OR best.total > total
                OR (best.total = total AND best.lot > xxhash64({sweep_index}, name))""")
        return candidate_moves.select(
            "user_id",
            "strength",
            when(should_move, col("best.option")).otherwise(col("name")).alias("name"),
            (col("surplus") / self._volume).alias("modularity"),
            (expr("2 * greatest(best.value - own, 0)") / self._volume).alias("gain"),
        )

    def _choices(self, arcs: DataFrame, sweep_index: int) -> DataFrame:
        """Score each node's current community (``own``) and its best alternative (``best``)."""
        node_columns = ["user_id", "block", "strength", "name", "total"]
        candidates = arcs.withColumnsRenamed(
            {"friend_name": "option", "friend_total": "its_total"}
        )
        community_weights = candidates.groupBy(
            *node_columns, "option", "its_total"
        ).agg(
            F.sum("weight").alias("weight"),
            expr("sum(IF(user_id = friend_id, 0, weight)) AS pull"),
        )
        strength_ratio_sql = f"strength / {self._volume}D"
        candidate_sql = f"""named_struct('value', pull - {strength_ratio_sql} * its_total,
            'lot', xxhash64({sweep_index}, option), 'option', option, 'total', its_total)"""
        return community_weights.groupBy(*node_columns).agg(
            expr(f"max(IF(option != name, {candidate_sql}, NULL)) AS best"),
            expr(
                f"sum(IF(option = name, pull, 0)) - {strength_ratio_sql} * (total - strength) AS own"
            ),
            expr(
                f"sum(IF(option = name, weight, 0)) - {strength_ratio_sql} * total AS surplus"
            ),
        )


def _init_singleton_communities(arcs: DataFrame) -> ScratchTable:
    strengths = arcs.groupBy("user_id").agg(F.sum("weight").alias("strength"))
    labelled_nodes = strengths.withColumn("name", make_valid_utf8("user_id"))
    return ScratchTable(labelled_nodes, n=F.count("*"))


def _build_level(
    arcs: DataFrame, n_arcs: int, nodes: ScratchTable, hot_nodes: HotKeys
) -> Neighbourhoods:
    """Build one level's neighbourhoods, adding the source node's ``strength`` to each arc."""
    strengths = nodes.rows.select("user_id", "strength")
    # Sweeps discard node tables, so materialize the strengths to keep lost partitions recomputable.
    enriched_arcs = lookup(
        arcs,
        materialize(strengths),
        "user_id",
        hot=hot_nodes,
        max_rows=nodes.metrics["n"],
    )
    return Neighbourhoods(enriched_arcs, n_arcs, hot_nodes)


def _with_communities(arcs: Neighbourhoods, nodes: ScratchTable) -> DataFrame:
    """Add the community labels of both endpoints as ``name`` and ``friend_name``."""
    return union_all(
        *arcs.with_both_ends(nodes.rows.select("user_id", "name"), nodes.metrics["n"])
    )


def _aggregate_communities(arcs: Neighbourhoods, nodes: ScratchTable) -> ScratchTable:
    """Collapse each community into one node and return the next level's weighted arcs."""
    community_arcs = (
        _with_communities(arcs, nodes)
        .groupBy("name", "friend_name")
        .agg(F.sum("weight"))
    )
    return ScratchTable(community_arcs.toDF(*ARC_COLUMNS, "weight"), n=F.count("*"))
