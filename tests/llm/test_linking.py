"""Test connected components, both within a task and across tasks."""

import numpy as np

from kithstars.llm.linking import LINK_SCHEMA, smallest_reachable, build_spanning_stars
from kithstars.sources.scratch import materialize
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpus import table
from tests.plans import count_operators, recorded_plans


def test_spanning_stars_compress_long_paths():
    path = np.random.default_rng(0).permutation(1_000)
    nodes, roots = build_spanning_stars(path[:-1], path[1:])
    assert nodes.tolist() == list(range(1, 1_000)) and not roots.any()


def test_finds_chain_and_star_components_without_coalescing_edges(spark, any_scale):
    chain = [(node + 1, node) for node in range(-100, 100)]
    star = [(node, 700) for node in range(500, 900)]
    edges_df = materialize(
        table(spark, chain + 2 * star + [(2**63 - 1, 2**63 - 1)], LINK_SCHEMA)
    )
    with recorded_plans() as plans:
        result_df = smallest_reachable(edges_df)
    expected = [(node, -100) for node in range(-99, 101)]
    assert_same_rows(result_df, expected + [(node, 500) for node in range(501, 900)])
    assert not count_operators(plans, "Coalesce") and "SinglePartition" not in "".join(
        plans
    )


def test_empty_edge_list_returns_no_rows(spark):
    assert rows_of(smallest_reachable(table(spark, [], LINK_SCHEMA))) == []
