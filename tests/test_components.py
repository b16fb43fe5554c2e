"""Test connected components against a label propagation reference implementation."""

import random

import pytest

from moodtape.operators.components import MAX_CORE_EDGES, find_connected_components
from tests.support import assert_same_rows


def reference_connected_components(edges: list[tuple]) -> list[tuple]:
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return [(node, root) for node, root in roots.items() if node != root]


@pytest.mark.parametrize("max_core_edges", [0, 30, MAX_CORE_EDGES])
def test_result_is_independent_of_max_core_edges(spark, max_core_edges):
    rng = random.Random(1)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(110)]
    edges += [(1000, leaf) for leaf in range(950, 1050)] + edges[:10]
    edges_df = spark.createDataFrame(edges, "a int, b int")
    assert_same_rows(
        find_connected_components(edges_df, "a", "b", max_core_edges),
        reference_connected_components(edges),
    )


def test_ignores_self_loops_and_null_endpoints(spark):
    edges_df = spark.createDataFrame(
        [("a", "a"), ("b", None), (None, None)], "a string, b string"
    )
    assert find_connected_components(edges_df, "a", "b").isEmpty()
