"""Connected components by star contraction.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The edge count
never grows, and the number of iterations is logarithmic in the length of the longest path.

After the first few iterations nearly every edge ends in a leaf. The remaining edges form the core,
and further iterations would shuffle every edge just to update those few. Once the core's edge count
is small enough, it is resolved with union-find in a single task, and the leaves are relabelled with
a broadcast join to avoid a shuffle.
"""

from collections.abc import Iterator
from itertools import cycle

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtape.cluster import register_module_by_value
from moodtape.operators.joins import salted_join
from moodtape.sources import scratch

register_module_by_value(__name__)

MAX_CORE_EDGES = 10_000


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = F.array(
        F.struct(F.col("high").alias("node"), F.col("low").alias("neighbour")),
        F.struct(F.col("low").alias("node"), F.col("high").alias("neighbour")),
    )
    return edges.select(F.inline(both_directions))


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Compute each node's degree, edge count to smaller nodes, and minimum neighbour (or itself)."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    return by_node.agg(
        F.count("*").alias("degree"),
        F.count_if(F.col("neighbour") < F.col("node")).alias("n_lesser"),
        F.least(F.min("neighbour"), "node").alias("least"),
    )


def _with_min_neighbour(
    edges: DataFrame, nodes: DataFrame, join_key: str, salt_key: str
) -> DataFrame:
    """Add the `join_key` node's neighbourhood minimum, salting to handle high-degree node skew."""
    min_neighbours = nodes.select(F.col("node").alias(join_key), "least")
    return salted_join(
        edges,
        min_neighbours,
        join_key,
        sizes=nodes.select("node", "degree"),
        salt_by=salt_key,
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    return _with_min_neighbour(edges, nodes, "low", "high").select("high", "least")


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    source_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return _with_min_neighbour(edges, nodes, "high", "low").select(source_node, "least")


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on a partition, mapping each non-root node to its component's minimum node."""
    parents, schema = {}, None

    def find_root(node: object) -> object:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    for batch in batches:
        schema = batch.schema
        for endpoints in zip(*batch.to_pydict().values()):
            low, high = sorted(map(find_root, endpoints))
            if low != high:
                parents[high] = low
    if nodes := list(parents):
        yield pa.record_batch(
            [nodes, [find_root(node) for node in nodes]], schema=schema
        )


def _finished(
    edges: DataFrame, core_nodes: DataFrame, materialize: scratch.Materializer
) -> DataFrame:
    """Contract the edges from `core_nodes` to smaller nodes in one task, then relabel the leaves.

    The number of these edges bounds the size of both broadcasts.
    """
    core_keys = F.broadcast(core_nodes.select(F.col("node").alias("high")))
    core_edges = edges.join(core_keys, "high", "left_semi").repartition(1)
    contracted_edges = materialize(
        core_edges.mapInArrow(_contract_local_components, edges.schema)
    )
    leaf_edges = edges.join(core_keys, "high", "left_anti")
    leaves_with_root = leaf_edges.join(
        F.broadcast(contracted_edges.toDF("low", "root")), "low", "left"
    )
    return leaves_with_root.select(
        "high", F.coalesce("root", "low").alias("low")
    ).union(contracted_edges)


def find_connected_components(
    input_edges: DataFrame, src: str, dst: str, max_core_edges: int = MAX_CORE_EDGES
) -> DataFrame:
    """Map each connected `node` to its component's minimum node, `root`. Roots have no output row.

    `max_core_edges` affects only the number of iterations, never the result.
    """
    edges = input_edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = edges.filter(F.col("high") != F.col("low"))
    with scratch.temporary_tables(input_edges.sparkSession) as materialize:
        for step in cycle((_large_star, _small_star)):
            nodes = materialize(_aggregate_neighbourhoods(edges))
            core_nodes = nodes.filter("degree > 1 AND n_lesser > 0")
            n_core_edges = core_nodes.agg(F.sum("n_lesser")).first()[0] or 0
            if n_core_edges <= max_core_edges:
                break
            edges = materialize(step(edges, nodes).toDF("high", "low").distinct())
        star_edges = (
            _finished(edges, core_nodes, materialize) if n_core_edges else edges
        )
        return scratch.store(star_edges.toDF("node", "root"))
