"""Connected components of a large graph.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which needs a polylogarithmic number of iterations regardless of graph diameter.
Each step is an aggregation and a join, so the edges of a high-degree node are never collected in one task. Before
each iteration, edges are also contracted within each partition, which resolves most small components immediately.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwright.toolkit.relational import aggregate, join_lookup
from shelfwright.toolkit.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum id in its component, as rows of (``node``, ``root``).

    ``edges`` must have two bigint columns. The result has no row for the root node of each component.
    """
    pairs = (
        edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    while True:
        pairs = materialize(
            pairs.distinct().mapInArrow(
                _contract_partition_edges, "node bigint, root bigint"
            )
        )
        if _has_converged(pairs):
            return pairs
        pairs = _small_star(_large_star(pairs))


def _large_star(pairs: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = aggregate(pairs, ["node"], lowest="min(root)").withColumnRenamed(
        "node", "root"
    )
    return (
        join_lookup(pairs, min_neighbors, "root")
        .selectExpr("node", "coalesce(lowest, root) AS root")
        .distinct()
    )


def _small_star(pairs: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    min_neighbors = aggregate(pairs, ["node"], lowest="min(root)")
    return join_lookup(pairs, min_neighbors, "node", "inner").selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _has_converged(pairs: DataFrame) -> bool:
    """Return whether the edges form disjoint stars: no node has multiple roots, and no root has a parent."""
    endpoints = pairs.selectExpr("stack(2, node, true, root, false) AS (id, is_member)")
    degrees = aggregate(
        endpoints, ["id"], degree="count(*)", is_member="bool_or(is_member)"
    )
    return degrees.filter("is_member AND degree > 1").isEmpty()


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one star graph per local component."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    node_ids, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    roots = label_local_components(*endpoints.reshape(2, -1), len(node_ids))
    is_non_root = roots != np.arange(len(node_ids))
    yield pa.record_batch(
        {"node": node_ids[is_non_root], "root": node_ids[roots[is_non_root]]}
    )


def label_local_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each node of an in-memory graph with the minimum node in its component. Nodes are numbered from 0."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
