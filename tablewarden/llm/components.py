"""Cluster near-duplicates into connected components, each identified by its minimum node id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.relational import lookup
from tablewarden.plans.staging import LoopState

# Number of edges a task buffers in memory. Larger partitions are processed in multiple batches.
LINKS_PER_BATCH = 500_000

_EDGE_SCHEMA = "node long, parent long"


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum id in its connected component as ``parent``.

    ``links`` is an edge list with two bigint columns. Component roots get no output row.

    In each iteration, tasks contract their edges into stars rooted at the minimum node, then
    pointer jumping moves every edge to its grandparent. This converges to one star per component
    in a number of iterations logarithmic in the longest path. Edges are partitioned by their
    higher endpoint, so a component of any size is distributed across all tasks.
    """
    # Sort so that a retried task builds the same batches and emits the same edges.
    forest = links.toDF("node", "parent").sortWithinPartitions("node", "parent")
    forest = forest.mapInArrow(_contract_batches, _EDGE_SCHEMA)
    forest_state = LoopState()
    stats_state = LoopState()
    while True:
        partitioned = forest.repartition("node").sortWithinPartitions("node")
        forest = forest_state.advance(
            partitioned.mapInArrow(_contract_batches, _EDGE_SCHEMA)
        )
        nodes = forest.selectExpr(
            "stack(2, node, parent, parent, NULL) AS (parent, above)"
        )
        stats = nodes.groupBy("parent").agg(
            F.min("above").alias("above"), F.count("*").alias("n")
        )
        internal_nodes = stats_state.advance(
            stats.filter("above IS NOT NULL AND n > 1").drop("n")
        )
        if internal_nodes.isEmpty():
            return forest
        forest = lookup(forest, internal_nodes, "parent")
        forest = forest.select("node", F.coalesce("above", "parent").alias("parent"))


def contract_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to its component's minimum node, sorted by node."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
    root_ids = nodes[roots]
    return nodes[root_ids != nodes], root_ids[root_ids != nodes]


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = [np.empty((2, 0), np.int64)]
    num_edges = 0
    for batch in batches:
        buffer.append(np.array([column.to_numpy() for column in batch.columns]))
        num_edges += batch.num_rows
        if num_edges >= LINKS_PER_BATCH:
            star_edges = np.array(contract_edges(*np.hstack(buffer)))
            # Carry over the highest node's edge to merge it with any it has in the next batch.
            buffer, num_edges = [star_edges[:, -1:]], 0
            yield pa.record_batch(list(star_edges[:, :-1]), names=["node", "parent"])
    yield pa.record_batch(
        list(contract_edges(*np.hstack(buffer))), names=["node", "parent"]
    )
