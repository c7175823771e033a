"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmill.operators.skew import salted_join
from topicmill.sources.workspace import materialize, materialize_with_metrics, release

EDGE_SCHEMA = "node long, root long"

# Approximate number of edges that a task contracts at a time before the shuffle.
TASK_EDGES = 1 << 20


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to its ``root``, the smallest node in its component. Roots themselves are omitted.

    Each iteration hooks every node and its other smaller neighbours to its smallest neighbour, then points every
    node at its grandparent (pointer jumping). This converges in a logarithmic number of iterations. Tasks contract
    their edges locally before each iteration, which is all that is needed once the edges fit in a single task.
    """
    stale_dfs = []
    while True:
        num_partitions = max(math.ceil(edges_df.count() / TASK_EDGES), 1)
        contracted_df = materialize(_contract_edges(edges_df.coalesce(num_partitions)))
        if num_partitions == 1:
            return contracted_df
        parents_df = materialize(
            contracted_df.groupBy("node").agg(F.min("root").alias("parent"))
        )
        neighbours_df = contracted_df.join(parents_df, "node").filter("root != parent")
        grandparents_df = salted_join(
            parents_df, parents_df.toDF("parent", "grandparent"), ["parent"], "left"
        )
        next_edges_df = neighbours_df.selectExpr(
            "root AS node", "parent AS root", "true AS moved"
        ).union(
            grandparents_df.selectExpr(
                "node", "coalesce(grandparent, parent)", "grandparent IS NOT NULL"
            )
        )
        edges_df, metrics = materialize_with_metrics(
            next_edges_df, moved=F.count_if("moved")
        )
        release(contracted_df, parents_df, *stale_dfs)
        if not metrics["moved"]:
            return edges_df.select("node", "root")
        stale_dfs = [edges_df]


def local_connected_components(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Compute :func:`connected_components` locally for edges that fit in memory."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes != nodes[parent]
    return pa.record_batch({"node": nodes[is_child], "root": nodes[parent[is_child]]})


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    def contract_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        return local_connected_components(
            *(column.to_numpy() for column in pa.concat_batches(batches).columns)
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= TASK_EDGES:
                yield contract_batches(buffer)
                buffer = []
        if buffer:
            yield contract_batches(buffer)

    return edges_df.select("node", "root").mapInArrow(contract_partition, EDGE_SCHEMA)
