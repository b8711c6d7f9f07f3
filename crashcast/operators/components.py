"""Distributed connected components for graphs of any size.

Each task first computes local components, one bounded chunk of edges at a time. Components that
span chunks are then merged by alternating large-star and small-star steps (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014). The number of iterations grows with the
logarithm of a component's size rather than with its diameter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.operators.joins import lookup
from crashcast.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_EDGES = 1_000_000


def connected_components(edges: DataFrame, chunk_size: int = CHUNK_EDGES) -> DataFrame:
    """Label each node with the smallest node in its component, given edges as two BIGINT columns.

    The result has the columns node and root. Co-locating neighboring edges in the same partition
    reduces the number of iterations but does not change the result.
    """
    node_roots = edges.toDF("node", "root")
    while True:
        node_roots = materialize(node_roots)
        num_chunks = node_roots.count() // chunk_size + 1
        node_roots = materialize(
            _collapse_chunks(node_roots.coalesce(num_chunks), chunk_size)
        )
        if num_chunks == 1:
            return node_roots
        root_bounds = node_roots.groupBy("node").agg(
            F.min("root").alias("root"), F.max("root").alias("rival")
        )
        if root_bounds.filter(F.col("root") != F.col("rival")).isEmpty():
            return root_bounds.drop("rival")
        node_roots = _small_star(materialize(_large_star(node_roots)))


def _with_min_root(edges: DataFrame, of: str) -> DataFrame:
    min_roots = edges.groupBy(F.col("node").alias(of)).agg(
        F.min("root").alias("lowest")
    )
    return lookup(edges, min_roots, [of], "inner")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own minimum root."""
    return (
        _with_min_root(edges, of="root")
        .select("node", F.col("lowest").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its roots to the minimum of those roots."""
    endpoints = F.explode(F.array("node", "root")).alias("end")
    return (
        _with_min_root(edges, of="node")
        .select(endpoints, "lowest")
        .toDF("node", "root")
        .distinct()
    )


def _collapse_chunks(edges: DataFrame, chunk_size: int) -> DataFrame:
    def collapse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_edges = [], 0
        for batch in batches:
            for offset in range(0, batch.num_rows, chunk_size):
                chunk.append(
                    np.stack(
                        [
                            column.to_numpy()
                            for column in batch.slice(offset, chunk_size).columns
                        ]
                    )
                )
                num_edges += chunk[-1].shape[1]
                if num_edges >= chunk_size:
                    yield compute_local_components(np.hstack(chunk))
                    chunk, num_edges = [], 0
        if chunk:
            yield compute_local_components(np.hstack(chunk))

    return edges.mapInArrow(collapse_partition, "node BIGINT, root BIGINT")


def compute_local_components(edges: np.ndarray) -> pa.RecordBatch:
    """Map every node in a 2 x n edge array, including roots, to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while (parent[endpoints[0]] != parent[endpoints[1]]).any():
        roots = parent[endpoints]
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})
