"""Connected components using union-find within each partition, followed by a merge across partitions."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclean.operators.components import label_components
from civiclean.workspace import materialize

# Maximum number of Arrow batches of edges per forest, which bounds a task's memory usage.
BATCHES_PER_FOREST = 100


def find_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and each node's root, the smallest node in its component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
    return nodes, nodes[parent]


def _build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, BATCHES_PER_FOREST)):
        nodes, roots = find_roots(
            *[column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` (two id columns) with its ``component``, the smallest id connected to it.

    Each task reduces its edges to a forest, however dense they are, and star contraction merges the forests.
    """
    ordered = edges.select(F.greatest(*edges.columns), F.least(*edges.columns)).toDF(
        "high", "low"
    )
    # Co-locate edges to the same node in one partition, unless adaptive execution splits it because of skew.
    forests = materialize(
        ordered.hint("rebalance", "low").mapInArrow(
            _build_forests, "node long, root long"
        )
    )
    nodes = forests.select(F.explode(F.array("node", "root")).alias("node")).distinct()
    return materialize(label_components(nodes, "node", forests))
