"""Find the connected components of an edge list by recursive graph contraction."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.llm.joins import skew_safe_join
from meterloom.llm.tasks import map_batches
from meterloom.storage import materialize

_BATCHES_PER_CHUNK = 100


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find over the edges. ``roots`` maps each item to the smallest index in its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _stars(batches: Iterator[pa.RecordBatch]):
    """Map each node to the smallest node it is connected to within each chunk of edges."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        endpoints = np.array(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, (left, right) = np.unique(endpoints, return_inverse=True)
        yield nodes, nodes[union_sets(np.arange(len(nodes)), left, right)]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, labelled by the component's smallest node id.

    ``edges`` has two long columns. Each task contracts its edges into star graphs. A node shared by
    several stars connects their roots, and that much smaller graph is solved recursively.
    """
    stars = map_batches(edges, _stars, "node long, root long")
    nodes = materialize(stars.groupBy("node").agg(F.collect_set("root").alias("roots")))
    min_root = F.array_min("roots")
    shared_nodes = nodes.filter(F.size("roots") > 1)
    if shared_nodes.isEmpty():
        return nodes.select("node", min_root.alias("component"))

    root_edges = shared_nodes.select(
        min_root.alias("a"), F.explode("roots").alias("b")
    ).distinct()
    components = connected_components(root_edges.filter(F.col("a") != F.col("b")))
    node_roots = nodes.select("node", min_root.alias("root"))
    joined = skew_safe_join(
        node_roots, components.withColumnRenamed("node", "root"), ["root"], ["node"]
    )
    return materialize(
        joined.select("node", F.coalesce("component", "root").alias("component"))
    )
