"""Find all pairs of 64-bit fingerprints within a Hamming radius using vantage-point trees.

Each node splits at a threshold distance from its vantage point. By the triangle inequality, the
neighbours of a fingerprint within the threshold lie at most ``radius`` beyond it. The inner branch
includes that margin, so every close pair stays together in one branch. The top levels of the tree
partition fingerprints into shards, and each shard builds its own subtree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from meterloom.llm.components import union_sets
from meterloom.llm.tasks import Columns, broadcast_model, map_batches, map_groups

SHARD_SIZE = 65_536
# Fingerprints sampled per shard to fit the top-level tree, and the cap on the total sample size.
_SAMPLE_PER_SHARD, _SAMPLE_LIMIT = 256, 500_000
_LEAF_SIZE = 384
_VANTAGE_CANDIDATES = 4
_COMPARISONS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Node:
    vantage: np.uint64
    cut: int
    inner: Node | None
    outer: Node | None


def build_vp_tree(points: np.ndarray, radius: int, leaf_size: int, rng) -> Node | None:
    """Build a VP-tree. Return None if the points fit in a leaf or no split saves enough work."""
    if len(points) <= leaf_size:
        return None
    candidates = points[rng.integers(len(points), size=_VANTAGE_CANDIDATES)]
    distances = np.bitwise_count(points ^ candidates[:, None])
    cum_counts = np.cumsum(
        [np.bincount(row, minlength=65 + radius) for row in distances], axis=1
    )
    comparisons = cum_counts[:, radius:] ** 2 + (len(points) - cum_counts[:, :65]) ** 2
    if comparisons.min() > 0.9 * len(points) ** 2:
        return None
    best, threshold = divmod(int(comparisons.argmin()), 65)
    subsets = (
        points[distances[best] <= threshold + radius],
        points[distances[best] > threshold],
    )
    return Node(
        candidates[best],
        threshold,
        *(build_vp_tree(s, radius, leaf_size, rng) for s in subsets),
    )


def route_to_leaves(
    tree: Node | None, points: np.ndarray, radius: int
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield the path to each non-empty leaf and the indices of the points routed to it."""
    stack = [(tree, "", np.arange(len(points)))]
    while stack:
        node, path, indices = stack.pop()
        if node and len(indices):
            distances = np.bitwise_count(points[indices] ^ node.vantage)
            stack.append(
                (node.inner, path + "i", indices[distances <= node.cut + radius])
            )
            stack.append((node.outer, path + "o", indices[distances > node.cut]))
        elif len(indices):
            yield path, indices


def _find_close_pair_indices(
    fingerprints: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield batches of close pairs as two rows of indices. Pairs in a margin are duplicated."""
    points = fingerprints.view(np.uint64)
    tree = build_vp_tree(points, radius, _LEAF_SIZE, np.random.default_rng(0))
    for _, indices in route_to_leaves(tree, points, radius):
        leaf = points[indices]
        step = max(1, _COMPARISONS_PER_BATCH // len(indices))
        for start in range(0, len(indices), step):
            is_close = (
                np.bitwise_count(leaf[start : start + step, None] ^ leaf[start:])
                <= radius
            )
            pairs = np.array(np.divmod(np.flatnonzero(is_close), is_close.shape[1]))
            yield indices[start + pairs[:, pairs[0] < pairs[1]]]


def _partition_fingerprints(
    fingerprints: DataFrame, radius: int, shard_size: int
) -> GroupedData:
    """Partition fingerprints into size-bounded groups so that every close pair shares a group."""
    total = fingerprints.count()
    fraction = min(1.0, _SAMPLE_PER_SHARD / shard_size, _SAMPLE_LIMIT / max(total, 1))
    sample_df = fingerprints.filter(
        F.pmod(F.xxhash64("fingerprint"), F.lit(2**40)) < fraction * 2**40
    )
    sample = np.sort(sample_df.toArrow()["fingerprint"].to_numpy()).view(np.uint64)
    leaf_size = max(16, round(shard_size * fraction))
    top_tree = build_vp_tree(sample, radius, leaf_size, np.random.default_rng(0))
    broadcast_tree = broadcast_model(fingerprints.sparkSession, top_tree)

    def route(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for path, indices in route_to_leaves(
                broadcast_tree.value, values.view(np.uint64), radius
            ):
                yield pa.repeat(path, len(indices)), values[indices]

    # A dense cluster cannot be split by distance, so its leaf is hashed into tiles that are compared
    # pairwise. The tile counts have one row per top-level leaf, so the sample size bounds them.
    routed = map_batches(fingerprints, route, "leaf string, fingerprint long")
    tile_counts = routed.groupBy("leaf").agg(
        F.ceil(F.count("*") / (2 * shard_size)).alias("tiles")
    )
    return (
        routed.join(F.broadcast(tile_counts), "leaf")
        .withColumn("own", F.pmod(F.hash("fingerprint"), "tiles"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select(
            "leaf",
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            "fingerprint",
        )
        .groupBy("leaf", "low", "high")
    )


def find_close_pairs(
    fingerprints: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return all pairs ``a`` < ``b`` within Hamming distance ``radius``.

    The input must be a single column of distinct fingerprints.
    """

    def find_shard_pairs(shard: pa.Table) -> Columns:
        values = np.sort(shard["fingerprint"].to_numpy())
        return values[np.hstack(list(_find_close_pair_indices(values, radius)))]

    shards = _partition_fingerprints(
        fingerprints.toDF("fingerprint"), radius, shard_size
    )
    return map_groups(shards, find_shard_pairs, "a long, b long").distinct()


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges that form the same connected components as ``find_close_pairs``.

    Each shard emits fewer edges than it has rows.
    """

    def find_shard_edges(shard: pa.Table) -> Columns:
        values = np.sort(shard["fingerprint"].to_numpy())
        roots = np.arange(len(values))
        for left, right in _find_close_pair_indices(values, radius):
            roots = union_sets(roots, left, right)
        is_non_root = values[roots] != values
        return values[roots[is_non_root]], values[is_non_root]

    shards = _partition_fingerprints(
        fingerprints.toDF("fingerprint"), radius, shard_size
    )
    return map_groups(shards, find_shard_edges, "a long, b long")
