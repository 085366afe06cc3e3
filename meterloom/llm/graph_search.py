"""Approximate nearest neighbours on robust-pruned directed graphs (Subramanya et al., 2019).

Each shard holds one graph. Construction and search both use distances on a unit sphere with one
extra dimension, but apply different transforms to map the vectors onto it.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.llm.tasks import Columns, list_array, map_groups
from meterloom.llm.vectors import (
    QUERY_BLOCK_SIZE,
    Shards,
    as_matrix,
    shard_vectors,
    finite_vectors,
    group_by_bucket,
    search_shards,
)
from meterloom.storage import materialize

INDEX_SCHEMA = (
    "shard int, node int, ids array<long>, vector array<double>, edges array<int>"
)

_NO_NODE = -1
_BATCH_SIZE = 256
_ENTRY_POINTS = _TAIL = 16
# A beam entry packs the distance bits, node id and a "visited" flag into one sortable integer.
_EMPTY_ENTRY = np.iinfo(np.int64).max


def _distances(dot_products: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * dot_products, 0))


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run a batched greedy beam search and return each query's nearest and visited nodes."""
    # Each query has one flag per node, preceded by a slot for the _NO_NODE sentinel.
    stride = len(points) + 1
    unseen = np.ones(len(queries) * stride, bool)
    unseen[::stride] = False
    candidates = np.tile(np.arange(min(_ENTRY_POINTS, len(points))), (len(queries), 1))
    beams = np.full((len(queries), width), _EMPTY_ENTRY)
    active = np.arange(len(queries))
    visited = []
    results = np.empty_like(beams)
    while len(active):
        flag_idx = candidates + (active * stride + 1)[:, None]
        new_idx = np.flatnonzero(unseen.take(flag_idx))
        unseen[flag_idx.take(new_idx)] = False
        nodes = candidates.take(new_idx)
        query_idx = active.take(new_idx // candidates.shape[1])
        dists = _distances(
            np.vecdot(points.take(nodes, axis=0), queries.take(query_idx, axis=0))
        )
        entries = np.full(candidates.shape, _EMPTY_ENTRY)
        entries.put(new_idx, dists.view(np.int32).astype(np.int64) << 32 | nodes << 1)
        beams = np.hstack([beams, entries])
        beams.sort()
        beams = beams[:, :width]

        rows = np.arange(len(active))
        slots = (beams & 1).argmin(axis=1)
        nearest = beams[rows, slots]
        beams[rows, slots] |= 1
        if (done := nearest & 1 == 1).any():
            results[active[done]] = beams[done]
            active = active[~done]
            beams = beams[~done]
            nearest = nearest[~done]
        visited.append(np.full(len(queries), _NO_NODE))
        visited[-1][active] = _decode_node_ids(nearest)
        candidates = edges.take(_decode_node_ids(nearest), axis=0)
    return _decode_node_ids(results), np.column_stack(visited)


def adaptive_beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    """Run a beam search, retrying with a wider beam while near-duplicates saturate it.

    A beam is saturated if its last points are much closer to each other than to the query. Such
    points have evicted the nodes that lead to other regions of the graph.
    """
    results, _ = beam_search(points, edges, queries, min(width, len(points)))
    if width < len(points):
        tail = points[results[:, -_TAIL:]]
        tail_sq_dist = np.median((np.diff(tail, axis=1) ** 2).sum(axis=2), axis=1)
        query_sq_dist = ((tail[:, -1] - queries) ** 2).sum(axis=1)
        saturated = tail_sq_dist < 0.2 * query_sq_dist * points.var(axis=0).sum()
        if saturated.any():
            results[saturated] = adaptive_beam_search(
                points, edges, queries[saturated], 3 * width
            )[:, :width]
    return results


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` diverse neighbours for each node from its distinct candidates.

    Candidates closer to the node than to any selected neighbour take priority, nearest first. The
    rest may fill the remaining slots, unless they are ``alpha`` times closer to a selected
    neighbour than to the node.
    """
    rows = np.arange(len(nodes))
    candidate_points = points.take(candidates, axis=0)
    dot_products = candidate_points @ candidate_points.transpose(0, 2, 1)
    node_dist = _distances(candidate_points @ points[nodes, :, None])[..., 0]
    node_dist[candidates == _NO_NODE] = np.inf
    neighbour_dist = np.full_like(node_dist, np.inf)

    neighbours = np.full((len(nodes), degree), _NO_NODE)
    for slot in range(degree):
        # Distances on the unit sphere are at most 2, so each penalty of 4 is a lower priority tier.
        cost = (
            node_dist
            + np.float32(4) * (neighbour_dist <= node_dist)
            + np.float32(4) * (alpha * neighbour_dist <= node_dist)
        )
        best = cost.argmin(axis=1)
        neighbours[:, slot] = np.where(
            cost[rows, best] < 8, candidates[rows, best], _NO_NODE
        )
        neighbour_dist = np.minimum(
            neighbour_dist, _distances(dot_products[rows, best])
        )
        node_dist[rows, best] = np.inf
    return neighbours


def _reverse_edges(
    nodes: np.ndarray, edges: np.ndarray, max_sources: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the target nodes of ``edges`` and up to ``max_sources`` source nodes for each."""
    rows, columns = np.nonzero(edges != _NO_NODE)
    order = np.argsort(edges[rows, columns], kind="stable")
    targets, group_starts, groups = np.unique(
        edges[rows, columns][order], return_index=True, return_inverse=True
    )
    slots = np.arange(len(order)) - group_starts[groups]
    sources = np.full((len(targets), max_sources), _NO_NODE)
    in_bounds = slots < max_sources
    sources[groups[in_bounds], slots[in_bounds]] = nodes[rows[order][in_bounds]]
    return targets, sources


def build_graph(points: np.ndarray, degree: int, beam: int, alpha: float) -> np.ndarray:
    """Build adjacency lists, inserting points in growing batches with forward and reverse edges."""
    capacity = degree + degree // 2
    edges = np.full((len(points), capacity), _NO_NODE)

    def prune(nodes: np.ndarray, candidates: np.ndarray) -> None:
        edges[nodes] = _NO_NODE
        for start in range(0, len(nodes), _BATCH_SIZE):
            batch = nodes[start : start + _BATCH_SIZE]
            batch_candidates = candidates[start : start + _BATCH_SIZE]
            edges[batch, :degree] = robust_prune(
                points, batch, batch_candidates, degree, alpha
            )

    num_inserted = 1
    while num_inserted < len(points):
        new_nodes = np.arange(
            num_inserted,
            min(len(points), num_inserted + min(num_inserted, _BATCH_SIZE)),
        )
        prune(
            new_nodes,
            beam_search(points[:num_inserted], edges, points[new_nodes], beam)[1],
        )
        targets, sources = _reverse_edges(new_nodes, edges[new_nodes], degree)
        merged_edges = -np.sort(-np.hstack([edges[targets], sources]))
        edges[targets] = merged_edges[:, :capacity]
        to_prune = merged_edges[:, capacity] != _NO_NODE
        prune(targets[to_prune], merged_edges[to_prune])
        num_inserted += len(new_nodes)

    to_prune = np.flatnonzero((edges[:, degree:] != _NO_NODE).any(axis=1))
    prune(to_prune, edges[to_prune])
    # Add a ring through all nodes so that each one stays reachable after pruning.
    ring = (np.arange(len(points))[:, None] + 1) % len(points)
    return np.hstack([np.where(edges == ring, _NO_NODE, edges)[:, :degree], ring])


def _mobius_transform(vectors: np.ndarray) -> np.ndarray:
    """Map vectors onto the unit sphere for graph construction.

    High-norm vectors, which rank highest for most queries, become central (Zhou et al., 2019).
    """
    scaled = vectors / np.abs(vectors).max()
    sq_norms = (scaled**2).sum(axis=1, keepdims=True)
    pivot = max(np.median(sq_norms) / 16, np.finfo(float).tiny)
    projected = np.hstack([2 * np.sqrt(pivot) * scaled, sq_norms - pivot]) / (
        sq_norms + pivot
    )
    return projected.astype(np.float32)


def _augment_vectors(vectors: np.ndarray) -> np.ndarray:
    """Add a dimension that reduces maximum inner product search to nearest neighbour search."""
    scaled = vectors / np.abs(vectors).max()
    sq_norms = (scaled**2).sum(axis=1, keepdims=True)
    augmented = np.hstack([scaled, np.sqrt(sq_norms.max() - sq_norms)])
    return (augmented / np.sqrt(sq_norms.max())).astype(np.float32)


def _normalize_queries(queries: np.ndarray) -> np.ndarray:
    tiny = np.finfo(float).tiny
    scaled = queries / np.abs(queries).max(axis=1, keepdims=True).clip(tiny)
    normalized = scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(tiny)
    return np.pad(normalized, ((0, 0), (0, 1))).astype(np.float32)


def _filter_searchable_vectors(
    df: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    return finite_vectors(df, id_col, vector_col).filter(
        F.exists("vector", lambda x: x != 0)
    )


def build_index(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_size: int = 8192,
    degree: int = 32,
    beam: int = 48,
    alpha: float = 1.2,
    path: str | None = None,
) -> Shards:
    """Index all valid vectors and materialize the graphs at ``path`` or in the shared directory.

    Identical vectors within a shard share one node. Rows are dropped if the id or vector is null,
    the vector is empty or all zeros, or a component is null or non-finite. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the minimum vector. Other columns are ignored.
    """

    def index_shard(rows: pa.Table) -> Columns:
        rows = rows.sort_by("id")
        unique_vectors, inverse = np.unique(
            as_matrix(rows["vector"]), axis=0, return_inverse=True
        )
        ids = rows["id"].to_numpy()[np.argsort(inverse, kind="stable")]
        order = np.random.default_rng(0).permutation(len(unique_vectors))
        edges = build_graph(
            _mobius_transform(unique_vectors[order]), degree, beam, alpha
        )
        return (
            np.full(len(order), rows["shard"][0].as_py()),
            np.arange(len(order)),
            list_array(ids, np.bincount(inverse)).take(order),
            list(unique_vectors[order]),
            list(edges.astype(np.int32)),
        )

    shards = shard_vectors(
        _filter_searchable_vectors(vectors, id_col, vector_col), shard_size
    )
    groups = group_by_bucket(shards.rows, "shard", shards.count)
    return Shards(
        materialize(map_groups(groups, index_shard, INDEX_SCHEMA), path), shards.count
    )


def _search_shard(nodes: pa.Table, query_table: pa.Table, k: int, beam: int) -> Columns:
    nodes = nodes.sort_by("node")
    vectors = as_matrix(nodes["vector"])
    edges = as_matrix(nodes["edges"])
    queries = as_matrix(query_table["vector"], vectors.shape[1])
    points = _augment_vectors(vectors)
    ids = pc.list_slice(nodes["ids"].combine_chunks(), 0, k)
    min_ids = pc.list_element(ids, 0).to_numpy()

    top_nodes, scores = [], []
    for batch in np.split(queries, range(_BATCH_SIZE, len(queries), _BATCH_SIZE)):
        candidates = adaptive_beam_search(
            points, edges, _normalize_queries(batch), max(beam, k)
        )
        # Sum in a fixed order so that identical vectors get identical scores in every shard.
        exact_scores = sum(
            column[candidates] * weight[:, None]
            for column, weight in zip(vectors.T, batch.T)
        )
        order = np.lexsort((min_ids[candidates], -exact_scores))[:, :k]
        top_nodes.append(np.take_along_axis(candidates, order, axis=1))
        scores.append(np.take_along_axis(exact_scores, order, axis=1))

    neighbour_ids = ids.take(np.vstack(top_nodes).ravel())
    parent_idx = pc.list_parent_indices(neighbour_ids).to_numpy()
    query_ids = query_table["id"].to_numpy()[parent_idx // top_nodes[0].shape[1]]
    return query_ids, neighbour_ids.flatten(), np.vstack(scores).ravel()[parent_idx]


def search_index(
    index: Shards,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    beam: int = 128,
    query_block: int = QUERY_BLOCK_SIZE,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    A beam search runs in every shard, and its candidates are reranked by exact inner product.
    Ties are broken by the smaller id and self-matches are excluded. If there are fewer than ``k``
    candidates, all are returned. Queries are cleaned as in ``build_index``, and empty input
    returns an empty result.
    """
    search_fn = partial(_search_shard, k=k + 1, beam=beam)
    query_df = _filter_searchable_vectors(queries, id_col, vector_col)
    return search_shards(index, query_df, search_fn, "double", k, query_block)
