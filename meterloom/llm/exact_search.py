"""Exact top-k inner product search using No Random Access (NRA; Fagin, Lotem and Naor, 2001)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.llm.tasks import Columns
from meterloom.llm.vectors import (
    QUERY_BLOCK_SIZE,
    as_matrix,
    shard_vectors,
    finite_vectors,
    search_shards,
)

# The inner product of two vectors with squared norms below this limit fits in an int64.
_MAX_SQUARED_NORM = 9.2e18
_FIRST_QUERIES, _QUERIES_AT_ONCE = 16, 256


def _scan_slices(num_rows: int, k: int) -> Iterator[slice]:
    """Yield slices of a sorted list, smaller at both ends where the score bounds change fastest."""
    start, stop = 0, k
    while start < num_rows:
        yield slice(start, stop)
        start = stop
        stop = min(4 * stop, num_rows - (num_rows - stop) // 4)


class SortedLists:
    """A shard index with one list per dimension and sign, each sorted by descending value."""

    def __init__(self, vectors: np.ndarray):
        signed = np.hstack([vectors, -vectors])
        self.rows = np.argsort(-signed, axis=0)
        self.values = np.take_along_axis(signed, self.rows, axis=0)

    def top(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` row indices and scan depth, breaking ties by lower index.

        The lists are only scanned sequentially. An unseen value lies between the list's minimum
        and the last value read, which bounds every row's score. A query is resolved once no row
        outside its top ``k`` has an upper bound that reaches the k-th largest lower bound.
        """
        num_rows = len(self.rows)
        weights = (
            np.hstack([np.maximum(queries, 0), np.maximum(-queries, 0)]) * num_rows
        )
        tie_breaks = np.arange(num_rows)[::-1].astype(weights.dtype)
        min_values = np.tile(self.values[-1], (num_rows, 1))
        seen = np.zeros(min_values.shape, bool)

        top_indices = np.empty((len(queries), k), int)
        depths = np.zeros(len(queries), int)
        for scan_slice in _scan_slices(num_rows, k):
            np.put_along_axis(
                min_values, self.rows[scan_slice], self.values[scan_slice], axis=0
            )
            np.put_along_axis(seen, self.rows[scan_slice], True, axis=0)
            max_values = np.where(seen, min_values, self.values[scan_slice.stop - 1])

            pending = np.flatnonzero(depths == 0)
            for batch in np.split(
                pending, range(_FIRST_QUERIES, len(pending), _QUERIES_AT_ONCE)
            ):
                lower = weights[batch] @ min_values.T + tie_breaks
                upper = weights[batch] @ max_values.T + tie_breaks
                candidates = upper >= np.partition(lower, -k, axis=1)[:, [-k]]
                resolved = candidates.sum(axis=1) == k
                top_indices[batch[resolved]] = np.nonzero(candidates[resolved])[
                    1
                ].reshape(-1, k)
                depths[batch[resolved]] = scan_slice.stop
                # If most queries are unresolved, scanning further is cheaper than testing the rest.
                if resolved.mean() < 0.5:
                    break
            if depths.all():
                break
        return top_indices, depths


def _select_exact_dtype(vectors: np.ndarray, queries: np.ndarray) -> type:
    """Return float64 if it represents every bound exactly, otherwise object (Python integers)."""
    max_score = int(np.abs(vectors).max()) * int(np.abs(queries).sum(axis=1).max())
    return np.float64 if (max_score + 1) * len(vectors) < 2**53 else object


def _search_shard(shard: pa.Table, query_table: pa.Table, k: int) -> Columns:
    shard = shard.sort_by("id")
    vectors = as_matrix(shard["vector"])
    queries = as_matrix(query_table["vector"], vectors.shape[1])
    k = min(k, len(vectors))
    dtype = _select_exact_dtype(vectors, queries)

    top_indices, _ = SortedLists(vectors.astype(dtype)).top(queries.astype(dtype), k)
    scores = np.column_stack(
        [(queries * vectors[idx]).sum(axis=1) for idx in top_indices.T]
    )
    neighbour_ids = shard["id"].to_numpy()[top_indices]
    return (
        np.repeat(query_table["id"].to_numpy(), k),
        neighbour_ids.ravel(),
        scores.ravel(),
    )


def _quantize_vectors(
    df: DataFrame, id_col: str, vector_col: str, scale: float
) -> DataFrame:
    sq_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + (F.abs(x * scale) + 1) ** 2
    )
    return (
        finite_vectors(df, id_col, vector_col)
        .filter(sq_norm < _MAX_SQUARED_NORM)
        .select(
            "id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector")
        )
    )


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float = 256.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_size: int = 4096,
    query_block: int = QUERY_BLOCK_SIZE,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components are quantized to floor(``scale`` * x), so scores are exact. Each shard selects its
    top candidates from score bounds alone and scores only those. Spark then merges the results.

    Ties are broken by the smaller id and self-matches are excluded. If there are fewer than ``k``
    candidates, all are returned. Rows are dropped if the id or vector is null, a component is null
    or non-finite, or the quantized squared norm would overflow 64 bits. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the minimum vector. Other columns are
    ignored, and empty input returns an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    shards = shard_vectors(
        _quantize_vectors(vectors, id_col, vector_col, scale), shard_size
    )
    query_df = _quantize_vectors(queries, id_col, vector_col, scale)
    # Fetch k + 1 candidates, since a shard's results may include a self-match.
    return search_shards(
        shards,
        query_df,
        lambda rows, block: _search_shard(rows, block, k + 1),
        "long",
        k,
        query_block,
    )
