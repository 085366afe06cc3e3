import math

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from meterloom.llm.exact_search import SortedLists, exact_top_k
from meterloom.llm.graph_search import build_index, robust_prune, search_index
from meterloom.llm.queries import exact_neighbours, graph_neighbours
from meterloom.llm.queries_sql import EXACT_NEIGHBOURS
from tests.compare import assert_same_rows, frame
from tests.llm.corpus import read_rows, with_conflicting_columns

VALID_VECTORS = [
    (1, [1.0, 2.0]),
    (2, [1.0, 2.0]),
    (3, [-1.0, 0.5]),
    (4, [3.0]),
    (-5, [0.0, 1.0, 7.0]),
]
ZERO_VECTORS = [(6, [0.0, -0.0]), (7, [])]
INVALID_VECTORS = [
    (None, [9.0, 9.0]),
    (10, None),
    (11, [1.0, None]),
    (12, [math.nan, 1.0]),
    (13, [-math.inf, 1.0]),
    (1, [1.0, 2.0]),
    (3, [5.0, 5.0]),
]


def table(spark, rows):
    return with_conflicting_columns(
        frame(spark, rows, "vec_id long, embedding array<double>")
    )


def brute_force(rows, queries, k, convert=float):
    rows = [(vec_id, list(map(convert, vector))) for vec_id, vector in rows]
    for query_id, query in queries:
        query = list(map(convert, query))
        scored = [
            (sum(map(math.prod, zip(query, v))), vec_id)
            for vec_id, v in rows
            if vec_id != query_id
        ]
        top_k = sorted(scored, key=lambda candidate: (-candidate[0], candidate[1]))[:k]
        yield from (
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )


def quantized(x):
    return math.floor(256 * x)


def recall(result_df, exact_rows):
    exact_scores = {(row[0], row[2]): row[3] for row in exact_rows}
    hits = [
        row for row in result_df.collect() if (row.query_id, row.vec_id) in exact_scores
    ]
    assert all(
        row.score == pytest.approx(exact_scores[row.query_id, row.vec_id])
        for row in hits
    )
    return len(hits) / len(exact_scores)


@settings(deadline=None, max_examples=60)
@given(arrays(np.int64, (24, 3), elements=st.integers(-3, 3)), st.integers(1, 20))
def test_score_bounds_identify_top_k_with_many_ties(values, k):
    vectors, queries = values[:20], values[20:]
    top_indices, _ = SortedLists(vectors).top(queries, k)
    expected = np.argsort(-queries @ vectors.T, axis=1, kind="stable")[:, :k]
    assert np.array_equal(top_indices, np.sort(expected))


def test_scan_stops_early_once_top_k_is_final():
    vectors = np.arange(1000)[:, None] * np.ones((1, 4))
    top_indices, depths = SortedLists(vectors).top(np.ones((1, 4)), 2)
    assert top_indices.tolist() == [[998, 999]] and depths[0] <= 8


def test_scan_depth_is_low_for_heavy_tailed_lists():
    rng = np.random.default_rng(0)
    vectors = np.floor(10 * rng.pareto(1.0, size=(4096, 3)))
    queries = rng.integers(1, 10, size=(600, 3)).astype(float)
    top_indices, depths = SortedLists(vectors).top(queries, 5)
    expected = np.argsort(-queries @ vectors.T, axis=1, kind="stable")[:, :5]
    assert np.array_equal(top_indices, np.sort(expected))
    assert np.median(depths) < 0.1 * len(vectors)


def test_exact_neighbours_match_sql_on_sample_data(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(EXACT_NEIGHBOURS).fetchall()
    assert_same_rows(exact_neighbours(spark, sample_dir), expected)


def test_exact_search_across_shards_with_duplicates_and_large_values(spark):
    vectors = np.random.default_rng(1).normal(size=(150, 5))
    vectors[::3] = vectors[0]
    vectors[1::50] *= 1e6
    rows = list(enumerate(vectors.tolist()))
    queries_df = table(spark, rows[:20])
    result_df = exact_top_k(
        table(spark, rows), queries_df, 4, shard_size=30, query_block=8
    )
    assert_same_rows(result_df, brute_force(rows, rows[:20], 4, quantized))


def test_exact_search_handles_edge_case_vectors(spark):
    vectors_df = table(
        spark, [*VALID_VECTORS, *ZERO_VECTORS, *INVALID_VECTORS, (14, [3e38])]
    )
    expected = brute_force(
        VALID_VECTORS + ZERO_VECTORS, VALID_VECTORS + ZERO_VECTORS, 10, quantized
    )
    assert_same_rows(exact_top_k(vectors_df, vectors_df, 10, shard_size=2), expected)


def test_graph_search_handles_edge_case_vectors(spark):
    vectors_df = table(spark, VALID_VECTORS + ZERO_VECTORS + INVALID_VECTORS)
    result_df = search_index(build_index(vectors_df, shard_size=2), vectors_df, 10)
    assert_same_rows(result_df, brute_force(VALID_VECTORS, VALID_VECTORS, 10))


def test_empty_input_returns_no_neighbours(spark):
    empty_df = table(spark, [])
    vectors_df = table(spark, VALID_VECTORS)
    assert exact_top_k(vectors_df, empty_df, 3).isEmpty()
    assert search_index(build_index(empty_df), vectors_df, 3).isEmpty()


def test_pruning_prefers_diverse_neighbour_to_closer_redundant_one():
    angles = np.array([0, 0.1, 0.2, -0.5])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    neighbours = robust_prune(
        points, np.array([0]), np.array([[2, -1, 3, 1]]), degree=3, alpha=1.2
    )
    assert neighbours.tolist() == [[1, 3, -1]]


def test_graph_recall_on_sample_data(spark, sample_dir):
    rows = read_rows(sample_dir, "embeddings", "vec_id", "embedding")
    exact_rows = brute_force(rows, [row for row in rows if row[0] % 20 == 0], 20)
    assert recall(graph_neighbours(spark, sample_dir), exact_rows) >= 0.98


def test_graph_recall_with_varying_norms_dense_cluster_and_duplicates(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(6000, 24)) * rng.lognormal(sigma=0.3, size=(6000, 1))
    vectors[::3] = vectors[0]
    vectors[1::9] = vectors[1] + rng.normal(scale=0.02, size=vectors[1::9].shape)
    rows = list(enumerate(vectors.tolist()))
    index = build_index(table(spark, rows), shard_size=3000)
    assert index.rows.selectExpr("sum(size(ids))").first()[0] == len(rows)
    result_df = search_index(index, table(spark, rows[::100]), 20)
    assert recall(result_df, brute_force(rows, rows[::100], 20)) >= 0.95
