"""Tests for graph-based nearest neighbour search, using brute-force search as a reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, query_duckdb
from wardsight.llm import neighbours, pruned_graph, queries


def make_embeddings_df(spark, rows):
    schema = pa.schema([("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32()))])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table))


def brute_force_knn(vectors, query_ids, k):
    vectors = vectors.astype(np.float64)
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_k_ids = [
            i for i in np.argsort(-scores, kind="stable").tolist() if i != query_id
        ][:k]
        yield from (
            (query_id, rank, i, scores[i].item()) for rank, i in enumerate(top_k_ids, 1)
        )


def compute_recall(actual, expected):
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in expected}
    hits = [row for row in actual if (row.query_id, row.vec_id) in scores]
    assert all(
        row.score == pytest.approx(scores[row.query_id, row.vec_id], 1e-12)
        for row in hits
    )
    return len(hits) / len(scores)


def test_recall_with_duplicates_dense_cluster_and_varying_norms(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 32)) * rng.lognormal(0, 0.3, (6000, 1))
    vectors[::3] = vectors[0]
    vectors[1::6] = vectors[1] + rng.normal(0, 0.05, (1000, 32))
    vectors = vectors.astype(np.float32)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors))
    query_df = embeddings_df.filter("vec_id % 49 = 0")
    index = neighbours.build_index(embeddings_df, shard_rows=3500)
    expected = list(brute_force_knn(vectors, range(0, 6000, 49), 20))

    assert index.nodes.selectExpr("sum(size(vec_ids))").first()[0] == 6000
    exact_df = neighbours.exact_search(index, query_df, 20).checkpoint()
    assert_rows(exact_df, expected)
    approx_df = neighbours.search(index, query_df, 20, block_rows=50).checkpoint()
    assert approx_df.count() == len(expected)
    assert neighbours.recall(approx_df, exact_df) == pytest.approx(
        compute_recall(approx_df.collect(), expected)
    )
    assert neighbours.recall(approx_df, exact_df) >= 0.95


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, -5]),
        (1, [-(2.0**120), 0]),
        (4, [1, 0]),
    ]
    rows += [(5, None), (6, []), (7, [0, -0.0]), (8, [9, None]), (9, [9, math.nan])]
    rows += [(10, [math.inf, 0]), (None, [9, 9]), (11, [9, 9, 9])]
    embeddings_df = make_embeddings_df(spark, rows)
    query_df = embeddings_df.filter("vec_id IS NULL OR vec_id NOT BETWEEN 1 AND 4")
    result_df = neighbours.search(
        neighbours.build_index(embeddings_df, shard_rows=3), query_df, k=20
    )
    assert_rows(
        result_df,
        [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 4, 1.0), (0, 4, 1, -(2.0**120))],
    )


@pytest.mark.parametrize(("alpha", "expected"), [(1.0, [1, 4, -1]), (1.5, [1, 4, 3])])
def test_pruning_keeps_diverse_neighbours_and_larger_alpha_keeps_long_edges(
    alpha, expected
):
    angles = np.array([0, 0.10, 0.12, 0.9, -0.3])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    edges = pruned_graph.robust_prune(
        points, np.array([0]), np.array([[3, -1, 2, 4, 1]]), 3, alpha
    )
    assert edges.tolist() == [expected]


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [1.0])])
    assert (
        neighbours.search(
            neighbours.build_index(empty_df), single_row_df, k=3
        ).collect()
        == []
    )
    assert (
        neighbours.search(
            neighbours.build_index(single_row_df), empty_df, k=3
        ).collect()
        == []
    )


def test_query_recall_on_sample_data(spark, sample_dir):
    vectors = np.stack(
        query_duckdb(sample_dir, "embeddings").sort_values("vec_id").embedding
    )
    expected = brute_force_knn(vectors, range(0, len(vectors), 20), 20)
    assert (
        compute_recall(
            queries.nearest_neighbours(spark, sample_dir).collect(), expected
        )
        >= 0.99
    )
