"""Tests for approximate nearest neighbour search against brute-force inner products."""

import math

import numpy as np
import pyarrow as pa
import pytest

from punctual.llm.neighbours import BitIndex, Quantiser
from tests.compare import assert_rows
from tests.llm.samples import VECTOR_SCHEMA, table, with_clashing_columns


def recall(results, vectors: np.ndarray, query_ids, k: int) -> float:
    """Return recall@k, asserting that each score matches the exact inner product."""
    exact_scores = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(exact_scores, -np.inf)
    ground_truth = {
        (query_id, n)
        for query_id in query_ids
        for n in np.argsort(-exact_scores[query_id])[:k]
    }
    assert len(results) == len(ground_truth)
    assert all(
        math.isclose(row.score, exact_scores[row.query_id, row.vec_id])
        for row in results
    )
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


def test_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4000, 48))
    query = np.eye(48)[0]
    quantiser = Quantiser.around(np.zeros(48), least_bits=256, seed=0)
    block = pa.RecordBatch.from_struct_array(
        quantiser.encode(pa.array(vectors.tolist()))
    )
    assert len(block["code"][0].as_py()) == 32
    estimators, error_bounds = quantiser.estimators(block, confidence=3)
    exact_scores = vectors @ query / np.linalg.norm(vectors, axis=1).max()
    estimates = estimators @ (query @ quantiser.rotation)
    assert np.polyfit(exact_scores, estimates, 1) == pytest.approx([1, 0], abs=0.03)
    assert np.mean(np.abs(estimates - exact_scores) <= error_bounds) > 0.99
    assert error_bounds.max() < 0.2


def test_recall_across_blocks_with_varying_vector_norms(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(0.5, size=(1500, 40)) * rng.lognormal(size=(1500, 1))).astype(
        "f4"
    )
    vectors_df = table(
        spark,
        [(n, vector, 0) for n, vector in enumerate(vectors.tolist())],
        VECTOR_SCHEMA,
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    results_df = BitIndex.build(vectors_df).search(
        queries_df, 10, index_block=30_000, query_block=30
    )
    assert recall(results_df.collect(), vectors, range(0, 1500, 20), 10) >= 0.99


def test_results_are_independent_of_query_block_size(spark):
    vectors = np.random.default_rng(2).normal(size=(400, 16)).tolist()
    vectors_df = table(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors)], VECTOR_SCHEMA
    )
    index = BitIndex.build(vectors_df)
    small_block_results_df = index.search(
        vectors_df, 5, index_block=10_000, query_block=7
    )
    assert_rows(index.search(vectors_df, 5, index_block=10_000), small_block_results_df)


def test_search_handles_edge_case_rows_and_ties(spark):
    vectors = [
        [1, 0],
        [2, 1],
        [2, 1],
        [2, 1],
        [-1],
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
    ]
    rows = [
        *enumerate(vectors),
        (10, [math.inf, 1]),
        (None, [9, 9]),
        (3, [2, 1]),
        (1, [7, 7]),
    ]
    vectors_df = with_clashing_columns(
        table(spark, rows, "vec_id long, embedding array<double>")
    )
    index = BitIndex.build(vectors_df)
    expected = [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, 2.0), (0, 4, 4, -1.0)]
    assert_rows(index.search(vectors_df.filter("vec_id % 5 = 0"), 20), expected)
    assert_rows(index.search(vectors_df.filter("vec_id = 0"), 2), expected[:2])
    assert BitIndex.build(vectors_df.limit(0)).search(vectors_df, 2).collect() == []
