"""Tests for nearest neighbour search, validated against brute-force results."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support.tables import create_df, collect_rows
from tillwise.llm import binary_codes, queries
from tillwise.llm.binary_codes import MultiIndex, Quantiser
from tillwise.llm.neighbours import SearchConfig, nearest_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def validate_and_compute_recall(result_df, matrix, k):
    """Validate ranks and scores, then return recall@k against brute-force search."""
    rows, hits = sorted(collect_rows(result_df)), 0
    query_ids = range(0, len(matrix), 20)
    assert [row[:2] for row in rows] == [
        (query_id, n + 1) for query_id in query_ids for n in range(k)
    ]
    for query_id in query_ids:
        ids, scores = zip(*(row[2:] for row in rows if row[0] == query_id))
        exact_scores = matrix @ matrix[query_id]
        exact_scores[query_id] = -math.inf
        np.testing.assert_allclose(scores, exact_scores[list(ids)], rtol=1e-12)
        assert list(scores) == sorted(scores, reverse=True)
        hits += len(set(ids) & set(np.argsort(-exact_scores)[:k]))
    return hits / len(rows)


@pytest.mark.parametrize("radius", [0, 1, 6, 7, 20, 35, 70, 200])
def test_multi_index_returns_exactly_the_codes_within_hamming_radius(radius):
    rng = np.random.default_rng(1)
    code = rng.random(70) < 0.5
    codes = code ^ (rng.random((3000, 70)) < rng.random((3000, 1)) ** 2)
    expected = np.flatnonzero((codes != code).sum(axis=1) <= radius)
    assert MultiIndex(codes, 7).within(code, radius).tolist() == expected.tolist()


def test_learned_rotation_increases_quantisation_margin(monkeypatch):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(10, 16))[rng.integers(10, size=500)] + rng.normal(
        0, 0.1, (500, 16)
    )

    def compute_margin():
        quantiser = Quantiser.fit(points, 16)
        np.testing.assert_allclose(
            quantiser.planes.T @ quantiser.planes, np.eye(16), atol=1e-9
        )
        unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
        return np.abs((unit_vectors - quantiser.centre) @ quantiser.planes).mean()

    learned_margin = compute_margin()
    monkeypatch.setattr(binary_codes, "ROTATION_STEPS", 0)
    assert learned_margin > 1.1 * compute_margin()


def test_recall_on_sample_dataset(spark, sample, sample_table):
    rows = sorted(
        collect_rows(sample_table("embeddings").select("vec_id", "embedding"))
    )
    matrix = np.array([vector for _, vector in rows])
    assert (
        validate_and_compute_recall(
            queries.embedding_nearest_neighbours(spark, sample), matrix, 20
        )
        >= 0.93
    )


def test_recall_across_shards_with_clusters_and_varying_norms(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(30, 24))[rng.integers(30, size=3000)] + rng.normal(
        0, 0.4, (3000, 24)
    )
    matrix = (points * rng.uniform(0.5, 2, (3000, 1))).astype(np.float32).astype(float)
    vectors_df = create_df(spark, VECTORS_SCHEMA, list(enumerate(matrix.tolist())))
    config = SearchConfig(
        shard_rows=800, block_queries=60, training_rows=500, calibration_queries=40
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 10, config
    )
    assert validate_and_compute_recall(result_df, matrix, 10) >= 0.93


def test_handles_edge_case_rows_ties_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (2, [2.0]),
        (1, [-1.0, 0.0]),
    ]
    rows += [
        (None, [9.0, 9.0]),
        *((20 * n + 20, vector) for n, vector in enumerate(invalid_vectors)),
    ]
    vectors_df = with_conflicting_columns(create_df(spark, VECTORS_SCHEMA, rows))
    for config in (SearchConfig(), SearchConfig(shard_rows=1)):
        result_df = nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 20 = 0"), plan=config
        )
        assert sorted(collect_rows(result_df)) == [
            (0, 1, 2, 2.0),
            (0, 2, 3, 2.0),
            (0, 3, 1, -1.0),
        ]


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors_df = create_df(
        spark, VECTORS_SCHEMA, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(500)]
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1"), 3, SearchConfig(shard_rows=200)
    )
    assert [row[2] for row in sorted(collect_rows(result_df))] == [0, 2, 3]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows)
    result_df = nearest_neighbours(vectors_df, vectors_df)
    assert (result_df.columns, collect_rows(result_df)) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )
