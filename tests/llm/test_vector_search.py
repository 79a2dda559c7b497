"""Tests for the adaptive dimension scan and nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from lotline.llm import queries
from lotline.llm.dimension_scan import DimensionScan
from lotline.llm.vector_search import find_nearest_neighbours
from lotline.session import create_small_df
from tests.llm.corpus import read_sample_rows, with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "vec_id long, embedding array<double>")
    )


def assert_recall(result, vectors, query_ids, min_recall):
    """Assert minimum recall@5, plus exact scores and ordering. IDs are indices into ``vectors``."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbours, hits = sorted(result.collect()), 0
    assert [row[:2] for row in neighbours] == [
        (q, rank) for q in query_ids for rank in range(1, 6)
    ]
    for i, query_id in enumerate(query_ids):
        scores, rows = (
            unit_vectors @ unit_vectors[query_id],
            neighbours[5 * i : 5 * i + 5],
        )
        scores[query_id] = -2
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [r.score for r in rows] == pytest.approx(
            [scores[r.vec_id] for r in rows], abs=1e-14
        )
        hits += sum(row.score >= np.sort(scores)[-5] - 1e-14 for row in rows)
    assert hits >= min_recall * len(neighbours)


def test_scan_prunes_distant_candidates_early_and_keeps_nearest():
    rng = np.random.default_rng(0)
    scan = DimensionScan.of(100)
    query = rng.normal(size=(1, 100))
    candidates = np.vstack(
        [query + 0.3 * rng.normal(size=(5, 100)), rng.normal(size=(500, 100))]
    )
    blocks = scan.column_blocks(candidates)
    # The trailing blocks of distant candidates would look like exact matches if they were read.
    blocks[2:, 5:] = scan.column_blocks(query)[2:]
    _, retained_indices = scan.survivors(
        scan.column_blocks(query), blocks, np.array([0.12]), 505
    )
    assert retained_indices.tolist() == [0, 1, 2, 3, 4]


def test_recall_with_duplicate_vectors_small_sample_and_many_blocks(spark, scratch):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 40))[rng.integers(30, size=3000)]
    vectors += 0.8 * rng.normal(size=vectors.shape)
    vectors[::3] = vectors[0]
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result = find_nearest_neighbours(
        queries_df, vectors_df, 5, scratch, sample_size=1000, block_rows=40
    )
    assert_recall(result, vectors, range(0, 3000, 20), 0.95)
    duplicate_neighbours = result.filter("query_id = 60").orderBy("rank").collect()
    assert [row.vec_id for row in duplicate_neighbours] == [0, 3, 6, 9, 12]


def test_handles_edge_case_vectors(spark, scratch):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 0.0]),
        (3, [-1e-300, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, start=4), (None, [1.0, 1.0])]
    )
    assert sorted(
        map(
            tuple, find_nearest_neighbours(vectors_df, vectors_df, 5, scratch).collect()
        )
    ) == [
        (1, 1, 2, 1.0),
        (1, 2, 3, -1.0),
        (2, 1, 1, 1.0),
        (2, 2, 3, -1.0),
        (3, 1, 1, -1.0),
        (3, 2, 2, -1.0),
    ]


def test_empty_or_single_vector_input_returns_no_neighbours(spark, scratch):
    single_df = make_vectors_df(spark, [(1, [1.0])])
    empty_df = make_vectors_df(spark, [])
    for queries_df, candidates_df in [
        (single_df, single_df),
        (single_df, empty_df),
        (empty_df, single_df),
    ]:
        assert (
            find_nearest_neighbours(queries_df, candidates_df, 5, scratch).count() == 0
        )


def test_recall_on_sample_embeddings(spark, sample_dir):
    rows = sorted(
        read_sample_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    result = queries.nearest_embeddings(spark, sample_dir)
    assert_recall(result, vectors, range(0, len(rows), 50), 0.9)
