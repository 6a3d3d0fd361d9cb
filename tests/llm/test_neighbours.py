"""Tests for cross-polytope hashing and nearest-neighbour search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmentry.llm import jobs
from segmentry.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from segmentry.llm.neighbours import (
    find_exact_neighbours,
    find_nearest_neighbours,
    recall,
)
from segmentry.scratch import create_local_table
from tests.support import assert_rows_equal

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def cosine(a, b):
    return float(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b))


def brute_force_neighbours(vectors, query_ids, k=5):
    rows = []
    for query_id in query_ids:
        scored = [
            (-cosine(vectors[query_id], v), i)
            for i, v in vectors.items()
            if i != query_id
        ]
        rows += [
            (query_id, rank, i, -s)
            for rank, (s, i) in enumerate(sorted(scored)[:k], start=1)
        ]
    return rows


def assert_high_recall(actual, vectors, query_ids):
    expected = brute_force_neighbours(vectors, query_ids)
    assert sorted(row[:2] for row in actual) == [row[:2] for row in expected]
    assert sorted(actual) == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    for query_id, _, neighbour_id, score in actual:
        assert score == pytest.approx(
            cosine(vectors[query_id], vectors[neighbour_id]), abs=1e-14
        )
    true_positives = {(row[0], row[2]) for row in actual} & {
        (row[0], row[2]) for row in expected
    }
    assert len(true_positives) >= 0.9 * len(expected)


def test_fast_transform_matches_hadamard_matrix():
    matrix = (
        np.array([[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)])
        / 4
    )
    values = np.random.default_rng(0).normal(size=(3, 16)).T
    assert hadamard_transform(values) == pytest.approx(matrix @ values)


def test_probe_sequence_starts_at_query_cell_and_covers_all_cells():
    hasher = CrossPolytopeHash.draw(dimensions=20, tables=3, cells=200, seed=0)
    vectors = np.random.default_rng(0).normal(size=(5, 20))
    probes = hasher.cells(vectors, hasher.cells_per_table)
    assert hasher.axes == (32, 2)
    assert sorted(probes[0].ravel()) == list(range(3 * 256))
    assert (probes[..., :7] == hasher.cells(vectors, 7)).all()
    assert (probes[..., :1] == hasher.cells(3 * vectors)).all()


def test_sample_embeddings_meet_recall_target(spark, sample_dir):
    embeddings_df = jobs.load(spark, sample_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    vectors = dict(sorted(embeddings_df.collect()))
    actual = jobs.embedding_neighbours(spark, sample_dir).collect()
    assert_high_recall(actual, vectors, [i for i in vectors if i % 50 == 0])


def test_skewed_cells_are_fully_searched_in_tiles(spark, monkeypatch):
    monkeypatch.setattr("segmentry.llm.neighbours.TILE_VECTORS", 60)
    monkeypatch.setattr("segmentry.llm.neighbours.TILE_QUERIES", 6)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(20, 24))
    duplicates = [centres[0]] * 200
    dense_cluster = centres[1] + 0.01 * rng.normal(size=(200, 24))
    sparse_clusters = centres[rng.integers(2, 20, size=200)] + 0.3 * rng.normal(
        size=(200, 24)
    )
    vectors = dict(
        enumerate(np.vstack([duplicates, dense_cluster, sparse_clusters]).tolist())
    )
    corpus = create_local_table(spark, vectors.items(), VECTOR_SCHEMA)
    query_ids = range(0, 600, 10)
    queries = corpus.filter(corpus.vec_id.isin(*query_ids))

    approximate_df = find_nearest_neighbours(corpus, queries, cell_vectors=2)
    exact_df = find_exact_neighbours(corpus, queries)
    assert_high_recall(approximate_df.collect(), vectors, query_ids)
    assert_rows_equal(exact_df, brute_force_neighbours(vectors, query_ids))
    assert recall(approximate_df, exact_df) >= 0.9


def test_small_edge_case_corpus_returns_all_valid_neighbours(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [(0, [3.0, 4.0]), (0, [3.0, 4.0]), (1, [-3e300, -4e300]), (2, [1e-300])]
    rows += [(3, [1.0, 0.0]), (4, [0.0, 1.0]), (4, [0.0, 0.0, 1.0]), (None, [3.0, 4.0])]
    corpus = create_local_table(
        spark, [*rows, *enumerate(invalid_vectors, start=10)], VECTOR_SCHEMA
    )
    corpus = corpus.withColumns(
        dict.fromkeys(["cell", "cells", "score", "place"], F.lit("mine"))
    )
    neighbours_df = find_nearest_neighbours(
        corpus, corpus.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert_rows_equal(
        neighbours_df, [(0, 1, 4, 0.8), (0, 2, 2, 0.6), (0, 3, 3, 0.6), (0, 4, 1, -1.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    corpus = create_local_table(spark, rows, VECTOR_SCHEMA)
    assert find_nearest_neighbours(corpus, corpus).collect() == []
