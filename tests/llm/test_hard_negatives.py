"""Check score bounds and hard negative mining against brute-force results."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from segmentry.llm import jobs
from segmentry.llm.angular_bounds import (
    CellBounds,
    compute_norms_and_angles,
    fit_reference_directions,
    score_bounds,
)
from segmentry.llm.hard_negatives import mine_hard_negatives
from segmentry.llm.jobs_sql import EMBEDDING_NEGATIVES
from segmentry.llm.score_tiles import Tile
from segmentry.scratch import create_local_table
from tests.support import assert_matches_sql, assert_rows_equal

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label string"


def brute_force_triplets(rows, anchor_modulus, scale=256):
    valid_rows = [
        (vec_id, tuple(math.floor(scale * x) for x in vector), label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    triplets = []
    for anchor_id, anchor, anchor_label in {
        row for row in valid_rows if row[0] % anchor_modulus == 0
    }:
        scored = [
            (vec_id, sum(a * b for a, b in zip(anchor, codes)), label == anchor_label)
            for vec_id, codes, label in valid_rows
            if vec_id != anchor_id
        ]
        scored.sort(key=lambda row: (-row[1], row[0]))
        for pos_id, pos_score, _ in [row for row in scored if row[2]][:5]:
            negatives = [
                row
                for row in scored
                if not row[2] and 80 * pos_score <= 100 * row[1] <= 100 * pos_score
            ]
            for rank, (neg_id, neg_score, _) in enumerate(negatives[:5], 1):
                triplets.append((anchor_id, pos_id, rank, neg_id, pos_score, neg_score))
    return triplets


def make_clustered_vectors(count, seed=0):
    """Generate vectors with varying norms, clustered around eight directions."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(8, 16))[np.arange(count) % 8]
    return (centroids + rng.normal(0, 0.15, centroids.shape)) * rng.uniform(
        0.3, 1, (count, 1)
    )


@settings(max_examples=200, deadline=None)
@given(
    arrays(np.int64, (8, 3), elements=st.integers(-3, 3)),
    arrays(np.int64, (8, 1), elements=st.sampled_from([1, 7, 1001, 2**27 + 1])),
    arrays(np.int64, (8, 3), elements=st.integers(0, 1)),
    st.integers(1, 8),
)
def test_bounds_hold_for_parallel_opposite_zero_and_large_vectors(
    base_vectors, factors, offsets, n_references
):
    vectors = base_vectors * factors + offsets
    norms, angles = compute_norms_and_angles(
        vectors, fit_reference_directions(vectors, n_references)
    )
    scores = vectors @ vectors.T
    for norm, anchor_angles, exact_scores in zip(norms, angles, scores, strict=True):
        low, high = score_bounds(norm, anchor_angles, norms, angles.T)
        assert (low <= exact_scores).all() and (exact_scores <= high).all()
    cell = CellBounds(
        norms[:3].min(), norms[:3].max(), angles[:3].min(axis=0), angles[:3].max(axis=0)
    )
    low, high = cell.score_bounds(norms, angles)
    assert (low <= scores[:3]).all() and (scores[:3] <= high).all()


def test_bounds_prune_most_clustered_rows_before_scoring():
    vectors = np.floor(256 * make_clustered_vectors(2000)).astype(np.int64)
    norms, angles = compute_norms_and_angles(
        vectors, fit_reference_directions(vectors, 8)
    )
    indices = np.arange(len(vectors))
    tile_columns = dict(
        vec_id=indices, label=indices, codes=[*vectors], norm=norms, angles=[*angles]
    )
    tile = Tile(pa.record_batch(tile_columns), 16)
    scores = vectors @ vectors[0]
    low = int(0.8 * scores.max())
    high = int(scores.max())
    query_columns = {name: column[:1] for name, column in tile_columns.items()}
    anchors = tile.anchors(
        pa.record_batch({**query_columns, "lows": [[low]], "highs": [[high]]})
    )
    candidates = np.flatnonzero(tile.overlaps(anchors, indices))
    assert (
        set(np.flatnonzero(scores >= low)) <= set(candidates)
        and len(candidates) < len(vectors) / 15
    )


@pytest.mark.parametrize("same_label", [False, True])
@pytest.mark.parametrize("largest", [1, 700, 2**12, 2**23, 2**28])
def test_tile_top_k_is_exact_for_ragged_score_windows_at_any_magnitude(
    monkeypatch, largest, same_label
):
    monkeypatch.setattr("segmentry.llm.score_tiles.BLOCK_ANCHORS", 7)
    monkeypatch.setattr("segmentry.llm.score_tiles.BLOCK_ROWS", 45)
    rng = np.random.default_rng(largest)
    codes = rng.integers(-largest, largest + 1, (200, 12))
    ids = rng.integers(0, 150, 200)
    labels = rng.integers(0, 3, 200)
    scores = codes @ codes.T
    norms, angles = compute_norms_and_angles(codes, fit_reference_directions(codes, 4))
    bounds = [
        rng.choice(anchor_scores, (2, 1 + anchor % 4))
        for anchor, anchor_scores in enumerate(scores)
    ]
    tile_columns = dict(
        vec_id=ids, label=labels, codes=[*codes], norm=norms, angles=[*angles]
    )
    query_columns = dict(
        anchor=range(200), lows=[b[0] for b in bounds], highs=[b[1] for b in bounds]
    )
    result = Tile(pa.record_batch(tile_columns), 12).answer(
        pa.record_batch(tile_columns | query_columns), 3, same_label
    )

    expected = []
    for anchor, anchor_scores in enumerate(scores):
        is_eligible = ((labels == labels[anchor]) == same_label) & (ids != ids[anchor])
        ranked = sorted(zip(-anchor_scores[is_eligible], ids[is_eligible], strict=True))
        for window, (low, high) in enumerate(bounds[anchor].T):
            matches = [
                (anchor, window, i, -score)
                for score, i in ranked
                if low <= -score <= high
            ]
            expected += matches[:3]
    assert sorted(zip(*result.to_pydict().values(), strict=True)) == sorted(expected)


@pytest.mark.parametrize("scale", [4, 256, 2**24])
def test_clustered_vectors_match_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr("segmentry.llm.hard_negatives.TILE_COMPONENTS", 16 * 60)
    vectors = make_clustered_vectors(600)
    # Make a third of the rows duplicates of one vector.
    vectors[::3] = vectors[0]
    rows = [
        (i - 50, vector.tolist(), "abc"[i % 7 % 3]) for i, vector in enumerate(vectors)
    ]
    df = create_local_table(spark, rows, VECTOR_SCHEMA)
    result = mine_hard_negatives(
        df, F.expr("vec_id % 11 = 0"), scale=scale, references=8
    )
    expected = brute_force_triplets(rows, 11, scale)
    assert len(expected) > 1000
    assert_rows_equal(result, expected)


def test_edge_cases_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [
        (i, (rng.integers(-2, 3, i % 4) / 256).tolist(), "ab"[i % 2]) for i in range(40)
    ]
    rows += [
        rows[3],
        rows[7],
        (6, [1.0, 1.0], "b"),
        (None, [1.0], "a"),
        (42, None, "a"),
        (45, [1.0, None], "a"),
        (48, [math.nan], "b"),
        (51, [math.inf], "b"),
        (54, [1.0], None),
        (57, [0.5, 0.5], "alone"),
        (60, [1.0], "opposed"),
        (61, [-1.0], "opposed"),
    ]
    colliding_names = [
        "codes",
        "norm",
        "angles",
        "cell",
        "tile",
        "anchor",
        "score",
        "rank",
        "is_anchor",
    ]
    df = create_local_table(spark, rows, VECTOR_SCHEMA).withColumns(
        dict.fromkeys(colliding_names, F.lit("mine"))
    )
    is_anchor = F.expr("vec_id % 3 = 0")
    result = mine_hard_negatives(df, is_anchor, references=3)
    assert_rows_equal(result, brute_force_triplets(rows, 3))
    empty_result = mine_hard_negatives(df.limit(0), is_anchor)
    assert empty_result.collect() == [] and empty_result.dtypes == result.dtypes


def test_rejects_scores_that_overflow_int64(spark):
    df = create_local_table(spark, [(0, [1e300], "a"), (1, [1.0], "a")], VECTOR_SCHEMA)
    with pytest.raises(ValueError, match="smaller scale"):
        mine_hard_negatives(df, F.lit(True))


def test_job_matches_reference_sql(spark, sample_dir):
    result = jobs.embedding_negatives(spark, sample_dir)
    assert_matches_sql(result, sample_dir, EMBEDDING_NEGATIVES, ["embeddings"])
