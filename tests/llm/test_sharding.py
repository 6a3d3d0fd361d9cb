"""Tests for uniform shuffling into shards of exact sizes."""

import math
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from segmentry.llm import jobs
from segmentry.llm.sharding import (
    communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_DOCUMENTS
from tests.support import assert_rows_equal, max_partition_share, get_physical_plan


def assert_exact_shard_slots(rows, num_shards):
    expected_slots = [(i % num_shards, i // num_shards) for i in range(len(rows))]
    assert sorted((row.shard, row.slot) for row in rows) == sorted(expected_slots)


def build_full_matrix(partition_sizes, num_shards, rng):
    return np.vstack(list(communication_matrix(partition_sizes, num_shards, rng)))


def test_matrix_has_exact_marginals_for_a_trillion_rows():
    partition_sizes = np.array([10**12, 0, 3, 7 * 10**9])
    matrix = build_full_matrix(partition_sizes, 16, np.random.default_rng(0))
    assert (matrix >= 0).all() and (matrix.sum(axis=1) == partition_sizes).all()
    assert np.ptp(matrix.sum(axis=0)) == 1


@pytest.mark.parametrize("block_cells", [3, 6, 9])
def test_matrix_follows_hypergeometric_distribution(monkeypatch, block_cells):
    monkeypatch.setattr("segmentry.llm.sharding.BLOCK_CELLS", block_cells)
    rng, num_samples = np.random.default_rng(0), 4000
    matrices = np.array(
        [build_full_matrix(np.array([5, 3, 4]), 3, rng) for _ in range(num_samples)]
    )
    pmf = [math.comb(5, n) * math.comb(7, 4 - n) / math.comb(12, 4) for n in range(5)]
    for shard in range(3):
        assert np.bincount(matrices[:, 0, shard]) / num_samples == pytest.approx(
            pmf, abs=0.025
        )


def test_matrix_distribution_matches_uniform_permutations(monkeypatch):
    monkeypatch.setattr("segmentry.llm.sharding.BLOCK_CELLS", 6)
    partition_ids = [0, 0, 1, 2, 2, 3, 3]
    rng = np.random.default_rng(0)
    num_samples = 6000
    expected = Counter(
        tuple(np.bincount(order[:4], minlength=4))
        for order in permutations(partition_ids)
    )
    observed = Counter(
        tuple(build_full_matrix(np.bincount(partition_ids), 2, rng)[:, 0])
        for _ in range(num_samples)
    )
    assert observed.keys() == expected.keys()
    assert all(
        abs(observed[key] / num_samples - n / expected.total()) < 0.015
        for key, n in expected.items()
    )


def test_large_shard_count_does_not_coalesce_partitions(spark):
    shuffled_df = shuffle_into_shards(spark.range(25_000, numPartitions=1000), 10_000)
    assert sum("/staged-" in file for file in shuffled_df.inputFiles()) == 1000
    plan = get_physical_plan(shuffled_df)
    assert (
        not re.search("Python|Arrow|Pandas|Coalesce", plan) and "Bucketed: true" in plan
    )
    assert_exact_shard_slots(shuffled_df.collect(), 10_000)


def test_shards_sample_corpus_without_python_udfs(spark, sample_dir):
    shuffled_df = jobs.shuffled_shards(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas|RDD", get_physical_plan(shuffled_df))
    rows = shuffled_df.collect()
    texts = [
        (doc.doc_id, doc.text.encode())
        for doc in jobs.load(spark, sample_dir).collect()
    ]
    assert_rows_equal(
        [row[:3] for row in rows], [(i, len(t) + 1, zlib.crc32(t)) for i, t in texts]
    )
    assert_exact_shard_slots(rows, 16)
    assert_rows_equal(jobs.shuffled_shards(spark, sample_dir), rows)


@pytest.mark.usefixtures("many_ranges")
def test_output_order_is_independent_of_input_order(spark):
    shuffled_df = shuffle_into_shards(spark.range(9000, numPartitions=5), 2, seed=1)
    rows = sorted(shuffled_df.collect())
    assert_exact_shard_slots(rows, 2)
    assert max_partition_share(shuffled_df) < 0.3
    positions = np.array([row.shard * 4500 + row.slot for row in rows])
    cell_counts = Counter(zip(np.arange(9000) // 900, positions // 900, strict=True))
    assert 40 < sum((n - 90) ** 2 / 90 for n in cell_counts.values()) < 135
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.04


@pytest.mark.parametrize("shards", [1, 5, 40])
def test_edge_case_rows_are_sharded_and_written_intact(
    odd_docs, monkeypatch, tmp_path, shards
):
    monkeypatch.setattr("segmentry.llm.sharding.BLOCK_CELLS", 80)
    write_shards(shuffle_into_shards(odd_docs, shards), str(tmp_path / "shards"))
    rows = odd_docs.sparkSession.read.parquet(str(tmp_path / "shards")).collect()
    assert_rows_equal([row[:4] for row in rows], EDGE_CASE_DOCUMENTS)
    assert_exact_shard_slots(rows, shards)
    assert all(row["_rank"] == row["_draw"] == "mine" for row in rows)


def test_accepts_empty_input_and_rejects_zero_shards(documents):
    assert shuffle_into_shards(documents([]), 4).collect() == []
    with pytest.raises(ValueError, match="shards"):
        shuffle_into_shards(documents([]), 0)
