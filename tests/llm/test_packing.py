"""Tests for length bucketing and token-budget batching."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from segmentry.llm import jobs
from segmentry.llm.jobs import EOS_TOKEN_ID
from segmentry.llm.packing import compute_bucket_boundaries, pack_batches
from tests.llm.corpora import EDGE_CASE_DOCUMENTS
from tests.support import max_partition_share, get_physical_plan


def padded_size(histogram, boundaries):
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


def assert_valid_packing(
    rows, docs, max_length, buckets, batch_tokens, pad_id=EOS_TOKEN_ID
):
    """Assert that batches are valid and preserve all tokens of ``docs``, a list of (id, tokens), in order."""
    reconstructed = defaultdict(list)
    batches = defaultdict(list)
    boundaries = compute_bucket_boundaries(
        Counter(row.n_tokens for row in rows), buckets
    )
    for row in sorted(rows, key=lambda row: row.offset):
        ids = np.frombuffer(row.input_ids, "<u2" if pad_id < 2**16 else "<u4").tolist()
        tokens = reconstructed[row.doc_id, row.text_hash, row.copy]
        assert row.offset == len(tokens) and row.offset % max_length == 0
        assert ids[row.n_tokens :] == [pad_id] * (row.padded_length - row.n_tokens)
        assert row.padded_length == boundaries[row.bucket] <= max_length
        assert row.padded_length == min(b for b in boundaries if b >= row.n_tokens)
        tokens += ids[: row.n_tokens]
        batches[row.batch_id].append(row)
    assert Counter(
        (key[0], *tokens) for key, tokens in reconstructed.items()
    ) == Counter((doc_id, *tokens, EOS_TOKEN_ID) for doc_id, tokens in docs)

    expected_positions = [
        (i, slot) for i in range(len(batches)) for slot in range(len(batches[i]))
    ]
    assert [(row.batch_id, row.slot) for row in rows] == expected_positions
    partial_batch_lengths = []
    for batch in batches.values():
        (length,) = {row.padded_length for row in batch}
        assert len(batch) * length <= batch_tokens
        partial_batch_lengths += [length] * (len(batch) < batch_tokens // length)
    assert len(partial_batch_lengths) == len(set(partial_batch_lengths))


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=10),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimise_padding(histogram, buckets):
    *shorter, longest = sorted(histogram)
    candidates = combinations(shorter, min(buckets - 1, len(shorter)))
    boundaries = compute_bucket_boundaries(histogram, buckets)
    assert len(boundaries) <= buckets and boundaries == sorted(boundaries)
    min_padded_size = min(
        padded_size(histogram, [*candidate, longest]) for candidate in candidates
    )
    assert padded_size(histogram, boundaries) == min_padded_size


def test_sample_documents_round_trip_through_batches(spark, sample_dir, plain_ids):
    docs = [
        (doc.doc_id, plain_ids(doc.text))
        for doc in jobs.load(spark, sample_dir).collect()
    ]
    batches = jobs.training_batches(spark, sample_dir)
    assert "Bucketed: true" in get_physical_plan(batches)
    assert_valid_packing(batches.collect(), docs, 4096, 16, 65_536)


def test_packing_of_edge_case_rows_is_independent_of_partitioning(
    odd_docs, encoder, plain_ids
):
    options = {"max_length": 1000, "buckets": 3, "batch_tokens": 4500, "pad_id": 70_000}
    rows = pack_batches(odd_docs, encoder, EOS_TOKEN_ID, **options).collect()
    assert_valid_packing(
        rows, [(i, plain_ids(text)) for i, text, *_ in EDGE_CASE_DOCUMENTS], **options
    )
    assert (
        pack_batches(
            odd_docs.repartition(5), encoder, EOS_TOKEN_ID, **options
        ).collect()
        == rows
    )


@pytest.mark.usefixtures("as_if_huge")
def test_single_sequence_length_does_not_skew_partitions(documents, encoder, plain_ids):
    docs = [(min(i, 300), "a b" if i % 3 else "b a", None, None) for i in range(500)]
    options = {"max_length": 8, "buckets": 4, "batch_tokens": 22}
    packed_df = pack_batches(documents(docs), encoder, EOS_TOKEN_ID, **options)
    assert_valid_packing(
        packed_df.collect(), [(i, plain_ids(text)) for i, text, *_ in docs], **options
    )
    assert max_partition_share(packed_df) < 0.2


def test_short_and_long_batches_are_interleaved_in_seeded_order(documents, encoder):
    docs = documents([(i, "a " * (3 if i % 3 else 7), None, None) for i in range(600)])
    options = {"max_length": 8, "batch_tokens": 16}
    seed_0_rows, seed_1_rows = (
        pack_batches(docs, encoder, EOS_TOKEN_ID, seed=s, **options).collect()
        for s in (0, 1)
    )
    buckets = np.array([row.bucket for row in seed_0_rows if row.slot == 0])
    assert (abs(buckets.reshape(10, 20).mean(axis=1) - 0.5) <= 0.15).all()
    assert [row.doc_id for row in seed_0_rows] != [row.doc_id for row in seed_1_rows]


def test_empty_input_returns_no_batches_and_validates_limits(documents, encoder):
    assert pack_batches(documents([]), encoder, EOS_TOKEN_ID).collect() == []
    with pytest.raises(ValueError, match="max_length"):
        pack_batches(
            documents([]), encoder, EOS_TOKEN_ID, max_length=10, batch_tokens=9
        )
