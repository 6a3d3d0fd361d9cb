"""Tests for SimHash near-duplicate detection and the connected components it uses."""

import random
from itertools import combinations

import pytest
import xxhash

from segmentry.llm import jobs
from segmentry.llm.components import connected_components
from segmentry.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_near_pairs,
)
from segmentry.scratch import create_local_table
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, id_order, generate_text
from tests.support import assert_rows_equal


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return components


def reference_groups(docs):
    """Return each document's ID, fingerprint and component ID by comparing all pairs."""
    fingerprints = [(doc[0], reference_fingerprint(doc[1])) for doc in docs]
    nodes = {bits for _, bits in fingerprints}
    edges = [(a, b) for a, b in combinations(nodes, 2) if (a ^ b).bit_count() <= 2]
    components = reference_components(nodes, edges)
    return [
        (
            i,
            f"{bits:016x}",
            min(
                (j for j, other in fingerprints if other in components[bits]),
                key=id_order,
            ),
        )
        for i, bits in fingerprints
    ]


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    expected = reference_groups(jobs.load(spark, sample_dir).collect())
    assert_rows_equal(
        jobs.simhash_groups(spark, sample_dir), [(*r, r[0] == r[2]) for r in expected]
    )


def test_edge_cases_match_brute_force_and_deduplicate_to_one_per_group(odd_docs):
    expected = reference_groups(EDGE_CASE_DOCUMENTS)
    assert_rows_equal(
        find_near_duplicates(odd_docs).select("doc_id", "fingerprint", "component_id"),
        expected,
    )
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id"), zip([1, 2, 3, 6, 8, 9, 10, -5, None])
    )


@pytest.mark.usefixtures("as_if_huge")
def test_large_group_of_exact_and_near_duplicates_matches_brute_force(documents):
    texts = [generate_text(0, 300)] * 100 + [
        f"{generate_text(0, 300)} {generate_text(i, i % 9)}" for i in range(200)
    ]
    rows = [(i, text, None, None) for i, text in enumerate(reversed(texts))]
    actual_df = find_near_duplicates(documents(rows)).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_rows_equal(actual_df, reference_groups(rows))


@pytest.mark.parametrize(
    ("distance", "segment_bits"), [(0, 2), (1, 2), (2, 2), (2, 8), (3, 4)]
)
def test_grid_join_finds_exactly_the_pairs_within_hamming_distance(
    spark, distance, segment_bits
):
    rng = random.Random(1)
    centres = [0, 2**64 - 1, rng.getrandbits(64), rng.getrandbits(64)]
    bit_flips = [
        rng.sample([0, 1, 2, 3, 30, 31, 32, 61, 62, 63], i % 5) for i in range(60)
    ]
    unsigned = {
        centre ^ sum(1 << bit for bit in bits)
        for centre in centres
        for bits in bit_flips
    }
    fingerprints = sorted(bits - 2**64 * (bits >= 2**63) for bits in unsigned)
    pairs = combinations(fingerprints, 2)
    expected = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]
    fingerprints_df = create_local_table(spark, zip(fingerprints), "bits bigint")
    assert_rows_equal(
        find_near_pairs(fingerprints_df, distance, segment_bits), expected
    )


@pytest.mark.parametrize("links_in_task", [0, 1000])
def test_connected_components_handles_chains_stars_and_pairs(
    spark, monkeypatch, links_in_task
):
    monkeypatch.setattr("segmentry.llm.components.MAX_LINKS_IN_TASK", links_in_task)
    edges = (
        [(i, i + 1) for i in range(-20, 20)]
        + [(100, 101 + i) for i in range(30)]
        + [(70, 60)]
    )
    roots = dict(
        connected_components(
            create_local_table(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    components = {
        node: {other for other in roots if roots[other] == roots[node]}
        for node in roots
    }
    assert components == reference_components(
        {node for edge in edges for node in edge}, edges
    )


def test_empty_input_returns_no_groups(documents):
    assert find_near_duplicates(documents([])).collect() == []
