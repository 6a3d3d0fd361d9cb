"""Tests for mixing sources to target weights."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from segmentry.llm import jobs
from segmentry.llm.knapsack import bounded_knapsack, fit_budget
from segmentry.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from segmentry.scratch import create_local_table
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, generate_text
from tests.support import assert_rows_equal

WEIGHT_SCHEMA = "source string, weight double"


def reference_targets(sizes):
    """Compute targets from cyclic weights 1, 2, 3, redistributing any excess over three epochs."""
    names = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, capped = {name: i % 3 + 1 for i, name in enumerate(names)}, {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        newly_capped = {
            name: 3 * sizes[name] for name in shares if shares[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped
        weights = {
            name: weight for name, weight in weights.items() if name not in newly_capped
        }


def assert_valid_mix(plan, docs):
    expected = [
        (i, len((text or "").encode().split()), source) for i, text, source in docs
    ]
    assert_rows_equal([(row.doc_id, row.size, row.source) for row in plan], expected)
    sizes = Counter()
    for row in plan:
        sizes[row.source] += row.size
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(row.source_size == sizes[source] for row in source_rows)
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert all(
            row.taken == row.size * row.copies and row.copies <= 3
            for row in source_rows
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= (max(r.size for r in source_rows) + 1) / 2
        )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 5), max_size=4),
    st.integers(0, 300),
)
def test_knapsack_finds_total_closest_to_budget(histogram, budget):
    lengths = np.array(list(histogram), int)
    counts = np.array(list(histogram.values()), int)
    selected_counts = bounded_knapsack(
        lengths, counts, budget, np.random.default_rng(0)
    )
    sums = {
        np.dot(choice, lengths) for choice in product(*[range(n + 1) for n in counts])
    }
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert selected_counts @ lengths == min(
        sums, key=lambda total: (abs(total - budget), total)
    )


def test_trillion_scale_budget_is_met_exactly_with_uniform_sampling_rate():
    lengths = np.arange(5, 20_000)
    counts = 10**9 // lengths
    budget = int(counts @ lengths) * 3 // 10
    selected_counts = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    assert selected_counts @ lengths == budget
    assert selected_counts / counts == pytest.approx(0.3, abs=0.001)


def test_sample_corpus_mix_meets_targets(spark, sample_dir):
    docs = jobs.load(spark, sample_dir).select("doc_id", "text", "source").collect()
    assert_valid_mix(jobs.source_mix(spark, sample_dir).collect(), docs)


def test_mix_of_edge_case_rows_matches_plan(odd_docs):
    weights = assign_cyclic_weights(odd_docs, (1, 2, 3))
    plan = plan_mix(odd_docs, weights).collect()
    assert_valid_mix(
        plan, [(i, text, source) for i, text, _, source in EDGE_CASE_DOCUMENTS]
    )
    mixed_df = mix_sources(odd_docs.repartition(4), weights)
    assert mixed_df.dtypes == odd_docs.dtypes
    expected = [(row.doc_id, row.source) for row in plan for _ in range(row.copies)]
    assert_rows_equal(mixed_df.select("doc_id", "source"), expected)


@pytest.mark.usefixtures("as_if_huge")
def test_sampling_is_exact_with_skewed_lengths_and_duplicate_rows(spark, documents):
    rows = [(min(i, 200), generate_text(0, 10), "aa", "hot") for i in range(300)]
    rows += [
        (300 + i, generate_text(i, i), "aa", source)
        for i in range(20)
        for source in ("rare", "off")
    ]
    weights = create_local_table(
        spark, [("hot", 10.0), ("rare", 1.0), ("absent", 5.0)], WEIGHT_SCHEMA
    )
    plan = plan_mix(documents(rows), weights, budget=2750)
    assert_rows_equal(
        plan.groupBy("source").sum("taken"), [("hot", 2500), ("rare", 250), ("off", 0)]
    )


def test_empty_input_returns_empty_plan(documents):
    assert (
        plan_mix(documents([]), assign_cyclic_weights(documents([]), (1, 2))).collect()
        == []
    )
