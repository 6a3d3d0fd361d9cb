"""Tests for longest common extensions and periodic runs against brute-force references."""

import random
import re
from itertools import permutations
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from segmentry.llm import jobs
from segmentry.llm.difference_cover import COVER, MODULUS, LongestCommonExtensionIndex
from segmentry.llm.periodic_runs import collapse_runs, find_runs
from tests.llm.corpora import LONG_TEXT
from tests.llm.plain_runs import (
    reference_collapsed_text,
    reference_report,
    reference_runs,
    split_words,
)
from tests.support import assert_rows_equal, get_physical_plan

UNITS = st.lists(st.integers(0, 2), max_size=5)
REPEATED_SEGMENTS = st.lists(st.tuples(UNITS, st.integers(1, 40)), max_size=3)


def make_repetitive_text(seed):
    """Generate text with overlapping and nested repeats."""
    rng, words = random.Random(seed), []
    for _ in range(rng.randint(0, 7)):
        suffix = words[-rng.randint(1, 14) :] * rng.randint(0, 1)
        unit = suffix + rng.choices("abé", k=rng.randint(1, 2))
        words += (unit * 9)[: rng.randint(1, 7 * len(unit))]
    return "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)


def test_difference_cover_generates_all_residues():
    assert {(a - b) % MODULUS for a in COVER for b in COVER} == set(range(MODULUS))


@settings(max_examples=40, deadline=None)
@given(REPEATED_SEGMENTS)
def test_extensions_match_direct_comparison(segments):
    symbols = [symbol for unit, repeats in segments for symbol in unit * repeats]
    pairs = list(permutations(range(len(symbols) + 1), 2))[::7]
    index = LongestCommonExtensionIndex(np.array(symbols, int))
    actual = index.extensions(*np.array(pairs, int).reshape(-1, 2).T)
    assert actual.tolist() == [
        len(commonprefix([symbols[i:], symbols[j:]])) for i, j in pairs
    ]


@pytest.mark.parametrize(
    ("repeats", "least", "step"), [(4, 6, 1 << 20), (2, 0, 90), (3, 20, 700)]
)
def test_runs_match_reference(documents, monkeypatch, repeats, least, step):
    monkeypatch.setattr("segmentry.llm.periodic_runs._TEXT_BYTES_PER_STEP", step)
    monkeypatch.setattr("segmentry.llm.periodic_runs._GRID_POINTS_PER_STEP", step)
    docs = documents(
        [(i, make_repetitive_text(i % 300), None, None) for i in range(330)]
    )
    rows = find_runs(docs, repeats, least).collect()
    assert len(rows) == 330 and sum(len(row.runs) for row in rows) > 200
    for row in rows:
        runs = reference_runs(split_words(row.text), repeats, least)
        assert [*map(tuple, row.runs)] == runs
        assert row.collapsed == reference_collapsed_text(split_words(row.text), runs)


def test_runs_do_not_cross_document_boundaries(documents):
    docs = documents([(i, "a a a a a", None, None) for i in range(40)]).coalesce(1)
    assert find_runs(docs).filter("size(runs) > 0 OR collapsed != text").isEmpty()


def test_summary_reports_first_run_on_tie(documents):
    text = f"{'a b c ' * 4} x {'d e ' * 6} y {'f ' * 6}"
    (report,) = jobs.summarise_periodic_runs(
        documents([(1, text, None, None)])
    ).collect()
    assert report[1:] == reference_report(split_words(text)) and report[1:6] == (
        3,
        13,
        12,
        2,
        6000,
    )


def test_very_long_texts_are_not_truncated(documents):
    unit = " ".join(map(str, range(50_000)))
    texts = ["so " * 300_000, f"start {f'{unit} ' * 4} 0 1 end {'ha ' * 6}"]
    runs_df = find_runs(
        documents([(i, text, None, None) for i, text in enumerate(texts)])
    )
    single_word_row, long_period_row = sorted(runs_df.collect())
    assert [*map(tuple, single_word_row.runs)] == [
        (0, 300_000, 1)
    ] and single_word_row.collapsed == "so"
    assert [*map(tuple, long_period_row.runs)] == [
        (1, 200_002, 50_000),
        (200_004, 6, 1),
    ]
    assert long_period_row.collapsed == f"start {unit} end ha"


def test_edge_case_rows_are_preserved(odd_docs):
    docs = odd_docs.withColumns(
        dict.fromkeys(["runs", "_found", "best", "start"], F.lit("mine"))
    )
    runs_df = find_runs(docs)
    assert_rows_equal(runs_df.drop("runs", "collapsed"), docs.drop("runs").collect())
    assert (
        "Exchange" not in get_physical_plan(runs_df)
        and find_runs(docs.limit(0)).isEmpty()
    )

    short_docs = docs.filter(
        F.col("text").isNull() | (F.length("text") < len(LONG_TEXT))
    )
    expected = [
        (row.doc_id, *reference_report(split_words(row.text)))
        for row in short_docs.collect()
    ]
    assert_rows_equal(jobs.summarise_periodic_runs(short_docs), expected)


def test_job_matches_brute_force(spark, sample_dir):
    docs = jobs.load(spark, sample_dir).collect()
    expected = [(row.doc_id, *reference_report(split_words(row.text))) for row in docs]
    assert_rows_equal(jobs.document_runs(spark, sample_dir), expected)


def remove_repeats(text):
    runs = reference_runs(split_words(text))
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    tokens = re.findall(r"\s*\S+|\s+", text or "", re.ASCII)
    return text and "".join(
        token for i, token in enumerate(tokens) if i not in dropped_indices
    )


@pytest.mark.parametrize("step", [1 << 20, 90])
def test_collapse_preserves_whitespace(documents, monkeypatch, step):
    monkeypatch.setattr("segmentry.llm.periodic_runs._TEXT_BYTES_PER_STEP", step)
    texts = [
        None,
        "",
        " \n",
        *["\n " * (i % 3) + make_repetitive_text(i)[: -1 - i % 2] for i in range(200)],
    ]
    docs = documents([(i, text, "en", None) for i, text in enumerate(texts)])
    expected = [(i, remove_repeats(text), "en", None) for i, text in enumerate(texts)]
    assert_rows_equal(collapse_runs(docs), expected)


def test_collapse_modifies_only_runs(documents, odd_docs):
    repetitive_text = "Title\n\n  Start." + " Buy now!" * 200_000 + "\n\nEnd\tof it.\n"
    collapsed_df = collapse_runs(documents([(1, repetitive_text, None, None)] * 2))
    assert_rows_equal(
        collapsed_df,
        [(1, "Title\n\n  Start. Buy now!\n\nEnd\tof it.\n", None, None)] * 2,
    )

    docs = odd_docs.drop("tags").withColumns(
        {"runs": F.lit(1), "collapsed": F.lit("mine")}
    )
    cleaned_df = collapse_runs(docs)
    assert cleaned_df.dtypes == docs.dtypes and "Exchange" not in get_physical_plan(
        cleaned_df
    )
    assert_rows_equal(cleaned_df.drop("text"), docs.drop("text").collect())
    assert collapse_runs(docs.limit(0)).collect() == []
