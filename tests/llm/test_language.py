"""Tests for language identification."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from segmentry.llm import jobs
from segmentry.llm.language import (
    LanguageModel,
    identify_language,
    filter_by_language,
    ngram_counts,
)
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_DOCUMENTS, SYLLABLES, generate_text
from tests.support import assert_rows_equal, collect_column

TRAINING_DOCUMENTS = [
    (i, generate_text(100 + i, 60, lang), lang, None)
    for i, lang in enumerate([*SYLLABLES] * 4)
]


@pytest.fixture(scope="module")
def model(documents):
    invalid_rows = [
        (90, "123", "digits", None),
        (91, None, "none", None),
        (92, "text", None, None),
    ]
    return LanguageModel.fit(documents(TRAINING_DOCUMENTS + invalid_rows))


def bucket_counts(*texts):
    counters = [Counter() for _ in texts]
    for chunk in ngram_counts(pa.array([text.encode() for text in texts])):
        for row, bucket, count in zip(*chunk, strict=True):
            counters[row][bucket] += count
    return counters


def test_ngrams_cover_full_text_without_crossing_documents():
    (isolated_counts,) = bucket_counts(LONG_TEXT)
    assert isolated_counts.total() == 3 * (len(LONG_TEXT) + 2)
    assert bucket_counts("before", "", LONG_TEXT, "after")[2] == isolated_counts
    assert bucket_counts("Öl, 12 KA!") == bucket_counts("öl ka")
    assert bucket_counts(*["ka"] * 600) == bucket_counts("ka") * 600


def test_score_equals_naive_bayes_posterior(documents, model):
    (query_counts,), log_likelihoods = bucket_counts("ne"), []
    for lang in SYLLABLES:
        counts = sum(
            bucket_counts(*[row[1] for row in TRAINING_DOCUMENTS if row[2] == lang]),
            Counter(),
        )
        total = counts.total() + 0.1 * len(model.log_probabilities)
        log_likelihoods.append(
            sum(
                n * np.log((counts[bucket] + 0.1) / total)
                for bucket, n in query_counts.items()
            )
        )
    row = identify_language(documents([(0, "ne", None, None)]), model).first()
    assert model.languages == list(SYLLABLES)
    assert row.lang_pred == model.languages[np.argmax(log_likelihoods)]
    assert row.score == pytest.approx(
        np.exp(log_likelihoods).max() / np.exp(log_likelihoods).sum(), rel=1e-4
    )


def reference_ngrams(text):
    padded = f"  {' '.join(re.findall(r'[^ -@]+', text.lower()))}  "
    return Counter(padded[i : i + n] for i in range(len(padded) - 2) for n in (1, 2, 3))


def test_predictions_match_naive_bayes_without_hashing(documents, model):
    counts_by_lang = {lang: Counter() for lang in SYLLABLES}
    for _, text, lang, _ in TRAINING_DOCUMENTS:
        counts_by_lang[lang] += reference_ngrams(text)

    def log_probability(ngram, lang):
        return math.log(
            (counts_by_lang[lang][ngram] + 0.1)
            / (counts_by_lang[lang].total() + 0.1 * 2**17)
        )

    mixed_parts = [
        (
            generate_text(i, i % 5),
            generate_text(i, i % 3, "bb"),
            generate_text(i, i % 2, "cc"),
        )
        for i in range(90)
    ]
    docs = documents(
        [
            (i, f"{', '.join(parts)} ne", None, None)
            for i, parts in enumerate(mixed_parts)
        ]
    )
    for row in identify_language(docs, model).collect():
        ngrams = reference_ngrams(row.text).items()
        log_likelihoods = {
            lang: sum(n * log_probability(ngram, lang) for ngram, n in ngrams)
            for lang in counts_by_lang
        }
        assert row.lang_pred == max(log_likelihoods, key=log_likelihoods.get)
        normaliser = sum(
            math.exp(value - log_likelihoods[row.lang_pred])
            for value in log_likelihoods.values()
        )
        assert row.score == pytest.approx(1 / normaliser, abs=0.01)


def test_classifies_three_hundred_languages(documents):
    def make_text(language, seed):
        letters = [chr(0x4E00 + 5 * language + i) for i in range(5)]
        return "".join(random.Random(seed).choices(letters, k=60))

    training_rows = [
        (i, make_text(i % 300, i), f"{i % 300:03}", None) for i in range(600)
    ]
    held_out_df = documents(
        [(i, make_text(i, -i - 999), f"{i:03}", None) for i in range(300)]
    )
    model = LanguageModel.fit(documents(training_rows).coalesce(2))
    assert (
        identify_language(held_out_df.coalesce(2), model)
        .filter("lang_pred = lang")
        .count()
        == 300
    )


def test_filter_drops_unknown_languages_and_gibberish_but_keeps_clean_documents(
    spark, sample_dir, documents
):
    rng = random.Random(0)
    docs = jobs.load(spark, sample_dir)
    out_of_distribution_texts = [
        "今天天气很好，我们一起去公园散步，然后回家吃晚饭。",
        "Сегодня хорошая погода, и мы вместе идём гулять в парк.",
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=600)),
        rng.randbytes(300).hex(),
    ]
    model = LanguageModel.fit(docs)
    assert filter_by_language(
        documents([(0, text, None, None) for text in out_of_distribution_texts]), model
    ).isEmpty()
    assert filter_by_language(docs, model).count() >= 0.99 * docs.count()


def test_held_out_sample_documents_are_identified(spark, sample_dir):
    predictions_df = jobs.document_languages(spark, sample_dir)
    rows = (
        predictions_df.join(jobs.load(spark, sample_dir), "doc_id")
        .filter("held_out")
        .collect()
    )
    assert (
        len(rows) > 30 and np.mean([row.lang_pred == row.lang for row in rows]) > 0.95
    )


def test_long_text_is_not_truncated(documents, model):
    mixed_df = documents(
        [
            (
                0,
                f"{generate_text(1, 20_000)} {generate_text(2, 50_000, 'bb')}",
                "aa",
                None,
            )
        ]
    )
    assert collect_column(
        identify_language(mixed_df, model), "lang_pred", "doc_id"
    ) == ["bb"]


def test_only_texts_without_letters_are_undetermined(odd_docs, model):
    rows = identify_language(odd_docs, model).collect()
    assert_rows_equal([row[:4] for row in rows], EDGE_CASE_DOCUMENTS)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang in (None, row.lang_pred) and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row["_best"]) == ("und", 0, "mine")


def test_filter_drops_rejected_rows_and_preserves_the_rest(odd_docs, model):
    filtered_df = filter_by_language(odd_docs, model, ["cc"])
    assert filtered_df.dtypes == odd_docs.dtypes
    labelled_rows = [row[:4] for row in filtered_df.collect() if row.lang]
    assert_rows_equal(
        labelled_rows, [row for row in EDGE_CASE_DOCUMENTS if row[2] == "cc"]
    )


def test_ties_are_broken_alphabetically(documents):
    docs = documents([(0, "same", "zz", None), (1, "same", "yy", None)])
    predictions_df = identify_language(docs, LanguageModel.fit(docs))
    assert_rows_equal(predictions_df.select("lang_pred", "score"), [("yy", 0.5)] * 2)


def test_handles_empty_training_set_and_empty_input(documents, model):
    empty_model = LanguageModel.fit(documents([]))
    docs = documents([(0, "a", None, None)])
    assert_rows_equal(
        identify_language(docs, empty_model).select("lang_pred", "score"),
        [("und", 0.0)],
    )
    assert filter_by_language(docs, empty_model).count() == 1
    assert identify_language(documents([]), model).collect() == []
