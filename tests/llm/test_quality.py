"""Tests for the quality rules against Python and SQL reference implementations."""

import json
import random
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from segmentry.llm import jobs
from segmentry.llm.__main__ import main
from segmentry.llm.jobs_sql import DOCUMENT_QUALITY, QUALITY_LOSSES
from segmentry.llm.quality import (
    QUALITY_METRICS,
    STOP_WORDS,
    Threshold,
    evaluate_quality,
    filter_by_quality,
    summarise_rule_failures,
)
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, generate_text
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_column,
    get_physical_plan,
)

CLEAN_TEXT = " ".join(
    f"{generate_text(i, 4)} the {generate_text(100 + i, 3)} of" for i in range(12)
)


def reference_counts(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trimmed_lines = [line.strip(" \t\v\f\r") for line in lines]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(
            {
                i + j
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for j in range(3)
            }
        ),
        sum(unicodedata.category(c)[0] in "LM" for c in text),
        sum(unicodedata.category(c) == "Lu" for c in text),
        sum(
            w.lower() in STOP_WORDS and w in (w.lower(), w.upper(), w.title())
            for w in words
        ),
        len(lines),
        sum(line[0] in "-*•‣◦" for line in trimmed_lines),
        sum(line.endswith(("...", "…")) for line in trimmed_lines),
    )


def make_documents(documents, texts):
    return documents([(i, text, None, None) for i, text in enumerate(texts)])


def test_counts_match_python_reference(documents):
    rng = random.Random(1)
    fragments = [
        "a ",
        "b ",
        "a b ",
        "The ",
        "tHe ",
        "\n",
        "\r\n",
        "\t",
        "#<",
        "- ",
        "...",
        "…",
    ]
    fragments += ["É😀", "\u00a0", "\u2028", "\x85", "e\u0301 ", "FÜR ", "\x0b", "• "]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(2, 20)], k=i % 70))
        for i in range(600)
    ]
    evaluated_df = evaluate_quality(make_documents(documents, texts)).select(
        "doc_id", *QUALITY_METRICS
    )
    assert_rows_equal(
        evaluated_df, [(i, *reference_counts(text)) for i, text in enumerate(texts)]
    )


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark, documents):
    hashed_df = spark.range(300_000).selectExpr(
        "string(id) AS word", "hash('a', word, 'b') AS hash"
    )
    words_by_hash_df = hashed_df.groupBy("hash").agg(
        F.collect_list("word").alias("words")
    )
    first_word, second_word = words_by_hash_df.filter("size(words) = 2").first().words
    texts = [
        f"a {first_word} b x a {second_word} b",
        f"a {first_word} b x a {second_word} b y a {first_word} b",
    ]
    evaluated_df = evaluate_quality(make_documents(documents, texts))
    assert collect_column(evaluated_df, "n_repeat_words", "doc_id") == [0, 6]


def test_each_default_rule_detects_its_violation(documents):
    words = CLEAN_TEXT.split()
    lines = [" ".join(words[i : i + 9]) for i in range(0, len(words), 9)]
    failing_texts = {
        "length": " ".join(words[:49]),
        "word_length": f"{CLEAN_TEXT} {'long' * 200}",
        "symbols": f"{CLEAN_TEXT} {'#' * 12}",
        "letters": f"{CLEAN_TEXT} {' '.join(str(10**7 + i) for i in range(40))}",
        "capitals": CLEAN_TEXT.upper(),
        "stop_words": generate_text(5, 100),
        "repeated_words": f"{CLEAN_TEXT} {CLEAN_TEXT}",
        "repeated_lines": f"{CLEAN_TEXT}\nmenu\nmenu\nmenu",
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "ellipsis_lines": "…\n".join(lines),
    }
    evaluated_df = evaluate_quality(
        make_documents(documents, [CLEAN_TEXT, *failing_texts.values()])
    )
    assert collect_column(evaluated_df, "failed_rules", "doc_id") == [
        [],
        *[[name] for name in failing_texts],
    ]
    assert collect_column(evaluated_df, "kept", "doc_id") == [True] + [False] * len(
        failing_texts
    )


def test_threshold_bounds_are_inclusive(documents):
    rule = Threshold("symbols", "n_symbols", "word_chars", at_least=0.07, at_most=0.29)
    docs = make_documents(
        documents, [*["#" * n + "x" * (100 - n) for n in (6, 7, 29, 30)], "", None]
    )
    assert collect_column(evaluate_quality(docs, [rule]), "kept", "doc_id") == [
        0,
        1,
        1,
        0,
        1,
        1,
    ]
    assert filter_by_quality(docs, []).count() == 6
    with pytest.raises(ValueError, match="n_vowels"):
        evaluate_quality(docs, [Threshold("vowels", "n_vowels", at_least=1)])


def test_edge_case_rows_are_evaluated_and_filtered_without_modification(odd_docs):
    docs = odd_docs.withColumns(
        {"n_words": F.lit("mine"), "failed_rules": F.lit(None).cast("int")}
    )
    evaluated_df = evaluate_quality(docs)
    expected = [
        (doc_id, *reference_counts(text)) for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert_rows_equal(evaluated_df.select("doc_id", *QUALITY_METRICS), expected)
    assert len(set(evaluated_df.columns)) == len(evaluated_df.columns)

    filtered_df = filter_by_quality(docs, [Threshold("length", "n_words", at_least=30)])
    assert filtered_df.schema == docs.schema
    assert_rows_equal(
        filtered_df,
        [row for row in docs.collect() if reference_counts(row.text)[0] >= 30],
    )
    assert evaluate_quality(docs.limit(0)).collect() == []


def test_job_matches_sql_without_shuffle_or_python_udf(spark, sample_dir):
    evaluated_df = jobs.document_quality(spark, sample_dir)
    assert_matches_sql(evaluated_df, sample_dir, DOCUMENT_QUALITY, ["documents"])
    plan = get_physical_plan(evaluated_df.filter("kept"))
    assert (
        not re.search("Exchange|Python|Arrow", plan)
        and plan.count("regexp_extract_all") == 1
    )


def test_filter_results_agree_with_labels(spark, sample_dir):
    labelled_df = jobs.document_quality(spark, sample_dir).join(
        jobs.load(spark, sample_dir, "labels"), "doc_id"
    )
    accuracy = F.expr("avg(int(kept = (quality = 1)))")
    assert labelled_df.filter("NOT base_failed").agg(accuracy).first()[0] > 0.97


def test_threshold_applies_only_to_rows_matching_its_predicate(documents):
    rules = [
        Threshold("length", "n_words", at_least=3, applies_to="lang = 'en'"),
        Threshold("length", "n_words", at_least=2, applies_to="kept = 'mine'"),
    ]
    rows = [(0, "a b", "en", None), (1, "a b", "de", None), (2, "a b", None, None)]
    docs = documents([*rows, (3, None, "en", None)]).withColumn("kept", F.lit("mine"))
    failed_rules = collect_column(
        evaluate_quality(docs, rules), "failed_rules", "doc_id"
    )
    assert failed_rules == [["length"], [], [], ["length"]]
    assert_rows_equal(
        filter_by_quality(docs, rules), [(*row, "mine") for row in rows[1:]]
    )


def test_failure_summary_counts_rows_removed_by_only_one_rule(documents):
    rules = [
        Threshold("short", "n_words", at_least=2),
        Threshold("signs", "n_symbols", at_most=0),
    ]
    texts = [("a b c", "x"), ("#", "x"), ("# b", "x"), ("# b", "x"), (None, None)]
    evaluated_df = evaluate_quality(
        documents([(0, text, None, source) for text, source in texts]), rules
    )
    expected = [
        ("x", None, 1, 3, 1, 3),
        ("x", "short", 1, 1, 0, 0),
        ("x", "signs", 3, 5, 2, 4),
        (None, "short", 1, 0, 1, 0),
    ]
    assert_rows_equal(summarise_rule_failures(evaluated_df, ["source"]), expected)
    assert summarise_rule_failures(evaluated_df.limit(0)).collect() == []


def test_quality_losses_match_sql(spark, sample_dir):
    losses_df = jobs.quality_losses(spark, sample_dir)
    assert_matches_sql(losses_df, sample_dir, QUALITY_LOSSES, ["documents"])


def test_cli_accepts_thresholds_file(spark, sample_dir, tmp_path):
    rule = {
        "name": "length",
        "count": "n_words",
        "at_least": 200,
        "applies_to": "lang = 'en'",
    }
    (tmp_path / "rules.json").write_text(json.dumps(rule))
    path_args = ["--data", sample_dir, "--output", str(tmp_path)]
    main(["quality_documents", *path_args, "--thresholds", f"{tmp_path}/rules.json"])
    docs = jobs.load(spark, sample_dir).collect()
    expected = [
        row for row in docs if row.lang != "en" or reference_counts(row.text)[0] >= 200
    ]
    assert len(expected) < len(docs)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/results/quality_documents"), expected
    )
