"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import numpy as np

import corpus_pipeline
from segmentry.llm import jobs
from segmentry.scratch import stage
from tests.llm.corpora import generate_text


def rows_after_each_stage(docs):
    results = {}
    for name, apply_stage in corpus_pipeline.STAGES:
        output_df = stage(apply_stage(docs.sparkSession, docs, "unused"))
        assert name == "packing" or output_df.dtypes == docs.dtypes
        docs, results[name] = output_df, output_df.collect()
    return results


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_each_stage_handles_edge_case_rows(odd_docs):
    rows_by_stage = rows_after_each_stage(odd_docs)
    # Document 8 has letters, but is in none of the labelled languages.
    assert ids(rows_by_stage["language_id"]) == Counter(
        [1, 1, 2, 2, 6, 7, 10, 11, -5, None, None]
    )
    assert ids(rows_by_stage["exact_dedup"]) == Counter([2, 2, 6, 7, 10, 11, -5, None])
    assert ids(rows_by_stage["simhash_near_dedup"]) == Counter([2, 2, 6, 10, -5, None])
    # The long text's source is far larger than the others, so they all hit the three-epoch cap.
    assert ids(rows_by_stage["source_mixing"]) == Counter(
        [6, *[2, 2, 10, -5, None] * 3]
    )
    assert ids(row for row in rows_by_stage["packing"] if row.offset == 0) == ids(
        rows_by_stage["source_mixing"]
    )


def test_each_stage_handles_empty_input(documents):
    assert not any(rows_after_each_stage(documents([])).values())


def test_pipeline_packs_clean_documents_and_drops_duplicates(
    spark, documents, plain_ids, tmp_path
):
    clean_rows = [
        (i, generate_text(i, 2000, lang), lang, "web")
        for i, lang in enumerate(["aa", "bb"] * 8)
    ]
    exact_duplicate = (-1, *clean_rows[0][1:])
    near_duplicate = (20, clean_rows[2][1] + " ka", "aa", "web")
    docs = documents(
        [*clean_rows, exact_duplicate, near_duplicate, (21, "404", "aa", "web")]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    sequences = (
        corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "offset").collect()
    )
    assert ids(row for row in sequences if row.offset == 0) == Counter(range(16))
    actual = [np.frombuffer(row.input_ids, "<u2")[: row.n_tokens] for row in sequences]
    expected = [[*plain_ids(text), jobs.EOS_TOKEN_ID] for _, text, _, _ in clean_rows]
    assert np.array_equal(np.concatenate(actual), np.concatenate(expected))


def test_language_id_stage_keeps_only_requested_languages(spark, odd_docs):
    assert ids(
        corpus_pipeline.language_id(spark, odd_docs, "unused", ["bb"]).collect()
    ) == {2: 1}
