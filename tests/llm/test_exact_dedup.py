"""Tests for sort-based exact deduplication of document content."""

import hashlib
from collections import Counter, defaultdict

import duckdb
import pytest

from segmentry.llm import jobs, jobs_sql
from segmentry.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from segmentry.llm.texts import fold_case_and_space
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, generate_text
from tests.support import assert_rows_equal, max_partition_share


def reference_groups(docs):
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        return connection.sql(jobs_sql.EXACT_GROUPS).fetchall()


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    assert_rows_equal(
        jobs.exact_groups(spark, sample_dir),
        reference_groups(jobs.load(spark, sample_dir)),
    )


@pytest.mark.usefixtures("any_size")
def test_edge_cases_match_reference_sql(odd_docs):
    assert_rows_equal(
        find_exact_duplicates(odd_docs, keep="largest"), reference_groups(odd_docs)
    )


def test_edge_cases_match_python_reference(odd_docs):
    ids_by_text, expected = defaultdict(list), []
    for doc_id, text, *_ in EDGE_CASE_DOCUMENTS:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (doc_id, ids[0], len(ids), i == 0, digest) for i, doc_id in enumerate(ids)
        ]
    assert_rows_equal(find_exact_duplicates(odd_docs, keep="largest"), expected)


@pytest.mark.usefixtures("many_ranges")
def test_groups_duplicates_across_partitions_and_arrow_batches(spark, documents):
    prefix = generate_text(0, 50)
    docs = documents(
        [(i, prefix + "!" * (i % 3 == 0) * (i % 50), None, None) for i in range(900)]
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        groups = find_exact_duplicates(docs, keep="largest")
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert_rows_equal(groups, reference_groups(docs))
    assert max_partition_share(groups) < 0.3


def test_dedup_on_normalised_text_keeps_smallest_id_and_all_columns(odd_docs):
    deduplicated_df = drop_exact_duplicates(odd_docs, fold_case_and_space)
    rows = deduplicated_df.collect()
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert Counter(row.doc_id for row in rows) == Counter(
        [1, 2, 3, 6, 7, 8, 9, 10, -5, None]
    )
    assert all(
        row[:4] in EDGE_CASE_DOCUMENTS and row["_content"] == "mine" for row in rows
    )


def test_handles_empty_input_and_rejects_invalid_keep(documents):
    assert find_exact_duplicates(documents([])).collect() == []
    with pytest.raises(ValueError, match="keep"):
        find_exact_duplicates(documents([]), keep="first")
