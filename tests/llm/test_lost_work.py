"""Tests that corpus jobs return the same rows after shuffle output is lost, as on executor failure."""

import pytest

import corpus_pipeline
from segmentry.llm import jobs
from tests.support import assert_rows_equal, losing_shuffle_output


@pytest.mark.usefixtures("many_ranges")
@pytest.mark.parametrize(
    "job",
    [
        jobs.exact_groups,
        jobs.simhash_groups,
        jobs.source_mix,
        jobs.stored_tokens,
        jobs.training_batches,
        jobs.shuffled_shards,
        jobs.embedding_neighbours,
        jobs.embedding_negatives,
        corpus_pipeline.run,
    ],
)
def test_jobs_return_same_rows_after_shuffle_output_loss(spark, sample_dir, job):
    expected = job(spark, sample_dir).collect()
    with losing_shuffle_output(spark) as lost_outputs:
        actual = job(spark, sample_dir).collect()
    assert lost_outputs
    assert_rows_equal(actual, expected)
