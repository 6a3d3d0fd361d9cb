"""Build training batches: language filtering, exact and near deduplication, mixing and packing.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last return input rows with their columns unchanged. Texts are never truncated, and
empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from segmentry.llm import jobs
from segmentry.llm.exact_dedup import drop_exact_duplicates
from segmentry.llm.language import LanguageModel, filter_by_language
from segmentry.llm.mixing import assign_cyclic_weights, mix_sources
from segmentry.llm.packing import pack_batches
from segmentry.llm.simhash import drop_near_duplicates
from segmentry.scratch import stage
from segmentry.session import build_session


def language_id(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents detected as one of ``languages`` (default: all labelled languages).

    Drops null texts, texts without letters, gibberish and unlabelled languages. Rows without a
    ``lang`` are excluded from training but still classified. Duplicate rows get the same result,
    and ties between languages are broken alphabetically.
    """
    return filter_by_language(docs, LanguageModel.fit(docs), languages)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id (nulls last). Null text is treated as empty."""
    return drop_exact_duplicates(docs, keep=jobs.DEDUP_KEEP_POLICY)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each group (nulls last).

    Null texts and texts without words form a single group.
    """
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_HAMMING_DISTANCE)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source so that its share of words matches its weight.

    Upsampled rows keep their ids, and null is treated as a separate source. Null and empty texts
    are only included in full passes over a source. A seeded hash breaks ties between rows of equal
    length, including duplicates.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including duplicates, into padded batches, splitting long texts.

    Null and empty texts yield only an EOS token. A seeded hash orders sequences of equal length.
    """
    return pack_batches(docs, jobs.load_corpus_encoder(spark), jobs.EOS_TOKEN_ID)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(
    spark: SparkSession, sf_dir: str, languages: Sequence[str] | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, staging each result as Parquet."""
    docs = jobs.load(spark, sf_dir)
    for _, apply_stage in STAGES:
        options = {"languages": languages} if apply_stage is language_id else {}
        docs = stage(apply_stage(spark, docs, sf_dir, **options))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the table of batches"
    )
    parser.add_argument(
        "--languages", nargs="+", help="the values of lang to keep; by default all"
    )
    given = parser.parse_args()
    batches = run(build_session(), given.data, given.languages)
    batches.sortWithinPartitions("batch_id", "slot").write.parquet(given.output)
