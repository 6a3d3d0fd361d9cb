"""Small corpus fixtures. All texts, URLs and notices in this directory are synthetic."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from segmentry.llm.jobs import TOKENIZER_FILE, load_corpus_encoder
from segmentry.llm.tokenizing import resolve_tokenizer_path
from segmentry.scratch import create_local_table
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS

# Names that collide with the operators' temporary or output columns.
CLASHING_NAMES = [
    "size",
    "count",
    "place",
    "copy",
    "copies",
    "_copies",
    "row_key",
    "bits",
    "kept",
    "_content",
    "_serial",
    "_group",
    "_input0",
    "_draw",
    "_rank",
    "_best",
    "Score",
    "shard",
    "slot",
    "bucket",
    "offset",
    "category",
    "findings",
    "range",
    "digest",
    "with.dot",
]


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds a DataFrame from ``(doc_id, text, lang, source)`` rows."""
    return lambda rows: create_local_table(spark, rows, DOCUMENT_SCHEMA)


@pytest.fixture(scope="session")
def odd_docs(documents):
    """Return the edge-case documents, plus columns with colliding names and a map column."""
    extra_columns = dict.fromkeys(CLASHING_NAMES, F.lit("mine")) | {
        "tags": F.expr("map('a', 1)")
    }
    return documents(EDGE_CASE_DOCUMENTS).withColumns(extra_columns).coalesce(3)


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so that groups span partition boundaries."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def encoder(spark):
    """Return the tokenizer used by the corpus jobs."""
    return load_corpus_encoder(spark)


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that calls ``tokenizers`` directly with the corpus vocabulary."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
