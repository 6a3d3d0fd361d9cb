"""Jobs that run each corpus operator on a full table in a data directory, with production settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.llm.exact_dedup import find_exact_duplicates
from segmentry.llm.hard_negatives import mine_hard_negatives
from segmentry.llm.language import LanguageModel, identify_language
from segmentry.llm.licences import scan_licences
from segmentry.llm.mixing import assign_cyclic_weights, plan_mix
from segmentry.llm.neighbours import find_nearest_neighbours
from segmentry.llm.packing import pack_batches
from segmentry.llm.periodic_runs import collapse_runs, find_runs, strongest_run
from segmentry.llm.quality import (
    THRESHOLDS,
    Threshold,
    evaluate_quality,
    filter_by_quality,
    read_thresholds,
    summarise_rule_failures,
)
from segmentry.llm.sharding import shuffle_into_shards
from segmentry.llm.simhash import find_near_duplicates
from segmentry.llm.texts import text_bytes
from segmentry.llm.token_store import TokenStore
from segmentry.llm.tokenizing import ID_BYTES, Encoder, resolve_tokenizer_path
from segmentry.llm.url_filter import (
    Rule,
    UrlModel,
    evaluate_on_unseen_hosts,
    classify_urls,
    label_by_keywords,
)
from segmentry.sources.parquet import resolve_output_dir

SOURCE_WEIGHTS = (1, 2, 3)
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
DEDUP_KEEP_POLICY = "largest"
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5
NUM_SHARDS = 16
ANCHOR_STRIDE = 100

# Quality rules that apply regardless of language or text type.
BASE_RULES = ["length", "repeated_words"]

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

# Keywords that indicate gambling, adult, drug and spam sites.
BLOCKLIST_WORDS = (
    "casino",
    "poker",
    "slots",
    "bet",
    "bets",
    "betting",
    "adult",
    "porn",
    "xxx",
    "escort",
    "pills",
    "viagra",
    "cialis",
    "spam",
    "warez",
)


def load(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read the ``documents``, ``pages`` or ``embeddings`` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_corpus_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Encoder:
    """Load the tokenizer used to store and pack the corpus."""
    return Encoder(
        spark, resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir), by_word=True
    )


def is_held_out() -> Column:
    """Flag the 25% of documents held out from ``LanguageModel`` training; false for null ids."""
    return F.expr("crc32(string(doc_id)) % 4 <=> 2")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words to sample from each document, with source weights cycling through 1, 2, 3."""
    docs = load(spark, data_dir).select("doc_id", "text", "source")
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).drop("row_key")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    docs = load(spark, data_dir).select("doc_id", "text")
    return find_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE).drop(
        "row_key"
    )


def exact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id in each as kept."""
    return find_exact_duplicates(load(spark, data_dir), keep=DEDUP_KEEP_POLICY)


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the token store ``tokens`` and read back each document's offset, length and checksum."""
    store_dir = f"{resolve_output_dir(spark, output_dir)}/tokens"
    encoder = load_corpus_encoder(spark, tokenizer_dir)
    store = TokenStore.write(load(spark, data_dir), store_dir, encoder, EOS_TOKEN_ID)
    return store.documents().selectExpr(
        "doc_id",
        "start",
        f"length(ids) div {ID_BYTES} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labels: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page by URL rules, falling back to a tree model trained on ``labels``.

    ``labels`` has ``url`` and ``blocked``. If omitted, pages are labelled by blocklist keywords.
    """
    pages = load(spark, data_dir, "pages")
    model = UrlModel.fit(_resolve_url_labels(pages, labels), BLOCKLIST_WORDS)
    return classify_urls(pages.select("page_id", "url"), model, URL_RULES).drop("url")


def url_model_accuracy(
    spark: SparkSession, data_dir: str, labels: DataFrame | None = None
) -> DataFrame:
    """Evaluate the precision and recall of the ``url_verdicts`` model on unseen hosts."""
    pages = load(spark, data_dir, "pages")
    return evaluate_on_unseen_hosts(_resolve_url_labels(pages, labels), BLOCKLIST_WORDS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out split."""
    docs = load(spark, data_dir)
    model = LanguageModel.fit(docs.filter(~is_held_out()))
    texts = docs.select("doc_id", is_held_out().alias("held_out"), "text")
    return identify_language(texts, model).drop("text")


def training_batches(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize the documents and pack them into batches of padded sequences."""
    return pack_batches(
        load(spark, data_dir), load_corpus_encoder(spark, tokenizer_dir), EOS_TOKEN_ID
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence notices and their most restrictive category."""
    return scan_licences(load(spark, data_dir).select("doc_id", "text")).drop("text")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding among all embeddings."""
    vectors = load(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(f"vec_id % {QUERY_STRIDE} = 0"), NUM_NEIGHBOURS
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in 16 shuffled, row-balanced shards, with size and checksum."""
    shuffled = shuffle_into_shards(
        load(spark, data_dir).select("doc_id", "text"), NUM_SHARDS
    )
    return shuffled.select(
        "doc_id",
        (F.length(text_bytes("text")).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, with flags for failing a base rule and passing all."""
    evaluated = evaluate_quality(load(spark, data_dir).select("doc_id", "text")).drop(
        "text"
    )
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = F.arrays_overlap("failed_rules", F.lit(BASE_RULES)).alias(
        "base_failed"
    )
    return evaluated.select(
        *leading_columns,
        base_failed,
        "kept",
        *evaluated.drop(*leading_columns, "kept").columns,
    )


def quality_losses(
    spark: SparkSession, data_dir: str, thresholds: DataFrame | None = None
) -> DataFrame:
    """Count the documents and words rejected per source by each given or default threshold."""
    return summarise_rule_failures(
        evaluate_quality(load(spark, data_dir), _resolve_thresholds(thresholds)),
        ["source"],
    )


def quality_documents(
    spark: SparkSession, data_dir: str, thresholds: DataFrame | None = None
) -> DataFrame:
    """Return the documents that pass the given or default quality thresholds."""
    return filter_by_quality(load(spark, data_dir), _resolve_thresholds(thresholds))


def collapsed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each periodic run to its first period, preserving all documents and their schema."""
    return collapse_runs(load(spark, data_dir))


def document_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``summarise_periodic_runs`` on the documents table."""
    return summarise_periodic_runs(load(spark, data_dir))


def summarise_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, strongest run, and hashes of its runs and collapsed text."""
    with_runs = find_runs(docs.select("doc_id", "text")).withColumn(
        "best", strongest_run("runs")
    )
    serialised_runs = "transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n'))"
    return with_runs.selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "best.*",
        "1000 * best.length div best.period AS exponent_milli",
        f"sha2(array_join({serialised_runs}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``build_training_triplets`` on the embeddings table."""
    return build_training_triplets(load(spark, data_dir, "embeddings"))


def build_training_triplets(vectors: DataFrame) -> DataFrame:
    """Mine five hard negatives for each of the top five positives of every 100th vector."""
    return mine_hard_negatives(vectors, F.col("vec_id") % ANCHOR_STRIDE == 0)


def _resolve_thresholds(table: DataFrame | None) -> Sequence[Threshold]:
    return THRESHOLDS if table is None else read_thresholds(table)


def _resolve_url_labels(pages: DataFrame, labels: DataFrame | None) -> DataFrame:
    return label_by_keywords(pages, BLOCKLIST_WORDS) if labels is None else labels
