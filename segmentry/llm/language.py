"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training pre-aggregates n-gram counts within each task and shuffles only those totals. The matrix of
log-probabilities is broadcast, and each batch of texts is scored by sparse matrix multiplication.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.llm.rows import AliasedFrame
from segmentry.llm.texts import text_bytes

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 17

# Each language uses 0.5 MB of the matrix, so counting and scoring work in blocks of languages.
LANGUAGES_PER_BLOCK = 32

_CHARACTERS_PER_CHUNK = 1 << 15
_TEXTS_PER_CHUNK = 256
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER = r"\p{L}"
_UNIFORM_LOG_PROB = -BUCKET_BITS * np.log(2)
_DEFAULT_PREDICTION = {"lang_pred": UNDETERMINED, "score": 0.0, "familiarity": 0.0}

# Maps ASCII digits, punctuation and control characters to spaces.
_LETTER_TRANSLATION_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Language log-priors and the log-probability of each n-gram bucket (row) per language (column).

    ``typical`` is each language's mean log-probability over its training n-grams.
    """

    languages: Sequence[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    typical: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, smoothing: float = 0.1) -> "LanguageModel":
        """Train on the full ``text`` of every row with a non-null ``lang``.

        Supports any number of languages. A language is skipped if none of its texts has a letter.
        """
        labelled = docs.select(F.col("lang").cast("string"), "text").dropna(
            subset="lang"
        )
        docs_per_language = dict(sorted(labelled.groupBy("lang").count().collect()))
        texts = labelled.filter(F.col("text").rlike(_LETTER)).withColumn(
            "text", text_bytes("text")
        )
        language_ids = {language: i for i, language in enumerate(docs_per_language)}
        subtotals = texts.mapInArrow(
            partial(_count_cells, language_ids), "cell bigint, n bigint"
        )
        totals = subtotals.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros((len(docs_per_language), 1 << BUCKET_BITS), np.float32)
        counts.reshape(-1)[totals["cell"].to_numpy()] = totals["n"].to_numpy()

        has_ngrams = counts.any(axis=1)
        counts = counts[has_ngrams]
        doc_counts = np.array(list(docs_per_language.values()))[has_ngrams]
        n_ngrams = counts.sum(axis=1)
        log_probs = np.log(
            (counts + smoothing) / (n_ngrams[:, None] + smoothing * counts.shape[1])
        )
        return cls(
            list(compress(docs_per_language, has_ngrams)),
            np.log(doc_counts / doc_counts.sum()),
            log_probs.T,
            np.vecdot(counts, log_probs) / n_ngrams,
        )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each text's predicted language ``lang_pred``, its ``score`` and its ``familiarity``.

    The score is the posterior probability, which only compares the model's languages. Familiarity
    indicates whether the text is in the predicted language at all. It is the log-likelihood per
    n-gram, scaled so that a uniform distribution gives 0 and the language's training texts give 1.

    Predictions use only ``text``, untruncated, and ties go to the first language in code point
    order. Texts that are null or have no letters get ``und`` and zeros, as do all texts if the
    model has no languages. Duplicate rows get identical scores, and empty input gives empty output.
    The three result columns overwrite input columns of the same names.
    """
    aliased = AliasedFrame(docs)
    return aliased.restore(_with_predictions(aliased, model), list(_DEFAULT_PREDICTION))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
    min_familiarity: float = 0.7,
) -> DataFrame:
    """Keep the rows that ``identify_language`` confidently assigns to one of ``languages``.

    Rows are returned unchanged. By default all of the model's languages are allowed, which drops
    unknown languages, gibberish and encoded data. A model with no languages cannot classify, so
    only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(_LETTER))
    aliased = AliasedFrame(docs)
    is_allowed = F.col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    is_confident = (F.col("score") >= min_score) & (
        F.col("familiarity") >= min_familiarity
    )
    return aliased.restore(
        _with_predictions(aliased, model).filter(is_allowed & is_confident)
    )


def ngram_counts(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the sparse n-gram count matrix of UTF-8 texts as (rows, buckets, counts) chunks.

    Each chunk covers a fixed number of characters and is sorted by row; a long text spans several.
    Texts are padded with spaces so that n-grams do not cross text boundaries.
    """
    padding = " " * (MAX_NGRAM_LENGTH - 1)
    for first_row in range(0, len(texts), _TEXTS_PER_CHUNK):
        padded_texts = [
            padding + _words(t.as_py())
            for t in texts.slice(first_row, _TEXTS_PER_CHUNK)
        ]
        code_points = np.frombuffer(
            "".join([*padded_texts, padding]).encode("utf-32-le"), "<u4"
        )
        row_indices = np.repeat(
            np.arange(len(padded_texts), dtype=np.uint32), [*map(len, padded_texts)]
        )
        for start in range(0, len(row_indices), _CHARACTERS_PER_CHUNK):
            row_bits = row_indices[start : start + _CHARACTERS_PER_CHUNK] << BUCKET_BITS
            hashes, cells = np.zeros_like(row_bits), []
            for offset in range(start, start + MAX_NGRAM_LENGTH):
                hashes = (
                    hashes + code_points[offset : offset + len(row_bits)]
                ) * _HASH_MULTIPLIER
                cells.append(row_bits | hashes >> (32 - BUCKET_BITS))
            unique_cells, counts = np.unique(np.concatenate(cells), return_counts=True)
            yield first_row + (unique_cells >> BUCKET_BITS), unique_cells & (
                (1 << BUCKET_BITS) - 1
            ), counts


def _words(text: bytes) -> str:
    return (
        b" ".join(text.translate(_LETTER_TRANSLATION_TABLE).split())
        .decode(errors="replace")
        .lower()
    )


def _count_cells(
    numbers: Mapping[str, int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams per cell of the flattened language-by-bucket matrix."""
    totals = defaultdict(partial(np.zeros, 1 << BUCKET_BITS, np.int64))

    def flush_counts(language: str) -> pa.RecordBatch:
        counts = totals.pop(language)
        (buckets,) = counts.nonzero()
        cells = numbers[language] << BUCKET_BITS | buckets
        return pa.record_batch({"cell": cells, "n": counts[buckets]})

    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for _, buckets, counts in ngram_counts(texts):
                np.add.at(totals[language], buckets, counts)
            if len(totals) > LANGUAGES_PER_BLOCK:
                yield flush_counts(language)
    yield from map(flush_counts, list(totals))


def _with_predictions(aliased: AliasedFrame, model: LanguageModel) -> DataFrame:
    if not model.languages:
        return aliased.rows.withColumns(
            {name: F.lit(v) for name, v in _DEFAULT_PREDICTION.items()}
        )
    languages = pa.array(model.languages)
    log_priors = model.log_priors
    mean_log_probs = model.typical
    sc = aliased.rows.sparkSession.sparkContext
    blocks = np.hsplit(
        model.log_probabilities, range(0, len(mean_log_probs), LANGUAGES_PER_BLOCK)[1:]
    )
    broadcast_blocks = [sc.broadcast(np.ascontiguousarray(block)) for block in blocks]

    @F.arrow_udf("struct<lang_pred: string, score: double, familiarity: double>")
    def predict(texts: pa.Array) -> pa.Array:
        log_likelihoods = np.zeros((len(texts), len(languages)))
        n_ngrams = np.zeros(len(texts))
        for rows, buckets, counts in ngram_counts(texts):
            row_starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
            terms = (
                block.value.take(buckets, axis=0) * counts[:, None]
                for block in broadcast_blocks
            )
            log_likelihoods[rows[row_starts]] += np.hstack(
                [np.add.reduceat(t, row_starts) for t in terms]
            )
            n_ngrams[rows[row_starts]] += np.add.reduceat(counts, row_starts)
        log_joint = log_likelihoods + log_priors
        best = log_joint.argmax(axis=1)
        scores = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        log_prob_per_ngram = log_likelihoods[np.arange(len(texts)), best] / n_ngrams
        familiarities = (log_prob_per_ngram - _UNIFORM_LOG_PROB) / (
            mean_log_probs[best] - _UNIFORM_LOG_PROB
        )
        predictions = [languages.take(best), scores, familiarities]
        return pa.StructArray.from_arrays(predictions, list(_DEFAULT_PREDICTION))

    has_letter = aliased["text"].rlike(_LETTER)
    return aliased.rows.withColumn(
        "_best", predict(text_bytes(aliased["text"]))
    ).withColumns(
        {
            name: F.when(has_letter, F.col("_best")[name]).otherwise(value)
            for name, value in _DEFAULT_PREDICTION.items()
        }
    )
