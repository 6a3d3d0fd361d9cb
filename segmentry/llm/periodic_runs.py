"""Detect and collapse periodic runs (consecutively repeated word sequences) in text.

A run with period q matches itself shifted by q for a known minimum number of consecutive words.
A sampling grid with that spacing therefore hits every run, and the grid sizes of all periods form
a harmonic sum, about n log n points for n words. At each point, a forward and a backward longest
common extension (LCE) query give the bounds of the surrounding run.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.llm.difference_cover import LongestCommonExtensionIndex
from segmentry.llm.rows import AliasedFrame
from segmentry.llm.texts import slice_by_size, text_bytes

RUN_TYPE = "struct<start: bigint, length: bigint, period: bigint>"

# Short texts share one LCE index, and the grid of a long text is processed in chunks.
_TEXT_BYTES_PER_STEP = 1 << 20
_GRID_POINTS_PER_STEP = 1 << 18

_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


def find_runs(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6, keep_layout: bool = False
) -> DataFrame:
    """Add the ``runs`` found in each full text and the ``collapsed`` text, without a shuffle.

    A run is a maximal span of words with smallest ``period`` q whose ``length`` is at least
    ``min_words`` and at least ``min_repeats`` times q. Runs may overlap or nest, and are sorted by
    ``start`` (a zero-based word offset), then by period. ``collapsed`` drops every word that falls
    after the first period of any run and joins the rest with single spaces. With ``keep_layout``,
    the original whitespace is preserved, except directly before a dropped word.

    A null or empty text has no runs and collapses to an empty string. Memory use is about 100 bytes
    per word of the longest text. Duplicate rows get identical results, and empty input produces
    empty output. Other columns pass through, including nulls, unless a result column of the same
    name replaces them.
    """
    if min_repeats < 2:
        raise ValueError("A run has at least two repeats")

    @F.arrow_udf(f"struct<runs: array<{RUN_TYPE}>, collapsed: binary>")
    def scan(texts: pa.Array) -> pa.Array:
        chunks = slice_by_size(pc.binary_length(texts).to_numpy(), _TEXT_BYTES_PER_STEP)
        results = [
            _scan_texts(texts[chunk], min_repeats, min_words, keep_layout)
            for chunk in chunks
        ]
        return pa.concat_arrays(results)

    aliased = AliasedFrame(docs)
    scanned = aliased.rows.withColumn(
        "_found", scan(text_bytes(aliased["text"]))
    ).withColumns(
        {
            "runs": F.col("_found.runs"),
            "collapsed": F.col("_found.collapsed").cast("string"),
        }
    )
    return aliased.restore(scanned, ["runs", "collapsed"])


def collapse_runs(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Collapse every run in ``text`` to its first period, keeping all rows and columns.

    Line and paragraph layout is preserved, and texts without runs, including null and empty ones,
    are unchanged. See ``find_runs`` for very long texts, duplicate rows and empty input.
    """
    aliased = AliasedFrame(docs)
    texts = aliased.rows.withColumn("text", aliased["text"])
    with_runs = find_runs(texts, min_repeats, min_words, keep_layout=True)
    cleaned_text = F.when(F.col("text").isNotNull(), F.col("collapsed"))
    text_alias = aliased.rows.columns[docs.columns.index("text")]
    return aliased.restore(with_runs.withColumn(text_alias, cleaned_text))


def strongest_run(runs: Column | str) -> Column:
    """Return the first run with the highest exact length/period ratio, or null if there is none."""

    def pick_stronger(best: Column, run: Column) -> Column:
        keep_best = best["length"] * run["period"] >= run["length"] * best["period"]
        return F.when(keep_best, best).otherwise(run)

    return F.aggregate(runs, F.lit(None).cast(RUN_TYPE), pick_stronger)


def _scan_texts(
    texts: pa.Array, min_repeats: int, min_words: int, keep_layout: bool
) -> pa.Array:
    """Scan texts for runs as one concatenated sequence, ending each with a unique sentinel."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    is_word = pc.not_equal(tokens.values, "")
    words = tokens.values.filter(is_word)
    parent_idx = tokens.value_parent_indices().filter(is_word)
    word_counts = np.bincount(parent_idx, minlength=len(texts))
    text_idx = np.arange(len(texts))
    symbols = np.insert(
        words.dictionary_encode().indices, word_counts.cumsum(), len(words) + text_idx
    )
    text_offsets = np.append(0, np.cumsum(word_counts + 1))

    starts, ends, periods = _detect_runs(
        symbols, text_offsets[:-1], word_counts, min_repeats, min_words
    )
    run_offsets = np.searchsorted(starts, text_offsets)
    relative_starts = starts - np.repeat(text_offsets[:-1], np.diff(run_offsets))
    fields = {"start": relative_starts, "length": ends - starts, "period": periods}
    runs = pa.record_batch(fields).to_struct_array()

    n_starts, n_ends = (
        np.bincount(pos, minlength=len(symbols)) for pos in (starts + periods, ends)
    )
    keep_mask = np.delete(np.cumsum(n_starts - n_ends), text_offsets[1:] - 1) == 0
    collapsed = (
        _remove_repeated_spans(texts, keep_mask)
        if keep_layout
        else _join_words(words, word_counts, keep_mask)
    )
    columns = [pa.ListArray.from_arrays(run_offsets, runs), collapsed]
    return pa.StructArray.from_arrays(columns, ["runs", "collapsed"])


def _join_words(
    words: pa.Array, word_counts: np.ndarray, keep_mask: np.ndarray
) -> pa.Array:
    kept_idx = np.flatnonzero(keep_mask)
    offsets = np.searchsorted(kept_idx, np.append(0, word_counts.cumsum()))
    kept_words = pa.ListArray.from_arrays(
        offsets, words.view(pa.binary()).take(kept_idx)
    )
    return pc.binary_join(kept_words, b" ")


def _remove_repeated_spans(texts: pa.Array, keep_mask: np.ndarray) -> pa.Array:
    """Remove each word excluded by ``keep_mask``, along with the whitespace before it.

    The first word of a text is always kept, so no removed span crosses a text boundary.
    """
    content = np.frombuffer(b" ".join([*texts.to_pylist(), b""]), np.uint8)
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1) - 1
    is_space = _IS_SPACE[content]
    word_ends = np.flatnonzero(~is_space[:-1] & is_space[1:]) + 1
    widths = np.diff(word_ends, prepend=0, append=len(content))
    byte_mask = np.repeat(np.append(keep_mask, True), widths)
    spans = map(slice, np.append(0, text_ends[:-1] + 1), text_ends)
    return pa.array(
        [content[span][byte_mask[span]].tobytes() for span in spans], pa.binary()
    )


def _detect_runs(
    symbols: np.ndarray,
    text_offsets: np.ndarray,
    word_counts: np.ndarray,
    min_repeats: int,
    min_words: int,
) -> np.ndarray:
    """Return the starts, ends and periods of all runs, sorted by start and then period."""
    forward_lce = LongestCommonExtensionIndex(symbols)
    backward_lce = LongestCommonExtensionIndex(symbols[::-1])
    candidates = [np.empty((3, 0), np.int64)]
    for left, right in _iter_grid_pairs(
        text_offsets, word_counts, min_repeats, min_words
    ):
        is_match = symbols[left] == symbols[right]
        left, right = left[is_match], right[is_match]
        starts = left - backward_lce.extensions(
            len(symbols) - left, len(symbols) - right
        )
        ends = right + forward_lce.extensions(left, right)
        periods = right - left
        is_long_enough = ends - starts >= np.maximum(min_words, min_repeats * periods)
        candidates.append(
            _deduplicate_runs(np.stack([starts, ends, periods])[:, is_long_enough])
        )
    runs = _deduplicate_runs(np.hstack(candidates))
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _deduplicate_runs(candidates: np.ndarray) -> np.ndarray:
    """Deduplicate runs by start and end, keeping the smallest period.

    The same run is detected at several grid points, and again at multiples of its period.
    """
    sorted_runs = candidates[:, np.lexsort(candidates[::-1])]
    return sorted_runs[:, np.diff(sorted_runs[:2], prepend=-1).any(axis=0)]


def _iter_grid_pairs(
    text_offsets: np.ndarray, word_counts: np.ndarray, min_repeats: int, min_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the grid points of every text and period, with the positions one period later."""
    n_periods = word_counts // min_repeats
    periods = _concat_ranges(n_periods) + 1
    spacings = np.maximum(min_words, min_repeats * periods) - periods
    origins = np.repeat(text_offsets, n_periods) + spacings - 1
    n_points = (np.repeat(word_counts, n_periods) - periods) // spacings
    for chunk in slice_by_size(n_points, _GRID_POINTS_PER_STEP):
        counts = n_points[chunk]
        points = origins[chunk].repeat(counts) + spacings[chunk].repeat(
            counts
        ) * _concat_ranges(counts)
        yield points, points + periods[chunk].repeat(counts)


def _concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(count)`` for each count."""
    return np.arange(counts.sum()) - np.repeat(counts.cumsum() - counts, counts)
