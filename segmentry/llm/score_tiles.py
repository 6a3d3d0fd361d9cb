"""Per-task scoring for hard-negative mining: score many anchors against a tile of stored rows.

Score bounds are computed for a block of anchors and rows at once, and only pairs whose bounds
overlap a score window are scored. Anchors that need every row in the block share one matrix
multiplication.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from segmentry.llm.angular_bounds import score_bounds

# Sized so that the score bounds of one block fit in the CPU cache.
BLOCK_ANCHORS = 32
BLOCK_ROWS = 1024


class Anchors(NamedTuple):
    """A batch of anchors, with one array row per anchor.

    Score window j of anchor i ranges from ``lows[i, j]`` to ``highs[i, j]``.
    """

    ids: np.ndarray
    labels: np.ndarray
    codes: np.ndarray
    norms: np.ndarray
    angles: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


class Tile:
    """An in-memory subset of the rows stored in one index cell."""

    def __init__(self, rows: pa.RecordBatch, dimensions: int):
        self._ids = rows["vec_id"].to_numpy()
        self._norms = rows["norm"].to_numpy()
        self._codes = to_padded_matrix(rows["codes"], dimensions).astype(np.int32)
        self._angles = np.ascontiguousarray(to_padded_matrix(rows["angles"]).T)
        self._reference = self._angles[:, 0].argmin()
        labels = rows["label"].dictionary_encode()
        self._label_names = labels.dictionary
        self._labels = labels.indices.to_numpy()

    def answer(
        self, requests: pa.RecordBatch, k: int, same_label: bool
    ) -> pa.RecordBatch:
        """Return the tile's top ``k`` rows for each score window of each request."""
        all_anchors = self.anchors(requests)
        request_ids = requests["anchor"].to_numpy()
        hits = [np.empty((4, 0), np.int64)]
        for request_idx, rows in self._pairings(all_anchors.labels, same_label):
            anchors = Anchors(*[column[request_idx] for column in all_anchors])
            blocks = [
                self._best(anchors, chunk, k, same_label)
                for chunk in _split_into_chunks(rows, BLOCK_ROWS)
            ]
            ranked, is_top_k = _rank_pairs(np.hstack(blocks), anchors, k)
            pair_idx, window_idx = np.nonzero(is_top_k)
            anchor_idx, ids, scores = ranked[:, pair_idx]
            hits.append(
                np.stack(
                    [request_ids[request_idx[anchor_idx]], window_idx, ids, scores]
                )
            )
        columns = np.ascontiguousarray(np.hstack(hits))
        return pa.record_batch(list(columns), ["anchor", "window", "vec_id", "score"])

    def anchors(self, requests: pa.RecordBatch) -> Anchors:
        """Convert requests to arrays. Empty windows, also used as padding, overlap nothing."""
        lows = to_padded_matrix(requests["lows"], fill=1)
        highs = to_padded_matrix(requests["highs"])
        return Anchors(
            requests["vec_id"].to_numpy(),
            pc.index_in(requests["label"], self._label_names).fill_null(-1).to_numpy(),
            to_padded_matrix(requests["codes"], self._codes.shape[1]),
            requests["norm"].to_numpy(),
            to_padded_matrix(requests["angles"]),
            np.where(lows <= highs, lows, np.iinfo(np.int64).max),
            highs,
        )

    def overlaps(self, anchors: Anchors, rows: np.ndarray) -> np.ndarray:
        """Return a mask of the anchor-row pairs whose score bounds overlap a window.

        The bounds use both the tile's reference vector and the one nearest to the anchor.
        """
        reference_idx = np.stack(
            [np.full(len(anchors.ids), self._reference), anchors.angles.argmin(axis=1)]
        )
        anchor_angles = np.take_along_axis(anchors.angles.T, reference_idx, axis=0)
        row_angles = self._angles.take(rows, axis=1)[reference_idx]
        min_scores, max_scores = score_bounds(
            anchors.norms, anchor_angles, self._norms[rows], row_angles
        )
        lows = anchors.lows.T[:, :, None]
        highs = anchors.highs.T[:, :, None]
        return ((min_scores <= highs) & (lows <= max_scores)).any(axis=0)

    def _pairings(
        self, labels: np.ndarray, same_label: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield anchor blocks paired with all rows, or with their label's if ``same_label``."""
        anchor_keys, row_keys = (
            keys if same_label else 0 * keys for keys in (labels, self._labels)
        )
        for label in np.intersect1d(anchor_keys, row_keys):
            rows = np.flatnonzero(row_keys == label)
            for request_idx in _split_into_chunks(
                np.flatnonzero(anchor_keys == label), BLOCK_ANCHORS
            ):
                yield request_idx, rows

    def _best(
        self, anchors: Anchors, rows: np.ndarray, k: int, same_label: bool
    ) -> np.ndarray:
        """Return the anchor index, vector id and score of pairs in any window's top ``k``."""
        anchor_idx, row_idx, scores = self._scored(anchors, rows)
        ids = self._ids[row_idx]
        labels_match = self._labels[row_idx] == anchors.labels[anchor_idx]
        is_eligible = (labels_match == same_label) & (ids != anchors.ids[anchor_idx])
        pairs = np.stack([anchor_idx, ids, scores])[:, is_eligible]
        ranked, is_top_k = _rank_pairs(pairs, anchors, k)
        return ranked[:, is_top_k.any(axis=1)]

    def _scored(self, anchors: Anchors, rows: np.ndarray) -> np.ndarray:
        """Score candidate pairs and return their anchor indices, row indices and scores.

        Pairs that score outside the overall range of their anchor's windows are dropped.
        """
        overlaps = self.overlaps(anchors, rows)
        dtype = _select_exact_dtype(
            max(anchors.norms.max(), 1) * max(self._norms[rows].max(), 1)
        )
        anchor_codes = anchors.codes.astype(dtype)
        row_codes = self._codes.take(rows, axis=0).astype(dtype)
        low = anchors.lows.min(axis=1)
        high = anchors.highs.max(axis=1)

        scores = np.zeros(overlaps.shape, np.int64)
        needs_all_rows = overlaps.all(axis=1)
        scores[needs_all_rows] = anchor_codes[needs_all_rows] @ row_codes.T
        for anchor in np.flatnonzero(overlaps.any(axis=1) & ~needs_all_rows):
            candidates = np.flatnonzero(overlaps[anchor])
            scores[anchor, candidates] = (
                row_codes.take(candidates, axis=0) @ anchor_codes[anchor]
            )
        pairs = np.flatnonzero(
            overlaps & (low[:, None] <= scores) & (scores <= high[:, None])
        )
        return np.stack(
            [pairs // len(rows), rows[pairs % len(rows)], scores.ravel()[pairs]]
        )


def to_padded_matrix(
    lists: pa.Array, width: int | None = None, fill: int = 0
) -> np.ndarray:
    """Convert numeric lists to matrix rows, right-padded to ``width`` with ``fill``."""
    values = lists.flatten().to_numpy()
    lengths = lists.value_lengths().to_numpy()
    has_value = np.arange(lengths.max() if width is None else width) < lengths[:, None]
    matrix = np.full(has_value.shape, fill, values.dtype)
    matrix[has_value] = values
    return matrix


def _select_exact_dtype(norm_product: float) -> type:
    """Return the fastest dtype that computes integer dot products without rounding.

    No partial sum exceeds the product of the norms, regardless of summation order.
    """
    if norm_product < 2**23:
        return np.float32
    return np.float64 if norm_product < 2**52 else np.int64


def _rank_pairs(
    pairs: np.ndarray, anchors: Anchors, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs sorted by anchor, descending score and id, with a top-``k`` mask per window."""
    ranked = pairs[:, np.lexsort((pairs[1], -pairs[2], pairs[0]))]
    anchor_idx, scores = ranked[0], ranked[2, :, None]
    in_window = (anchors.lows[anchor_idx] <= scores) & (
        scores <= anchors.highs[anchor_idx]
    )
    n_prior = in_window.cumsum(axis=0) - in_window
    return ranked, in_window & (
        n_prior - n_prior[np.searchsorted(anchor_idx, anchor_idx)] < k
    )


def _split_into_chunks(items: np.ndarray, size: int) -> list[np.ndarray]:
    return [items[start : start + size] for start in range(0, len(items), size)]
