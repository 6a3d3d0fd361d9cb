"""Per-partition pairwise moments for a correlation matrix, computed with matrix products.

Each column pair uses its pairwise-complete rows and therefore has its own means. A mean is stored
as a pivot, which is one of the column's values, plus a small shift. This avoids catastrophic
cancellation when values are large relative to their spread, and gives exactly zero variance for a
column that is constant on a pair's rows.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so it runs on executors that do not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = """
    a bigint, b bigint, n bigint, products double,
    pivot_a double, shift_a double, squares_a double,
    pivot_b double, shift_b double, squares_b double
"""

# A sum of squares about the mean has lost too much precision if it is below this fraction of the
# sum of squares about the pivot.
_CANCELLATION_THRESHOLD = 1e-3


class Moments(NamedTuple):
    """Square matrices where entry (i, j) describes column i on rows where i and j are present."""

    n: np.ndarray
    products: np.ndarray
    pivot: np.ndarray
    shift: np.ndarray
    squares: np.ndarray


def sum_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the partition's moments for each pair of double columns ``a`` <= ``b``.

    Pairs with no complete rows are omitted.
    """
    matrices = (np.column_stack(batch.columns) for batch in batches if len(batch))
    batch_moments = map(moments_of, matrices)
    if (first := next(batch_moments, None)) is not None:
        n, products, *column_stats = reduce(merge, batch_moments, first)
        a, b = np.nonzero(np.triu(n))
        pair_columns = [a, b, n[a, b].astype(np.int64), products[a, b]]
        columns = [
            *pair_columns,
            *[stat[a, b] for stat in column_stats],
            *[stat[b, a] for stat in column_stats],
        ]
        yield pa.record_batch(columns, SCHEMA.split()[::2])


def moments_of(values: np.ndarray) -> Moments:
    """Compute the pairwise moments of a matrix's columns, treating NaN and infinity as missing."""
    is_present = np.isfinite(values)
    mask = is_present.astype(float)
    filled = np.where(is_present, values, 0)
    means = filled.sum(axis=0) / np.maximum(mask.sum(axis=0), 1)
    pivot_rows = np.where(is_present, np.abs(filled - means), np.inf).argmin(axis=0)
    pivots = filled[pivot_rows, np.arange(values.shape[1])]

    shifted = (filled - pivots) * mask
    n = mask.T @ mask
    sums = shifted.T @ mask
    shifted_squares = (shifted**2).T @ mask
    shift = sums / np.maximum(n, 1)
    pivot = np.repeat(pivots[:, None], len(pivots), axis=1)
    products = shifted.T @ shifted - sums * shift.T
    squares = shifted_squares - sums * shift
    moments = Moments(n, products, pivot, shift, squares)

    is_imprecise = squares < _CANCELLATION_THRESHOLD * shifted_squares
    is_imprecise = np.triu(is_imprecise | is_imprecise.T)
    for column in np.flatnonzero(is_imprecise.any(axis=1)):
        _recentre(
            moments,
            values[is_present[:, column]],
            column,
            np.flatnonzero(is_imprecise[column]),
        )
    return moments


def merge(one: Moments, other: Moments) -> Moments:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1983)."""
    n = one.n + other.n
    pivot = np.where(one.n > 0, one.pivot, other.pivot)
    weight = other.n / np.maximum(n, 1)
    delta = (other.pivot - pivot) + (other.shift - one.shift)
    products = one.products + other.products + one.n * weight * delta * delta.T
    squares = one.squares + other.squares + one.n * weight * delta * delta
    return Moments(n, products, pivot, one.shift + weight * delta, squares)


def _recentre(
    moments: Moments, values: np.ndarray, column: int, other_columns: np.ndarray
) -> None:
    """Recompute the given pairs' moments in place, using each one's first complete row as pivot."""
    is_complete = np.isfinite(values[:, other_columns])
    first_rows = is_complete.argmax(axis=0)
    centred = []
    repeated_column = np.full_like(other_columns, column)
    for i, j in (repeated_column, other_columns), (other_columns, repeated_column):
        moments.pivot[i, j] = values[first_rows, i]
        shifted = np.where(is_complete, values[:, i] - values[first_rows, i], 0)
        moments.shift[i, j] = shifted.sum(axis=0) / moments.n[i, j]
        centred.append((shifted - moments.shift[i, j]) * is_complete)
        moments.squares[i, j] = (centred[-1] ** 2).sum(axis=0)
    products = (centred[0] * centred[1]).sum(axis=0)
    moments.products[column, other_columns] = moments.products[
        other_columns, column
    ] = products
