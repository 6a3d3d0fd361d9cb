"""Binning by explicit edges or equal-width intervals."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from segmentry.functions.predicates import first_match
from segmentry.functions.sql_text import as_column


def cut(column: Column | str, edges: Sequence[float]) -> Column:
    """Return the value's bin label, ``(a, b]``, or null if it is out of range.

    The outer edges may be infinite.
    """
    bins = list(pairwise(edges))
    if not bins or any(low >= high for low, high in bins):
        raise ValueError(f"Bins need two or more rising edges, not {list(edges)}")
    value = as_column(column)
    return first_match(
        {f"({low}, {high}]": (value > low) & (value <= high) for low, high in bins}
    )


def equal_width_bin(
    column: Column | str, low: Column | str, high: Column | str, n_bins: int
) -> Column:
    """Return the 0-based bin index of a value between ``low`` and ``high``.

    Only the last bin includes its upper edge. Negative and positive infinity map to -1 and
    ``n_bins`` respectively. Null and NaN map to null.
    """
    value = as_column(column)
    start = as_column(low)
    end = as_column(high)
    bin_index = F.least(
        F.try_divide((value - start) * n_bins, end - start), F.lit(n_bins - 1)
    )
    infinity_bin = F.when(value == -math.inf, -1).when(value == math.inf, n_bins)
    return infinity_bin.when(value < math.inf, bin_index).cast("int")
