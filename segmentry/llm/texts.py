"""Text helpers. Operators treat text as UTF-8 bytes, with words delimited by ASCII whitespace."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"

# Returns the token count of a text as a non-null, non-negative bigint.
TextLengthFn = Callable[[Column], Column]


def text_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def fold_case_and_space(text: Column) -> Column:
    """Lowercase and trim text, collapsing each run of whitespace to a single space."""
    return F.trim(F.regexp_replace(F.lower(text), WHITE_SPACE, " "))


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Return consecutive slices totalling about ``target_size``, or more for an oversized item."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // target_size)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
    ]
