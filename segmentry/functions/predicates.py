"""Null-safe predicates. They never return null, so negating one keeps rows with missing values."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from segmentry.functions.sql_text import as_column, quote

_COMPARISONS = {
    "==": operator.eq,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


def compare(column: Column | str, comparison: str, value: Any) -> Column:
    """Compare a column with a literal. Nulls evaluate to true for ``!=`` and false otherwise.

    Uses only simple null checks and comparisons to allow predicate pushdown.
    """
    if comparison == "!=":
        return ~compare(column, "==", value)
    operand = as_column(column)
    return operand.isNotNull() & _COMPARISONS[comparison](operand, value)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def first_match(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first matching rule, or null if none match."""
    return F.coalesce(*[F.when(rule, name) for name, rule in rules.items()])


def all_finite(columns: Sequence[str]) -> Column:
    """Return true if none of the numeric columns is null, NaN or infinite."""
    names = map(quote, columns)
    return F.expr(
        " AND ".join(f"{c} IS NOT NULL AND abs({c}) < double('inf')" for c in names)
    )
