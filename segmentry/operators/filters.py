"""Row filters based on rules, date ranges and keys."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame

from segmentry.functions.predicates import all_of, any_of, first_match
from segmentry.functions.sql_text import as_column, quote
from segmentry.operators.columns import select_columns

# Training data selector: a filter condition, a separate DataFrame, or None for all rows.
FitOn = Column | str | DataFrame | None


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return (
        df.filter(" AND ".join(f"{quote(c)} IS NOT NULL" for c in columns))
        if columns
        else df
    )


def filter_date_range(
    df: DataFrame, column: str, start_date: date, end_date: date
) -> DataFrame:
    """Return rows between ``start_date`` and ``end_date``, inclusive."""
    return df.filter(as_column(column).cast("date").between(start_date, end_date))


def filter_rules(df: DataFrame, rules: Iterable[Column]) -> DataFrame:
    """Return rows that match every rule. A rule that evaluates to null does not match."""
    return df.filter(all_of(rules))


def filter_any(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return each row that matches any rule once, with the first match's name in ``first_rule``."""
    return df.filter(any_of(rules.values())).withColumn(
        "first_rule", first_match(rules)
    )


def filter_by_keys(
    df: DataFrame, key: str, keys: DataFrame | Iterable[Any], exclude: bool = False
) -> DataFrame:
    """Keep or exclude rows whose key is in a list or in another DataFrame's ``key`` column.

    Null keys never match. A DataFrame of keys is deduplicated before the join shuffle, so
    repeated keys have no effect.
    """
    if isinstance(keys, DataFrame):
        distinct_keys = select_columns(keys, [key]).distinct()
        return select_columns(
            df.join(distinct_keys, key, "anti" if exclude else "semi"), df.columns
        )
    column = as_column(key)
    is_match = column.isNotNull() & column.isin(
        [value for value in keys if value is not None]
    )
    return df.filter(~is_match if exclude else is_match)


def segment_by_value(
    df: DataFrame, column: str, values: Iterable[Any]
) -> dict[Any, DataFrame]:
    """Return a lazy DataFrame per value. Prefer an operator's ``by`` if groups share the logic."""
    return {value: df.filter(as_column(column).eqNullSafe(value)) for value in values}


def select_fit_rows(df: DataFrame, fit_on: FitOn) -> DataFrame:
    """Return the training rows selected by ``fit_on``."""
    if isinstance(fit_on, DataFrame):
        return fit_on
    return df if fit_on is None else df.filter(fit_on)
