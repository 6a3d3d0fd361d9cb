"""Drop sparse rows and columns, and impute missing values."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.sql_text import as_column, double, finite, quote
from segmentry.operators.columns import (
    drop_columns,
    nan_to_null,
    nan_to_null_exprs,
    with_formulas,
)
from segmentry.operators.filters import FitOn, filter_not_null, select_fit_rows
from segmentry.operators.frequencies import column_modes
from segmentry.operators.profile import row_null_count, table_info
from segmentry.operators.quantiles import named_quantiles
from segmentry.operators.reshape import stack_numbers
from segmentry.session import run_concurrently


def min_non_null_count(share: float, total: int) -> int:
    """Return ``share * total`` rounded half to even, e.g. 0.75 * 6 gives 4."""
    return round(Fraction(str(share)) * total)


def sparse_columns(info: DataFrame, min_share: float) -> list[str]:
    """List the columns that ``table_info`` reports as populated in under ``min_share`` of rows."""
    return [
        c.column_name
        for c in info.collect()
        if c.n_present < min_non_null_count(min_share, c.n_rows)
    ]


def drop_sparse_columns(
    df: DataFrame, min_share: float = 0.5, fit_on: FitOn = None
) -> DataFrame:
    """Keep the columns that have values in at least ``min_share`` of the rows."""
    return df.drop(*sparse_columns(table_info(select_fit_rows(df, fit_on)), min_share))


def drop_sparse_rows(
    df: DataFrame, min_share: float = 0.75, ignore: Sequence[str] = ()
) -> DataFrame:
    """Keep the rows that have values in at least ``min_share`` of the columns not in ``ignore``."""
    checked_columns = [c for c in df.columns if c not in ignore]
    max_nulls = len(checked_columns) - min_non_null_count(
        min_share, len(checked_columns)
    )
    return df.filter(row_null_count(df, checked_columns) <= max_nulls)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows that contain any missing value."""
    return filter_not_null(df, df.columns).dropna()


def prune_missing(
    df: DataFrame,
    columns_to_drop: Sequence[str] = (),
    column_share: float = 0.5,
    row_share: float = 0.75,
    drop_remaining: bool = False,
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Drop the named columns, sparse columns, sparse rows and, optionally, all incomplete rows."""
    pruned = drop_sparse_columns(drop_columns(df, columns_to_drop), column_share)
    return (
        drop_incomplete(pruned)
        if drop_remaining
        else drop_sparse_rows(pruned, row_share, ignore)
    )


def fill_constant(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Fill missing values with per-column constants. A float widens an integer column to double."""
    return nan_to_null(df, values).withColumns(
        {c: F.coalesce(as_column(c), F.lit(value)) for c, value in values.items()}
    )


def impute(
    df: DataFrame,
    mean: Sequence[str] = (),
    median: Sequence[str] = (),
    mode: Sequence[str] = (),
    fit_on: FitOn = None,
) -> DataFrame:
    """Impute missing values in the listed columns with their mean, exact median or mode.

    Columns imputed by mean or median become doubles, and both statistics include infinite values.
    Mode ties resolve to the smallest value. A column with no values to fit on keeps its nulls.
    """
    fill_values = compute_fill_values(select_fit_rows(df, fit_on), mean, median, mode)
    filled = fill_constant(
        df, {column: fill_values[column] for column in mode if column in fill_values}
    )
    return fill_numeric(
        filled, {column: fill_values[column] for column in (*mean, *median)}
    )


def compute_fill_values(
    df: DataFrame, mean: Sequence[str], median: Sequence[str], mode: Sequence[str]
) -> dict[str, Any]:
    """Compute the fill values for ``impute``. An all-missing column maps to None or is omitted."""
    means, medians, modes = run_concurrently(
        df.sparkSession,
        lambda: _means(df, mean) if mean else {},
        lambda: column_medians(df, median) if median else {},
        lambda: column_modes(df, mode) if mode else {},
    )
    return means | medians | modes


def fill_numeric(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Cast each column to double and fill missing values. A fill value of None leaves them null."""
    fills_with_exprs = zip(values.items(), nan_to_null_exprs(df, values), strict=True)
    return with_formulas(
        df,
        {
            c: f"coalesce({expr}, {double(fill)})"
            for (c, fill), expr in fills_with_exprs
        },
    )


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's exact median, including infinities, or None if it has no values."""
    medians = named_quantiles(
        stack_numbers(df, columns), ["column_no"], {"median": 0.5}
    )
    return dict.fromkeys(columns) | {
        columns[r.column_no]: r.median for r in medians.collect()
    }


def impute_mean(
    df: DataFrame, columns: Sequence[str], fit_on: FitOn = None
) -> DataFrame:
    """Fill missing values with the column mean. See ``impute``."""
    return impute(df, mean=columns, fit_on=fit_on)


def impute_median(
    df: DataFrame, columns: Sequence[str], fit_on: FitOn = None
) -> DataFrame:
    """Fill missing values with the column median. See ``impute``."""
    return impute(df, median=columns, fit_on=fit_on)


def impute_mode(
    df: DataFrame, columns: Sequence[str], fit_on: FitOn = None
) -> DataFrame:
    """Fill missing values with the column mode. See ``impute``."""
    return impute(df, mode=columns, fit_on=fit_on)


def cap_infinite(
    df: DataFrame, columns: Sequence[str], fit_on: FitOn = None
) -> DataFrame:
    """Replace positive infinity with the column's largest finite value."""
    caps = (
        select_fit_rows(df, fit_on)
        .selectExpr(*[f"max({finite(c)})" for c in columns])
        .first()
    )
    return replace_infinite(df, dict(zip(columns, caps, strict=True)))


def replace_infinite(df: DataFrame, caps: Mapping[str, float | None]) -> DataFrame:
    """Replace positive infinity with each column's given cap."""
    exprs = {
        c: f"IF({quote(c)} = double('inf'), {double(cap)}, {quote(c)})"
        for c, cap in caps.items()
    }
    return with_formulas(df, exprs)


def _means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    means = df.selectExpr(
        *[f"avg({expr})" for expr in nan_to_null_exprs(df, columns)]
    ).first()
    return dict(zip(columns, means, strict=True))
