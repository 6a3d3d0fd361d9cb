"""Grouped counts, means and moments. All use partial aggregation before the shuffle."""

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.sql_text import quote
from segmentry.operators.columns import numeric_columns, select_columns
from segmentry.operators.filters import filter_not_null


def aggregate(df: DataFrame, by: Sequence[str], agg_exprs: Iterable[str]) -> DataFrame:
    """Evaluate SQL aggregate expressions per group, excluding rows with a null grouping key."""
    keys = list(map(quote, by))
    if not keys:
        return df.selectExpr(*agg_exprs)
    # Filter on an aggregate: predicate pushdown of a filter on the keys would evaluate them twice.
    keys_not_null = f"count({', '.join(keys)}) > 0 AS _is_named"
    aggregated_df = df.groupBy(*keys).agg(*map(F.expr, [*agg_exprs, keys_not_null]))
    return aggregated_df.filter("_is_named").drop("_is_named")


def group_size(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` of each group."""
    return aggregate(df, by, ["count(*) AS n"])


def group_max(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Return ``max_<column>`` for each group."""
    return aggregate(
        df, by, [f"max({quote(c)}) AS {quote(f'max_{c}')}" for c in columns]
    )


def group_mean(
    df: DataFrame, by: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Return each group's size ``n`` and ``mean_<column>``, for all numeric columns by default."""
    columns = numeric_columns(df, exclude=by) if columns is None else columns
    means = [f"avg({quote(c)}) AS {quote(f'mean_{c}')}" for c in columns]
    return aggregate(df, by, ["count(*) AS n", *means])


def count_distinct(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's size ``n`` and exact ``distinct_<column>`` counts, including null."""
    counts = [
        f"count(DISTINCT {quote(c)}) + int(count({quote(c)}) < count(*))"
        f" AS {quote(f'distinct_{c}')}"
        for c in columns
    ]
    return aggregate(df, by, ["count(*) AS n", *counts])


def group_moments(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Return ``n``, ``mean`` and sample ``variance`` of each group's non-null values."""
    return aggregate(filter_not_null(df, [column]), by, moment_exprs(quote(column)))


def moment_exprs(expr: str, prefix: str = "") -> list[str]:
    """Build SQL for the ``n``, ``mean`` and sample ``variance`` of an expression.

    Constant input is special-cased to give an exact mean and a variance of exactly 0, which
    floating-point arithmetic would not guarantee.
    """
    is_constant = f"min({expr}) = max({expr})"
    return [
        f"count({expr}) AS {prefix}n",
        f"IF({is_constant}, double(min({expr})), avg({expr})) AS {prefix}mean",
        f"IF({is_constant} AND count({expr}) > 1, 0D, var_samp({expr})) AS {prefix}variance",
    ]


def pooled_mean_expr(n: str, mean: str) -> str:
    """Build SQL for the pooled mean, given group sizes and group means."""
    return f"try_divide(sum({n} * double({mean})), sum({n}) FILTER (WHERE {mean} IS NOT NULL))"


def sum_squares_between_expr(n: str, mean: str) -> str:
    """Build SQL for the between-group sum of squares, sum(n * (mean - pooled mean)^2).

    Using covariances avoids both an extra pass for the pooled mean and the catastrophic
    cancellation from subtracting large squares.
    """
    covariance = f"covar_pop({n} * double({mean}), {mean})"
    mean_square = f"{covariance} - {pooled_mean_expr(n, mean)} * covar_pop({n}, {mean})"
    return f"greatest(count({mean}) * ({mean_square}), 0D)"


def sorted_levels(df: DataFrame, column: str) -> list[Any]:
    """Collect a column's sorted, distinct non-null values, for use as output columns or cells.

    As with a pivot, having more than ``spark.sql.pivotMaxValues`` levels raises an error.
    """
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    levels = (
        select_columns(filter_not_null(df, [column]), [column])
        .distinct()
        .take(limit + 1)
    )
    if len(levels) > limit:
        raise ValueError(
            f"{column} has over {limit} levels; see spark.sql.pivotMaxValues"
        )
    return sorted(level for (level,) in levels)
