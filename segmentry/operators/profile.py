"""Table profiling: row counts, missing values and descriptive statistics.

The number of passes over the data is independent of the number of columns.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.functions.scalar import exact_percentage
from segmentry.functions.sql_text import quote, text
from segmentry.operators.aggregates import aggregate
from segmentry.operators.columns import numeric_columns, nan_to_null_exprs
from segmentry.operators.frequencies import column_modes, top_values
from segmentry.operators.joins import join_summary
from segmentry.operators.quantiles import QUARTILES, named_quantiles
from segmentry.operators.reshape import (
    add_column_names,
    stack_numbers,
    with_all_columns,
)
from segmentry.scratch import materialize, create_local_table
from segmentry.session import run_concurrently

STATISTICS = ["mean", "std", "min_value", "q1", "median", "q3", "max_value"]


class Profile(NamedTuple):
    """A table profile: one summary row per column, plus each column's most frequent values."""

    columns: DataFrame
    top_values: DataFrame


def table_info(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarise each column's type and missing values in a single pass.

    Returns ``by``, ``column_name``, ``data_type``, ``n_rows``, ``n_present`` and ``n_missing``.
    """
    dtypes = {name: dtype for name, dtype in df.dtypes if name not in by}
    counts = ", ".join(f"count({expr})" for expr in nan_to_null_exprs(df, dtypes))
    names, types = (", ".join(map(text, items)) for items in (dtypes, dtypes.values()))
    return (
        aggregate(df, by, ["count(*) AS n_rows", f"array({counts}) AS counts"])
        .selectExpr(
            *map(quote, by), "n_rows", "posexplode(counts) AS (position, n_present)"
        )
        .selectExpr(
            *map(quote, by),
            f"array({names})[position] AS column_name",
            f"array({types})[position] AS data_type",
            "n_rows",
            "n_present",
            "n_rows - n_present AS n_missing",
        )
    )


def nulls_by_col(df: DataFrame) -> DataFrame:
    """Return the counts and proportions of missing and non-missing values in each column.

    ``frac_missing`` ranges from 0 to 1 and ``pct_missing`` from 0 to 100. ``pct_present`` is
    rounded to three decimal places.
    """
    return table_info(df).select(
        "column_name",
        "n_missing",
        "n_present",
        F.expr("try_divide(n_missing, n_rows) AS frac_missing"),
        F.expr("100 * try_divide(n_missing, n_rows) AS pct_missing"),
        exact_percentage("n_present", "n_rows", 3).alias("pct_present"),
    )


def column_completeness(df: DataFrame) -> DataFrame:
    """Return ``n_present``, ``pct_present`` and ``n_missing`` for each column."""
    return nulls_by_col(df).select(
        "column_name", "n_present", "pct_present", "n_missing"
    )


def row_null_count(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Count the missing values in each row across ``columns`` (all columns by default)."""
    value_exprs = nan_to_null_exprs(df, df.columns if columns is None else columns)
    terms = [f"int({expr} IS NULL)" for expr in value_exprs] or ["0"]
    while len(terms) > 1:
        # Sum pairwise to keep the expression tree shallow on wide tables.
        terms = [f"({' + '.join(terms[i : i + 2])})" for i in range(0, len(terms), 2)]
    return F.expr(terms[0])


def nulls_by_row(df: DataFrame) -> DataFrame:
    """Count rows by their number of missing values.

    Returns ``num_cols_missing``, ``pct_cols_missing`` and ``num_rows``.
    """
    counts_df = df.groupBy(row_null_count(df).alias("num_cols_missing")).count()
    return counts_df.selectExpr(
        "num_cols_missing",
        f"100 * num_cols_missing / {len(df.columns)} AS pct_cols_missing",
        "count AS num_rows",
    )


def describe(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count ``n`` and exact ``STATISTICS`` for numeric columns.

    ``std`` is the sample standard deviation. When ``by`` is empty, a column with no values still
    gets a row, with ``n`` = 0.
    """
    columns = numeric_columns(df, exclude=by) if columns is None else columns
    stats_df = describe_values(stack_numbers(df, columns, by), [*by, "column_no"])
    return add_column_names(
        stats_df if by else with_all_columns(stats_df, columns, ["n"]), columns
    )


def describe_values(long_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``describe`` statistics for a long-format DataFrame of ``keys`` and ``value``.

    Values are centred on the median before computing the standard deviation. This preserves
    precision for long numeric codes and coordinates that differ only in their last digits.
    """
    quartiles_df = named_quantiles(long_df, keys, QUARTILES)
    agg_exprs = [
        "count(*) AS n",
        "avg(value) AS mean",
        "stddev_samp(value - median) AS std",
        "min(value) AS min_value",
        *[f"max({name}) AS {name}" for name in QUARTILES],
        "max(value) AS max_value",
    ]
    return aggregate(join_summary(long_df, quartiles_df, keys), keys, agg_exprs)


def column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n``, ``mean``, ``median``, ``mode`` and ``max_value`` for numeric columns."""
    modes_df = create_local_table(
        df.sparkSession,
        [(name, float(value)) for name, value in column_modes(df, columns).items()],
        "column_name string, mode double",
    )
    stats_df = describe(df, columns).join(modes_df, "column_name", "left")
    return stats_df.select("column_name", "n", "mean", "median", "mode", "max_value")


def profile(df: DataFrame) -> Profile:
    """Combine ``table_info``, ``describe`` and ``top_values`` into one report.

    ``top_count`` is the count of a column's most frequent value, which may be null. The statistics
    are null for non-numeric columns.
    """
    spark = df.sparkSession

    def compute_stats() -> DataFrame:
        if numeric_columns(df):
            return describe(df).drop("n")
        return create_local_table(
            spark,
            [],
            ", ".join(["column_name string", *[f"{s} double" for s in STATISTICS]]),
        )

    top_df, stats_df = run_concurrently(
        spark, lambda: materialize(top_values(df)), compute_stats
    )
    top_counts_df = top_df.filter("place = 1").selectExpr(
        "column_name", "n_rows AS top_count"
    )
    report_df = (
        table_info(df)
        .join(top_counts_df, "column_name", "left")
        .fillna(0, ["top_count"])
    )
    return Profile(report_df.join(stats_df, "column_name", "left"), top_df)
