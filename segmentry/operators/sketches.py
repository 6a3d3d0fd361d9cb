"""Single-pass approximate statistics for data exploration, using bounded, mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from segmentry.functions.sql_text import double, quote
from segmentry.operators.aggregates import aggregate
from segmentry.operators.joins import join_summary
from segmentry.operators.reshape import (
    add_column_names,
    stack_numbers,
    stack_values,
    with_all_columns,
)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return ``n`` and a quantile ``estimate`` for each column and ``probability``.

    Each estimate is within ``rank_error * n`` ranks of the exact quantile.
    """
    sketch_df = _build_quantile_sketch(
        stack_numbers(df, columns), ["column_no"], probabilities, rank_error
    )
    structs = ", ".join(
        f"struct({double(p)} AS p, n, q[{i}] AS q)" for i, p in enumerate(probabilities)
    )
    return add_column_names(
        with_all_columns(sketch_df, columns, zero=["n"]), columns
    ).selectExpr(
        "column_name", f"inline(array({structs})) AS (probability, n, estimate)"
    )


def approx_fences(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    k: float,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate Tukey fences at ``k`` times the IQR beyond the quartiles.

    ``n_outside`` is the exact count of values outside the estimated fences.
    """
    keys = [*by, "column_no"]
    long_df = stack_numbers(df, columns, by)
    fences_df = _build_quantile_sketch(
        long_df, keys, [0.25, 0.75], rank_error
    ).selectExpr(
        *map(quote, keys),
        "n",
        "q[0] AS q1",
        "q[1] AS q3",
        f"q[0] - {double(k)} * (q[1] - q[0]) AS lower_fence",
        f"q[1] + {double(k)} * (q[1] - q[0]) AS upper_fence",
    )
    outlier_count = "count_if(value < lower_fence OR value > upper_fence) AS n_outside"
    fence_exprs = [f"max({name}) AS {name}" for name in fences_df.columns[len(keys) :]]
    summary_df = aggregate(
        join_summary(long_df, fences_df, keys), keys, [*fence_exprs, outlier_count]
    )
    return add_column_names(summary_df, columns)


def approx_distinct(df: DataFrame) -> DataFrame:
    """Return the exact ``n_present`` and approximate ``n_distinct`` for each column.

    Null counts as a distinct value.
    """
    hashes_df = stack_values(
        df, [f"IF({c} IS NULL, NULL, xxhash64({c}))" for c in map(quote, df.columns)]
    )
    estimate = f"hll_sketch_estimate(hll_sketch_agg(value, {DISTINCT_SKETCH_BITS}))"
    agg_exprs = [
        "count(value) AS n_present",
        f"least({estimate}, count(value)) + int(count(value) < count(*)) AS n_distinct",
    ]
    counts_df = aggregate(hashes_df, ["column_no"], agg_exprs)
    counts_df = with_all_columns(
        counts_df, df.columns, zero=["n_present", "n_distinct"]
    )
    return add_column_names(counts_df, df.columns)


def approx_frequent(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Return each column's frequent items as ``value_text``, ``n_present`` and ``n_estimate``.

    Includes every value that occurs at least ``support * n_present`` times, and none that occurs
    less than half that often.
    """
    # A frequent-items sketch with m counters has an error of at most 3.5 n / m, which here is less
    # than n * support / 8.
    threshold = 0.75 * support
    num_counters = math.ceil(32 / support)
    long_df = stack_values(df, [f"string({quote(c)})" for c in columns]).filter(
        "value IS NOT NULL"
    )
    top_k_expr = f"approx_top_k(value, {math.ceil(2 / support)}, {num_counters}) AS top"
    return (
        add_column_names(
            aggregate(long_df, ["column_no"], ["count(*) AS n_present", top_k_expr]),
            columns,
        )
        .selectExpr(
            "column_name", "n_present", "inline(top) AS (value_text, n_estimate)"
        )
        .filter(f"n_estimate >= {double(threshold)} * n_present")
        .select("column_name", "value_text", "n_present", "n_estimate")
    )


def _build_quantile_sketch(
    long_df: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Return ``n`` and the quantile array ``q``, from a sketch sized for half of ``rank_error``."""
    probabilities_sql = ", ".join(map(double, probabilities))
    accuracy = math.ceil(2 / rank_error)
    quantiles_expr = (
        f"percentile_approx(value, array({probabilities_sql}), {accuracy}) AS q"
    )
    return aggregate(long_df, keys, ["count(*) AS n", quantiles_expr])
