"""Exact quantiles without a global sort or collecting a whole group in one task.

Spark's ``percentile`` keeps all distinct values of a group in one buffer. This module instead
counts values into ordered buckets, which are partially aggregated before the shuffle. Cumulative
counts identify the buckets containing the target ranks, and only those are subdivided in the next
pass. Two passes are usually enough for millions of rows per group and three for trillions; no
input needs more than five.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.sql_text import double, quote
from segmentry.operators.columns import select_columns
from segmentry.operators.joins import join_inner
from segmentry.operators.reshape import (
    add_column_names,
    stack_numbers,
    with_all_columns,
)
from segmentry.scratch import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Initial buckets are based on sign and log magnitude, so they need no prior scan of the data.
CELLS_PER_LOG_UNIT = 256

# Buckets with at most MAX_SORTED_ROWS rows are split by distinct value. Larger buckets are split
# into PARTS_PER_CELL equal-width ranges.
MAX_SORTED_ROWS = 200_000
PARTS_PER_CELL = 65_536


def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact quantiles for each column, optionally per group.

    Returns ``by``, ``column_name``, ``probability``, ``n`` and ``quantile_value``. When ``by`` is
    empty, a column with no values is still included, with ``n`` = 0 and null quantiles.
    """
    named_probs = {f"_q{i}": probability for i, probability in enumerate(probabilities)}
    wide_df = named_quantiles(
        stack_numbers(df, columns, by), [*by, "column_no"], named_probs
    )
    wide_df = add_column_names(
        wide_df if by else with_all_columns(wide_df, columns, zero=["n"]), columns
    )
    structs = ", ".join(
        f"struct({double(p)} AS p, n, {name} AS q)" for name, p in named_probs.items()
    )
    return wide_df.selectExpr(
        *map(quote, by),
        "column_name",
        f"inline(array({structs})) AS (probability, n, quantile_value)",
    )


def named_quantiles(
    long_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles of ``value`` for each group in a long-format DataFrame.

    Returns ``keys``, ``n`` and one column per named probability. Each quantile is taken at 0-based
    position p(n-1), with linear interpolation between adjacent values.
    """
    if not all(0 <= p <= 1 for p in probabilities.values()):
        raise ValueError("Probabilities lie between 0 and 1")
    ranks, exprs = {}, []
    for i, (name, probability) in enumerate(probabilities.items()):
        position = f"{double(probability)} * (n - 1)"
        lower = f"_below{i}"
        upper = f"_above{i}"
        ranks |= {lower: f"floor({position})", upper: f"ceil({position})"}
        fraction = f"({position} - floor({position}))"
        interpolated = f"nanvl({lower} * (1 - {fraction}) + {upper} * {fraction}, NULL)"
        exprs.append(f"IF({lower} = {upper}, {lower}, {interpolated}) AS {quote(name)}")
    return order_statistics(long_df, keys, ranks).selectExpr(
        *map(quote, keys), "n", *exprs
    )


def order_statistics(
    long_df: DataFrame, keys: Sequence[str], ranks: Mapping[str, str]
) -> DataFrame:
    """Return ``keys``, ``n`` and the ``value`` at each named rank.

    Ranks are 0-based and given as SQL expressions over the group size ``n``.
    """
    agg_exprs = [
        F.expr(f"max(IF({_contains_rank_expr(rank)}, value, NULL)) AS {quote(name)}")
        for name, rank in ranks.items()
    ]
    runs_df = runs_at_ranks(long_df, keys, list(ranks.values()))
    return runs_df.groupBy(*map(quote, keys), "n").agg(*agg_exprs)


def runs_at_ranks(
    long_df: DataFrame, keys: Sequence[str], ranks: Sequence[str]
) -> DataFrame:
    """Find the runs of equal values that contain the given ranks in each group.

    ``long_df`` must have at least one key column and a double ``value``, with no nulls or NaNs in
    any of them. Each output row has the keys, the group size ``n``, the run's ``value``, its length
    ``_size`` and the count of smaller values ``_before``.
    """
    group_cols = list(map(quote, keys))
    rank_filter = " OR ".join(map(_contains_rank_expr, ranks))
    buckets_df = _build_initial_cells(long_df, group_cols).filter(rank_filter)
    while True:
        buckets_df = materialize(buckets_df)
        unresolved_df = buckets_df.filter("_low < _high")
        if unresolved_df.isEmpty():
            break
        candidates_df = join_inner(long_df, unresolved_df, keys).filter(
            "value BETWEEN _low AND _high"
        )
        buckets_df = _refine_cells(
            candidates_df, buckets_df.filter("_low = _high"), group_cols
        ).filter(rank_filter)
        if unresolved_df.filter(f"_size > {MAX_SORTED_ROWS}").isEmpty():
            break
    return buckets_df.selectExpr(*group_cols, "n", "_low AS value", "_size", "_before")


def _build_initial_cells(long_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    magnitude = f"floor(ln(abs(value)) * {CELLS_PER_LOG_UNIT})"
    window = f"PARTITION BY {', '.join(group_cols)} ORDER BY _low"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return _count_cells(long_df, [*group_cols, "signum(value)", magnitude]).selectExpr(
        *group_cols,
        f"sum(_size) OVER ({window} {unbounded_frame}) AS n",
        f"sum(_size) OVER ({window}) - _size AS _before",
        "_size",
        "_low",
        "_high",
    )


def _refine_cells(
    candidates_df: DataFrame, resolved_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Split candidate rows into finer buckets and union them with the single-value buckets."""
    range_index = f"floor(try_divide(value - _low, _high - _low) * {PARTS_PER_CELL})"
    sub_bucket = f"IF(_size > {MAX_SORTED_ROWS}, double({range_index}), value)"
    refined_df = select_columns(
        _count_cells(candidates_df, [*group_cols, "n", "_before", sub_bucket]),
        resolved_df.columns,
    )
    window = f"PARTITION BY {', '.join(group_cols)}, _before ORDER BY _low"
    buckets_df = refined_df.union(resolved_df).repartition(*group_cols)
    return buckets_df.selectExpr(
        *group_cols,
        "n",
        f"_before + sum(_size) OVER ({window}) - _size AS _before",
        "_size",
        "_low",
        "_high",
    )


def _count_cells(long_df: DataFrame, bucket_exprs: Sequence[str]) -> DataFrame:
    agg_exprs = ("count(*) AS _size", "min(value) AS _low", "max(value) AS _high")
    return long_df.groupBy(*map(F.expr, bucket_exprs)).agg(*map(F.expr, agg_exprs))


def _contains_rank_expr(rank: str) -> str:
    return f"(_before <= {rank} AND {rank} < _before + _size)"
