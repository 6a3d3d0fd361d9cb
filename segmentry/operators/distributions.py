"""Summary tables for plotting: histograms, box plots, density grids and point samples.

Output size depends on the number of bins and groups, never on the input row count. Equal-width
bins span a column's finite minimum to maximum; if these are equal, the range is padded by 0.5 on
each side. Infinities are counted separately, in an underflow bin (-1) or an overflow bin after the
last regular bin.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.binning import equal_width_bin
from segmentry.functions.scalar import seeded_md5
from segmentry.functions.sql_text import double, finite, quote, text
from segmentry.operators.aggregates import aggregate, group_size
from segmentry.operators.columns import require_column_absent
from segmentry.operators.filters import filter_not_null
from segmentry.operators.joins import join_inner, join_summary
from segmentry.operators.ordering import add_row_numbers, top_per_group
from segmentry.operators.outliers import FENCE_TOLERANCE, lower_fence, upper_fence
from segmentry.operators.quantiles import QUARTILES, named_quantiles
from segmentry.operators.reshape import (
    add_column_names,
    stack_numbers,
    stack_values,
    with_all_columns,
)
from segmentry.scratch import materialize

# Whiskers extend at most this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5


def histogram(
    df: DataFrame, columns: Sequence[str], bins: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``bin_no``, ``lower_edge``, ``upper_edge`` and ``n`` per bin, including empty bins."""
    keys = [*by, "column_no"]
    long_df = stack_numbers(df, columns, by)
    ranges = materialize(aggregate(long_df, keys, _range_agg_exprs("value", "")))
    bin_no = equal_width_bin("value", "_low", "_high", bins)
    binned = join_inner(long_df, ranges, keys).withColumn("bin_no", bin_no)
    zero_counts = ranges.filter("_low IS NOT NULL").selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin_no", "0 AS n"
    )
    bin_keys = [*map(quote, keys), "_low", "_high", "bin_no"]
    unit_counts = binned.selectExpr(*bin_keys, "1 AS n")

    def edge_expr(edge_index: str) -> str:
        infinite_cases = (
            f"CASE bin_no WHEN -1 THEN double('-inf') WHEN {bins} THEN double('inf')"
        )
        return (
            f"{infinite_cases} ELSE _low + {edge_index} * (_high - _low) / {bins} END"
        )

    counts = (
        unit_counts.unionByName(zero_counts)
        .groupBy(*bin_keys)
        .agg(F.sum("n").alias("n"))
    )
    return add_column_names(counts, columns).selectExpr(
        *map(quote, by),
        "column_name",
        "bin_no",
        f"{edge_expr('bin_no')} AS lower_edge",
        f"{edge_expr('(bin_no + 1)')} AS upper_edge",
        "n",
    )


def categorical_histogram(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute histograms of non-numeric columns, with one bin per distinct value.

    Returns the count ``n`` of each ``value_text`` and its 0-based ``bin_no`` in code point order.
    """
    long_df = stack_values(df, [f"string({quote(c)})" for c in columns])
    counts = add_row_numbers(
        group_size(long_df, long_df.columns), ["value"], "place", ["column_no"]
    )
    return add_column_names(counts, columns).selectExpr(
        "column_name", "place - 1 AS bin_no", "value AS value_text", "n"
    )


def box_stats(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n``, exact quartiles, whiskers and ``n_outliers`` per group and column.

    ``whisker_low`` and ``whisker_high`` are the most extreme observed values within the fences.
    When ``by`` is empty, a column with no values still gets a row, with counts of 0.
    """
    keys = [*by, "column_no"]
    long_df = stack_numbers(df, columns, by)
    quartiles = named_quantiles(long_df, keys, QUARTILES)
    within_fences = (
        f"value BETWEEN {lower_fence(WHISKER_IQR_MULTIPLIER)} - {double(FENCE_TOLERANCE)}"
        f" AND {upper_fence(WHISKER_IQR_MULTIPLIER)} + {double(FENCE_TOLERANCE)}"
    )
    agg_exprs = [
        *[f"max({name}) AS {name}" for name in ("n", *QUARTILES)],
        f"min(IF({within_fences}, value, NULL)) AS whisker_low",
        f"max(IF({within_fences}, value, NULL)) AS whisker_high",
        f"count_if(NOT {within_fences}) AS n_outliers",
    ]
    stats = aggregate(join_summary(long_df, quartiles, keys), keys, agg_exprs)
    stats = stats if by else with_all_columns(stats, columns, zero=["n", "n_outliers"])
    return add_column_names(stats, columns)


def bin_columns(
    df: DataFrame, columns: Sequence[str], bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<column>_bin``, the equal-width bin index within the value range of the row's group."""
    agg_exprs = [expr for i, c in enumerate(columns) for expr in _range_agg_exprs(c, i)]
    ranges = aggregate(df, by, agg_exprs)
    binned = join_summary(df, ranges, by).withColumns(
        {
            f"{c}_bin": equal_width_bin(c, f"_low{i}", f"_high{i}", bins)
            for i, c in enumerate(columns)
        }
    )
    return binned.drop(*ranges.columns[len(by) :])


def joint_histogram(
    df: DataFrame,
    x: str,
    y: str,
    bins: int = 20,
    by: Sequence[str] = (),
    hue: Sequence[str] = (),
    margins: bool = False,
) -> DataFrame:
    """Return the count ``n`` of each observed (``x_bin``, ``y_bin``) pair.

    Rows where either value is null are excluded. Each ``by`` group has its own bins, shared by the
    ``hue`` groups within it. ``margins`` adds marginal counts for each axis, with the other axis's
    bin set to null.
    """
    binned = bin_columns(filter_not_null(df, [*by, *hue, x, y]), [x, y], bins, by)
    keys = [quote(c) for c in (*by, *hue)]
    cells = binned.selectExpr(
        *keys, f"{quote(f'{x}_bin')} AS x_bin", f"{quote(f'{y}_bin')} AS y_bin"
    )
    counts = group_size(cells, cells.columns)
    if not margins:
        return counts
    grouping_sets = [[*keys, "x_bin", "y_bin"], [*keys, "x_bin"], [*keys, "y_bin"]]
    return counts.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("n").alias("n")
    )


def pair_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = 10, hue: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` per ``hue`` group, ``column_a``, ``column_b``, ``bin_a``, ``bin_b``.

    Each column is paired with every later column and with itself, which gives its 1D histogram. A
    column uses the same bins across all pairs and groups.
    """
    binned = bin_columns(filter_not_null(df, hue), columns, bins)
    pairs = ", ".join(
        f"struct({text(a)} AS column_a, {text(b)} AS column_b,"
        f" {quote(f'{a}_bin')} AS bin_a, {quote(f'{b}_bin')} AS bin_b)"
        for a, b in combinations_with_replacement(columns, 2)
    )
    cells = binned.selectExpr(*map(quote, hue), f"inline(array({pairs}))")
    return group_size(cells, cells.columns)


def sample_by_group(
    df: DataFrame, key: str, by: Sequence[str], size: int, seed: int | str
) -> DataFrame:
    """Sample ``size`` rows per group by lowest key hash, adding the group size ``n_in_group``."""
    require_column_absent(df, "n_in_group")
    sampled_df = top_per_group(
        df, by, [seeded_md5(seed, key), key], size, "_place"
    ).drop("_place")
    return sampled_df.join(aggregate(df, by, ["count(*) AS n_in_group"]), list(by))


def _range_agg_exprs(column: str, suffix: int | str) -> list[str]:
    expr = finite(column)
    padding = f"IF(min({expr}) = max({expr}), 0.5D, 0D)"
    return [
        f"min({expr}) - {padding} AS _low{suffix}",
        f"max({expr}) + {padding} AS _high{suffix}",
    ]
