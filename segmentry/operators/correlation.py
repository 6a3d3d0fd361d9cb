"""Pearson correlations over pairwise-complete observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from segmentry.functions.sql_text import quote, text
from segmentry.operators import pair_moments
from segmentry.operators.aggregates import aggregate
from segmentry.operators.columns import numeric_columns, with_formulas
from segmentry.operators.duplicates import union_all
from segmentry.operators.filters import filter_not_null
from segmentry.operators.reshape import pivot_wider


def correlate(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the count ``n`` and Pearson ``r`` of the rows where both columns are non-null.

    ``r`` is null if either column is constant. Spark's running moments are centred, so a large
    offset in a column causes no loss of precision.
    """
    a, b = quote(x), quote(y)
    covariance = f"covar_pop({a}, {b})"
    r_squared = f"try_divide({covariance}, var_pop({a})) * try_divide({covariance}, var_pop({b}))"
    r = f"signum({covariance}) * sqrt(IF({r_squared} > 1, 1, {r_squared}))"
    has_variance = f"min({a}) < max({a}) AND min({b}) < max({b})"
    agg_exprs = ["count(*) AS n", f"IF({has_variance}, {r}, NULL) AS r"]
    return aggregate(filter_not_null(df, [x, y]), by, agg_exprs)


def corr_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return ``column_a``, ``column_b``, ``n`` and ``r`` for all ordered column pairs, in one pass.

    ``n`` counts the rows where both values are non-null and finite, and ``r`` is null if either
    column is constant over those rows. Tasks multiply whole batches, so the rows of a wide table
    are never exploded per pair. Each task shuffles one row of partial moments per pair, and the
    result is mirrored across the diagonal.
    """
    columns = numeric_columns(df) if columns is None else columns
    if not columns:
        raise ValueError("There are no columns to work on")
    numeric_df = df.selectExpr(
        *[f"double({quote(c)}) AS _x{i}" for i, c in enumerate(columns)]
    )
    moments = numeric_df.mapInArrow(pair_moments.sum_pairs, pair_moments.SCHEMA)
    all_pairs = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "id AS a", f"explode(sequence(id, {len(columns) - 1})) AS b", "0L AS n"
    )
    names = f"array({', '.join(map(text, columns))})"
    return (
        _merge_moments(union_all([moments, all_pairs]))
        .selectExpr(
            "n", "r", "explode(array_distinct(array(array(a, b), array(b, a)))) AS pair"
        )
        .selectExpr(
            f"{names}[pair[0]] AS column_a", f"{names}[pair[1]] AS column_b", "n", "r"
        )
    )


def pivot_correlations(corr_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pivot ``r`` from ``corr_matrix`` to a row per ``column_name`` and a column per variable."""
    renamed_df = corr_df.withColumnRenamed("column_a", "column_name")
    return pivot_wider(renamed_df, "column_name", "column_b", "r", columns)


def _merge_moments(moments: DataFrame) -> DataFrame:
    """Merge per-task moments into each pair's ``n`` and ``r``, correcting for differing means."""
    window = "OVER (PARTITION BY a, b)"
    means = {
        f"mean_{s}": f"pivot_{s} - min(pivot_{s}) {window} + shift_{s}" for s in "ab"
    }
    deltas = {
        f"gap_{s}": f"mean_{s} - try_divide(sum(n * mean_{s}) {window}, sum(n) {window})"
        for s in "ab"
    }
    denominator = " * ".join(
        f"sqrt(sum(squares_{s} + n * gap_{s} * gap_{s}))" for s in "ab"
    )
    agg_exprs = [
        "sum(n) AS n",
        f"try_divide(sum(products + n * gap_a * gap_b), {denominator}) AS r",
    ]
    pairs = aggregate(
        with_formulas(with_formulas(moments, means), deltas), ["a", "b"], agg_exprs
    )
    return with_formulas(pairs, {"r": "IF(a = b OR abs(r) > 1, signum(r), r)"})
