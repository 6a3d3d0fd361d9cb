"""Hypothesis tests. Each aggregates rows into per-group statistics and returns a DataFrame.

With ``by``, any number of separate tests share the same passes over the data. Nulls are ignored,
t-tests are two-sided, and ``reject`` is true when ``p_value`` is below ``alpha``. If a statistic is
undefined (too few rows or zero variance), it is null, as are its ``p_value`` and ``reject``.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from segmentry.functions.sql_text import as_column, quote
from segmentry.functions.tails import chi2_p_value, f_p_value, t_p_value
from segmentry.operators.aggregates import (
    aggregate,
    group_moments,
    group_size,
    moment_exprs,
    pooled_mean_expr,
    sum_squares_between_expr,
)
from segmentry.operators.columns import select_columns, with_formulas
from segmentry.operators.correlation import correlate
from segmentry.operators.filters import filter_not_null
from segmentry.operators.joins import join_summary
from segmentry.operators.ordering import average_ranks
from segmentry.operators.quantiles import order_statistics
from segmentry.scratch import materialize, create_local_table

Pairs = Sequence[tuple[Any, Any]]

_SAMPLES = ["group_a", "group_b", "n_a", "n_b", "mean_a", "mean_b"]
_WELCH_SPREAD = "(variance_a / n_a + variance_b / n_b)"
_WELCH_T = f"try_divide(mean_a - mean_b, sqrt({_WELCH_SPREAD}))"
_SHARE_A = f"try_divide(variance_a / n_a, {_WELCH_SPREAD})"
_WELCH_DOF = (
    f"1 / (pow({_SHARE_A}, 2) / (n_a - 1) + pow(1 - {_SHARE_A}, 2) / (n_b - 1))"
)
_POOLED_DOF = "(n_a + n_b - 2)"


def ttest_student(
    df: DataFrame,
    value: str,
    group: str,
    pairs: Pairs,
    by: Sequence[str] = (),
    alpha: float = 0.05,
) -> DataFrame:
    """Run a pooled-variance t-test of ``group_a`` minus ``group_b`` for each pair of levels."""
    pair_stats = _pair_group_moments(
        group_moments(df, value, [*by, group]), group, pairs, by
    )
    return _t_test(pair_stats, by, _pooled_t_expr(), _POOLED_DOF, alpha)


def ttest_welch(
    df: DataFrame,
    value: str,
    group: str,
    pairs: Pairs,
    by: Sequence[str] = (),
    alpha: float = 0.05,
) -> DataFrame:
    """Run the unequal-variance form of ``ttest_student``, with the Welch-Satterthwaite ``dof``."""
    pair_stats = _pair_group_moments(
        group_moments(df, value, [*by, group]), group, pairs, by
    )
    return _t_test(pair_stats, by, _WELCH_T, _WELCH_DOF, alpha)


def compare_means(
    df: DataFrame,
    value: str,
    group: str,
    pairs: Pairs,
    by: Sequence[str] = (),
    alpha: float = 0.05,
    levene_alpha: float = 0.05,
) -> DataFrame:
    """Run Student's or Welch's t-test for each pair, based on Levene's test for equal variances.

    ``test_name`` is ``welch`` if ``levene_p`` is below ``levene_alpha``, otherwise ``student``.
    """
    keys = [*by, group]
    agg_exprs = [*moment_exprs("value"), *moment_exprs("_distance", "_distance_")]
    moments = aggregate(_median_abs_deviations(df, value, keys), keys, agg_exprs)
    # For two groups, Levene's statistic is the squared pooled t of the absolute deviations.
    levene_p = t_p_value(
        F.expr(_null_if_too_few_samples(_pooled_t_expr("_distance_"))),
        F.expr(_POOLED_DOF),
    )
    unequal_var = F.col("levene_p") < levene_alpha
    pair_stats = (
        _pair_group_moments(moments, group, pairs, by)
        .withColumn("levene_p", levene_p)
        .withColumn(
            "test_name", F.when(unequal_var, "welch").when(~unequal_var, "student")
        )
    )
    case_template = "CASE test_name WHEN 'welch' THEN {} WHEN 'student' THEN {} END"
    statistic = case_template.format(_WELCH_T, _pooled_t_expr())
    dof = case_template.format(_WELCH_DOF, _POOLED_DOF)
    return _t_test(pair_stats, by, statistic, dof, alpha, ["levene_p", "test_name"])


def anova_oneway(
    df: DataFrame, value: str, group: str, by: Sequence[str] = (), alpha: float = 0.05
) -> DataFrame:
    """Run a one-way ANOVA of ``value`` across the levels of ``group``."""
    return anova_from_moments(group_moments(df, value, [*by, group]), by, alpha)


def anova_from_moments(
    moments: DataFrame, by: Sequence[str] = (), alpha: float = 0.05
) -> DataFrame:
    """Compute ANOVA ``n``, ``n_groups``, ``dof_between``, ``dof_within`` and ``f_statistic``."""
    agg_exprs = [
        "coalesce(sum(n), 0) AS n",
        "count(*) AS n_groups",
        f"{sum_squares_between_expr('n', 'mean')} AS _between",
        "sum((n - 1) * variance) AS _within",
    ]
    results = aggregate(moments, by, agg_exprs).selectExpr(
        *map(quote, by),
        "n",
        "n_groups",
        "greatest(n_groups - 1, 0) AS dof_between",
        "n - n_groups AS dof_within",
        "try_divide(_between * (n - n_groups), _within * (n_groups - 1)) AS f_statistic",
    )
    return _add_test_decision(
        results,
        f_p_value(results.f_statistic, results.dof_between, results.dof_within),
        alpha,
    )


def levene(
    df: DataFrame, value: str, group: str, by: Sequence[str] = (), alpha: float = 0.05
) -> DataFrame:
    """Test for equal variances using ANOVA on absolute deviations from the exact group median."""
    deviations = _median_abs_deviations(df, value, [*by, group])
    results = anova_oneway(deviations, "_distance", group, by, alpha)
    return results.withColumnRenamed("f_statistic", "w_statistic")


def ttest_groups_vs_overall(
    df: DataFrame, value: str, group: str, alpha: float = 0.05
) -> DataFrame:
    """Run a one-sample t-test of each group against ``overall_mean``, which includes null groups.

    ``verdict`` is ``high`` or ``low`` if the null hypothesis is rejected, otherwise ``same``.
    """
    non_null = filter_not_null(df, [value])
    moments = materialize(
        non_null.groupBy(quote(group)).agg(*map(F.expr, moment_exprs(quote(value))))
    )
    overall = moments.selectExpr(f"{pooled_mean_expr('n', 'mean')} AS overall_mean")
    results = join_summary(filter_not_null(moments, [group]), overall).selectExpr(
        quote(group),
        "n",
        "mean",
        "overall_mean",
        "try_divide(mean - overall_mean, sqrt(variance / n)) AS t_statistic",
    )
    verdict = (
        "IF(reject, IF(t_statistic > 0, 'high', 'low'), IF(NOT reject, 'same', NULL))"
    )
    with_decision = _add_test_decision(
        results, t_p_value(results.t_statistic, results.n - 1), alpha
    )
    return with_formulas(with_decision, {"verdict": verdict})


def corr_test(
    df: DataFrame,
    x: str,
    y: str,
    method: str = "pearson",
    by: Sequence[str] = (),
    alpha: float = 0.05,
) -> DataFrame:
    """Test two columns for linear (``pearson``) or exact-rank (``spearman``) correlation."""
    if method not in ("pearson", "spearman"):
        raise ValueError(f"Unknown method {method!r}")
    complete = filter_not_null(select_columns(df, [*by, x, y]), [*by, x, y])
    if method == "spearman":
        complete = average_ranks(complete, [x, y], by)
    results = correlate(complete, x, y, by).selectExpr(
        *map(quote, by), f"'{method}' AS method", "n", "IF(n >= 3, r, NULL) AS r"
    )
    t_squared = F.expr(
        "IF(abs(r) = 1, double('inf'), try_divide(r * r * (n - 2), 1 - r * r))"
    )
    return _add_test_decision(
        results, f_p_value(t_squared, F.lit(1), results.n - 2), alpha
    )


def chi2_independence(df: DataFrame, a: str, b: str, alpha: float = 0.05) -> DataFrame:
    """Run a chi-squared test of independence on two categorical columns of any cardinality."""
    return chi2_from_cells(expected_counts(group_size(df, [a, b]), a, b), a, b, alpha)


def expected_counts(counts: DataFrame, a: str, b: str) -> DataFrame:
    """Compute ``observed`` and ``expected`` frequencies from a contingency table's counts ``n``.

    Also adds the marginal totals ``total_a`` and ``total_b``, and the grand ``total``.
    """
    counts = materialize(counts)
    cells = join_summary(counts, aggregate(counts, [a], ["sum(n) AS total_a"]), [a])
    cells = join_summary(cells, aggregate(counts, [b], ["sum(n) AS total_b"]), [b])
    cells = join_summary(cells, counts.selectExpr("sum(n) AS total"))
    expected = "coalesce(try_divide(double(total_a) * total_b, total), 0D)"
    return with_formulas(
        cells.withColumnRenamed("n", "observed"), {"expected": expected}
    )


def chi2_from_cells(cells: DataFrame, a: str, b: str, alpha: float = 0.05) -> DataFrame:
    """Compute ``n``, ``levels_a``, ``levels_b``, ``dof`` and ``chi2`` from ``expected_counts``.

    Zero-count cells may be omitted. Each contributes its expected count, so their sum is the total
    minus the supplied cells' expected counts, accumulated in exact integer arithmetic. Yates's
    correction applies at one degree of freedom, where all four cells deviate by the same amount.
    """
    agg_exprs = [
        "coalesce(sum(observed), 0) AS n",
        f"count(DISTINCT {quote(a)}) AS levels_a",
        f"count(DISTINCT {quote(b)}) AS levels_b",
        "sum(pow(observed - expected, 2) / expected) AS _listed",
        "sum(CAST(total_a AS decimal(18)) * CAST(total_b AS decimal(18))) AS _products",
        "max(abs(observed - expected)) AS _deviation",
    ]
    raw_chi2 = "(_listed + double(CAST(n AS decimal(18)) * CAST(n AS decimal(18)) - _products) / n)"
    yates_factor = "IF(_deviation > 0.5, pow(1 - 0.5D / _deviation, 2), 0D)"
    results = (
        aggregate(cells.filter("expected > 0"), [], agg_exprs)
        .selectExpr("*", "IF(n = 0, 0, (levels_a - 1) * (levels_b - 1)) AS dof")
        .selectExpr(
            "n",
            "levels_a",
            "levels_b",
            "dof",
            f"CASE dof WHEN 0 THEN 0D WHEN 1 THEN {raw_chi2} * {yates_factor} ELSE {raw_chi2} END AS chi2",
        )
    )
    return _add_test_decision(
        results, chi2_p_value(results.chi2, F.greatest(results.dof, F.lit(1))), alpha
    )


def _median_abs_deviations(df: DataFrame, value: str, keys: Sequence[str]) -> DataFrame:
    """Return ``keys``, ``value`` and its absolute deviation from the group median, ``_distance``.

    The deviation is computed from the nearer middle value, so both middle values of an even-sized
    group get identical results and rounding errors cannot add variance to constant deviations.
    """
    non_null = filter_not_null(df, [*keys, value])
    values = non_null.selectExpr(*map(quote, keys), f"double({quote(value)}) AS value")
    median_bounds = order_statistics(
        values, keys, {"_lower": "(n - 1) div 2", "_upper": "n div 2"}
    )
    deviation = "greatest(_lower - value, value - _upper) + (_upper - _lower) / 2"
    return with_formulas(
        join_summary(values, median_bounds.drop("n"), keys), {"_distance": deviation}
    )


def _pair_group_moments(
    moments: DataFrame, group: str, pairs: Pairs, by: Sequence[str]
) -> DataFrame:
    """Return one row per pair, with the groups' moments as ``<moment>_a`` and ``<moment>_b``.

    Without ``by``, a pair is included even if neither of its groups is present in the data.
    """
    level = as_column(group)
    level_type = moments.schema[group].dataType
    pair_type = StructType([StructField(f"group_{side}", level_type) for side in "ab"])
    pair_array = F.array(
        *[F.struct(F.lit(a), F.lit(b)).cast(pair_type) for a, b in pairs]
    )
    pair_rows = moments.select("*", F.inline(pair_array)).filter(
        level.isin(F.col("group_a"), F.col("group_b"))
    )
    if not by:
        all_pairs = create_local_table(moments.sparkSession, pairs, pair_type)
        pair_rows = pair_rows.unionByName(all_pairs, allowMissingColumns=True)
    pivot_exprs = [
        f"max(IF({quote(group)} = group_{side}, {moment}, NULL)) AS {moment}_{side}"
        for moment in moments.columns[len(by) + 1 :]
        for side in "ab"
    ]
    return aggregate(pair_rows, [*by, "group_a", "group_b"], pivot_exprs).fillna(
        0, ["n_a", "n_b"]
    )


def _pooled_t_expr(prefix: str = "") -> str:
    sum_squares = f"((n_a - 1) * {prefix}variance_a + (n_b - 1) * {prefix}variance_b)"
    sq_std_error = f"{sum_squares} / {_POOLED_DOF} * (1 / n_a + 1 / n_b)"
    return f"try_divide({prefix}mean_a - {prefix}mean_b, sqrt({sq_std_error}))"


def _null_if_too_few_samples(statistic: str) -> str:
    return f"IF(n_a > 1 AND n_b > 1, {statistic}, NULL)"


def _t_test(
    pair_stats: DataFrame,
    by: Sequence[str],
    statistic: str,
    dof: str,
    alpha: float,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    results = with_formulas(
        pair_stats, {"t_statistic": _null_if_too_few_samples(statistic)}
    ).selectExpr(
        *map(quote, by),
        *_SAMPLES,
        *extra_cols,
        "t_statistic",
        f"IF(t_statistic IS NULL, NULL, {dof}) AS dof",
    )
    return _add_test_decision(
        results, t_p_value(results.t_statistic, results.dof), alpha
    )


def _add_test_decision(results: DataFrame, p_value: Column, alpha: float) -> DataFrame:
    return results.withColumn("p_value", p_value).withColumn(
        "reject", F.col("p_value") < alpha
    )
