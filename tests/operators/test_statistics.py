"""Tests for quantiles, profiles, frequencies, correlations, outliers and distribution tables."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from segmentry.operators import (
    aggregates,
    distributions,
    frequencies,
    outliers,
    profile,
    sketches,
)
from segmentry.operators.correlation import corr_matrix, correlate
from segmentry.operators.quantiles import order_statistics, quantiles
from tests.support import assert_rows_equal, collect_column


def test_quartiles_interpolate_and_include_all_null_columns(table):
    df = table(
        "x int, blank double",
        [(4, None), (1, math.nan), (3, None), (2, None), (None, None)],
    )
    expected_x = [
        ("x", p, 4, value) for p, value in [(0.25, 1.75), (0.5, 2.5), (0.75, 3.25)]
    ]
    expected_blank = [("blank", p, 0, None) for p in (0.25, 0.5, 0.75)]
    assert_rows_equal(
        quantiles(df, ["x", "blank"], [0.25, 0.5, 0.75]), expected_x + expected_blank
    )


@pytest.mark.usefixtures("any_size")
def test_quantiles_are_exact_for_edge_case_distributions(table):
    rng = np.random.default_rng(1)
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    groups = {
        "far from zero": 6e13 + rng.permutation(900),
        "one hot value": np.where(
            rng.random(900) < 0.4, 1.0, 1 + rng.normal(size=900) / 1e4
        ),
        "all magnitudes": rng.choice([-1, 0, 1], 900)
        * 10.0 ** rng.uniform(-300, 300, 900),
        "adjacent doubles": 1 + np.finfo(float).eps * rng.integers(0, 50, 900),
        "single": np.array([-3.0]),
    }
    df = table(
        "shape string, x double", [(name, x) for name, xs in groups.items() for x in xs]
    )
    expected = [
        (name, "x", float(p), len(xs), np.quantile(xs, p))
        for name, xs in groups.items()
        for p in probabilities
    ]
    assert_rows_equal(
        quantiles(df, ["x"], probabilities, ["shape"]), expected, tolerance=3e-16
    )


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.lists(st.floats(allow_nan=False), min_size=1), min_size=10))
def test_order_statistics_match_sorted_values(table, groups):
    df = table(
        "g int, value double", [(g, x) for g, xs in enumerate(groups) for x in xs]
    )
    result_df = order_statistics(
        df.drop("id"), ["g"], {"third": "n div 3", "last": "n - 1"}
    )
    expected = [
        (g, len(xs), sorted(xs)[len(xs) // 3], max(xs)) for g, xs in enumerate(groups)
    ]
    assert_rows_equal(result_df, expected, tolerance=0)


def test_median_includes_infinite_values(table):
    df = table(
        "a double, b double, c double",
        [(1, 1, math.inf), (2, math.inf, math.inf), (math.inf, None, None)],
    )
    medians_df = quantiles(df, ["a", "b", "c"], [0.5])
    assert collect_column(medians_df, "quantile_value", "column_name") == [
        2,
        math.inf,
        math.inf,
    ]


def test_describe_stddev_is_numerically_stable_for_large_values(table):
    df = table(
        "code bigint, one double",
        [(10**15 + 1, 5), (10**15 + 2, None), (10**15 + 4, None)],
    )
    stddevs = collect_column(
        profile.describe(df, ["code", "one"]), "std", "column_name"
    )
    assert stddevs == [pytest.approx(np.std([1, 2, 4], ddof=1), rel=1e-14), None]


def test_profiles_table_without_numeric_columns(table):
    report = profile.profile(table("`it's` string", ["", "", None]).drop("id"))
    assert_rows_equal(report.columns, [("it's", "string", 3, 2, 1, 2, *[None] * 7)])
    assert_rows_equal(
        report.top_values, [("it's", 1, None, "", 2), ("it's", 2, None, None, 1)]
    )


def test_nulls_by_row_handles_very_wide_table(spark):
    wide_df = spark.range(4).selectExpr(
        *[f"IF(id > {i % 4}, 1, NULL) AS c{i}" for i in range(1200)]
    )
    assert_rows_equal(
        profile.nulls_by_row(wide_df), [(300 * i, 25.0 * i, 1) for i in range(1, 5)]
    )


def test_aggregates_skip_null_keys_and_count_null_values(table):
    df = table(
        "g string, x int",
        [("a", 1), ("a", None), ("a", 3), ("a", 3), ("b", None), (None, 5)],
    )
    assert_rows_equal(
        aggregates.group_mean(df.drop("id"), ["g"]), [("a", 4, 7 / 3), ("b", 1, None)]
    )
    assert_rows_equal(aggregates.group_max(df, ["g"], ["x"]), [("a", 3), ("b", None)])
    assert_rows_equal(
        aggregates.count_distinct(df, ["x"], ["g"]), [("a", 4, 3), ("b", 1, 1)]
    )


def test_frequent_values_are_compared_in_native_column_type(table):
    large_int = 2**60
    df = table(
        "n bigint, s string",
        [
            (large_int + 1, "9"),
            (large_int + 1, "10"),
            (large_int, None),
            (large_int + 2, None),
            (None, None),
        ],
    )
    assert frequencies.column_modes(df, ["n", "s"]) == {"n": large_int + 1, "s": "10"}
    assert frequencies.column_modes(df.filter("id = 4"), ["n", "s"]) == {}
    assert_rows_equal(frequencies.value_counts(df, "s"), [("10", 1, 1), ("9", 1, 2)])
    assert_rows_equal(
        frequencies.value_counts(df, "s", keep_null=True),
        [(None, 3, 1), ("10", 1, 2), ("9", 1, 3)],
    )


@pytest.mark.usefixtures("any_size")
def test_crosstab_includes_zero_counts_and_excludes_nulls(table):
    df = table(
        "a string, b bigint", [("x", 1), ("x", 1), ("y", 2**40), ("z", None), (None, 3)]
    )
    expected = [("x", 1, 2), ("x", 2**40, 0), ("y", 1, 0), ("y", 2**40, 1)]
    assert_rows_equal(frequencies.crosstab(df, "a", "b"), expected)


def test_correlation_is_shift_invariant_and_null_for_constants(table):
    df = table(
        "x double, flat double", [(1e9 + x, 0.1) for x in (0, 1, 4, 9, 16, 25, 36)]
    ).repartition(3)
    r = {(a, b): value for a, b, _, value in corr_matrix(df).collect()}
    assert (
        r["id", "x"]
        == r["x", "id"]
        == pytest.approx(np.corrcoef(range(7), np.arange(7) ** 2)[0, 1])
    )
    assert r["x", "x"] == 1 and r["x", "flat"] is None and r["flat", "flat"] is None


def test_correlation_of_huge_values_does_not_overflow(table):
    df = table("x double, y double", [(x, -2 * x) for x in (1e150, 3e150, 4e150)])
    assert correlate(df, "x", "y").first().r == pytest.approx(-1)


def test_outlier_distances_above_upper_fence(table):
    df = table("x int", [1, 2, 3, 4, 100, None])
    assert collect_column(outliers.add_outlier_distances(df, ["x"]), "x_outliers") == [
        0,
        0,
        0,
        0,
        93,
        None,
    ]


def test_iqr_filter_keeps_boundary_values_and_nulls(table):
    df = table(
        "x double, flat int", [(-1, 1), (2, 1), (3, 2), (4, 1), (7, 1), (None, None)]
    )
    assert collect_column(outliers.iqr_filter(df, ["x"], k=1.5), "id") == [
        0,
        1,
        2,
        3,
        4,
        5,
    ]
    assert collect_column(outliers.iqr_filter(df, ["x"], k=1.4), "id") == [1, 2, 3, 5]
    assert collect_column(outliers.iqr_filter(df, ["x", "flat"], k=6), "id") == [
        0,
        1,
        3,
        4,
        5,
    ]


def test_histogram_puts_constant_column_in_middle_bin(table):
    histogram_df = distributions.histogram(table("x int", [7, 7, None]), ["x"], bins=2)
    assert_rows_equal(histogram_df, [("x", 0, 6.5, 7.0, 0), ("x", 1, 7.0, 7.5, 2)])


def test_sketches_stay_within_error_bounds_after_compression(spark):
    n = 300_000
    df = spark.range(0, n, 1, 12).selectExpr(
        "id", "IF(id % 99 = 0, -1, IF(id % 201 = 1, -2, id)) AS x"
    )
    for _, probability, _, estimate in sketches.approx_quantiles(
        df, ["id"], [0.25, 0.5]
    ).collect():
        assert abs(estimate - probability * n) <= 0.001 * n
    assert (
        abs(sketches.approx_distinct(df.select("id")).first().n_distinct - n)
        <= 0.05 * n
    )
    ((_, value, _, estimate),) = sketches.approx_frequent(df, ["x"]).collect()
    assert value == "-1" and abs(estimate - n / 99) <= 0.005 * n
