"""Tests for summary statistics and plot tables against hand-calculated values."""

import math
from hashlib import md5

import pytest

from segmentry.operators import (
    distributions,
    frequencies,
    missing,
    ordering,
    outliers,
    profile,
    scaling,
)
from segmentry.operators.matrix import MatrixEncoder
from tests.support import assert_rows_equal, collect_column

INF = math.inf


@pytest.fixture
def skewed(table):
    """Return a DataFrame of nine values (quartiles 2, 4, 6) and a null, plus an all-null column."""
    return table(
        "x int, blank double", [(x, None) for x in (-9, 2, 2, 3, 4, 5, 6, 14, 27, None)]
    )


def test_box_stats(skewed):
    stats_df = distributions.box_stats(skewed, ["x", "blank"])
    assert_rows_equal(
        stats_df, [("x", 9, 2.0, 4.0, 6.0, 2.0, 6.0, 3), ("blank", 0, *[None] * 5, 0)]
    )


def test_outlier_summary(skewed):
    summary_df = outliers.outlier_summary(
        skewed, ["x"], {"inner": 1.5, "outer": 3, "far": 6}
    )
    assert_rows_equal(
        summary_df.select(
            "fence", "upper_fence", "n_outliers", "min_value", "mean", "max_value"
        ),
        [
            ("inner", 12.0, 2, 2.0, 8.5, 15.0),
            ("outer", 18.0, 1, 9.0, 9.0, 9.0),
            ("far", 30.0, 0, None, None, None),
        ],
    )


def test_iqr_removal_counts(skewed):
    counts_df = outliers.iqr_removal_counts(skewed, ["x", "blank"], [1.5, 2, 3, 6])
    assert_rows_equal(
        counts_df,
        [(k, 10, n, n / 10) for k, n in [(1.5, 3), (2.0, 2), (3.0, 1), (6.0, 0)]],
    )


def test_column_stats(skewed):
    stats_df = profile.column_stats(skewed, ["x", "blank"])
    assert_rows_equal(
        stats_df, [("x", 9, 6.0, 4.0, 2.0, 27.0), ("blank", 0, *[None] * 4)]
    )


def test_null_counts_and_completeness(table):
    df = table("a int, b string", [(1, None), (None, None), (3, "")]).drop("id")
    expected_nulls = [
        ("a", 1, 2, 1 / 3, 100 / 3, 66.667),
        ("b", 2, 1, 2 / 3, 200 / 3, 33.333),
    ]
    assert_rows_equal(profile.nulls_by_col(df), expected_nulls)
    assert_rows_equal(
        profile.column_completeness(df), [("a", 2, 66.667, 1), ("b", 1, 33.333, 2)]
    )


def test_joint_and_pair_histograms(table):
    df = table("x int, y int", [(0, 10), (1, 30), (2, 30), (4, 20), (3, None)])
    cells = [(0, 0, 1), (0, 1, 1), (1, 1, 2)]
    margins = [(0, None, 2), (1, None, 2), (None, 0, 1), (None, 1, 3)]
    assert_rows_equal(
        distributions.joint_histogram(df, "x", "y", 2, margins=True), cells + margins
    )
    diagonal_bins = [("x", 0, 2), ("x", 1, 3), ("y", 0, 1), ("y", 1, 3)]
    assert_rows_equal(
        distributions.pair_histograms(df, ["x", "y"], 2),
        [("x", "y", *cell) for cell in cells]
        + [(c, c, i, i, n) for c, i, n in diagonal_bins],
    )


def test_categorical_histogram_counts_values_in_code_point_order(table):
    histogram_df = distributions.categorical_histogram(
        table("s string", ["b", "", None, "B", "b", "é"]), ["s"]
    )
    assert_rows_equal(
        histogram_df,
        [("s", 0, "", 1), ("s", 1, "B", 1), ("s", 2, "b", 2), ("s", 3, "é", 1)],
    )


def test_sample_selects_lowest_hashes_and_preserves_place_column(table):
    df = table("place string", ["town"] * 6 + ["farm", None])
    lowest_hash_ids = sorted(range(6), key=lambda i: md5(f"7:{i}".encode()).digest())[
        :2
    ]
    sample_df = distributions.sample_by_group(df, "id", ["place"], size=2, seed=7)
    assert_rows_equal(
        sample_df, [*[("town", i, 6) for i in lowest_hash_ids], ("farm", 6, 1)]
    )
    with pytest.raises(ValueError, match="column place"):
        ordering.sort_values(df, ["place"], "id")


def test_infinities_are_binned_separately_and_excluded_from_scaling_stats(table):
    df = table("x double", [1.0, 2.0, 3.0, 10.0, INF, -INF, INF])
    bins = [(-1, -INF, -INF, 1), (0, 1.0, 5.5, 3), (1, 5.5, 10.0, 1), (2, INF, INF, 2)]
    assert_rows_equal(
        distributions.histogram(df, ["x"], 2), [("x", *row) for row in bins]
    )
    assert_rows_equal(
        distributions.histogram(df.filter("id = 5"), ["x"], 2), [("x", *bins[0])]
    )
    joint_df = distributions.joint_histogram(df, "x", "id", 2)
    assert_rows_equal(joint_df, [(0, 0, 3), (1, 1, 1), (2, 1, 2), (-1, 1, 1)])
    standardised = [x / math.sqrt(12.5) for x in (-3, -2, -1, 6, INF, -INF, INF)]
    assert collect_column(scaling.standard_scale(df, ["x"]), "x") == pytest.approx(
        standardised
    )


def test_nan_is_treated_as_missing_when_counting_dropping_and_imputing(table):
    df = table("x double", [1.0, 3.0, math.nan, math.nan, None])
    assert profile.nulls_by_col(df.drop("id")).first().n_present == 2
    assert profile.describe(df, ["x"]).first().n == 2
    assert_rows_equal(profile.nulls_by_row(df), [(0, 0.0, 2), (1, 50.0, 3)])
    assert (
        missing.drop_incomplete(df).count() == missing.drop_sparse_rows(df).count() == 2
    )
    for strategy, fill_value in {"mean": 2, "median": 2, "mode": 1}.items():
        assert collect_column(missing.impute(df, **{strategy: ["x"]}), "x") == [
            1,
            3,
            *[fill_value] * 3,
        ]


def test_crosstab_supports_high_cardinality_in_either_column(spark):
    df = spark.range(10_001).selectExpr("id AS many", "id % 2 AS few")
    for column_pair in ["many", "few"], ["few", "many"]:
        crosstab_df = frequencies.crosstab(df, *column_pair)
        assert crosstab_df.columns == [*column_pair, "n"]
        assert (
            crosstab_df.filter("n = int(many % 2 = few)").count()
            == crosstab_df.count()
            == 20_002
        )


def test_crosstab_supports_both_columns_exceeding_pivot_limit(spark):
    crosstab_df = frequencies.crosstab(
        spark.range(10_001).selectExpr("id AS a", "-id AS b"), "a", "b"
    )
    totals_df = crosstab_df.selectExpr(
        "count(*)", "count_if(n = int(a = -b))", "sum(a + b)", "sum(n)"
    )
    assert totals_df.first() == (10_001**2, 10_001**2, 0, 10_001)


@pytest.mark.usefixtures("any_size")
def test_multi_block_crosstab_emits_each_empty_cell_once(table, monkeypatch):
    monkeypatch.setattr("segmentry.operators.frequencies.LEVELS_PER_BLOCK", 3)
    pairs = [(f"line {i % 3 and i % 29}", i * i % 23 / 2) for i in range(150)]
    row_levels, column_levels = map(set, zip(*pairs, strict=True))
    crosstab_df = frequencies.crosstab(
        table("block string, line double", pairs), "block", "line"
    )
    assert_rows_equal(
        crosstab_df,
        [(a, b, pairs.count((a, b))) for a in row_levels for b in column_levels],
    )


def test_matrix_encoder_encodes_caps_and_scales_using_training_rows(table):
    values = [
        (1.0, "it's", "b"),
        (5.0, None, "a"),
        (INF, "a", "a"),
        (9.0, "new", "new"),
    ]
    df = table("x double, gappy string, full string", values)
    encoder = MatrixEncoder.fit(
        df.filter("id < 3"), ["x", "gappy", "full"], ["gappy", "full"]
    )
    assert_rows_equal(
        encoder.transform(df),
        [
            (0, 0.0, 1.0, 1.0),
            (1, 1.0, 0.0, 0.0),
            (2, 1.0, 0.5, 0.0),
            (3, 2.0, 0.0, -1.0),
        ],
    )
