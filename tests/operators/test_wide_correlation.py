"""Test correlation matrices against pandas and exact arithmetic, and their wide-format output."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from segmentry.operators.correlation import corr_matrix, pivot_correlations
from segmentry.operators.frequencies import crosstab
from segmentry.plans.properties.profiling import correlate_all_property_columns
from segmentry.sources.parquet import read_table
from tests.support import assert_rows_equal, run_sql_to_pandas, get_physical_plan


@pytest.fixture(params=[7, 10_000])
def any_batch_size(spark, request):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", request.param)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def exact_correlation(xs, ys):
    pairs = [(Fraction(x), Fraction(y)) for x, y in zip(xs, ys) if math.isfinite(x + y)]

    def scaled_covariance(i, j):
        sums = [sum(pair[axis] for pair in pairs) for axis in (i, j)]
        return len(pairs) * sum(pair[i] * pair[j] for pair in pairs) - sums[0] * sums[1]

    var_product = scaled_covariance(0, 0) * scaled_covariance(1, 1)
    r = (
        math.copysign(
            math.sqrt(scaled_covariance(0, 1) ** 2 / var_product),
            scaled_covariance(0, 1),
        )
        if var_product
        else None
    )
    return len(pairs), r


@pytest.mark.usefixtures("any_batch_size")
def test_edge_case_columns_match_exact_arithmetic(spark):
    rng = np.random.default_rng(0)
    county = rng.integers(0, 2, 200)
    noise = rng.integers(0, 5, 200).astype(float)
    pdf = pd.DataFrame(
        {
            "block": 6.037e13 + county * 7.4e11 + noise,
            "code": 0.1 + county * 0.6,
            "only here": np.where(county == 0, noise + rng.normal(size=200), np.nan),
            "only.there": np.where(county == 1, rng.normal(size=200) - noise, np.nan),
            "two values": [1.0, 3.0] + [np.nan] * 198,
            "one value": [np.nan] * 199 + [1.0],
            "outlier": [1e15, np.inf, *rng.normal(size=198)],
            "blank": np.nan,
        }
    )
    corr_df = corr_matrix(spark.createDataFrame(pdf).repartition(3))
    expected = [(a, b, *exact_correlation(pdf[a], pdf[b])) for a in pdf for b in pdf]
    assert_rows_equal(corr_df, expected)


def test_all_property_columns_match_pandas(spark, sample_dir, tmp_path):
    corr_pdf = correlate_all_property_columns(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    wide_pdf = read_table(spark, str(tmp_path), "property_correlations").toPandas()
    wide_pdf = wide_pdf.set_index("column_name").astype(float)
    numeric_pdf = run_sql_to_pandas(sample_dir, "FROM properties_2017")[
        wide_pdf.columns
    ].astype(float)
    expected = (numeric_pdf - numeric_pdf.median()).corr()
    assert wide_pdf.shape == (54, 54)
    assert np.allclose(
        wide_pdf.loc[wide_pdf.columns], expected, atol=1e-7, equal_nan=True
    )
    pivoted_pdf = corr_pdf.pivot(index="column_a", columns="column_b", values="r")
    assert np.array_equal(
        pivoted_pdf.loc[wide_pdf.index, wide_pdf.columns], wide_pdf, equal_nan=True
    )
    assert np.array_equal(pivoted_pdf, pivoted_pdf.T, equal_nan=True)


def test_corr_matrix_does_not_explode_input_rows(spark):
    df = spark.range(2000).selectExpr(
        *[f"id * {(-1) ** i} + {i} AS c{i}" for i in range(300)]
    )
    corr_df = corr_matrix(df)
    assert (
        "Generate"
        not in get_physical_plan(corr_df).split("MapInArrow")[1].split("Range")[0]
    )
    assert corr_df.where("n = 2000 AND abs(r) > 1 - 1e-12").count() == 300 * 300


def test_wide_format_has_one_column_per_level(table):
    labels_df = table(
        "a string, b string", [("x", "a"), ("x", "A"), ("y", "1.5"), ("y", None)]
    )
    counts_df = crosstab(labels_df, "a", "b", wide=True)
    assert counts_df.columns == ["a", "1.5", "A_", "a__"]
    assert_rows_equal(counts_df, [("x", 0, 1, 1), ("y", 1, 0, 0)])

    numeric_df = table("x int, flat int", [(5, 1), (3, 1)])
    wide_df = pivot_correlations(corr_matrix(numeric_df), numeric_df.columns)
    assert_rows_equal(
        wide_df,
        [("id", 1.0, -1.0, None), ("x", -1.0, 1.0, None), ("flat", *[None] * 3)],
    )
