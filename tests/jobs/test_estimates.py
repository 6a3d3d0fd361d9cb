"""Check jobs whose results may vary within documented bounds against exact counts."""

import math

import pytest

from segmentry.plans.properties import features, profiling
from segmentry.plans.properties.acquire_sql import MEASURE_COLUMNS
from tests.support import run_sql_to_pandas


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def properties(data_dir):
    return run_sql_to_pandas(data_dir, "FROM properties_2017")


def assert_near_rank(estimate, values, probability):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_approx_quartiles(spark, data_dir, properties):
    rows = profiling.approx_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (c, pct) for c in MEASURE_COLUMNS for pct in (25, 50, 75)
    )
    for column, pct, n, estimate in rows:
        assert n == properties[column].count() and (estimate is None) == (n == 0)
        if n:
            assert_near_rank(estimate, properties[column].dropna(), pct / 100)


def test_approx_distinct_counts(spark, data_dir, properties):
    rows = profiling.approx_distinct_counts(spark, data_dir).collect()
    assert sorted(row.column_name for row in rows) == sorted(properties)
    for column, n_present, estimate in rows:
        exact = properties[column].nunique(dropna=False)
        assert n_present == properties[column].count()
        assert abs(estimate - exact) <= math.ceil(0.05 * exact)


def test_approx_frequent_values(spark, data_dir):
    result = profiling.approx_frequent_values(spark, data_dir).toPandas()
    for table, column in [
        ("predictions_2017", "parcelid"),
        ("properties_2017", "regionidzip"),
        ("properties_2017", "propertycountylandusecode"),
        ("properties_2017", "propertyzoningdesc"),
    ]:
        counts = run_sql_to_pandas(
            data_dir, f"SELECT {column}::varchar AS text FROM {table}"
        ).text.value_counts()
        n = counts.sum()
        reported = result[result.column_name == column].set_index("value_text")
        assert set(counts.index[counts >= 0.01 * n]) <= set(reported.index)
        assert set(reported.index) <= set(counts.index[counts >= 0.005 * n])
        assert (reported.n_present == n).all()
        assert (abs(reported.n_estimate - counts[reported.index]) <= 0.005 * n).all()


def test_approx_outlier_fences(spark, data_dir, properties):
    rows = profiling.approx_outlier_fences(spark, data_dir).collect()
    zip_groups = properties.groupby("regionidzip")
    assert (
        len(rows)
        == (zip_groups[profiling.SIZE_AND_VALUE_COLUMNS].count() > 0).to_numpy().sum()
    )
    for zip_code, column, n, q1, q3, lower, upper, n_outliers in rows:
        values = zip_groups[column].get_group(zip_code).dropna()
        assert_near_rank(q1, values, 0.25)
        assert_near_rank(q3, values, 0.75)
        assert (n, lower, upper) == (
            len(values),
            q1 - 6 * (q3 - q1),
            q3 + 6 * (q3 - q1),
        )
        assert n_outliers == ((values < lower) | (values > upper)).sum()


def test_exact_split_sizes(spark, data_dir, properties):
    result = features.exact_size_split(spark, data_dir).toPandas()
    n_test = math.ceil(len(properties) / 5)
    assert sorted(result.id) == sorted(properties.id)
    assert (result.split == "test").sum() == n_test
    assert (result.split == "validate").sum() == math.ceil(
        3 * (len(properties) - n_test) / 10
    )
