"""Tests that operator results are independent of column names and numeric types."""

import pytest

from segmentry.operators import (
    distributions,
    duplicates,
    encoding,
    frequencies,
    inference,
    joins,
    missing,
    outliers,
    profile,
    scaling,
)
from segmentry.operators.segments import Segmenter
from segmentry.session import run_concurrently
from tests.support import assert_rows_equal

OPERATIONS = {
    "describe": lambda df, x, y, g: profile.describe(df, [x, y], [g]).drop(
        "column_name"
    ),
    "impute": lambda df, x, y, g: missing.impute(df, mean=[x], median=[y], mode=[g]),
    "iqr_filter": lambda df, x, y, g: outliers.iqr_filter(df, [x, y], 0.2, [g]),
    "rank_encode": lambda df, x, y, g: encoding.rank_encode(df),
    "scale": lambda df, x, y, g: scaling.minmax_scale_by_group(df, [x, y], [g]),
    "levene": lambda df, x, y, g: inference.levene(df, x, g),
    "spearman": lambda df, x, y, g: inference.corr_test(df, x, y, "spearman", [g]),
    "grid": lambda df, x, y, g: distributions.joint_histogram(
        df, x, y, by=[g], margins=True
    ),
    "crosstab": lambda df, x, y, g: frequencies.crosstab(df, g, y),
    "latest": lambda df, x, y, g: joins.latest_per_key(df, g, y),
    "dedupe": lambda df, x, y, g: duplicates.dedupe_by_key(df, [g], [y]),
    "segment": lambda df, x, y, g: Segmenter(df, [x, y]).fit(2).transform(df),
}


@pytest.mark.parametrize("name", OPERATIONS)
def test_result_is_independent_of_column_names_and_types(spark, name):
    baseline_df = spark.range(60).selectExpr(
        "id * id AS x", "IF(id % 5 = 0, NULL, id % 9 * 15) AS y", "string(id % 4) AS g"
    )
    edge_case_df = baseline_df.selectExpr(
        "CAST(x AS decimal(9)) AS `a.b`", "tinyint(y) AS `order`", "g AS `it's`"
    )
    expected, actual = run_concurrently(
        spark,
        lambda: OPERATIONS[name](baseline_df, *baseline_df.columns).collect(),
        lambda: OPERATIONS[name](edge_case_df, *edge_case_df.columns).collect(),
    )
    assert expected
    assert_rows_equal(actual, expected)
