"""Tests that fit each pipeline stage on handcrafted rows and apply it to new data."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.linalg import SparseVector

from segmentry.ml.cleaning import (
    ColumnPruner,
    MissingValueImputer,
    OutlierPruner,
    RowPruner,
    RowPrunerModel,
    Splitter,
)
from segmentry.ml.encoding import (
    ColumnScaler,
    MatrixEncodingEstimator,
    OrdinalEncodingEstimator,
    RankEncodingEstimator,
    OneHotEncodingEstimator,
)
from segmentry.ml.storage import load_model, save_model, get_stage
from segmentry.scratch import MAX_LOCAL_ROWS
from tests.odd_tables import TEXTS
from tests.support import assert_rows_equal, collect_column, watching_driver


@pytest.fixture
def reloaded(spark, tmp_path):
    """Return a function that fits an estimator, then saves and reloads its model."""

    def fit_and_reload(estimator, df):
        save_model(spark, estimator.fit(df), str(tmp_path))
        return load_model(spark, str(tmp_path))

    return fit_and_reload


def test_params_are_validated_and_can_be_overridden(table):
    with pytest.raises(TypeError, match="needs the settings: seed"):
        Splitter(key="id")
    with pytest.raises(AttributeError, match="typo"):
        ColumnPruner(typo=1)
    df = table("x int", [1, None, None])
    pruner = ColumnPruner()
    assert pruner.fit(df).transform(df).columns == ["id"]
    assert pruner.fit(df, {pruner.share: 0.3}).transform(df).columns == ["id", "x"]
    assert "least share of the rows" in pruner.explainParams()


def test_pruning_new_rows_uses_columns_selected_at_fit_time(table, reloaded):
    schema = "a int, b double, rare int"
    train_df = table(schema, [(1, 1.0, None), (2, 2.0, None), (3, None, 3)])
    model = reloaded(
        Pipeline(stages=[ColumnPruner(), RowPruner(share=0.5, ignore=["id"])]), train_df
    )
    new_df = table(
        f"{schema}, extra int", [(None, 1.0, 1, None), (None, math.nan, 1, 1)]
    )
    assert_rows_equal(model.transform(new_df), [(0, None, 1.0, None)])
    flagged_df = model.transform(
        new_df, {get_stage(model, RowPrunerModel).mark_only: True}
    )
    assert_rows_equal(
        flagged_df.select("id", "n_present", "is_kept"), [(0, 1, True), (1, 0, False)]
    )


@pytest.mark.usefixtures("any_size")
def test_outlier_pruner_applies_saved_group_bounds_to_new_rows(table, reloaded):
    schema = "zip string, x int, `y.z` double"
    train_rows = [
        (name, i * step, i / 2)
        for name, step in {"a": 1, "b": 100}.items()
        for i in range(5)
    ]
    model = reloaded(
        OutlierPruner(columns=["x", "y.z"], k=1, by=["zip"]), table(schema, train_rows)
    )
    expected_outliers = {
        ("a", 5, -0.5): [],
        ("a", 6, -0.6): ["x", "y.z"],
        ("b", 6, math.inf): ["y.z"],
        ("b", -101, None): ["x"],
        ("b", None, math.nan): [],
        ("unseen", 999, 9.0): [],
        (None, 999, 9.0): [],
    }
    new_df = table(schema, expected_outliers)
    flagged_df = model.transform(new_df, {model.mark_only: True})
    assert collect_column(flagged_df, "outlying") == list(expected_outliers.values())
    assert collect_column(inliers_df := model.transform(new_df), "id") == [0, 4, 5, 6]
    assert inliers_df.columns == new_df.columns


def test_global_outlier_bounds_respect_fit_on_filter(table, reloaded):
    df = table("x int", [0, 1, 2, 3, 4, 5, 6, 600, 700, 800])
    model = reloaded(OutlierPruner(columns=["x"], k=1, fit_on="id < 5"), df)
    assert collect_column(model.transform(df), "x") == [0, 1, 2, 3, 4, 5]


@pytest.mark.parametrize(
    ("method", "scaled"), [("minmax", [2, 1]), ("standard", [3, 1])]
)
def test_scaler_applies_saved_group_statistics_to_new_rows(
    table, reloaded, method, scaled
):
    train_df = table("zip int, x int", [(1, 2), (1, 6), (2, 9), (None, 1)])
    model = reloaded(
        ColumnScaler(columns=["x"], method=method, by=["zip"], suffix="_z"), train_df
    )
    new_df = table("zip int, x int", [(1, 10), (2, 10), (3, 10), (None, 10)])
    assert collect_column(model.transform(new_df), "x_z") == [*scaled, None, None]


def test_high_cardinality_group_statistics_are_not_collected_to_driver(spark, reloaded):
    n_groups = 3 * MAX_LOCAL_ROWS
    value_expr = "id div 6 + IF(id % 6 = 5, 1000, id % 6) AS x"
    df = spark.range(6 * n_groups).selectExpr("id", "id div 6 AS zip", value_expr)
    stages = [
        OutlierPruner(columns=["x"], by=["zip"]),
        ColumnScaler(columns=["x"], by=["zip"]),
    ]
    with watching_driver() as collected_row_counts:
        scaled_df = reloaded(Pipeline(stages=stages), df).transform(df)
        assert (
            scaled_df.count()
            == scaled_df.filter("x = id % 6 / 4").count()
            == 5 * n_groups
        )
    assert max(collected_row_counts) <= MAX_LOCAL_ROWS + 1


def test_fill_values_preserve_types_after_reload(table, reloaded):
    schema = (
        "x int, `y.z` double, day date, price decimal(20,2), big bigint, blank string"
    )
    mode_values = date(2017, 1, 2), Decimal("0.10"), 2**63 - 1, None
    train_df = table(
        schema,
        [(1, math.inf, *mode_values), (4, 0.0, *mode_values), (90, 0.0, *mode_values)],
    )
    mode_columns = ["day", "price", "big", "blank"]
    model = reloaded(
        MissingValueImputer(
            median=["x"], mean=["y.z"], mode=mode_columns, fit_on="id < 2"
        ),
        train_df,
    )
    missing_df = table(schema, [(None, math.nan, None, None, None, None)] * 2)
    assert_rows_equal(
        model.transform(missing_df),
        [(i, 2.5, math.inf, *mode_values) for i in range(2)],
    )
    partially_imputed_df = model.transform(missing_df, {model.where: "id = 0"})
    assert_rows_equal(
        partially_imputed_df, [(0, 2.5, math.inf, *mode_values), (1, *[None] * 6)]
    )


@pytest.mark.parametrize(
    "learner",
    [
        MissingValueImputer(mode=["gone"]),
        RankEncodingEstimator(columns=["gone"]),
        ColumnScaler(columns=["gone"]),
        ColumnScaler(columns=["gone"], by=["x"]),
        OutlierPruner(columns=["gone"]),
    ],
    ids=lambda estimator: type(estimator).__name__,
)
def test_missing_column_raises_unless_skip_absent_is_set(table, learner):
    df = table("x int", [1])
    with pytest.raises(ValueError, match="lacks the columns: gone"):
        learner.fit(df)
    assert learner.fit(df, {learner.skip_absent: True}).transform(df).collect() == [
        (0, 1)
    ]


@pytest.mark.usefixtures("any_size")
def test_saved_ordinal_encoder_distinguishes_edge_case_strings(table, reloaded):
    categories = sorted({*TEXTS, "${spark.app.name}", "é", "é", "￿", "😀"} - {None})
    model = reloaded(
        OrdinalEncodingEstimator(columns=["s"], suffix="_code"),
        table("s string", categories[::-1]),
    )
    encoded_df = model.transform(table("s string", [*categories, None, "unseen"]))
    assert collect_column(encoded_df, "s_code") == [*range(len(categories)), -1, -1]


@pytest.mark.usefixtures("any_size")
def test_unseen_values_are_ranked_against_training_values(table, reloaded):
    train_df = table("x int, s string", [(10, "b"), (20, "d"), (20, "d"), (40, None)])
    new_rows = [
        (5, "a"),
        (10, "b"),
        (15, "c"),
        (17, "c"),
        (40, "d"),
        (99, "z"),
        (None, None),
    ]
    model = reloaded(RankEncodingEstimator(columns=["x", "s"]), train_df)
    ranked_df = model.transform(table("x int, s string", new_rows))
    assert collect_column(ranked_df, "x") == [0, 0, 1, 1, 2, 3, -1]
    assert collect_column(ranked_df, "s") == [0, 0, 1, 1, 1, 2, -1]


@pytest.mark.usefixtures("any_size")
def test_one_hot_encodes_null_and_unseen_values_as_zeros(table, reloaded):
    schema = "n int, blank int, s string"
    train_df = table(schema, [(10, None, "b"), (9, None, ""), (10, None, "B")])
    model = reloaded(
        OneHotEncodingEstimator(columns=["n", "blank", "s"], vector="features"),
        train_df,
    )
    encoded_df = model.transform(
        table(schema, [(10, 1, "b"), (None, None, ""), (7, None, "new")])
    )
    active_indices = [[1, 4], [2], []]
    assert (
        collect_column(encoded_df, "positions") == active_indices
        and collect_column(encoded_df, "n_positions") == [5] * 3
    )
    assert collect_column(encoded_df, "features") == [
        SparseVector(5, indices, [1] * len(indices)) for indices in active_indices
    ]


def test_stages_compose_and_persist_with_mllib_stages(table, reloaded):
    df = table("s string, label double", [("x", 0.0), ("y", 1.0), ("z", 0.0)] * 5)
    pipeline = Pipeline(
        stages=[OneHotEncodingEstimator(columns=["s"], vector="features"), NaiveBayes()]
    )
    assert reloaded(pipeline, df).transform(df).filter("prediction != label").isEmpty()


def test_scaler_and_matrix_encoder_respect_fit_on_filter(table, reloaded):
    df = table("x double, zip int", [(1.0, 7), (5.0, None), (math.inf, 3), (9.0, 5)])
    scaler = ColumnScaler(
        columns=["x"], method="standard", suffix="_z", fit_on="id < 3"
    )
    assert collect_column(reloaded(scaler, df).transform(df), "x_z") == [
        -1,
        1,
        math.inf,
        3,
    ]
    encoder = MatrixEncodingEstimator(
        features=["x", "zip"], categories=["zip"], fit_on="id < 3"
    )
    expected = [(0, 0.0, 1.0), (1, 1.0, 0.0), (2, 1.0, 0.5), (3, 2.0, 0.0)]
    assert_rows_equal(reloaded(encoder, df).transform(df), expected)
