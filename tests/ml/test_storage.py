"""Tests for model persistence: large models, interrupted saves and parity after reloading."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from segmentry.ml.cleaning import Projection
from segmentry.ml.encoding import (
    MatrixEncodingEstimator,
    OrdinalEncodingEstimator,
    OrdinalCoderModel,
    OneHotEncodingEstimator,
)
from segmentry.ml.storage import load_model, save_model
from segmentry.operators.segments import Segmentation, Segmenter
from segmentry.plans.properties import exploration
from segmentry.plans.properties.acquire import acquire_property_snapshot, sales_history
from segmentry.scratch import MAX_LOCAL_ROWS, stage
from segmentry.sources.parquet import read_table
from segmentry.sources.versions import MANIFEST_FILENAME
from tests.support import assert_rows_equal, collect_column, watching_driver


def test_million_categories_are_not_collected_to_driver(spark, tmp_path):
    num_categories = 1_000_000
    # A third of the rows share the last category.
    df = spark.range(num_categories * 3 // 2).selectExpr(
        "id",
        f"least(id, {num_categories - 1}) AS place",
        "concat('v', 10000000 + place) AS s",
    )
    stages = [
        OneHotEncodingEstimator(columns=["s"]),
        MatrixEncodingEstimator(features=["s"], categories=["s"]),
    ]
    with watching_driver() as collected_row_counts:
        save_model(
            spark,
            PipelineModel([estimator.fit(df) for estimator in stages]),
            str(tmp_path),
        )
        encoded_df = load_model(spark, str(tmp_path)).transform(df)
        matches_expected = (
            f"positions = array(place) AND s = place / {num_categories - 1}"
        )
        assert (
            encoded_df.filter(
                f"{matches_expected} AND n_positions = {num_categories}"
            ).count()
            == num_categories * 3 // 2
        )
    assert max(collected_row_counts) <= MAX_LOCAL_ROWS + 1
    assert max(file.stat().st_size for file in tmp_path.rglob("metadata/part-*")) < 1000


def test_interrupted_save_leaves_previous_model_usable(spark, table, tmp_path):
    model_dir = str(tmp_path)
    df = table("s string", ["b", "c", "a"])
    with pytest.raises(FileNotFoundError):
        load_model(spark, model_dir)
    save_model(
        spark,
        OrdinalEncodingEstimator(columns=["s"], fit_on="id < 2").fit(df),
        model_dir,
    )
    previous_model = load_model(spark, model_dir)

    failing_df = df.selectExpr("s", "id AS _code").filter(
        F.raise_error("stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        save_model(
            spark,
            PipelineModel([Projection(), OrdinalCoderModel({"s": failing_df})]),
            model_dir,
        )
    assert collect_column(load_model(spark, model_dir).transform(df), "s") == [0, 1, -1]

    save_model(spark, OrdinalEncodingEstimator(columns=["s"]).fit(df), model_dir)
    assert collect_column(load_model(spark, model_dir).transform(df), "s") == [1, 2, 0]
    assert collect_column(previous_model.transform(df), "s") == [0, 1, -1]
    with pytest.raises(FileExistsError):
        previous_model.save(model_dir)


def test_load_skips_partially_written_segmentation(spark, table, tmp_path):
    segmenter = Segmenter(table("x int", [0, 1, 5]), ["x"])
    for k in 1, 2:
        segmenter.fit(k).save(spark, str(tmp_path))
    (tmp_path / "v2" / MANIFEST_FILENAME).write_text('{"scales": {"x')
    (tmp_path / "v2" / f".{MANIFEST_FILENAME}.crc").unlink()
    assert len(Segmentation.load(spark, str(tmp_path)).centres) == 1


def test_sales_history_cleaning_matches_exploration_table(spark, sample_dir, tmp_path):
    history_df = exploration.prepare_sales_history(spark, sample_dir, str(tmp_path))
    valid_df = read_table(spark, str(tmp_path), "sales_history")
    quarantined_df = read_table(spark, str(tmp_path), "sales_history_quarantine")
    assert 0 < quarantined_df.count() == history_df.count() - valid_df.count()
    audit_columns = ["transaction_id", "n_present"]
    assert_rows_equal(
        quarantined_df.select(audit_columns),
        history_df.filter("NOT is_kept").select(audit_columns).collect(),
    )

    snapshot_df = stage(acquire_property_snapshot(spark, sample_dir))
    exploration_df = exploration.exploration_table(snapshot_df).drop("split")
    assert sorted(valid_df.columns) == sorted(exploration_df.columns)
    assert set(exploration_df.select(valid_df.columns).collect()) < set(
        valid_df.collect()
    )

    model = load_model(spark, f"{tmp_path}/exploration_model")
    subset_filter = "transaction_id % 9 = 0"
    subset_df = exploration.clean_and_flag_sales(
        sales_history(spark, sample_dir).filter(subset_filter), model
    )
    assert_rows_equal(
        subset_df.select(history_df.columns),
        history_df.filter(subset_filter).collect(),
        tolerance=0,
    )
