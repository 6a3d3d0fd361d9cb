"""Tests for maintaining saved models: copying, extending and applying them to changed data."""

import shutil

import pytest

from segmentry.ml.encoding import (
    MatrixEncodingEstimator,
    OrdinalEncodingEstimator,
    RankEncodingEstimator,
)
from segmentry.ml.storage import load_model, save_model
from segmentry.plans.properties.features import (
    HIGH_CARDINALITY_COLUMNS,
    extend_stored_codes,
)
from segmentry.scratch import MAX_LOCAL_ROWS
from segmentry.sources.parquet import CorruptTableError, read_table
from segmentry.sources.snapshots import get_or_build_snapshot
from segmentry.sources.tables import load_table
from tests.support import assert_rows_equal, collect_column, watching_driver


def test_copied_model_loads_only_with_all_data_files(spark, table, tmp_path):
    df = table("s string", ["b", "c", "a"])
    save_model(
        spark, OrdinalEncodingEstimator(columns=["s"]).fit(df), f"{tmp_path}/model"
    )
    for copy_name, excluded_patterns in {
        "whole": ["*.crc", "_SUCCESS"],
        "partial": ["*.parquet"],
    }.items():
        ignore = shutil.ignore_patterns(*excluded_patterns)
        shutil.copytree(tmp_path / "model", tmp_path / copy_name, ignore=ignore)
    assert collect_column(
        load_model(spark, f"{tmp_path}/whole").transform(df), "s"
    ) == [1, 2, 0]
    with pytest.raises(CorruptTableError, match="table0 has 0 data files"):
        load_model(spark, f"{tmp_path}/partial")


def test_snapshot_with_missing_file_is_rejected_and_rebuilt(spark, tmp_path):
    def build():
        return spark.range(6).selectExpr("id", "id % 2 AS part")

    def get_snapshot():
        return get_or_build_snapshot(
            spark, str(tmp_path), "rows", "six", build, partition_by=["part"]
        )

    original = get_snapshot()
    assert get_snapshot().stamp == original.stamp
    next(tmp_path.rglob("*.parquet")).unlink()
    with pytest.raises(CorruptTableError):
        read_table(spark, str(tmp_path), "rows")
    rebuilt = get_snapshot()
    assert rebuilt.stamp != original.stamp and rebuilt.rows.count() == 6


@pytest.mark.parametrize("coder", [OrdinalEncodingEstimator, RankEncodingEstimator])
def test_encoder_fitted_on_strings_rejects_numeric_input(table, coder):
    model = coder(columns=["s", "n"]).fit(
        table("s string, n int", [("0400", 1), ("400", 2)])
    )
    with pytest.raises(ValueError, match="s is int, but its levels are string"):
        model.transform(table("s int, n int", [(400, 1)]))
    assert_rows_equal(
        model.transform(table("s string, n double", [("400", 2.0)])), [(0, 1, 1)]
    )


@pytest.mark.usefixtures("any_size")
def test_new_categories_are_appended_and_round_trip(table):
    schema = "s string, n bigint, gap int"
    encoder = OrdinalEncodingEstimator(columns=["s", "n", "gap"])
    model = encoder.fit(table(schema, [("m", 5, None), ("c", 7, None)]))
    new_df = table(
        schema, [("z", 7, 3), ("a", 5, None), ("m", None, 3), ("a", 5, 1), (None, 7, 1)]
    )
    extended_model = model.extended(new_df).extended(new_df.limit(0))
    encoded_df = extended_model.transform(new_df)
    expected = [(0, 3, 1, 1), (1, 2, 0, -1), (2, 1, -1, 1), (3, 2, 0, 0), (4, -1, 1, 0)]
    assert_rows_equal(encoded_df, expected)
    assert_rows_equal(extended_model.decode(encoded_df), new_df.collect())
    assert collect_column(model.decode(encoded_df), "s") == [
        None,
        None,
        "m",
        None,
        None,
    ]


def test_large_codebook_is_extended_without_collecting_to_driver(spark):
    half_count = 5 * MAX_LOCAL_ROWS
    df = spark.range(2 * half_count).selectExpr("id AS n")
    with watching_driver() as collected_row_counts:
        model = OrdinalEncodingEstimator(
            columns=["n"], fit_on="n % 2 = 1", suffix="_code"
        ).fit(df)
        encoded_df = model.extended(df).transform(df)
        assert (
            encoded_df.filter(
                f"n_code = n div 2 + IF(n % 2 = 1, 0, {half_count})"
            ).count()
            == 2 * half_count
        )
    assert max(collected_row_counts) <= MAX_LOCAL_ROWS + 1


def test_codes_remain_stable_after_run_on_another_tax_roll(
    spark, odd_dir, sample_dir, tmp_path
):
    first_run_df = extend_stored_codes(spark, odd_dir, str(tmp_path))
    extend_stored_codes(spark, sample_dir, str(tmp_path))
    decoded_df = load_model(spark, f"{tmp_path}/code_book").decode(first_run_df)
    tax_roll_df = load_table(spark, odd_dir, "properties_2017").select(
        "id", *HIGH_CARDINALITY_COLUMNS
    )
    assert_rows_equal(decoded_df.select(tax_roll_df.columns), tax_roll_df.collect())


def test_coverage_counts_missing_unseen_and_out_of_range_values(table):
    schema = "s string, x double, never double"
    infinity = float("inf")
    encoder = MatrixEncodingEstimator(features=["s", "x", "never"], categories=["s"])
    model = encoder.fit(table(schema, [("a", 1.0, None), (None, 3.0, infinity)]))
    categories = ["a", "b", "b", None, "a", "a"]
    numbers = [1.0, 3.0, 0.5, infinity, 4.0, float("nan")]
    new_df = table(schema, zip(categories, numbers, [2.0, None] * 3, strict=True))
    expected = [("s", 6, 1, 2, 0, 0), ("x", 6, 1, 0, 1, 2), ("never", 6, 3, 3, 0, 0)]
    assert_rows_equal(model.coverage(new_df), expected)
