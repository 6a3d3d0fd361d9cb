"""Tests for job output tables, workflow recovery and the CLI."""

import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from segmentry import cli
from segmentry.plans import all_jobs, periods
from segmentry.plans.properties import (
    acquire,
    exploration,
    features,
    modelling,
    profiling,
    selection,
    workflow,
    workflow_sql,
)
from segmentry.plans.tips_sql import TIPS_MEANS_BY_SMOKER
from segmentry.sources.parquet import read_table
from segmentry.sources.versions import get_current_version
from segmentry.streaming.latest import latest_transactions_table
from tests import odd_tables
from tests.support import assert_matches_sql, assert_rows_equal

SPLIT_FOLDERS = ["split=test", "split=train", "split=validate"]
COUNTY_FOLDERS = ["county=Los Angeles", "county=Orange", "county=Ventura"]


@pytest.fixture
def current(spark, tmp_path):
    """Return a function that resolves the directory of an output table's current version."""
    return lambda name: Path(get_current_version(spark, str(tmp_path / name)).path)


@pytest.fixture
def stored(spark, current):
    """Return a function that reads a table or partition as plain Parquet, as external readers do."""
    return lambda name, partition="": spark.read.parquet(
        str(current(name) / partition)
    ).toPandas()


@pytest.fixture
def subfolders(current):
    return lambda name: sorted(
        entry.name for entry in current(name).iterdir() if entry.is_dir()
    )


@pytest.fixture
def run(spark, odd_dir, tmp_path):
    return lambda job: job(spark, odd_dir, str(tmp_path)).toPandas()


@pytest.fixture
def own_tables(odd_dir, tmp_path):
    """Return the path of a per-test copy of the edge-case tables that is safe to modify."""
    return Path(shutil.copytree(odd_dir, tmp_path / "tables"))


def list_parquet_files(directory):
    return sorted(directory.rglob("*.parquet"))


def test_export_is_partitioned_by_county_and_overwritten_on_rerun(
    run, stored, subfolders
):
    first = run(acquire.export_by_county)
    second = run(acquire.export_by_county)
    assert sorted(first.id) == sorted(second.id)
    assert subfolders("county_properties") == COUNTY_FOLDERS
    orange = stored("county_properties", "county=Orange")
    assert set(orange.fips) == {6059} and orange.shape == (
        (first.county == "Orange").sum(),
        59,
    )


def test_snapshots_are_cached_and_refreshed_independently(spark, own_tables, tmp_path):
    def load_snapshot(**options):
        return acquire.get_or_build_sales_snapshot(
            spark, str(own_tables), str(tmp_path), **options
        ).collect()

    all_years = load_snapshot()
    single_year = load_snapshot(year=2017)
    odd_tables.write(own_tables, {})
    assert len(single_year) < len(all_years)
    assert_rows_equal(load_snapshot(), all_years)
    assert load_snapshot(refresh=True) == []
    assert_rows_equal(load_snapshot(year=2017), single_year)


def test_snapshot_profile_writes_top_values_and_missing_counts(run, stored):
    report = run(profiling.profile_property_snapshot).set_index("column_name")
    top_values = stored("snapshot_top_values")
    missing_by_row = stored("snapshot_missing_by_row")
    assert (
        top_values.groupby("column_name").n_rows.max().to_dict()
        == report.top_count.to_dict()
    )
    assert top_values.place.max() == 10
    assert missing_by_row.transaction_id.nunique() == report.n_rows.iloc[0]
    assert missing_by_row.n_missing.sum() == report.n_missing.sum()


def test_pruned_tables_match_reports(spark, odd_dir, run, stored):
    report = run(selection.prune_sparse_properties).set_index("column_name")
    non_null_counts = stored("pruned_properties").count()
    assert non_null_counts.to_dict() == report.n_present_after.dropna().to_dict()
    result = run(selection.single_unit_complete_cases)
    complete_cases = stored("single_unit_complete_cases")
    assert (
        complete_cases.shape
        == complete_cases.dropna().shape
        == (len(result), result.n_kept_columns[0])
    )
    with pytest.raises(ValueError, match="typo"):
        selection.prune_sparse_properties(spark, odd_dir, remove=["typo"])


def test_one_hot_table_has_one_column_per_land_use(run, stored):
    category_counts = run(
        features.one_hot_land_use
    ).propertylandusetypeid.value_counts()
    indicator_sums = (
        stored("properties_one_hot").filter(like="propertylandusetypeid").sum()
    )
    assert indicator_sums.to_dict() == {
        f"propertylandusetypeid_{category:.0f}": n
        for category, n in category_counts.items()
    }


@pytest.mark.parametrize(
    ("job", "name", "key", "target"),
    [
        (
            modelling.prepare_feature_table,
            "pricing_error",
            "transaction_id",
            "logerror",
        ),
        (features.prepare_tax_value_matrix, "tax_value", "id", "taxvaluedollarcnt"),
    ],
)
def test_features_and_target_are_written_separately(
    run, stored, subfolders, job, name, key, target
):
    result = run(job)
    features_df = stored(f"{name}_features")
    target_df = stored(f"{name}_target")
    assert target not in features_df and set(target_df) == {key, "split", target}
    assert (
        subfolders(f"{name}_features") == subfolders(f"{name}_target") == SPLIT_FOLDERS
    )
    joined_df = features_df.merge(target_df, on=[key, "split"])[result.columns]
    assert (
        joined_df.set_index(key).sort_index().equals(result.set_index(key).sort_index())
    )


def test_exploration_tables_are_partitioned_by_split_and_county(
    run, stored, subfolders
):
    result = run(exploration.prepare_exploration_table)
    assert result.finishedsquarefeet12.isna().all()
    assert "finishedsquarefeet12" not in stored("exploration_table")
    assert subfolders("exploration_table") == SPLIT_FOLDERS
    run(exploration.county_outlier_free_train)
    assert subfolders("outlier_free_train") == COUNTY_FOLDERS


def test_period_jobs_quarantine_invalid_lines_and_write_histograms(run, stored):
    lines = run(periods.read_period_files)
    quarantine = stored("period_quarantine")
    n_ok = (lines.status == "ok").sum()
    assert len(stored("period_readings")) == n_ok == len(lines) - len(quarantine)
    statuses = quarantine.set_index("line_text").status
    assert (statuses["1e999,one,a"], statuses["\r\r"]) == ("bad_number", "field_count")

    summary = run(periods.period_summary)
    bins = stored("period_histograms").groupby("segment").n
    assert set(bins.size()) == {5}
    assert bins.sum().to_dict() == summary.set_index("segment").n.to_dict()


def test_workflow_resumes_interrupted_refresh(
    spark, own_tables, tmp_path, current, monkeypatch
):
    def run_workflow(refresh=False):
        return workflow.run_acquire_and_prepare(
            spark, str(own_tables), str(tmp_path / "out"), refresh
        )

    def raise_interrupted(snapshot):
        raise InterruptedError

    run_workflow()
    odd_tables.write(own_tables, odd_tables.build(size=150, seed=8))
    initial_files = list_parquet_files(tmp_path / "out")
    run_workflow()
    assert list_parquet_files(tmp_path / "out") == initial_files

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(workflow, "feature_table", raise_interrupted)
        run_workflow(refresh=True)
    refreshed_files = list_parquet_files(tmp_path / "out" / "snapshot")
    assert_matches_sql(
        run_workflow(), str(own_tables), workflow_sql.RUN_ACQUIRE_AND_PREPARE
    )
    assert list_parquet_files(tmp_path / "out" / "snapshot") == refreshed_files
    for stage in "snapshot", "exploration", "features", "matrix":
        assert not set(list_parquet_files(current(f"out/{stage}"))) & set(initial_files)


def test_workflow_reports_missing_column(spark, own_tables):
    feed_path = own_tables / "predictions_2017.parquet"
    pq.write_table(pq.read_table(feed_path).drop_columns("logerror"), feed_path)
    with pytest.raises(
        ValueError, match="predictions_2017 lacks the columns: logerror"
    ):
        workflow.run_acquire_and_prepare(spark, str(own_tables))


def test_audit_totals_reconcile_with_source_rows(spark, odd_dir, run, stored):
    audit = run(acquire.audit_snapshot_losses)
    totals = stored("snapshot_outcomes").set_index("outcome")
    assert totals.n_transactions.to_dict() == audit.outcome.value_counts().to_dict()
    assert totals.n_deliveries.sum() == len(odd_tables.build()["predictions_2017"])
    assert totals.n_transactions["kept"] == acquire.latest_sales(spark, odd_dir).count()


def test_saved_preprocessing_does_not_require_transactions_table(
    spark, own_tables, tmp_path
):
    expected = modelling.apply_stored_preparation(
        spark, str(own_tables), str(tmp_path)
    ).collect()
    (own_tables / "predictions_2017.parquet").unlink()
    actual = modelling.prepare_tax_roll(
        spark, str(own_tables), str(tmp_path / "preparation")
    )
    assert_rows_equal(actual, expected, tolerance=0)


def test_features_pruned_after_imputation_match_report(run, stored):
    report = run(
        partial(modelling.prune_features_after_imputing, column_share=0.9, row_share=1)
    )
    pruned_df = stored("pruned_features")
    retained_columns = report[report.is_kept]
    assert set(pruned_df.columns) == {
        "transaction_id",
        "split",
        *retained_columns.column_name,
    }
    assert pruned_df.notna().all(axis=None) and retained_columns.n_filled.sum() > 0
    assert (
        pruned_df.groupby("split")
        .size()
        .equals(report.groupby("split").n_rows_after.max())
    )


def test_cli_list_run_and_stream_commands(spark, odd_dir, tmp_path, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_jobs())

    path_args = ["--data", odd_dir, "--output", str(tmp_path)]
    cli.main(["run", "tips_means_by_smoker", *path_args])
    result = read_table(spark, f"{tmp_path}/results", "tips_means_by_smoker")
    assert_matches_sql(result, odd_dir, TIPS_MEANS_BY_SMOKER)

    name = "predictions_2017"
    odd_tables.write_file(
        tmp_path / "feed" / "all.parquet", name, odd_tables.build()[name]
    )
    cli.main(
        ["stream", "latest-transactions", "--feed", str(tmp_path / "feed"), *path_args]
    )
    parcels = (
        latest_transactions_table(spark, str(tmp_path))
        .read()
        .select("parcelid", "tdate")
    )
    assert_rows_equal(parcels, acquire.latest_sale_dates(spark, odd_dir).collect())
