"""Test the streaming jobs with late, duplicate and out-of-order rows, and across restarts."""

import random
import shutil
from datetime import date
from types import SimpleNamespace

import pytest
from segmentry.plans.properties.acquire_sql import (
    COUNTY_PROPERTIES,
    LATEST_TRANSACTION_PER_PARCEL,
    WITH_SALES,
)
from segmentry.plans.properties.domain import load_feed, load_properties
from segmentry.scratch import create_local_table
from segmentry.sources.tables import SCHEMAS
from segmentry.streaming import latest, monthly, snapshot
from segmentry.streaming.feeds import read_feed
from tests import odd_tables
from tests.support import assert_matches_sql, collect_column, get_physical_plan


@pytest.fixture
def deliver(spark, tmp_path):
    """Stream an edge-case table as four files, with a restart that replays the second batch."""

    def run_stream(table_name, start_query):
        rows = odd_tables.build()[table_name]
        random.Random(1).shuffle(rows)
        for file_indices in (0, 1), (2, 3):
            for i in file_indices:
                odd_tables.write_file(
                    tmp_path / "feed" / f"{i}.parquet", table_name, rows[i::4]
                )
            start_query(
                read_feed(spark, str(tmp_path / "feed"), table_name, files_per_batch=1)
            ).awaitTermination()
            if file_indices == (0, 1):
                # Simulate a crash after the batch is written but before the checkpoint commit.
                commit_files = list(tmp_path.glob("**/progress/commits/*1*"))
                assert commit_files
                for commit_file in commit_files:
                    commit_file.unlink()

    return run_stream


def test_latest_transactions(spark, odd_dir, tmp_path, deliver):
    table = latest.latest_transactions_table(spark, str(tmp_path))
    deliver(
        "predictions_2017",
        lambda feed_df: latest.track_latest_transactions(feed_df, table),
    )
    expected_sql = f"""
        SELECT parcelid, transaction_id, tdate, logerror FROM ({LATEST_TRANSACTION_PER_PARCEL})
    """
    assert table.last_batch() == 3
    assert_matches_sql(table.read(), odd_dir, expected_sql)


def test_monthly_errors_count_each_transaction_once(spark, odd_dir, tmp_path, deliver):
    table = monthly.monthly_error_table(spark, str(tmp_path))
    properties_df = load_properties(spark, odd_dir)
    deliver(
        "predictions_2017",
        lambda feed_df: monthly.track_monthly_errors(feed_df, properties_df, table),
    )
    expected_sql = f"""{WITH_SALES}
        SELECT county, date_trunc('month', tdate)::date AS month_start, count(*) AS n_transactions,
               count(logerror) AS n_errors, avg(logerror) AS mean_logerror,
               stddev_samp(logerror) AS std_logerror, min(logerror) AS min_logerror,
               max(logerror) AS max_logerror
        FROM transactions JOIN {COUNTY_PROPERTIES} USING (parcelid) GROUP BY ALL
    """
    assert_matches_sql(monthly.monthly_error_report(table), odd_dir, expected_sql)
    assert all(
        spark.conf.get(key, None) is None for key in monthly.STATE_STORE_SETTINGS
    )


def test_monthly_errors_read_properties_only_at_startup(spark, odd_dir, tmp_path):
    data_dir = shutil.copytree(odd_dir, tmp_path / "tables")
    (tmp_path / "feed").mkdir()
    table = monthly.monthly_error_table(spark, str(tmp_path))
    feed_df = read_feed(spark, str(tmp_path / "feed"), "predictions_2017")
    properties_df = load_properties(spark, str(data_dir))
    trigger = {"processingTime": "0 seconds"}
    query = monthly.track_monthly_errors(
        feed_df, properties_df, table, trigger, state_partitions=2
    )
    try:
        (data_dir / "properties_2017.parquet").unlink()
        (data_dir / "predictions_2017.parquet").rename(
            tmp_path / "feed" / "all.parquet"
        )
        while table.last_batch() < 0:
            query.processAllAvailable()
    finally:
        query.stop()
    assert not monthly.monthly_error_report(table).isEmpty()


@pytest.mark.usefixtures("any_size")
def test_incremental_snapshot_matches_full_rebuild(spark, odd_dir, tmp_path, deliver):
    table = snapshot.snapshot_table(spark, str(tmp_path))
    properties_df = load_properties(spark, odd_dir)
    deliver(
        "predictions_2017",
        lambda feed_df: snapshot.track_snapshot(feed_df, properties_df, table),
    )
    expected_sql = f"""{WITH_SALES}
        SELECT transaction_id, parcelid, tdate, logerror, fips, regionidzip FROM sales
    """
    assert_matches_sql(snapshot.read_current_snapshot(table), odd_dir, expected_sql)


def test_merge_batches_applies_upserts_and_permanent_deletes(spark, odd_dir, tmp_path):
    table = snapshot.snapshot_table(spark, str(tmp_path))
    properties_df = load_properties(spark, odd_dir)
    previous_batches = []
    for transaction_id, transaction_date, expected_ids in [
        (1, date(2017, 3, 1), [1]),
        (2, date(2017, 3, 1), [1, 2]),
        (2, date(2017, 3, 1), [1, 2]),
        (3, date(2017, 2, 1), [1, 2]),
        (4, date(2017, 4, 1), [4]),
        (5, date(2018, 1, 1), []),
        (6, date(2017, 12, 31), []),
    ]:
        batch_df = create_local_table(
            spark,
            [(transaction_id, 2**33, None, transaction_date)],
            SCHEMAS["predictions_2017"],
        )
        snapshot.merge_batches(table, [*previous_batches, batch_df], properties_df)
        assert (
            collect_column(
                snapshot.read_current_snapshot(table),
                "transaction_id",
                "transaction_id",
            )
            == expected_ids
        )
        previous_batches.append(
            batch_df.filter("raise_error('an earlier batch was read again') IS NULL")
        )


@pytest.mark.usefixtures("as_if_huge")
def test_merge_shuffles_only_batch_and_does_not_rescan_properties(
    spark, odd_dir, tmp_path
):
    table = snapshot.snapshot_table(spark, str(tmp_path))
    parcels_df = snapshot.stage_parcels(table, load_properties(spark, odd_dir))
    assert parcels_df.columns == ["parcelid", "fips", "regionidzip"]

    merged_batches = {}
    spy_table = SimpleNamespace(schema=table.schema, merge=merged_batches.__setitem__)
    snapshot.merge_transactions(
        spy_table, 0, load_feed(spark, odd_dir).filter("id = 1"), parcels_df
    )
    assert get_physical_plan(merged_batches[0]).count("Exchange") == 1
    assert not any("properties_2017" in file for file in merged_batches[0].inputFiles())
