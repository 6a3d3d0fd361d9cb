"""Maintain the study year's sales snapshot incrementally instead of rebuilding it."""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from segmentry.operators.columns import conform_to_schema, select_columns
from segmentry.operators.joins import join_latest, latest_per_key
from segmentry.plans.properties.acquire import (
    feed_to_transactions,
    filter_geocoded_properties,
)
from segmentry.plans.properties.domain import STUDY_YEAR
from segmentry.scratch import stage_bucketed
from segmentry.session import get_shuffle_partitions
from segmentry.sources.merged_table import MergedTable
from segmentry.streaming.feeds import AVAILABLE_NOW_TRIGGER

SALE_SCHEMA = "transaction_id bigint, parcelid bigint, tdate date, logerror double"
FIRST_DAY = date(STUDY_YEAR, 1, 1)
LAST_DAY = date(STUDY_YEAR, 12, 31)


def snapshot_table(
    spark: SparkSession,
    base_dir: str,
    property_schema: str = "fips bigint, regionidzip bigint",
) -> MergedTable:
    """Return the sales snapshot table, including the property columns in ``property_schema``."""
    schema = f"{SALE_SCHEMA}, {property_schema}"
    keep_latest = partial(latest_per_key, key="parcelid", time="tdate")
    return MergedTable(spark, f"{base_dir}/merged_snapshot", schema, keep_latest)


def stage_parcels(table: MergedTable, properties: DataFrame) -> DataFrame:
    """Stage geocoded parcels with only the table's columns, bucketed so merges never shuffle them."""
    geocoded_df = filter_geocoded_properties(properties)
    required_cols = [
        c for c in StructType.fromDDL(table.schema).names if c in geocoded_df.columns
    ]
    n_buckets = get_shuffle_partitions(table.spark)
    return stage_bucketed(
        select_columns(geocoded_df, required_cols), "parcelid", n_buckets
    )


def merge_transactions(
    table: MergedTable, batch_id: int, batch_df: DataFrame, parcels: DataFrame
) -> None:
    """Merge a batch: a newer sale replaces a parcel's rows, and a same-day sale is appended.

    A sale after the study year deletes the parcel's rows. It leaves a tombstone with only the
    parcel ID and date, which also suppresses late-arriving sales from the study year.
    ``parcels`` is the output of ``stage_parcels``.
    """
    transactions = feed_to_transactions(batch_df).filter(F.col("tdate") >= FIRST_DAY)
    sales = conform_to_schema(
        join_latest(transactions, parcels, "parcelid", "tdate"), table.schema
    )
    in_study_year = sales.tdate <= LAST_DAY
    value_cols = [c for c in sales.columns if c not in ("parcelid", "tdate")]
    changes_df = sales.withColumns(
        {c: F.when(in_study_year, sales[c]) for c in value_cols}
    )
    table.merge(batch_id, changes_df)


def merge_batches(
    table: MergedTable, batches: Iterable[DataFrame], properties: DataFrame
) -> None:
    """Merge a sequence of batches, skipping those that are already committed."""
    last_batch_id = table.last_batch()
    parcels = stage_parcels(table, properties)
    for batch_id, batch_df in enumerate(batches):
        if batch_id > last_batch_id:
            merge_transactions(table, batch_id, batch_df, parcels)


def track_snapshot(
    stream_df: DataFrame,
    properties: DataFrame,
    table: MergedTable,
    trigger: Mapping[str, Any] = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a query that merges each micro-batch into the snapshot.

    The query assigns its own batch IDs, so it needs a dedicated table. The properties are read once
    at startup.
    """
    parcels = stage_parcels(table, properties)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_transactions(table, batch_id, batch_df, parcels)

    writer = stream_df.writeStream.foreachBatch(merge_batch).trigger(**trigger)
    return writer.start(checkpointLocation=f"{table.path}/progress")


def read_current_snapshot(table: MergedTable) -> DataFrame:
    """Read the sales as of the last committed merge, excluding tombstones."""
    return table.read().filter(F.col("tdate") <= LAST_DAY)
