"""Track each parcel's latest transaction, tolerating late, duplicate and out-of-order records."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from segmentry.operators.duplicates import dedupe_by_key
from segmentry.plans.properties.acquire import feed_to_transactions
from segmentry.sources.merged_table import MergedTable
from segmentry.streaming.feeds import AVAILABLE_NOW_TRIGGER

SCHEMA = "parcelid bigint, transaction_id bigint, tdate date, logerror double"


def latest_transactions_table(spark: SparkSession, base_dir: str) -> MergedTable:
    """Return the table of latest transactions, with one row per parcel."""
    return MergedTable(spark, f"{base_dir}/latest_transactions", SCHEMA, _latest)


def track_latest_transactions(
    stream_df: DataFrame,
    table: MergedTable,
    trigger: Mapping[str, Any] = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a query that upserts each parcel's latest transaction, breaking ties by highest ID.

    The table is the only state. Taking a maximum is unaffected by ordering and duplicates, so no
    watermark is needed and late data is never dropped.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, _latest(batch_df))

    writer = (
        feed_to_transactions(stream_df)
        .writeStream.foreachBatch(upsert_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=f"{table.path}/progress")


def _latest(transactions: DataFrame) -> DataFrame:
    return dedupe_by_key(
        transactions, ["parcelid"], ["tdate", "transaction_id"], last=True
    )
