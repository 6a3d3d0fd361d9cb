"""Running statistics of the pricing error per county and month of sale."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from segmentry.operators.aggregates import (
    aggregate,
    pooled_mean_expr,
    sum_squares_between_expr,
)
from segmentry.plans.properties.acquire import feed_to_transactions
from segmentry.plans.properties.domain import filter_known_counties
from segmentry.scratch import stage_bucketed
from segmentry.session import get_shuffle_partitions
from segmentry.sources.merged_table import MergedTable
from segmentry.streaming.feeds import AVAILABLE_NOW_TRIGGER

SCHEMA = """
    county string, month_start date, n_transactions bigint, n_errors bigint, mean double,
    squares double, low double, high double
"""

# Duplicates can arrive at any time, so deduplication state never expires. RocksDB keeps it off-heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_GROUP_KEYS = ["county", "month_start"]


def monthly_error_table(spark: SparkSession, base_dir: str) -> MergedTable:
    """Return the table of error moments per county and month.

    ``squares`` is the sum of squared deviations from the mean.
    """
    return MergedTable(
        spark, f"{base_dir}/monthly_county_error", SCHEMA, _merge_moments
    )


def track_monthly_errors(
    stream_df: DataFrame,
    properties: DataFrame,
    table: MergedTable,
    trigger: Mapping[str, Any] = AVAILABLE_NOW_TRIGGER,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that adds each transaction exactly once to the moments of its county and month.

    The properties are read once at startup into a parcel-to-county lookup table bucketed on the
    join key. Each batch is pre-aggregated by parcel and month before the join, so frequently traded
    parcels do not cause skew. ``state_partitions`` defaults to the session's shuffle partitions and
    cannot change after the first run, so size it for the stream's eventual volume.
    """
    spark = stream_df.sparkSession
    n_partitions = state_partitions or get_shuffle_partitions(spark)
    parcel_counties = filter_known_counties(properties).select("parcelid", "county")
    county_lookup = stage_bucketed(parcel_counties, "parcelid", n_partitions)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        parcel_moments = _compute_moments(batch_df, ["parcelid", "month_start"])
        table.merge(
            batch_id, _merge_moments(parcel_moments.join(county_lookup, "parcelid"))
        )

    errors = feed_to_transactions(stream_df).selectExpr(
        "transaction_id", "parcelid", "trunc(tdate, 'month') AS month_start", "logerror"
    )
    writer = _deduplicate_transactions(errors).writeStream.foreachBatch(merge_batch)
    settings = {
        name: spark.conf.get(name, value)
        for name, value in STATE_STORE_SETTINGS.items()
    }
    settings["spark.sql.shuffle.partitions"] = str(n_partitions)
    with _temporary_conf(spark, settings):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{table.path}/progress"
        )


def monthly_error_report(table: MergedTable) -> DataFrame:
    """Return counts and the error's mean, sample stddev, min and max as of the last batch."""
    return table.read().selectExpr(
        *_GROUP_KEYS,
        "n_transactions",
        "n_errors",
        "mean AS mean_logerror",
        "IF(n_errors > 1, sqrt(squares / (n_errors - 1)), NULL) AS std_logerror",
        "low AS min_logerror",
        "high AS max_logerror",
    )


def _deduplicate_transactions(stream_df: DataFrame) -> DataFrame:
    """Emit each transaction once, in the batch where it first appears, keeping only IDs in state.

    ``dropDuplicates`` shuffles all duplicates of an ID to one task, so each Arrow batch is
    deduplicated locally first.
    """

    def deduplicate_locally(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["transaction_id"], return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_locally, stream_df.schema).dropDuplicates(
        ["transaction_id"]
    )


def _compute_moments(transactions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    agg_exprs = [
        "count(*) AS n_transactions",
        "count(logerror) AS n_errors",
        "avg(logerror) AS mean",
        "count(logerror) * var_pop(logerror) AS squares",
        "min(logerror) AS low",
        "max(logerror) AS high",
    ]
    return aggregate(transactions, group_cols, agg_exprs)


def _merge_moments(moments: DataFrame) -> DataFrame:
    sum_squares_expr = f"sum(squares) + {sum_squares_between_expr('n_errors', 'mean')}"
    agg_exprs = [
        "sum(n_transactions) AS n_transactions",
        "sum(n_errors) AS n_errors",
        f"{pooled_mean_expr('n_errors', 'mean')} AS mean",
        f"IF(min(low) = max(high), 0D, {sum_squares_expr}) AS squares",
        "min(low) AS low",
        "max(high) AS high",
    ]
    return aggregate(moments, _GROUP_KEYS, agg_exprs)


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config, which a streaming query copies when it starts."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
