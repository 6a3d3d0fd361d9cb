"""Skew-aware joins that keep partitions balanced when the data has hot keys."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentry.functions.sql_text import as_column
from segmentry.operators.columns import select_columns
from segmentry.operators.filters import filter_not_null
from segmentry.operators.skew import HotKeys
from segmentry.scratch import materialize, stage

# Tables up to this size are broadcast even if the session's broadcast threshold is lower.
ALWAYS_BROADCAST_BYTES = 1 << 20


def fits_broadcast(df: DataFrame) -> bool:
    """Check if ``df`` fits the broadcast threshold. Stored and in-memory tables have known sizes."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return int(str(size)) <= max(threshold, ALWAYS_BROADCAST_BYTES)


def join_lookups(
    df: DataFrame, lookups: Iterable[tuple[DataFrame, Sequence[str]]], how: str = "left"
) -> DataFrame:
    """Add the columns of each (lookup table, join keys) pair using a left or inner join.

    Small lookups are broadcast. Larger ones use a shuffle join that the hot keys of ``df``
    bypass, at the cost of an extra scan of the key columns.
    """
    joined, added_cols, has_skew_join = df, [], False
    for lookup, keys in lookups:
        if fits_broadcast(lookup):
            joined = joined.join(F.broadcast(lookup), list(keys), how)
        else:
            hot_keys = HotKeys.find(
                df if set(keys) <= set(df.columns) else joined, keys
            )
            # A skew join reads its input twice, so stage it to stop scans doubling with each join.
            joined = hot_keys.join(
                stage(joined) if hot_keys.count and has_skew_join else joined,
                lookup,
                how,
            )
            has_skew_join = has_skew_join or hot_keys.count > 0
        added_cols += [c for c in lookup.columns if c not in keys]
    return select_columns(joined, [*df.columns, *added_cols])


def join_inner(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join ``df`` to ``lookup`` on ``keys``."""
    return join_lookups(df, [(lookup, keys)], "inner")


def join_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left join the per-group ``summary`` to ``df``. Unmatched rows get nulls.

    Without ``by``, the summary must have one row, whose values are added as literal columns.
    """
    if by:
        return join_lookups(df, [(materialize(summary), by)])
    values = zip(summary.schema, summary.first(), strict=True)
    return df.withColumns(
        {f.name: F.lit(value).cast(f.dataType) for f, value in values}
    )


def join_missing_columns(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join the columns found only in ``right``. ``keys`` must uniquely identify a row."""
    added_cols = [c for c in right.columns if c not in left.columns]
    joined = left.join(select_columns(right, [*keys, *added_cols]), list(keys), "left")
    return select_columns(joined, [*left.columns, *added_cols])


def latest_per_key(events: DataFrame, key: str, time: str) -> DataFrame:
    """Return the latest rows for each key, keeping ties and dropping exact duplicates.

    Rows with a null key or time are ignored.
    """
    valid_events = filter_not_null(events, [key, time])
    hot_keys = HotKeys.find(valid_events, [key])
    latest = _latest_by_window(valid_events.filter(~hot_keys.is_hot), key, time)
    if not hot_keys.count:
        return latest
    return latest.unionByName(
        _latest_by_filter(hot_keys.rows_of(valid_events), key, time)
    )


def join_latest(
    events: DataFrame, entities: DataFrame, key: str, time: str
) -> DataFrame:
    """Inner join the ``latest_per_key`` events to ``entities``. No event is shuffled twice."""
    valid_events = filter_not_null(events, [key, time])
    hot_keys = HotKeys.find(valid_events, [key])
    joined = _latest_by_window(valid_events.filter(~hot_keys.is_hot), key, time).join(
        entities, [key]
    )
    if not hot_keys.count:
        return joined
    hot_latest = _latest_by_filter(hot_keys.rows_of(valid_events), key, time)
    return joined.unionByName(hot_keys.join_in_place(hot_latest, entities, "inner"))


def join_distinct(events: DataFrame, entities: DataFrame, key: str) -> DataFrame:
    """Deduplicate ``events`` and inner join them to ``entities``. No event is shuffled twice."""
    valid_events = filter_not_null(events, [key])
    hot_keys = HotKeys.find(valid_events, [key])
    joined = (
        valid_events.filter(~hot_keys.is_hot)
        .repartition(as_column(key))
        .distinct()
        .join(entities, [key])
    )
    if not hot_keys.count:
        return joined
    return joined.unionByName(
        hot_keys.join_in_place(
            hot_keys.rows_of(valid_events).distinct(), entities, "inner"
        )
    )


def _latest_by_window(events: DataFrame, key: str, time: str) -> DataFrame:
    """Select the latest rows. The window, deduplication and a downstream join share one shuffle."""
    max_time = F.max(as_column(time)).over(Window.partitionBy(as_column(key)))
    with_max_time = events.withColumn("_latest", max_time)
    return (
        with_max_time.filter(as_column(time) == F.col("_latest"))
        .drop("_latest")
        .distinct()
    )


def _latest_by_filter(events: DataFrame, key: str, time: str) -> DataFrame:
    """Drop older rows at the scan with a broadcast semi join, keeping ties spread across tasks."""
    max_times = events.groupBy(as_column(key)).agg(F.max(as_column(time)).alias(time))
    return events.join(F.broadcast(max_times), [key, time], "left_semi").distinct()
