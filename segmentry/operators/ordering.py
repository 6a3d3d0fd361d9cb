"""Distributed sorting, row numbering and ranking that never need a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentry.functions.sql_text import as_column, quote
from segmentry.operators.columns import require_column_absent, select_columns
from segmentry.operators.filters import filter_not_null
from segmentry.operators.joins import join_inner, join_lookups
from segmentry.operators.reshape import stack_numbers
from segmentry.scratch import checkpoint, materialize, stage_partitions

Order = Sequence[Column | str]


def sort_values(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Sort ascending, nulls last and ties broken by ``key``, adding a 1-based ``place`` column."""
    return add_row_numbers(
        df, [*[as_column(c).asc_nulls_last() for c in columns], key], "place"
    )


def head(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows ordered by ``key``."""
    return df.orderBy(as_column(key)).limit(n)


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Order,
    k: int,
    output_column: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``output_column``.

    Spark limits each group to ``k`` rows per partition before the shuffle, but only up to the
    window group limit threshold. A larger ``k`` falls back to distributed row numbering.
    """
    require_column_absent(df, output_column)
    row_number = as_column(output_column)
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered = add_row_numbers(df, order_by, output_column, by)
        return numbered.filter(row_number <= k).withColumn(
            output_column, row_number.cast("int")
        )
    window = Window.partitionBy(*map(quote, by)).orderBy(*map(as_column, order_by))
    return (
        filter_not_null(df, by)
        .withColumn(output_column, F.row_number().over(window))
        .filter(row_number <= k)
    )


def add_row_numbers(
    df: DataFrame, order_by: Order, output_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Number each group's rows from 1 in one shuffle. Only duplicates may tie on ``order_by``."""
    require_column_absent(df, output_column)
    partitioned = _range_partition_with_offsets(df, order_by, by, weight="1")
    return partitioned.selectExpr(
        *map(quote, df.columns),
        f"_earlier + (_serial - _first) + 1 AS {quote(output_column)}",
    )


def average_ranks(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Replace numeric columns with their 1-based rank in the group; ties get the average rank.

    Only distinct values are sorted, so even a heavily skewed value is ranked just once.
    """
    keys = [*by, "column_no"]
    counts = stack_numbers(df, columns, by).groupBy(*map(quote, keys), "value").count()
    window = f"PARTITION BY _range, {', '.join(map(quote, keys))} ORDER BY _serial"
    rank_expr = f"_earlier + sum(count) OVER ({window}) - (count - 1) / 2 AS _rank"
    partitioned = _range_partition_with_offsets(counts, ["value"], keys, weight="count")
    ranks = partitioned.selectExpr(*map(quote, keys), "value", rank_expr)
    column_ranks = zip(
        columns, stage_partitions(ranks, "column_no", len(columns)), strict=True
    )
    lookups = [
        (rank_df.toDF(*by, c, f"_rank{i}"), [*by, c])
        for i, (c, rank_df) in enumerate(column_ranks)
    ]
    cast_df = df.withColumns({c: as_column(c).cast("double") for c in columns})
    ranked = join_lookups(cast_df, lookups)
    ranked = ranked.withColumns({c: F.col(f"_rank{i}") for i, c in enumerate(columns)})
    return select_columns(ranked, df.columns)


def _range_partition_with_offsets(
    df: DataFrame, order_by: Order, by: Sequence[str], weight: str
) -> DataFrame:
    """Sort into range partitions of similar size and add each group's offset per partition.

    ``_range`` is the partition ID and ``_earlier`` is the group's total weight in preceding
    partitions. ``_serial`` is a consecutive row ID within the partition, and ``_first`` is the
    group's first row ID there. Checkpointing keeps both IDs stable across task retries.
    """
    partitioned = checkpoint(
        filter_not_null(df, by)
        .orderBy(*map(as_column, [*by, *order_by]))
        .selectExpr(
            "*",
            "true AS _table",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    group_keys = [*by] or ["_table"]
    partition_stats = partitioned.groupBy(*map(quote, group_keys), "_range").agg(
        F.expr(f"sum({weight}) AS _weight"), F.expr("min(_serial) AS _first")
    )
    window = f"PARTITION BY {', '.join(map(quote, group_keys))} ORDER BY _range"
    offsets = partition_stats.selectExpr(
        "*", f"sum(_weight) OVER ({window}) - _weight AS _earlier"
    )
    return join_inner(partitioned, materialize(offsets), [*group_keys, "_range"])
