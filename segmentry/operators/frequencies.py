"""Value counts, modes and contingency tables."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.sql_text import as_column, quote
from segmentry.operators.aggregates import group_size, sorted_levels
from segmentry.operators.columns import (
    nan_to_null,
    numeric_columns,
    select_columns,
    with_formulas,
)
from segmentry.operators.duplicates import union_all
from segmentry.operators.filters import filter_not_null
from segmentry.operators.joins import join_inner
from segmentry.operators.ordering import add_row_numbers, top_per_group
from segmentry.operators.reshape import add_column_names, stack_typed, pivot_wider
from segmentry.scratch import materialize, stage
from segmentry.session import get_shuffle_partitions

# Approximate number of levels per block when generating a crosstab's empty cells.
LEVELS_PER_BLOCK = 1024


def value_counts(
    df: DataFrame, column: str, by: Sequence[str] = (), keep_null: bool = False
) -> DataFrame:
    """Return each value's count ``n`` and rank ``place`` (count descending, value ascending)."""
    filtered = filter_not_null(df, by if keep_null else [*by, column])
    counts = filtered.groupBy(*map(quote, [*by, column])).agg(F.expr("count(*) AS n"))
    return add_row_numbers(
        counts, [F.desc("n"), as_column(column).asc_nulls_last()], "place", by
    )


def top_values(
    df: DataFrame, columns: Sequence[str] | None = None, k: int = 10
) -> DataFrame:
    """Return each column's ``k`` most frequent values, including null. Smaller values win ties.

    The result has ``column_name``, ``place``, ``number_value`` for numeric columns, ``text_value``
    for all others, and the count ``n_rows``.
    """
    columns = df.columns if columns is None else columns
    top_k, slots = _top_k_values(df, columns, k, keep_null=True)
    numeric_slots = {
        slots[columns.index(c)] for c in numeric_columns(df) if c in columns
    }
    double_casts = "".join(f"double({slot}), " for slot in sorted(numeric_slots))
    string_casts = "".join(
        f"string({slot}), " for slot in sorted(set(slots) - numeric_slots)
    )
    return add_column_names(top_k, columns).selectExpr(
        "column_name",
        "place",
        f"coalesce({double_casts}double(NULL)) AS number_value",
        f"coalesce({string_casts}string(NULL)) AS text_value",
        "count AS n_rows",
    )


def column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, Any]:
    """Return each column's mode, if any, ignoring null and NaN. The smallest value wins ties."""
    modes, slots = _top_k_values(nan_to_null(df, columns), columns, 1, keep_null=False)
    return {
        columns[row.column_no]: row[slots[row.column_no]] for row in modes.collect()
    }


def crosstab(
    df: DataFrame, row_key: str, column_key: str, wide: bool = False
) -> DataFrame:
    """Return the count ``n`` of each ``row_key`` and ``column_key`` level pair, including zeros.

    Rows with a null in either column are dropped. Both columns may have any cardinality, except in
    ``wide`` format, which pivots on the ``sorted_levels`` of a low-cardinality ``column_key``.
    """
    observed = materialize(group_size(df, [row_key, column_key]))
    if wide:
        counts = pivot_wider(
            observed, row_key, column_key, "n", sorted_levels(observed, column_key)
        )
        return with_formulas(
            counts, {c: f"coalesce({quote(c)}, 0)" for c in counts.columns[1:]}
        )
    n_rows, n_columns = observed.agg(
        *[F.count_distinct(quote(c)) for c in (row_key, column_key)]
    ).first()
    larger_dim, smaller_dim = (
        (row_key, column_key) if n_rows >= n_columns else (column_key, row_key)
    )
    empty_cells = _find_empty_cells(
        select_columns(observed, [larger_dim, smaller_dim]), min(n_rows, n_columns)
    )
    return observed.unionByName(empty_cells.withColumn("n", F.lit(0)))


def _find_empty_cells(observed: DataFrame, n_levels: int) -> DataFrame:
    """Return the combinations of the two columns' levels that are missing from ``observed``.

    The second column's ``n_levels`` levels are hashed into blocks, and missing levels are found per
    crosstab row and block. This generates the empty cells across all tasks without shuffling them.
    """
    n_blocks = n_levels // LEVELS_PER_BLOCK + 1
    n_partitions = get_shuffle_partitions(observed.sparkSession)
    cells = observed.toDF("line", "level").withColumn(
        "block", F.pmod(F.hash("level"), n_blocks)
    )
    blocks = stage(cells.groupBy("block").agg(F.collect_set("level").alias("levels")))
    row_levels = cells.select("line").distinct()
    row_blocks = row_levels.selectExpr(
        "line", f"explode(sequence(0, {n_blocks - 1})) AS block"
    )
    repartitioned = union_all([cells, row_blocks]).repartition(
        n_partitions, "line", "block"
    )
    seen = repartitioned.groupBy("line", "block").agg(
        F.collect_list("level").alias("seen")
    )
    missing_level = F.explode(F.array_except("levels", "seen"))
    return (
        join_inner(seen, blocks, ["block"])
        .select("line", missing_level)
        .toDF(*observed.columns)
    )


def _top_k_values(
    df: DataFrame, columns: Sequence[str], k: int, keep_null: bool
) -> tuple[DataFrame, list[str]]:
    stacked, slots = stack_typed(df, columns, keep_null)
    order = [F.desc("count"), *map(F.asc_nulls_last, stacked.columns[1:])]
    return (
        top_per_group(
            stacked.groupBy(*stacked.columns).count(), ["column_no"], order, k
        ),
        slots,
    )
