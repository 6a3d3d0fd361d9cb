"""Reshape tables to long format so that one aggregation can process many columns or segments.

Unpivoted rows identify their source column by its index, ``column_no``, which is much cheaper to
group and join on than a string. ``add_column_names`` restores the names after aggregation.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segmentry.functions.sql_text import quote, text
from segmentry.operators.columns import make_unique_names
from segmentry.operators.filters import filter_not_null
from segmentry.scratch import create_local_table


def stack_values(
    df: DataFrame, exprs: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot SQL expressions of the same type into ``by``, ``column_no`` and ``value``."""
    if not exprs:
        raise ValueError("There are no columns to work on")
    explode_expr = f"posexplode(array({', '.join(exprs)})) AS (column_no, value)"
    return filter_not_null(df, by).selectExpr(*map(quote, by), explode_expr)


def stack_numbers(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``by``, ``column_no`` and a double ``value``.

    Nulls and NaNs are dropped.
    """
    long_df = stack_values(df, [f"double({quote(c)})" for c in columns], by)
    return long_df.filter("value IS NOT NULL AND NOT isnan(value)")


def stack_typed(
    df: DataFrame, columns: Sequence[str], keep_null: bool
) -> tuple[DataFrame, list[str]]:
    """Unpivot columns of any type without casting their values.

    Returns a long-format DataFrame with ``column_no`` and one slot column per data type, along with
    the slot name for each input column. Each input column populates only its own slot, so sorting
    by all slots orders its values by their original type.
    """
    dtypes = dict(df.dtypes)
    distinct_types = list(dict.fromkeys(dtypes[c] for c in columns))
    slots = [f"_slot{distinct_types.index(dtypes[c])}" for c in columns]
    array_exprs, value_exprs = [], []
    for slot in dict.fromkeys(slots):
        source_cols = [
            c for c, col_slot in zip(columns, slots, strict=True) if col_slot == slot
        ]
        indices = ", ".join(
            str(source_cols.index(c)) if c in source_cols else "-1" for c in columns
        )
        array_exprs.append(f"array({', '.join(map(quote, source_cols))}) AS {slot}")
        value_exprs.append(f"get({slot}, array({indices})[column_no]) AS {slot}")
    long_df = (
        df.selectExpr(*array_exprs)
        .selectExpr("*", f"explode(sequence(0, {len(columns) - 1})) AS column_no")
        .selectExpr("column_no", *value_exprs)
    )
    is_not_null = " OR ".join(f"{slot} IS NOT NULL" for slot in dict.fromkeys(slots))
    return long_df if keep_null else long_df.filter(is_not_null), slots


def add_column_names(summary_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the ``column_no`` index with the corresponding ``column_name``."""
    name_expr = f"array({', '.join(map(text, columns))})[column_no] AS column_name"
    return summary_df.selectExpr(
        *[name_expr if c == "column_no" else quote(c) for c in summary_df.columns]
    )


def with_all_columns(
    summary_df: DataFrame, columns: Sequence[str], zero: Sequence[str] = ()
) -> DataFrame:
    """Add a row for each ``column_no`` missing from the summary; see ``with_all_levels``."""
    return with_all_levels(summary_df, "column_no", range(len(columns)), zero)


def pivot_wider(
    long_df: DataFrame, index_col: str, pivot_col: str, value_col: str, levels: Sequence
) -> DataFrame:
    """Pivot to wide format, with one row per ``index_col`` value and one column per given level.

    Columns are named after their levels, with a trailing ``_`` added on a name collision.
    """
    names = make_unique_names(map(str, levels), [index_col])
    value_map = F.map_from_entries(
        F.collect_list(F.struct(quote(pivot_col), quote(value_col)))
    )
    grouped_df = long_df.groupBy(quote(index_col)).agg(value_map.alias("_cells"))
    pivot_type = long_df.schema[pivot_col].dataType
    value_exprs = [
        F.try_element_at("_cells", F.lit(level).cast(pivot_type)) for level in levels
    ]
    return grouped_df.select(quote(index_col), *value_exprs).toDF(index_col, *names)


def stack_labels(
    df: DataFrame, labels: Mapping[str, Column], name_col: str, label_col: str
) -> DataFrame:
    """Explode each row into one row per non-null label expression.

    ``name_col`` holds the expression's key in ``labels`` and ``label_col`` holds its value.
    """
    structs = [
        F.struct(F.lit(key).alias(name_col), expr.alias(label_col))
        for key, expr in labels.items()
    ]
    return filter_not_null(df.select("*", F.inline(F.array(*structs))), [label_col])


def stack_segments(df: DataFrame, segments: Mapping[str, str]) -> DataFrame:
    """Repeat each row for every ``segment`` whose SQL condition it meets; segments may overlap."""
    conditions = {name: F.expr(condition) for name, condition in segments.items()}
    return (
        stack_labels(df, conditions, "segment", "_member")
        .filter("_member")
        .drop("_member")
    )


def with_all_levels(
    summary_df: DataFrame, column: str, levels: Iterable, zero: Sequence[str] = ()
) -> DataFrame:
    """Add a row for each missing level, with 0 in the ``zero`` columns and null in the rest."""
    levels_df = create_local_table(
        summary_df.sparkSession, zip(levels), StructType([summary_df.schema[column]])
    )
    return levels_df.join(summary_df, column, "left").fillna(0, list(zero))
