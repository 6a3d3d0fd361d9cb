"""Ordinal and one-hot encoding of categorical columns.

Levels are sorted by the column's data type, with strings in code point order. ``suffix`` is
appended to the encoded column names; without it, the input columns are replaced.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import Any

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, NumericType, StringType, StructType

from segmentry.functions.scalar import map_codes_to_labels
from segmentry.functions.sql_text import as_column, quote, text
from segmentry.operators.aggregates import sorted_levels
from segmentry.operators.columns import (
    require_column_absent,
    select_columns,
    make_unique_names,
    with_formulas,
)
from segmentry.operators.filters import FitOn, filter_not_null, select_fit_rows
from segmentry.operators.joins import fits_broadcast, join_lookups
from segmentry.operators.ordering import add_row_numbers
from segmentry.operators.reshape import stack_typed
from segmentry.scratch import materialize, stage_partitions
from segmentry.session import run_concurrently

# Code assigned to nulls and unseen values.
UNKNOWN_CODE = -1

# Up to this many string levels are inlined as a map, whose linear search is cheaper than a join.
MAX_INLINE_LEVELS = 32


@dataclass(frozen=True)
class OrdinalEncoder:
    """Maps each column's levels to a 0-based ``_code`` using dictionary tables of any size."""

    dictionaries: Mapping[str, DataFrame]
    known_sizes: Mapping[str, int] | None = None

    def sizes(self) -> Mapping[str, int]:
        """Return the number of levels in each column."""
        return self.known_sizes or {
            c: levels.count() for c, levels in self.dictionaries.items()
        }

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Encode the fitted columns. Input and fitted types must match or both be numeric."""
        self._require_like_types(df)
        lookups, formulas = {}, {}
        for column, dictionary in self.dictionaries.items():
            if (code := _inline_code_expr(dictionary, column)) is None:
                code = f"_code{len(lookups)}"
                lookups[code] = dictionary.withColumnRenamed("_code", code), [column]
            formulas[column + suffix] = f"coalesce({code}, {UNKNOWN_CODE})"
        return with_formulas(join_lookups(df, lookups.values()), formulas).drop(
            *lookups
        )

    def decode(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Map the codes from ``transform`` back to levels. Unknown codes become null."""
        lookups, formulas = {}, {}
        for i, (column, dictionary) in enumerate(self.dictionaries.items()):
            formulas[column] = level_col = f"_level{i}"
            lookups[level_col] = dictionary.toDF(level_col, column + suffix), [
                column + suffix
            ]
        return with_formulas(join_lookups(df, lookups.values()), formulas).drop(
            *lookups
        )

    def extended(self, df: DataFrame) -> "OrdinalEncoder":
        """Return an encoder with the unseen values in ``df`` appended in ascending order.

        Existing codes are preserved, so previously encoded rows and models trained on them remain
        valid. The input is scanned once, and only distinct values are joined.
        """
        self._require_like_types(df)
        found = fit_ordinal(df, list(self.dictionaries)).dictionaries
        sizes = self.sizes()
        jobs = [
            partial(_append_new_levels, self.dictionaries[c], sizes[c], found[c], c)
            for c in found
        ]
        return OrdinalEncoder(
            dict(zip(found, run_concurrently(df.sparkSession, *jobs), strict=True))
        )

    def ranking_also(self, df: DataFrame) -> "OrdinalEncoder":
        """Return an encoder that also maps unseen ``df`` values to the count of smaller levels."""
        self._require_like_types(df)
        jobs = [
            partial(_add_unseen_levels, levels, df, c)
            for c, levels in self.dictionaries.items()
        ]
        extended = run_concurrently(df.sparkSession, *jobs)
        return OrdinalEncoder(dict(zip(self.dictionaries, extended, strict=True)))

    def sparse_indicators(
        self, df: DataFrame, vector_col: str | None = None
    ) -> DataFrame:
        """One-hot encode columns of any cardinality into a single concatenated sparse vector.

        Adds ``n_positions`` (the vector size) and ``positions`` (the sorted nonzero indices). Nulls
        and unseen values set no index. ``vector_col`` names an optional MLlib vector column.
        """
        for name in filter(None, ["n_positions", "positions", vector_col]):
            require_column_absent(df, name)
        *offsets, length = accumulate(
            map(self.sizes().get, self.dictionaries), initial=0
        )
        codes = [quote(f"{column}__code") for column in self.dictionaries]
        index_exprs = [
            f"nullif({c}, {UNKNOWN_CODE}) + {n}"
            for c, n in zip(codes, offsets, strict=True)
        ]
        positions = (
            f"array_compact(CAST(array({', '.join(index_exprs)}) AS array<bigint>))"
        )
        encoded = self.transform(df, "__code").selectExpr(
            *map(quote, df.columns),
            f"{length}L AS n_positions",
            f"{positions} AS positions",
        )
        return (
            encoded.withColumn(vector_col, _ml_vector("positions", length))
            if vector_col
            else encoded
        )

    def _require_like_types(self, df: DataFrame) -> None:
        """Reject incompatible types: Spark would join 400 to '400' and '0400', duplicating rows."""
        input_schema = select_columns(df, list(self.dictionaries)).schema
        for field, (column, levels) in zip(
            input_schema, self.dictionaries.items(), strict=True
        ):
            dtypes = field.dataType, levels.schema[column].dataType
            both_numeric = all(isinstance(dtype, NumericType) for dtype in dtypes)
            input_type, fitted_type = (dtype.simpleString() for dtype in dtypes)
            if (
                input_type != fitted_type
                and not both_numeric
                and NullType() not in dtypes
            ):
                raise ValueError(
                    f"Column {column} is {input_type}, but its levels are {fitted_type}"
                )


def fit_ordinal(df: DataFrame, columns: Sequence[str]) -> OrdinalEncoder:
    """Fit an encoder with one sort of all columns' distinct values, distributed unless small.

    Dictionaries are stored separately, so a small one can be broadcast even if another has as
    many levels as the input has rows.
    """
    if not columns:
        return OrdinalEncoder({})
    stacked, slots = stack_typed(df, columns, keep_null=False)
    value_cols = stacked.columns[1:]
    levels = materialize(stacked.distinct(), stage_if_long=False)
    sizes = None
    if levels.isLocal():
        row_number = F.row_number().over(
            Window.partitionBy("column_no").orderBy(*value_cols)
        )
        numbered = materialize(
            levels.coalesce(1).withColumn("place", row_number.cast("bigint"))
        )
        partitions = [numbered.filter(f"column_no = {i}") for i in range(len(columns))]
        counts = Counter(
            column_no for (column_no,) in numbered.select("column_no").collect()
        )
        sizes = {column: counts[i] for i, column in enumerate(columns)}
    else:
        numbered = add_row_numbers(levels, value_cols, "place", by=["column_no"])
        partitions = stage_partitions(numbered, "column_no", len(columns))
    dictionaries = {
        column: partition.selectExpr(f"{slot} AS {quote(column)}", "place - 1 AS _code")
        for column, slot, partition in zip(columns, slots, partitions, strict=True)
    }
    return OrdinalEncoder(dictionaries, sizes)


def ordinal_encode(
    df: DataFrame, columns: Sequence[str], fit_on: FitOn = None, suffix: str = ""
) -> DataFrame:
    """Fit an encoder on the ``fit_on`` rows and apply the same codes to all rows."""
    return fit_ordinal(select_fit_rows(df, fit_on), columns).transform(df, suffix)


def rank_encode(
    df: DataFrame, columns: Sequence[str] | None = None, suffix: str = ""
) -> DataFrame:
    """Encode each value as its 0-based dense rank. Defaults to all columns."""
    return ordinal_encode(df, df.columns if columns is None else columns, suffix=suffix)


def encode_with_levels(
    df: DataFrame,
    levels: Mapping[str, Sequence[Any]],
    suffix: str = "",
    unknown: int | None = UNKNOWN_CODE,
) -> DataFrame:
    """Encode each value as its index in the column's predefined levels, without fitting."""
    code_maps = {
        c: {level: i for i, level in enumerate(order)} for c, order in levels.items()
    }
    return df.withColumns(
        {
            c + suffix: F.coalesce(map_codes_to_labels(c, codes), F.lit(unknown))
            for c, codes in code_maps.items()
        }
    )


def add_indicators(df: DataFrame, column: str, levels: Mapping[str, Any]) -> DataFrame:
    """Add a named 0/1 indicator column for each given level. Nulls encode as all zeros."""
    value = as_column(column)
    return df.withColumns(
        {name: value.eqNullSafe(level).cast("int") for name, level in levels.items()}
    )


def one_hot(df: DataFrame, column: str, keep_source: bool = False) -> DataFrame:
    """Add an indicator column ``<column>_<level>`` for each observed level, in ascending order.

    Case-insensitive name collisions are resolved by appending ``_`` to the later name. For more
    levels than ``sorted_levels`` allows, see ``OrdinalEncoder.sparse_indicators``.
    """
    levels = sorted_levels(df, column)
    names = make_unique_names([f"{column}_{level}" for level in levels], df.columns)
    encoded = add_indicators(df, column, dict(zip(names, levels, strict=True)))
    return encoded if keep_source else encoded.drop(column)


def _inline_code_expr(dictionary: DataFrame, column: str) -> str | None:
    """Return a SQL map lookup for a small string dictionary, or None if it cannot be inlined."""
    if dictionary.schema[column].dataType != StringType() or not fits_broadcast(
        dictionary
    ):
        return None
    entries = dictionary.selectExpr("_code", quote(column)).take(MAX_INLINE_LEVELS + 1)
    if not 0 < len(entries) <= MAX_INLINE_LEVELS:
        return None
    map_args = ", ".join(f"{text(level)}, {code}L" for code, level in entries)
    return f"try_element_at(map({map_args}), {quote(column)})"


def _append_new_levels(
    dictionary: DataFrame, size: int, found: DataFrame, column: str
) -> DataFrame:
    unseen = materialize(found.join(dictionary.drop("_code"), column, "left_anti"))
    if unseen.isEmpty():
        return dictionary
    numbered = add_row_numbers(unseen, ["_code"], "_place")
    return materialize(
        dictionary.union(numbered.selectExpr(quote(column), f"_place - 1 + {size}"))
    )


def _add_unseen_levels(dictionary: DataFrame, df: DataFrame, column: str) -> DataFrame:
    """Add unseen values, coded as the count of smaller levels (overall rank minus unseen rank)."""
    values = select_columns(filter_not_null(df, [column]), [column]).distinct()
    unseen = materialize(
        values.join(dictionary, column, "left").filter("_code IS NULL")
    )
    if unseen.isEmpty():
        return dictionary
    all_ranked = add_row_numbers(dictionary.unionByName(unseen), [column], "_among_all")
    unseen_ranked = add_row_numbers(
        all_ranked.filter("_code IS NULL"), ["_among_all"], "_among_unseen"
    )
    unseen_codes = unseen_ranked.selectExpr(
        quote(column), "_among_all - _among_unseen AS _code"
    )
    return dictionary.unionByName(materialize(unseen_codes))


def _ml_vector(indices_col: str, length: int) -> Column:
    """Build a sparse MLlib vector in the JVM via JSON, as Spark SQL has no vector constructor."""
    if length >= 2**31:
        raise ValueError(f"An MLlib vector cannot have {length} positions")
    ones = f"array_repeat(1D, size({indices_col}))"
    struct_expr = f"named_struct('type', 0, 'size', {length}, 'indices', {indices_col}, 'values', {ones})"
    as_json = F.expr(f"to_json(named_struct('vector', {struct_expr}))")
    return F.from_json(as_json, StructType().add("vector", VectorUDT()))["vector"]
