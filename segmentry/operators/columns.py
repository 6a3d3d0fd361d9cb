"""Select, drop, rename and derive columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from segmentry.functions.scalar import safe_divide
from segmentry.functions.sql_text import quote


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` for missing columns, which Spark's drop and rename silently ignore."""
    existing = set(df.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise ValueError(f"The table lacks the columns: {', '.join(missing)}")


def require_column_absent(df: DataFrame, name: str) -> None:
    """Raise ``ValueError`` if an output column would overwrite or duplicate an existing column."""
    if name.lower() in map(str.lower, df.columns):
        raise ValueError(
            f"The result has a column {name}; rename that of the table first"
        )


def make_unique_names(candidates: Iterable[str], existing: Iterable[str]) -> list[str]:
    """Append ``_`` to each name until it is unique, comparing case-insensitively as Spark does."""
    used, names = {*map(str.lower, existing)}, []
    for name in candidates:
        while name.lower() in used:
            name += "_"
        used.add(name.lower())
        names.append(name)
    return names


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    numeric = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric if name not in exclude]


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select columns in the given order. Names are treated literally, including any dots."""
    return df.selectExpr(*map(quote, names))


def select_numeric(df: DataFrame) -> DataFrame:
    """Select the numeric columns."""
    return select_columns(df, numeric_columns(df))


def select_by_suffix(df: DataFrame, suffix: str, also: Sequence[str] = ()) -> DataFrame:
    """Select the columns whose name ends in ``suffix`` or is in ``also``, in schema order."""
    require_columns(df, also)
    return select_columns(
        df, [c for c in df.columns if c.endswith(suffix) or c in also]
    )


def drop_by_suffix(df: DataFrame, suffix: str) -> DataFrame:
    """Drop the columns whose name ends in ``suffix``."""
    return df.drop(*[c for c in df.columns if c.endswith(suffix)])


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns, raising ``ValueError`` if any is missing."""
    require_columns(df, names)
    return df.drop(*names)


def rename_columns(
    df: DataFrame, names: Mapping[str, str] | Sequence[str]
) -> DataFrame:
    """Rename some columns by a mapping, or all of them by position."""
    if not isinstance(names, Mapping):
        return df.toDF(*names)
    require_columns(df, names)
    return df.toDF(*[names.get(c, c) for c in df.columns])


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match ``schema`` exactly, filling missing columns with null."""
    existing = set(df.columns)
    return df.selectExpr(
        *[
            f"CAST({quote(f.name) if f.name in existing else 'NULL'} AS {f.dataType.simpleString()})"
            f" AS {quote(f.name)}"
            for f in StructType.fromDDL(schema)
        ]
    )


def with_formulas(df: DataFrame, formulas: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions over the existing columns."""
    return df.withColumns({name: F.expr(formula) for name, formula in formulas.items()})


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Spark inlines a projected expression into every filter that uses it, but not generator output.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN with null in the floating-point columns among ``columns`` (default: all)."""
    names = df.columns if columns is None else list(columns)
    exprs = dict(zip(names, nan_to_null_exprs(df, names), strict=True))
    return with_formulas(df, {c: expr for c, expr in exprs.items() if expr != quote(c)})


def nan_to_null_exprs(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Build SQL for each column that maps NaN to null and leaves other values unchanged."""
    float_types = {
        name: dtype for name, dtype in df.dtypes if dtype in ("double", "float")
    }
    return [
        f"nanvl({quote(c)}, {float_types[c]}(NULL))" if c in float_types else quote(c)
        for c in columns
    ]


def with_ratio_features(
    df: DataFrame, ratios: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add a column for each named (numerator, denominator) pair; see ``scalar.safe_divide``."""
    return df.withColumns(
        {name: safe_divide(*operands) for name, operands in ratios.items()}
    )


def split_xy(
    df: DataFrame, target: str, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into feature and target DataFrames, both of which include ``keys``."""
    return drop_columns(df, [target]), select_columns(df, [*keys, target])
