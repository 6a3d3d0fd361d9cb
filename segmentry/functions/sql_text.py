"""Helpers for formatting SQL identifiers and literals.

Operators that apply an expression to dozens of columns build it as a SQL string, which takes one
JVM call per column instead of one per operation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return a SQL string literal, escaped to prevent Spark's ``${variable}`` substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def double(value: float | None) -> str:
    """Return a full-precision SQL double literal. Supports null and infinite values."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def finite(name: str) -> str:
    """Return SQL that casts a numeric column to double, replacing infinity and NaN with null."""
    return (
        f"IF(abs(double({quote(name)})) < double('inf'), double({quote(name)}), NULL)"
    )


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(quote(column)) if isinstance(column, str) else column
