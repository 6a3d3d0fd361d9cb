"""Recoding and arithmetic expressions that tolerate nulls and division by zero."""

import math
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from segmentry.functions.sql_text import as_column


def map_codes_to_labels(column: Column | str, labels: Mapping[Any, Any]) -> Column:
    """Map codes to labels, returning null for unmapped codes."""
    code = as_column(column)
    return F.coalesce(*[F.when(code == key, label) for key, label in labels.items()])


def replace_values(
    column: Column | str, replacements: Mapping[Any, Any], data_type: str = "string"
) -> Column:
    """Apply ``replacements``, keeping unmapped values, and cast the result to ``data_type``."""
    value = as_column(column)
    result = value.cast(data_type)
    for old, new in replacements.items():
        result = F.when(value.eqNullSafe(old), F.lit(new).cast(data_type)).otherwise(
            result
        )
    return result


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning infinity with the sign of x for x/0 and null for 0/0."""
    dividend = as_column(numerator)
    divisor = as_column(denominator)
    return F.when(
        (divisor == 0) & (dividend != 0), F.signum(dividend) * math.inf
    ).otherwise(F.try_divide(dividend, divisor))


def cast_int(column: Column | str) -> Column:
    """Cast to bigint, truncating toward zero. Returns null for null, NaN or 64-bit overflow."""
    return as_column(column).try_cast("bigint")


def round_values(column: Column | str, digits: int) -> Column:
    """Round the decimal representation half to even. Null and infinity are unchanged."""
    return F.bround(as_column(column), digits)


def exact_percentage(count: Column | str, total: Column | str, digits: int) -> Column:
    """Return ``count`` as a percentage of ``total``, or null if ``total`` is 0.

    Rounds half to even using integer arithmetic, so floating-point error cannot create a false tie.
    """
    divisor = F.nullif(as_column(total), F.lit(0))
    scaled = as_column(count) * 10 ** (digits + 2)
    quotient = F.call_function("div", scaled, divisor)
    twice_remainder = scaled % divisor * 2
    round_up = (twice_remainder > divisor) | (
        (twice_remainder == divisor) & (quotient % 2 == 1)
    )
    return (quotient + round_up.cast("int")) / 10**digits


def seeded_md5(seed: int | str, key: Column | str) -> Column:
    """Return the hex MD5 of ``<seed>:<key>``, a pseudorandom sort key any engine can reproduce."""
    return F.md5(F.concat(F.lit(f"{seed}:"), as_column(key).cast("string")))
