"""Outlier detection with Tukey fences, ``k`` interquartile ranges (IQR) beyond the exact quartiles.

Missing values are never outliers. If the IQR is zero, every value that differs from the quartiles
is an outlier.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from segmentry.functions.sql_text import double, quote, text
from segmentry.operators.aggregates import aggregate
from segmentry.operators.columns import (
    numeric_columns,
    require_column_absent,
    select_columns,
)
from segmentry.operators.filters import filter_not_null
from segmentry.operators.joins import join_inner, join_summary
from segmentry.operators.profile import describe_values
from segmentry.operators.quantiles import named_quantiles
from segmentry.operators.reshape import (
    add_column_names,
    stack_numbers,
    with_all_columns,
)
from segmentry.scratch import checkpoint, materialize

# Values this close to a fence are treated as on it, so rounding error cannot create outliers.
FENCE_TOLERANCE = 1e-9

_QUARTILE_PROBABILITIES = {"q1": 0.25, "q3": 0.75}
_FENCE_SUFFIXES = "_low", "_high"


@dataclass(frozen=True)
class Fences:
    """Fitted IQR fences, stored in ``groups`` as ``by``, ``<column>_low`` and ``<column>_high``.

    Null or unseen groups have no fences, so their rows are never outliers.
    """

    columns: Sequence[str]
    by: Sequence[str]
    groups: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], k: float = 6, by: Sequence[str] = ()
    ) -> "Fences":
        """Compute the fences ``iqr_filter`` would apply to ``df``, for any number of groups."""
        bounds = _compute_bounds(df, columns, _fence_exprs("", k, FENCE_TOLERANCE), by)
        bound_columns = [
            column + suffix for column in columns for suffix in _FENCE_SUFFIXES
        ]
        return cls(columns, by, materialize(bounds).toDF(*by, *bound_columns))

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that have no value outside the fitted fences."""
        inliers = self._joined(df).filter(
            f"NOT {_any_outlier_condition('', self.columns)}"
        )
        return select_columns(inliers, df.columns)

    def mark(self, df: DataFrame) -> DataFrame:
        """Add ``outlying``, an array naming the columns in which the row is an outlier."""
        require_column_absent(df, "outlying")
        conditions = zip(
            _outlier_conditions("", self.columns), self.columns, strict=True
        )
        name_exprs = ", ".join(
            f"IF({condition}, {text(column)}, NULL)" for condition, column in conditions
        )
        outlying_expr = f"array_compact(array({name_exprs})) AS outlying"
        return self._joined(df).selectExpr(*map(quote, df.columns), outlying_expr)

    def _joined(self, df: DataFrame) -> DataFrame:
        temp_columns = [
            f"{suffix}{i}"
            for i in range(len(self.columns))
            for suffix in _FENCE_SUFFIXES
        ]
        return join_summary(df, self.groups.toDF(*self.by, *temp_columns), self.by)


def upper_outlier_distance(value: str, fence: str) -> str:
    """Build SQL for a value's distance above a fence: 0 if not above it, null if missing."""
    return f"IF({value} - {fence} <= {double(FENCE_TOLERANCE)}, 0D, {value} - {fence})"


def add_outlier_distances(
    df: DataFrame, columns: Sequence[str] | None = None, k: float = 1.5
) -> DataFrame:
    """Add ``<column>_outliers``, the distance above the upper fence.

    ``columns`` defaults to all numeric columns.
    """
    columns = numeric_columns(df) if columns is None else columns
    distance_exprs = [
        f"{upper_outlier_distance(quote(c), f'_fence{i}')} AS {quote(f'{c}_outliers')}"
        for i, c in enumerate(columns)
    ]
    joined = _with_bounds(df, columns, {"_fence": upper_fence(k)})
    return joined.selectExpr(*map(quote, df.columns), *distance_exprs)


def outlier_summary(
    df: DataFrame, columns: Sequence[str], multipliers: Mapping[str, float]
) -> DataFrame:
    """Summarise the upper outliers for each column and named IQR multiplier (``fence``).

    Reports ``upper_fence``, ``n_outliers`` and the ``profile.STATISTICS`` of the outlier distances.
    The statistics are null if there are no outliers.
    """
    values = stack_numbers(df, columns)
    quartiles = with_all_columns(
        named_quantiles(values, ["column_no"], _QUARTILE_PROBABILITIES), columns
    )
    fence_structs = ", ".join(
        f"struct({text(name)} AS fence, {upper_fence(k)} AS upper_fence)"
        for name, k in multipliers.items()
    )
    bounds = materialize(
        quartiles.selectExpr("column_no", f"inline(array({fence_structs}))")
    )
    keys = ["column_no", "fence"]
    distances = checkpoint(
        upper_outliers(values, bounds).selectExpr(*keys, "distance AS value")
    )
    distance_stats = describe_values(distances, keys).withColumnRenamed(
        "n", "n_outliers"
    )
    return add_column_names(
        bounds.join(distance_stats, keys, "left").fillna(0, ["n_outliers"]), columns
    )


def upper_outliers(values: DataFrame, fences: DataFrame) -> DataFrame:
    """Return the stacked values above their column's ``upper_fence``, with their ``distance``."""
    distance_expr = upper_outlier_distance("value", "upper_fence")
    joined = join_inner(values, fences, ["column_no"])
    return joined.selectExpr("*", f"{distance_expr} AS distance").filter("distance > 0")


def iqr_filter(
    df: DataFrame,
    columns: Sequence[str],
    k: float = 6,
    by: Sequence[str] = (),
    tolerance: float = FENCE_TOLERANCE,
) -> DataFrame:
    """Drop rows where any of ``columns`` is outside its lower or upper fence.

    Quartiles are computed once, before any row is dropped. With ``by`` they are computed per group,
    and rows with a null group key are dropped.
    """
    joined = _with_bounds(df, columns, _fence_exprs("", k, tolerance), by)
    return select_columns(
        joined.filter(f"NOT {_any_outlier_condition('', columns)}"), df.columns
    )


def iqr_removal_counts(
    df: DataFrame, columns: Sequence[str], ks: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows ``iqr_filter`` would drop for each ``k``, in one pass after the quartiles."""
    bound_exprs, count_structs = {}, []
    for i, k in enumerate(ks):
        bound_exprs |= _fence_exprs(f"_k{i}", k, FENCE_TOLERANCE)
        removed_expr = f"count_if({_any_outlier_condition(f'_k{i}', columns)})"
        count_structs.append(
            f"struct({double(k)} AS k, count(*) AS n_rows, {removed_expr} AS n_removed)"
        )
    joined = _with_bounds(df, columns, bound_exprs, by)
    return (
        aggregate(joined, by, [f"array({', '.join(count_structs)}) AS _losses"])
        .selectExpr(*map(quote, by), "inline(_losses)")
        .selectExpr("*", "try_divide(n_removed, n_rows) AS frac_removed")
    )


def lower_fence(k: float) -> str:
    """Build SQL for the lower fence from the columns ``q1`` and ``q3``."""
    return f"(q1 - {double(k)} * (q3 - q1))"


def upper_fence(k: float) -> str:
    """Build SQL for the upper fence from the columns ``q1`` and ``q3``."""
    return f"(q3 + {double(k)} * (q3 - q1))"


def _with_bounds(
    df: DataFrame,
    columns: Sequence[str],
    bound_exprs: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    return join_summary(
        filter_not_null(df, by), _compute_bounds(df, columns, bound_exprs, by), by
    )


def _compute_bounds(
    df: DataFrame,
    columns: Sequence[str],
    bound_exprs: Mapping[str, str],
    by: Sequence[str],
) -> DataFrame:
    """Evaluate each named bound on the per-group quartiles of column i, as ``<name><i>``."""
    quartiles = named_quantiles(
        stack_numbers(df, columns, by), [*by, "column_no"], _QUARTILE_PROBABILITIES
    )
    pivot_exprs = [
        f"max(IF(column_no = {i}, {expr}, NULL)) AS {name}{i}"
        for i in range(len(columns))
        for name, expr in bound_exprs.items()
    ]
    return aggregate(quartiles, by, pivot_exprs)


def _fence_exprs(prefix: str, k: float, tolerance: float) -> dict[str, str]:
    return {
        f"{prefix}_low": f"{lower_fence(k)} - {double(tolerance)}",
        f"{prefix}_high": f"{upper_fence(k)} + {double(tolerance)}",
    }


def _outlier_conditions(prefix: str, columns: Sequence[str]) -> list[str]:
    # Spark treats NaN as greater than any other number, so convert it to null to count as missing.
    values = [f"nanvl(double({quote(column)}), NULL)" for column in columns]
    return [
        f"{value} < {prefix}_low{i} OR {value} > {prefix}_high{i}"
        for i, value in enumerate(values)
    ]


def _any_outlier_condition(prefix: str, columns: Sequence[str]) -> str:
    return f"coalesce({' OR '.join(_outlier_conditions(prefix, columns))}, false)"
