"""Min-max and standard scaling of scalar numeric columns.

Both compute (x - offset) / span, with parameters fitted on finite values only. A span of 0 is
treated as 1, results are not clipped, and nulls and infinities pass through unchanged. A column
with no values to fit on becomes null. ``suffix`` is appended to the scaled column names; if it is
empty, the original columns are overwritten.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from segmentry.functions.sql_text import double, finite, quote
from segmentry.operators.aggregates import (
    aggregate,
    pooled_mean_expr,
    sum_squares_between_expr,
)
from segmentry.operators.columns import with_formulas
from segmentry.operators.filters import FitOn, select_fit_rows
from segmentry.operators.joins import join_summary


@dataclass(frozen=True)
class Scaler:
    """A fitted scaler holding the (offset, span) of each column."""

    scales: Mapping[str, tuple[float | None, float | None]]

    @property
    def columns(self) -> list[str]:
        """The names of the columns to scale."""
        return list(self.scales)

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Scale the fitted columns of a batch or streaming DataFrame."""
        exprs = {
            column + suffix: f"({quote(column)} - {double(offset)}) / {double(span)}"
            for column, (offset, span) in self.scales.items()
        }
        return with_formulas(df, exprs)


@dataclass(frozen=True)
class GroupScaler:
    """A scaler fitted separately for each group.

    ``groups`` has one row per group, with the ``by`` keys and each column's [offset, span].
    """

    by: Sequence[str]
    groups: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        by: Sequence[str],
        method: str = "minmax",
    ) -> "GroupScaler":
        """Fit ``minmax`` or ``standard`` scaling parameters for any number of groups."""
        build_params_expr = {
            "minmax": _minmax_params_expr,
            "standard": standard_scale_measure,
        }[method]
        return cls(
            by,
            aggregate(
                df, by, [f"{build_params_expr(c)} AS {quote(c)}" for c in columns]
            ),
        )

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Scale each row using its group's parameters; null or unseen groups produce null."""
        param_cols = {
            c: f"_scale{i}" for i, c in enumerate(self.groups.columns[len(self.by) :])
        }
        joined_df = join_summary(
            df, self.groups.toDF(*self.by, *param_cols.values()), self.by
        )
        exprs = {
            c + suffix: f"({quote(c)} - {params}[0]) / {params}[1]"
            for c, params in param_cols.items()
        }
        return with_formulas(joined_df, exprs).drop(*param_cols.values())


def fit_minmax(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler that maps each column's finite values to the range [0, 1]."""
    return _fit_scaler(df, columns, _minmax_params_expr)


def fit_standard(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> Scaler:
    """Fit a scaler that gives each column's finite values mean 0 and population variance 1.

    ``weight`` is a SQL expression for each row's frequency weight.
    """
    return _fit_scaler(
        df, columns, lambda column: standard_scale_measure(column, weight)
    )


def minmax_scale(
    df: DataFrame, columns: Sequence[str], fit_on: FitOn = None, suffix: str = ""
) -> DataFrame:
    """Fit a min-max scaler on the ``fit_on`` rows and apply it to all rows."""
    return fit_minmax(select_fit_rows(df, fit_on), columns).transform(df, suffix)


def standard_scale(
    df: DataFrame, columns: Sequence[str], fit_on: FitOn = None, suffix: str = ""
) -> DataFrame:
    """Scale all rows using the mean and population standard deviation of the ``fit_on`` rows."""
    return fit_standard(select_fit_rows(df, fit_on), columns).transform(df, suffix)


def minmax_scale_by_group(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    fit_on: FitOn = None,
    suffix: str = "",
) -> DataFrame:
    """Apply min-max scaling within each group, for any number of groups."""
    return GroupScaler.fit(select_fit_rows(df, fit_on), columns, by).transform(
        df, suffix
    )


def standard_scale_measure(column: str, weight: str | None = None) -> str:
    """Build a SQL aggregate that returns a column's [offset, span] for standard scaling."""
    value = finite(column)
    mean = f"avg({value})"
    stddev = f"stddev_pop({value})"
    if weight:
        total_weight = f"sum({weight}) FILTER (WHERE {value} IS NOT NULL)"
        mean = pooled_mean_expr(weight, value)
        stddev = f"sqrt({sum_squares_between_expr(weight, value)} / {total_weight})"
    is_constant = f"min({value}) = max({value}) OR {stddev} = 0"
    return f"IF({is_constant}, array(min({value}), 1D), array({mean}, {stddev}))"


def _fit_scaler(
    df: DataFrame, columns: Sequence[str], build_params_expr: Callable[[str], str]
) -> Scaler:
    params = df.selectExpr(*map(build_params_expr, columns)).first() if columns else ()
    return Scaler(dict(zip(columns, map(tuple, params), strict=True)))


def _minmax_params_expr(column: str) -> str:
    low = f"min({finite(column)})"
    high = f"max({finite(column)})"
    return f"array({low}, IF({low} = {high}, 1D, {high} - {low}))"
