"""P-values for the F, t and chi-squared distributions, which Spark SQL does not provide.

All three use the F distribution's upper tail. They are intended for aggregated data with one row
per test.
"""

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# With this many denominator degrees of freedom, F equals chi-squared / dof to double precision.
_MAX_DOF = 1e40


def f_p_value(statistic: Column, dof_between: Column, dof_within: Column) -> Column:
    """Return the upper-tail F p-value, or null if an input is null or a dof is not positive."""
    return _f_tails(*[c.cast("double") for c in (statistic, dof_between, dof_within)])


def t_p_value(statistic: Column, dof: Column) -> Column:
    """Return the two-sided p-value for Student's t distribution."""
    return f_p_value(statistic * statistic, F.lit(1), dof)


def chi2_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail p-value for the chi-squared distribution."""
    return f_p_value(F.try_divide(statistic, dof), dof, F.lit(_MAX_DOF))


@F.pandas_udf(DoubleType())
def _f_tails(
    statistic: pd.Series, dof_between: pd.Series, dof_within: pd.Series
) -> pd.Series:
    return pd.Series(
        list(map(_f_tail, statistic, dof_between, dof_within)), dtype=float
    )


def _f_tail(statistic: float, dof_between: float, dof_within: float) -> float:
    if not (statistic >= 0 and dof_between > 0 and dof_within > 0):
        return math.nan
    odds = statistic * dof_between / dof_within
    if odds < sys.float_info.min:
        return 1.0
    if odds == math.inf:
        return 0.0
    a, b = dof_within / 2, dof_between / 2
    if odds > (b + 1) / (a + 1):
        return _incomplete_beta(a, b, odds)
    return 1 - _incomplete_beta(b, a, 1 / odds)


def _incomplete_beta(a: float, b: float, odds: float) -> float:
    """Compute the regularised incomplete beta function I_x(a, b) at x = 1 / (1 + odds).

    Requires x to be below the centre of the density. Uses the continued fraction of DiDonato and
    Morris (1992), which never computes 1 - x by subtraction and so stays accurate with trillions
    of degrees of freedom.
    """
    x, y = 1 / (1 + odds), odds / (1 + odds)
    offset = a * y - b * x + 1
    fraction = lentz_c = a * offset / (a + 1)
    lentz_d, delta, m = 0.0, 0.0, 0
    while abs(delta - 1) > 1e-15:
        m += 1
        common_term = m * (b - m) * x / (a + 2 * m - 1)
        numerator = common_term * (a + m - 1) * (a + b + m - 1) * x / (a + 2 * m - 1)
        denominator = (
            m + common_term + (a + m) * (offset + m * (1 + y)) / (a + 2 * m + 1)
        )
        lentz_c = denominator + numerator / lentz_c
        lentz_d = 1 / (denominator + numerator * lentz_d)
        delta = lentz_c * lentz_d
        fraction *= delta
    return (
        math.exp(-a * math.log1p(odds) - b * math.log1p(1 / odds) - _log_beta(a, b))
        / fraction
    )


def _log_beta(a: float, b: float) -> float:
    """Compute log B(a, b), using Stirling's series for large arguments to avoid cancellation."""
    small, large = sorted((a, b))
    total = small + large
    if large < 1e4:
        return math.lgamma(small) + math.lgamma(large) - math.lgamma(total)
    log_gamma_ratio = small * (math.log(total) - 1) + (large - 0.5) * math.log1p(
        small / large
    )
    return math.lgamma(small) - log_gamma_ratio + (1 / large - 1 / total) / 12
