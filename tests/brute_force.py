"""In-memory reference implementations of the statistics, using textbook formulas.

P-values come from Apache Commons Math, which ships with Spark and shares no code with the library.
"""

import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession


def f_tail(statistic: float, dof_between: float, dof_within: float) -> float:
    x = dof_within / (dof_within + dof_between * statistic)
    return _get_special_functions().Beta.regularizedBeta(
        float(x), float(dof_within) / 2, float(dof_between) / 2
    )


def chi2_tail(statistic: float, dof: int) -> float:
    return _get_special_functions().Gamma.regularizedGammaQ(
        float(dof) / 2, float(statistic) / 2
    )


def anova(groups: Iterable[pd.Series]) -> tuple[float | None, float | None]:
    """Return the one-way ANOVA F statistic and its p-value."""
    groups = [group for group in groups if len(group)]
    if len(groups) < 2 or all(np.ptp(group) < 1e-15 for group in groups):
        return None, None
    values = np.concatenate(groups)
    dof_between = len(groups) - 1
    dof_within = len(values) - len(groups)
    ss_between = sum(
        len(group) * (group.mean() - values.mean()) ** 2 for group in groups
    )
    ss_within = sum(((group - group.mean()) ** 2).sum() for group in groups)
    statistic = (ss_between / dof_between) / (ss_within / dof_within)
    return statistic, f_tail(statistic, dof_between, dof_within)


def levene(groups: Iterable[pd.Series]) -> tuple[float | None, float | None]:
    """Return the median-centred Levene W statistic and its p-value."""
    return anova((group - group.median()).abs() for group in groups)


def t_test(a: pd.Series, b: pd.Series, pooled: bool) -> tuple:
    """Return the two-sample t statistic, degrees of freedom and p-value."""
    if min(len(a), len(b)) < 2 or a.nunique() == b.nunique() == 1:
        return None, None, None
    if pooled:
        dof = len(a) + len(b) - 2
        squared_se = (
            ((len(a) - 1) * a.var() + (len(b) - 1) * b.var())
            / dof
            * (1 / len(a) + 1 / len(b))
        )
    else:
        squared_se = a.sem() ** 2 + b.sem() ** 2
        dof = squared_se**2 / (
            a.sem() ** 4 / (len(a) - 1) + b.sem() ** 4 / (len(b) - 1)
        )
    statistic = (a.mean() - b.mean()) / math.sqrt(squared_se)
    return statistic, dof, f_tail(statistic**2, 1, dof)


def compare_means(a: pd.Series, b: pd.Series) -> tuple:
    """Return Levene's p-value, the t-test it selects (Student or Welch) and that test's results."""
    _, levene_p = levene([a, b])
    if levene_p is None or min(len(a), len(b)) < 2:
        return (None,) * 5
    pooled = levene_p >= 0.05
    return levene_p, "student" if pooled else "welch", *t_test(a, b, pooled)


def rejects_null(p_value: float | None, alpha: float) -> bool | None:
    return None if p_value is None else p_value < alpha


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def lloyd(
    points: np.ndarray, centroids: np.ndarray, limit: int = 300
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run Lloyd's algorithm and return the final centroids, last labels and iteration count."""
    for iteration in range(1, limit + 1):
        labels = squared_distances(points, centroids).argmin(axis=1)
        prev_centroids = centroids
        centroids = np.array(
            [
                points[labels == i].mean(axis=0) if i in labels else c
                for i, c in enumerate(prev_centroids)
            ]
        )
        if (centroids == prev_centroids).all() or iteration == limit:
            return centroids, labels, iteration


def best_inertia(points: np.ndarray, k: int) -> float:
    """Return the lowest inertia of ten converged runs with k-means++ initialization."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        seeds = points[[rng.integers(len(points))]]
        while (
            len(seeds) < k
            and (sq_distances := squared_distances(points, seeds).min(axis=1)).any()
        ):
            seeds = np.vstack(
                [seeds, rng.choice(points, p=sq_distances / sq_distances.sum())]
            )
        inertias.append(
            squared_distances(points, lloyd(points, seeds)[0]).min(axis=1).sum()
        )
    return min(inertias)


def standardise(df: pd.DataFrame, train_df: pd.DataFrame) -> pd.DataFrame:
    return (df - train_df.mean()) / train_df.std(ddof=0).where(
        train_df.nunique() > 1, 1
    )


def _get_special_functions():
    return SparkSession.active()._jvm.org.apache.commons.math3.special
