"""K-means cluster assignment, cluster profiling and selection of k.

Where accepted, ``weight`` is a SQL expression for the number of observations each row represents.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.functions.scalar import map_codes_to_labels
from segmentry.functions.sql_text import as_column, double, quote
from segmentry.operators.aggregates import (
    aggregate,
    pooled_mean_expr,
    sum_squares_between_expr,
)
from segmentry.operators.duplicates import union_all
from segmentry.operators.kmeans import (
    ClusteringResult,
    kmeans_fit_many,
    to_feature_array,
)
from segmentry.scratch import create_local_table

FeatureSets = Mapping[str, Sequence[str]]


def kmeans_assign(
    df: DataFrame, features: Sequence[str], centroids: np.ndarray
) -> DataFrame:
    """Add the index of the nearest centroid as ``cluster``, and the ``sq_distance`` to it.

    Ties go to the lowest index. Both columns are null for rows with a missing or infinite feature.
    This is a simple projection.
    """
    return _with_nearest_cluster(df, features, _distances(features, centroids))


def kmeans_by_group(
    df: DataFrame, features: Sequence[str], k: int, group: str, levels: Sequence
) -> DataFrame:
    """Fit ``k`` centroids for each of a few ``levels`` of ``group`` and assign its rows to them.

    All levels are fitted in the same passes over the data. Rows of any other level get a null
    cluster. For high-cardinality groups, see ``group_kmeans``.
    """
    point = to_feature_array(features)
    results = kmeans_fit_many(
        df, {v: F.when(as_column(group) == v, point) for v in levels}, [k]
    )
    distances = {
        level: _distances(features, results[level, k].centres) for level in levels
    }
    return _with_nearest_cluster(df, features, map_codes_to_labels(group, distances))


def cluster_profile(
    labelled_df: DataFrame,
    columns: Sequence[str],
    features: Sequence[str],
    by: Sequence[str] = (),
    weight: str = "1",
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each cluster's ``n_observations``, ``mean_<column>`` and ``inertia`` on ``features``.

    ``extra_cols`` were not used for clustering and may contain nulls, so each gets a non-null
    count ``n_<column>`` alongside its mean.
    """
    counts = [
        f"sum(IF({quote(c)} IS NULL, 0, {weight})) AS {quote(f'n_{c}')}"
        for c in extra_cols
    ]
    means = [
        f"{pooled_mean_expr(weight, quote(c))} AS {quote(f'mean_{c}')}"
        for c in (*columns, *extra_cols)
    ]
    agg_exprs = [f"sum({weight}) AS n_observations", *counts, *means]
    return aggregate(
        labelled_df, [*by, "cluster"], [*agg_exprs, inertia_expr(features, weight)]
    )


def inertia_expr(features: Sequence[str], weight: str = "1") -> str:
    """Build SQL for ``inertia``, the sum of squared distances from a group's rows to their mean."""
    return f"{' + '.join(sum_squares_between_expr(weight, quote(c)) for c in features)} AS inertia"


def kmeans_elbow(
    df: DataFrame, feature_sets: FeatureSets, ks: Sequence[int], weight: str = "1"
) -> DataFrame:
    """Return the elbow curve: ``inertia`` and ``n_rows`` for each ``feature_set`` and ``k``."""
    rows = [
        (name, k, int(model.sizes.sum()), model.inertia)
        for name, models in fit_elbow_models(df, feature_sets, ks, weight).items()
        for k, model in models.items()
    ]
    schema = "feature_set string, k int, n_rows bigint, inertia double"
    return create_local_table(df.sparkSession, rows, schema)


def fit_elbow_models(
    df: DataFrame, feature_sets: FeatureSets, ks: Sequence[int], weight: str = "1"
) -> dict[str, dict[int, ClusteringResult]]:
    """Return the best model found with at most k centroids, per feature set and ascending k."""
    ks = sorted(ks)
    results = _fit_feature_sets(df, feature_sets, ks, weight)

    def select_best(
        best: ClusteringResult, candidate: ClusteringResult
    ) -> ClusteringResult:
        return candidate if candidate.inertia < best.inertia else best

    return {
        name: dict(
            zip(
                ks, accumulate((results[name, k] for k in ks), select_best), strict=True
            )
        )
        for name in feature_sets
    }


def find_elbow(inertias: Mapping[int, float]) -> int:
    """Return the k at which the inertia curve lies furthest below the line joining its ends."""
    min_k, max_k = min(inertias), max(inertias)
    slope = (inertias[max_k] - inertias[min_k]) / max(max_k - min_k, 1)
    return min(sorted(inertias), key=lambda k: inertias[k] - slope * k)


def compare_clusterings(
    df: DataFrame,
    variants: FeatureSets,
    k: int,
    columns: Sequence[str],
    weight: str = "1",
) -> DataFrame:
    """Cluster on two feature sets and return the ``cluster_profile`` of each ``variant``.

    ``largest_overlap`` is the maximum number of rows a cluster shares with any single cluster of
    the other variant.
    """
    if len(variants) != 2:
        raise ValueError("Exactly two variants can be compared")
    results = _fit_feature_sets(df, variants, [k], weight)
    label_cols = {name: f"_cluster{i}" for i, name in enumerate(variants)}
    for name, features in variants.items():
        df = kmeans_assign(df, features, results[name, k].centres)
        df = df.withColumnRenamed("cluster", label_cols[name])
    crosstab = aggregate(df, list(label_cols.values()), [f"sum({weight}) AS n"])

    def profile_variant(name: str) -> DataFrame:
        rows, cells = (
            t.withColumnRenamed(label_cols[name], "cluster") for t in (df, crosstab)
        )
        profiles = cluster_profile(rows, columns, variants[name], weight=weight)
        overlaps = aggregate(cells, ["cluster"], ["max(n) AS largest_overlap"])
        return profiles.join(overlaps, "cluster", "left").select(
            F.lit(name).alias("variant"), "*"
        )

    return union_all([profile_variant(name) for name in variants])


def _fit_feature_sets(
    df: DataFrame, feature_sets: FeatureSets, ks: Sequence[int], weight: str
) -> dict[tuple[str, int], ClusteringResult]:
    points = {
        name: to_feature_array(features) for name, features in feature_sets.items()
    }
    return kmeans_fit_many(df, points, ks, weight)


def _distances(features: Sequence[str], centroids: np.ndarray) -> Column:
    def sq_distance_expr(centroid: np.ndarray) -> str:
        dimensions = zip(map(quote, features), map(double, centroid), strict=True)
        return " + ".join(
            f"pow({feature} - {coordinate}, 2)" for feature, coordinate in dimensions
        )

    return F.expr(
        f"array({', '.join(map(sq_distance_expr, centroids)) or 'double(NULL)'})"
    )


def _with_nearest_cluster(
    df: DataFrame, features: Sequence[str], distances: Column
) -> DataFrame:
    # The SQL lambda also excludes this projection from whole-stage codegen, where a large model
    # would exceed the JVM method size limit. This way, each centroid gets its own method.
    point = ", ".join(f"double({quote(c)})" for c in features)
    all_finite = F.expr(f"forall(array({point}), _x -> abs(_x) < double('inf'))")
    assignment_cols = {
        "cluster": F.expr("int(array_position(_distances, array_min(_distances))) - 1"),
        "sq_distance": F.array_min("_distances"),
    }
    distances_df = df.withColumn("_distances", F.when(all_finite, distances))
    return distances_df.withColumns(assignment_cols).drop("_distances")
