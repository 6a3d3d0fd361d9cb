"""Euclidean k-means that fits many models in a few shared passes over the data.

MLlib fits one model per run and does not support restarts, user-supplied initial centres or k = 1,
so an elbow curve with restarts would take thousands of passes. Here every pass is shared by all
point sets and all values of k:

1. Duplicate points are aggregated into a single weighted point.
2. Two passes sample candidate centres and a third weights them by their assigned points, as in
   k-means|| (Bahmani et al., 2012). The best of several restarts is chosen on this fixed-size
   coreset.
3. Lloyd's algorithm refines the chosen centres on all points until convergence. Tasks emit partial
   sums per cluster, and only centres are collected to the driver.

Random draws are derived from hashes of the points, so a fit does not depend on partitioning or
task retries.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.functions.predicates import all_finite
from segmentry.functions.sql_text import quote
from segmentry.operators import point_blocks
from segmentry.operators.ordering import top_per_group
from segmentry.scratch import checkpoint

SEED = 123
MAX_ITERATIONS = 300

# A model has converged when no centre's squared shift exceeds this fraction of the data's variance.
TOLERANCE = 1e-4

CANDIDATES_PER_DRAW = 500


@dataclass(frozen=True, eq=False)
class ClusteringResult:
    """Cluster centres, one per row, with the size and inertia of each cluster."""

    centres: np.ndarray
    sizes: np.ndarray
    inertias: np.ndarray
    iterations: int

    @property
    def inertia(self) -> float:
        """The sum of squared distances from all points to their assigned centres."""
        return float(self.inertias.sum())


EMPTY_CLUSTERING = ClusteringResult(
    np.empty((0, 0)), np.empty(0, np.int64), np.empty(0), 0
)


def to_feature_array(features: Sequence[str]) -> Column:
    """Combine the features into an array column that is null if any is missing or infinite."""
    coordinates = ", ".join(f"double({quote(c)})" for c in features)
    return F.when(all_finite(features), F.expr(f"array({coordinates})"))


def kmeans_fit(
    df: DataFrame, features: Sequence[str], k: int, weight: str = "1", seed: int = SEED
) -> ClusteringResult:
    """Fit ``k`` centres to the complete rows; fewer only if there are fewer distinct points."""
    return kmeans_fit_many(
        df, {"points": to_feature_array(features)}, [k], weight, seed
    )["points", k]


def kmeans_fit_many(
    df: DataFrame,
    point_sets: Mapping[Hashable, Column],
    ks: Sequence[int],
    weight: str = "1",
    seed: int = SEED,
) -> dict[tuple[Hashable, int], ClusteringResult]:
    """Fit a model for every named point set and every k, with centres in ascending order.

    A point set is an array column of finite doubles that is null for rows outside the set. Sets
    may be subsets of rows, subsets of features, or both. ``weight`` is a SQL expression for each
    row's frequency weight.
    """
    if min(ks) < 1:
        raise ValueError("k must be at least 1")
    names = list(point_sets)
    with _blocks(df, list(point_sets.values()), weight, seed) as blocks:
        initial_centres, tolerances = {}, {}
        for set_no, coreset in _build_coresets(
            blocks, max(CANDIDATES_PER_DRAW, 2 * max(ks))
        ).items():
            tolerances[set_no] = TOLERANCE * _variance(coreset)
            for k in ks:
                initial_centres[set_no, k] = _select_initial_centres(
                    coreset, k, np.random.default_rng([seed, k])
                )
        fitted = _refine_models(blocks, initial_centres, tolerances, MAX_ITERATIONS)
    return {
        (name, k): fitted.get((i, k), EMPTY_CLUSTERING)
        for i, name in enumerate(names)
        for k in ks
    }


def kmeans_refine(
    df: DataFrame,
    features: Sequence[str],
    centres: Sequence[Sequence[float]],
    max_iterations: int = MAX_ITERATIONS,
) -> ClusteringResult:
    """Run Lloyd's algorithm from the given centres until they stop changing.

    Ties go to the centre with the lowest index, and an empty cluster keeps its centre.
    """
    initial_centres = np.array(centres, dtype=float)
    if initial_centres.shape[1:] != (len(features),):
        raise ValueError("Every centre needs one coordinate per feature")
    with _blocks(df, [to_feature_array(features)], "1", SEED) as blocks:
        return _refine_models(
            blocks,
            {(0, len(initial_centres)): initial_centres},
            {0: 0.0},
            max_iterations,
        )[0, len(initial_centres)]


@contextmanager
def _blocks(
    df: DataFrame, point_sets: Sequence[Column], weight: str, seed: int
) -> Iterator[DataFrame]:
    """Yield each set's deduplicated, weighted points as checkpointed and cached blocks."""
    # Hash in single precision so that rounding differences in scaling do not change the draws.
    hash_expr = f"xxhash64({seed}, CAST(point AS array<float>))"
    uniform_expr = f"(shiftrightunsigned({hash_expr}, 12) + 0.5D) / {2**52}"
    exploded_points = F.posexplode(F.array(*point_sets)).alias("set_no", "point")
    points = (
        df.select(exploded_points, F.expr(f"double({weight}) AS weight"))
        .filter("point IS NOT NULL")
        .groupBy("set_no", "point")
        .agg(F.expr("sum(weight) AS weight"))
        .selectExpr("*", f"-ln({uniform_expr}) AS draw")
    )
    blocks = checkpoint(
        points.mapInArrow(point_blocks.pack, point_blocks.BLOCK_SCHEMA)
    ).persist()
    try:
        yield blocks
    finally:
        blocks.unpersist()


def _build_coresets(blocks: DataFrame, sample_size: int) -> dict[int, ClusteringResult]:
    """Reduce each point set to a coreset of at most ``2 * sample_size`` small clusters.

    The first round samples points by weight. The second also weights them by squared distance from
    the first round's candidates, so that small, distant clusters are not missed.
    """
    candidates, sampled_points = {}, defaultdict(list)
    for _ in range(2):
        sample_partition = partial(
            point_blocks.draw_candidates, candidates, sample_size
        )
        partition_samples = blocks.mapInArrow(
            sample_partition, point_blocks.CANDIDATE_SCHEMA
        )
        for row in top_per_group(
            partition_samples, ["set_no"], ["arrival"], sample_size
        ).collect():
            sampled_points[row.set_no].append(row.point)
        candidates = {
            set_no: np.array(sorted(points))
            for set_no, points in sampled_points.items()
        }
    step_results = (
        _lloyd_step(blocks, list(candidates.items()), 1) if candidates else []
    )
    return {
        set_no: updated
        for set_no, (_, updated) in zip(candidates, step_results, strict=True)
    }


def _refine_models(
    blocks: DataFrame,
    initial_centres: Mapping[tuple[int, int], np.ndarray],
    tolerances: Mapping[int, float],
    max_iterations: int,
) -> dict[tuple[int, int], ClusteringResult]:
    """Run Lloyd's algorithm on all (set number, k) models together, skipping converged ones.

    A converged model keeps the centres that were last evaluated, so its sizes and inertias are
    exact.
    """
    active, results = dict(initial_centres), {}
    for iteration in range(1, max_iterations + 1):
        if not active:
            break
        models = [(set_no, centres) for (set_no, _), centres in active.items()]
        step_results = _lloyd_step(blocks, models, iteration)
        for key, (current, updated) in zip(list(active), step_results, strict=True):
            if ((updated.centres - current.centres) ** 2).sum(
                axis=1
            ).max() <= tolerances[key[0]]:
                results[key] = current
                del active[key]
            else:
                results[key], active[key] = updated, updated.centres
    return results


def _lloyd_step(
    blocks: DataFrame, models: Sequence[tuple[int, np.ndarray]], iteration: int
) -> list[tuple[ClusteringResult, ClusteringResult]]:
    """Run one Lloyd iteration and return each model's result before and after the centre update."""
    dimensions = max(centres.shape[1] for _, centres in models)
    sum_columns = point_blocks.cluster_sum_columns(dimensions)
    schema = ", ".join(
        ["model bigint", "cluster bigint", *[f"{name} double" for name in sum_columns]]
    )
    sums = F.expr(f"array({', '.join(f'sum({name})' for name in sum_columns)})")
    partial_sums = blocks.mapInArrow(
        partial(point_blocks.sum_clusters, models, dimensions), schema
    )

    totals = [np.zeros((len(centres), len(sum_columns))) for _, centres in models]
    for model, cluster, values in (
        partial_sums.groupBy("model", "cluster").agg(sums).collect()
    ):
        totals[model][cluster] = values

    results = []
    for (_, centres), total in zip(models, totals, strict=True):
        sizes = total[:, 0].astype(np.int64)
        costs = total[:, 1]
        means = point_blocks.compute_cluster_means(
            total[:, 2 : 2 + centres.shape[1]], sizes, centres
        )
        updated_costs = np.maximum(
            costs - sizes * ((means - centres) ** 2).sum(axis=1), 0
        )
        current = ClusteringResult(centres, sizes, costs, iteration)
        results.append(
            (current, replace(current, centres=means, inertias=updated_costs))
        )
    return results


def _select_initial_centres(
    coreset: ClusteringResult, k: int, rng: np.random.Generator
) -> np.ndarray:
    is_nonempty = coreset.sizes > 0
    return point_blocks.best_of_restarts(
        coreset.centres[is_nonempty], coreset.sizes[is_nonempty], k, rng
    )


def _variance(coreset: ClusteringResult) -> float:
    mean = np.average(coreset.centres, axis=0, weights=coreset.sizes)
    between_cluster_ss = coreset.sizes @ ((coreset.centres - mean) ** 2).sum(axis=1)
    return (between_cluster_ss + coreset.inertia) / coreset.sizes.sum()
