"""Per-partition k-means steps, implemented as ``mapInArrow`` functions over blocks of points.

A block is one Arrow batch of a point set, serialised as a single binary value. Each pass then
transfers a few large values from the JVM instead of converting every row again. When fitting one
model per group, a block is instead a row's ``_numbers`` list, which holds each point's weight and
coordinates.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so it runs on executors that do not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = "set_no bigint, n_points bigint, numbers binary"
CANDIDATE_SCHEMA = "set_no bigint, arrival double, point array<double>"

RESTARTS = 32

# A restart stops once an iteration reduces its cost by less than this fraction.
_LEAST_GAIN = 1e-4

_MAX_ITERATIONS = 1000
_SCORES_PER_PRODUCT = 1 << 15

# Scores within this tolerance, relative to the squared norms, may differ only by rounding error.
_NEAR_TIE = 1e-11


def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows of ``set_no``, ``weight``, ``draw`` and ``point`` into binary blocks."""
    for batch in batches:
        set_nos = batch["set_no"].to_numpy()
        for set_no in np.unique(set_nos).tolist():
            rows = batch.filter(set_nos == set_no)
            coords = rows["point"].flatten().to_numpy().reshape(len(rows), -1).T
            payload = np.vstack([rows["weight"], rows["draw"], coords]).tobytes()
            yield pa.record_batch(
                {"set_no": [set_no], "n_points": [len(rows)], "numbers": [payload]}
            )


def draw_candidates(
    chosen: Mapping[int, np.ndarray], count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Select the partition's ``count`` candidates per point set by weighted reservoir sampling.

    A point's sampling key, ``arrival``, is its exponential draw divided by its rate: its weight
    times its squared distance to the nearest ``chosen`` point. The smallest keys across all
    partitions form a sample weighted by those rates (Efraimidis and Spirakis, 2006).
    """
    reservoirs = {}
    for set_no, weights, draws, coords in _unpack_blocks(batches):
        rates = (
            weights * _find_nearest_centres(coords, chosen[set_no])[1]
            if chosen
            else weights
        )
        is_eligible = rates > 0
        candidates = np.vstack(
            [draws[is_eligible] / rates[is_eligible], coords[:, is_eligible]]
        )
        if set_no in reservoirs:
            candidates = np.hstack([reservoirs[set_no], candidates])
        reservoirs[set_no] = candidates[:, np.argsort(candidates[0])[:count]]
    for set_no, candidates in reservoirs.items():
        points = pa.array(candidates[1:].T.tolist(), pa.list_(pa.float64()))
        set_nos = np.full(len(points), set_no)
        yield pa.record_batch(
            {"set_no": set_nos, "arrival": candidates[0], "point": points}
        )


def cluster_sum_columns(dimensions: int) -> list[str]:
    """Return the columns ``sum_clusters`` aggregates: weight, squared distance and coordinates."""
    return ["weight", "cost", *[f"axis{i}" for i in range(dimensions)]]


def sum_clusters(
    models: Sequence[tuple[int, np.ndarray]],
    dimensions: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums per ``model`` and ``cluster``. A model is a (set number, centres) pair."""
    sum_columns = cluster_sum_columns(dimensions)
    totals = [np.zeros((len(sum_columns), len(centres))) for _, centres in models]
    for set_no, weights, _, coords in _unpack_blocks(batches):
        for total, (model_set_no, centres) in zip(totals, models, strict=True):
            if model_set_no == set_no:
                labels, distances = _find_nearest_centres(coords, centres)
                for row, values in zip(total, [1.0, distances, *coords], strict=False):
                    row += np.bincount(labels, weights * values, len(centres))
    for model, total in enumerate(totals):
        clusters = np.arange(total.shape[1])
        columns = [np.full_like(clusters, model), clusters, *total]
        yield pa.record_batch(columns, ["model", "cluster", *sum_columns])


def condense_each(
    size: int, seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each row's points with a coreset of at most ``size`` weighted cluster means."""
    for batch in batches:
        coresets = []
        for weights, points in _iter_weighted_points(batch):
            rng = np.random.default_rng(seed)
            min_distances = np.ones(len(points))
            labels = np.zeros(len(points), int)
            for cluster in range(min(size, len(points))):
                centre = points[
                    np.argmax(
                        weights
                        * min_distances
                        / rng.exponential(size=len(min_distances))
                    )
                ]
                distances = ((points - centre) ** 2).sum(axis=1)
                is_nearer = (distances < min_distances) | (cluster == 0)
                labels[is_nearer], min_distances[is_nearer] = (
                    cluster,
                    distances[is_nearer],
                )
            coresets.append(
                np.column_stack(
                    _cluster_weights_and_means(points, weights, labels)
                ).tolist()
            )
        yield batch.drop_columns("_numbers").append_column(
            "_numbers", pa.array(coresets)
        )


def cluster_each(
    k: int, seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each row's points with their k-means ``_centres``, in ascending order.

    The best random restart is compared with a farthest-first initialisation, which finds isolated
    outliers that random seeding can miss, and the lower-cost result is kept.
    """
    for batch in batches:
        centres = []
        for weights, points in _iter_weighted_points(batch):
            best = best_of_restarts(points, weights, k, np.random.default_rng(seed))
            runs = [_run_lloyd(points, weights, init, k) for init in (best, best[:1])]
            centres.append(sorted(min(runs, key=lambda run: run[1])[0].tolist()))
        yield batch.drop_columns("_numbers").append_column(
            "_centres", pa.array(centres)
        )


def best_of_restarts(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the lowest-cost centres from ``RESTARTS`` k-means++ runs on a small set of points."""
    if len(points) <= k:
        return points
    origin = np.average(points, axis=0, weights=weights)
    points = points - origin
    centres = _init_kmeans_plus_plus(points, weights, k, rng)
    costs = np.full(RESTARTS, np.inf)
    active_runs = np.arange(RESTARTS)
    while len(active_runs):
        distances = _squared_distances(centres[active_runs], points)
        member_weights = (
            distances.argmin(axis=1, keepdims=True) == np.arange(k)[:, None]
        ) * weights
        centres[active_runs] = compute_cluster_means(
            member_weights @ points, member_weights.sum(axis=2), centres[active_runs]
        )
        prev_costs, costs[active_runs] = (
            costs[active_runs],
            distances.min(axis=1) @ weights,
        )
        active_runs = active_runs[costs[active_runs] < prev_costs * (1 - _LEAST_GAIN)]
    return np.array(sorted((centres[costs.argmin()] + origin).tolist()))


def compute_cluster_means(
    sums: np.ndarray, sizes: np.ndarray, fallback: np.ndarray
) -> np.ndarray:
    """Divide each cluster's coordinate sums by its size, using ``fallback`` for empty clusters."""
    return np.divide(
        sums, sizes[..., None], out=fallback.copy(), where=sizes[..., None] > 0
    )


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample k-means++ seeds (Arthur and Vassilvitskii, 2007), shaped (RESTARTS, k, dimensions)."""
    centres = []
    min_distances = np.ones((RESTARTS, len(points)))
    while len(centres) < k:
        sampled = points[
            np.argmax(
                weights * min_distances / rng.exponential(size=min_distances.shape),
                axis=1,
            )
        ]
        distances = _squared_distances(sampled, points)
        min_distances = np.minimum(min_distances, distances) if centres else distances
        centres.append(sampled)
    return np.stack(centres, axis=1)


def _squared_distances(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    norms = (centres**2).sum(axis=-1, keepdims=True) + (points**2).sum(axis=1)
    return np.maximum(norms - 2 * centres @ points.T, 0)


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray, k: int
) -> tuple[np.ndarray, float]:
    """Run Lloyd's algorithm and return the final centres and cost.

    Missing or empty clusters are seeded at the point with the largest weighted squared distance.
    """
    prev_labels = None
    for _ in range(_MAX_ITERATIONS):
        labels, distances = _find_nearest_centres(points.T, centres)
        if len(centres) < k and distances.any():
            centres = np.vstack([centres, points[np.argmax(weights * distances)]])
        elif np.array_equal(labels, prev_labels) or len(centres) == len(points):
            break
        else:
            centres = _cluster_weights_and_means(points, weights, labels)[1]
            prev_labels = labels
    return centres, weights @ distances


def _cluster_weights_and_means(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the total weight and mean of each non-empty cluster."""
    sizes = np.bincount(labels, weights)
    sums = np.column_stack([np.bincount(labels, weights * coord) for coord in points.T])
    return sizes[sizes > 0], sums[sizes > 0] / sizes[sizes > 0, None]


def _iter_weighted_points(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each row's weights and deduplicated points, sorted so input order has no effect."""
    for block in batch["_numbers"]:
        rows = block.values.flatten().to_numpy().reshape(len(block), -1)
        points, inverse_indices = np.unique(rows[:, 1:], axis=0, return_inverse=True)
        yield np.bincount(inverse_indices.ravel(), rows[:, 0]), points


def _unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each block's set number, weights, draws and coordinates (one row per dimension)."""
    for batch in batches:
        for set_no, n_points, payload in zip(*batch.columns, strict=True):
            matrix = np.frombuffer(payload.as_buffer()).reshape(-1, n_points.as_py())
            yield set_no.as_py(), matrix[0], matrix[1], matrix[2:]


def _find_nearest_centres(
    coords: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre (lowest index on ties) and its squared distance to it."""
    chunks = np.array_split(
        coords, coords.shape[1] * len(centres) // _SCORES_PER_PRODUCT + 1, axis=1
    )
    labels = np.concatenate([_labels(chunk, centres) for chunk in chunks])
    return labels, ((coords - centres.T[:, labels]) ** 2).sum(axis=0)


def _labels(coords: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Assign points to centres with a matrix product, resolving near ties with direct distances."""
    origin = centres.mean(axis=0)
    points = coords - origin[:, None]
    shifted_centres = centres - origin
    half_norms = (shifted_centres**2).sum(axis=1, keepdims=True) / 2
    scores = half_norms - shifted_centres @ points
    tolerance = _NEAR_TIE * (half_norms.max() + (points**2).sum(axis=0))
    is_candidate = scores <= scores.min(axis=0) + tolerance
    labels = is_candidate.argmax(axis=0)
    is_tied = is_candidate.sum(axis=0) > 1
    if is_tied.any():
        squared_diffs = (
            (x - c[:, None]) ** 2
            for x, c in zip(coords[:, is_tied], centres.T, strict=True)
        )
        labels[is_tied] = sum(squared_diffs).argmin(axis=0)
    return labels
