"""Inner product bounds derived from norms and angles to reference directions.

If two vectors are at angles a and b to a reference, the spherical triangle inequality bounds their
cosine similarity between cos(a + b) and cos(a - b). Each reference gives one such interval, and the
true cosine lies in their intersection.
"""

from dataclasses import dataclass

import numpy as np

# Well above the cosine error from computing angles in double precision (even near 0 and pi) and
# then storing and adding them in single precision.
_COSINE_TOLERANCE = 1e-5

_REFINEMENT_ITERATIONS = 8


@dataclass(frozen=True)
class CellBounds:
    """Minimum and maximum norm, and angle to each reference, for the vectors in a cell."""

    least_norm: float
    greatest_norm: float
    least_angles: np.ndarray
    greatest_angles: np.ndarray

    def score_bounds(
        self, norms: np.ndarray, angles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return bounds on each query vector's inner product with any vector in the cell."""
        nearest = np.clip(angles, self.least_angles, self.greatest_angles)
        furthest = np.clip(np.pi - angles, self.least_angles, self.greatest_angles)
        cosines = np.cos(angles + furthest).max(axis=1), np.cos(angles - nearest).min(
            axis=1
        )
        lower, upper = _score_bounds(
            *cosines, np.outer([self.least_norm, self.greatest_norm], norms)
        )
        return lower.min(axis=0), upper.max(axis=0)


def score_bounds(
    norms: np.ndarray,
    angles: np.ndarray,
    other_norms: np.ndarray,
    other_angles: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return bounds on the inner products between one or more query vectors and other vectors.

    Angle arrays are indexed by reference on the first axis. The last axis of ``other_angles``
    indexes the other vectors.
    """
    theta = angles[..., None]
    lower = np.cos(theta + other_angles).max(axis=0)
    upper = np.cos(theta - other_angles).min(axis=0)
    return _score_bounds(lower, upper, np.multiply.outer(norms, other_norms))


def compute_norms_and_angles(
    vectors: np.ndarray, references: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's norm and angle to each reference. Zero vectors get angles of pi / 2."""
    norms, directions = _norms_and_directions(vectors)
    return norms, np.arccos(np.clip(directions @ references.T, -1, 1)).astype(
        np.float32
    )


def fit_reference_directions(sample: np.ndarray, max_references: int) -> np.ndarray:
    """Fit up to ``max_references`` unit vectors to a sample using spherical k-means.

    Centroids are initialised by farthest-first traversal. The bounds are valid for any references,
    but are tighter when the references are close to the data.
    """
    norms, directions = _norms_and_directions(sample)
    directions = np.unique(directions[norms > 0], axis=0)
    if not len(directions):
        return np.eye(1, sample.shape[1])
    references = directions[:1]
    while len(references) < min(max_references, len(directions)):
        furthest = (directions @ references.T).max(axis=1).argmin()
        references = np.vstack([references, directions[furthest]])
    for _ in range(_REFINEMENT_ITERATIONS):
        is_nearest = (directions @ references.T).argmax(axis=1) == np.c_[
            : len(references)
        ]
        lengths, centroids = _norms_and_directions(is_nearest @ directions)
        references = np.where(
            lengths[:, None] > _COSINE_TOLERANCE, centroids, references
        )
    return references


def _score_bounds(
    min_cosines: np.ndarray, max_cosines: np.ndarray, norm_products: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert cosine intervals to integer score bounds, widened to allow for rounding error."""
    lower = np.floor((min_cosines - _COSINE_TOLERANCE) * norm_products)
    upper = np.ceil((max_cosines + _COSINE_TOLERANCE) * norm_products)
    return lower.astype(np.int64), upper.astype(np.int64)


def _norms_and_directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    return norms, vectors / np.where(norms > 0, norms, 1)[:, None]
