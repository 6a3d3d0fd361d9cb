"""Cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Three rounds of random sign flips and fast Hadamard transforms approximate a uniform random
rotation. A rotated vector hashes to its nearest signed axis, and the next nearest axes are the most
likely to contain its neighbours.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ROTATION_STEPS = 3
_MIN_AXES = 32
_VALUES_PER_CHUNK = 1 << 19


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hash tables that each combine several polytopes; ``axes`` is the axis count per polytope."""

    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def draw(
        cls, dimensions: int, tables: int, cells: float, seed: int
    ) -> "CrossPolytopeHash":
        """Generate random hash tables, each with at least ``cells`` cells and one full polytope."""
        padded_dim = max(1 << (dimensions - 1).bit_length(), _MIN_AXES)
        axes = [padded_dim]
        while (cells := cells / (2 * axes[-1])) > 1:
            axes.append(min(math.ceil(cells / 2), padded_dim))
        shape = (len(axes), _ROTATION_STEPS, padded_dim, tables)
        return cls(np.random.default_rng(seed).choice([-1.0, 1.0], shape), tuple(axes))

    @property
    def tables(self) -> int:
        """The number of hash tables."""
        return self.signs.shape[3]

    @property
    def cells_per_table(self) -> int:
        """The number of possible hash values per table."""
        return math.prod(2 * n_axes for n_axes in self.axes)

    def cells(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return the top ``probes`` cells per vector and table, ordered by descending score.

        Cell ids are unique across tables.
        """
        chunk_size = max(_VALUES_PER_CHUNK // (self.tables * self.axes[0] * probes), 1)
        chunks = np.split(vectors, range(chunk_size, len(vectors), chunk_size))
        return np.concatenate([self._best_cells(chunk, probes) for chunk in chunks])

    def _best_cells(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """Find the top cells by beam search, scoring each by the sum of its axis coordinates."""
        cells = np.tile(np.arange(self.tables)[:, None], (len(vectors), 1, 1))
        scores = np.zeros(cells.shape)
        for coordinates in self._signed_coordinates(vectors):
            sums = (scores[..., None] + coordinates[:, :, None]).reshape(
                *cells.shape[:2], -1
            )
            if probes == 1:
                top_indices = sums.argmax(axis=2, keepdims=True)
            else:
                top_indices = np.argsort(-sums, kind="stable")[..., :probes]
            prefix_indices, vertices = np.divmod(top_indices, coordinates.shape[2])
            cells = (
                np.take_along_axis(cells, prefix_indices, 2) * coordinates.shape[2]
                + vertices
            )
            scores = np.take_along_axis(sums, top_indices, 2)
        return cells

    def _signed_coordinates(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each polytope's rotated coordinates and their negations, per vector and table."""
        padded = np.pad(
            vectors.T, [(0, self.signs.shape[2] - vectors.shape[1]), (0, 0)]
        )
        for rotation, n_axes in zip(self.signs, self.axes, strict=True):
            rotated = padded[:, None]
            for signs in rotation:
                rotated = hadamard_transform(rotated * signs[..., None])
            yield np.concatenate([rotated[:n_axes], -rotated[:n_axes]]).T


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along axis 0 (length must be a power of 2)."""
    result = np.ascontiguousarray(values / math.sqrt(len(values)))
    for level in range(len(values).bit_length() - 1):
        halves = result.reshape(1 << level, 2, -1)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return result
