"""Wavelet matrix for storing the token ids of one shard.

Plane 0 holds the most significant bit of every id. The ids are then stably partitioned by that
bit, zeros first, and the next plane holds their next bit. Rank (counting the set bits before a
position) traces an id down the planes, and select (finding the n-th set bit) traces it back up.
"""

from dataclasses import dataclass

import numpy as np

_BLOCK_BITS = 512

# Row n is a bitmask that selects the first n bits of a block.
_PREFIX_MASKS = np.packbits(np.tri(_BLOCK_BITS, k=-1, dtype=bool), axis=1)


@dataclass(frozen=True)
class WaveletMatrix:
    """Bit planes in 64-byte blocks, with a rank index counting the set bits before each block."""

    length: int
    planes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, levels: int) -> "WaveletMatrix":
        """Build a matrix from fewer than 2**32 ids, each less than ``2**levels``."""
        ids = ids.astype(np.min_scalar_type(2**levels - 1))
        n_blocks = len(ids) // _BLOCK_BITS + 1
        planes = np.zeros((levels, n_blocks, _BLOCK_BITS // 8), np.uint8)
        for level, plane in enumerate(planes):
            bits = (ids & (1 << (levels - 1 - level))) != 0
            packed = np.packbits(bits)
            plane.reshape(-1)[: len(packed)] = packed
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        popcounts = np.bitwise_count(planes.view(np.uint64)).sum(axis=2)
        return cls(
            len(ids), planes, (popcounts.cumsum(axis=1) - popcounts).astype("<u4")
        )

    @classmethod
    def from_bytes(cls, length: int, planes: bytes, ranks: bytes) -> "WaveletMatrix":
        """Deserialise a matrix from the raw bytes of its planes and ranks."""
        n_blocks = length // _BLOCK_BITS + 1
        plane_array = np.frombuffer(planes, np.uint8).reshape(
            -1, n_blocks, _BLOCK_BITS // 8
        )
        return cls(
            length, plane_array, np.frombuffer(ranks, "<u4").reshape(-1, n_blocks)
        )

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        ids = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes):
            bits = plane.reshape(-1)[positions // 8] >> (7 - positions % 8) & 1
            ids = 2 * ids + bits
            positions = self._descend(level, bits, positions)
        return ids

    def count(self, token: int) -> int:
        """Count the occurrences of a token."""
        start, end = self._bottom_range(token)
        return int(end - start)

    def select(self, token: int, occurrence_indices: np.ndarray) -> np.ndarray:
        """Return the positions of a token for the given zero-based occurrence indices."""
        positions = self._bottom_range(token)[0] + occurrence_indices
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            bit = token >> shift & 1
            positions = self._select_bit(
                level, bit, positions - bit * self._zeros(level)
            )
        return positions

    def decode(self) -> np.ndarray:
        """Reconstruct all ids by inverting the partitioning from the last plane to the first."""
        ids = np.zeros(self.length, np.min_scalar_type(2 ** len(self.planes) - 1))
        for shift, plane in enumerate(self.planes[::-1]):
            bits = np.unpackbits(plane, count=self.length).view(bool)
            n_zeros = self.length - np.count_nonzero(bits)
            restored_ids = np.empty_like(ids)
            restored_ids[np.flatnonzero(~bits)] = ids[:n_zeros]
            restored_ids[np.flatnonzero(bits)] = ids[n_zeros:] | (1 << shift)
            ids = restored_ids
        return ids

    def _bottom_range(self, token: int) -> np.ndarray:
        """Return the contiguous [start, end) range of a token after the final partitioning."""
        levels = len(self.planes)
        bounds = np.array([0, self.length if 0 <= token < 2**levels else 0])
        for level in range(levels):
            bounds = self._descend(level, token >> (levels - 1 - level) & 1, bounds)
        return bounds

    def _descend(
        self, level: int, bits: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        ones_before = self._rank(level, positions)
        return np.where(bits, self._zeros(level) + ones_before, positions - ones_before)

    def _zeros(self, level: int) -> int:
        return self.length - int(self._rank(level, np.array([self.length]))[0])

    def _rank(self, level: int, positions: np.ndarray) -> np.ndarray:
        blocks, offsets = np.divmod(positions, _BLOCK_BITS)
        popcounts = np.bitwise_count(
            self.planes[level, blocks] & _PREFIX_MASKS[offsets]
        )
        return self.ranks[level, blocks] + popcounts.sum(axis=1, dtype=np.int64)

    def _select_bit(
        self, level: int, bit: int, occurrence_indices: np.ndarray
    ) -> np.ndarray:
        ones_before = self.ranks[level].astype(np.int64)
        block_ranks = (
            ones_before
            if bit
            else np.arange(len(ones_before)) * _BLOCK_BITS - ones_before
        )
        blocks = np.searchsorted(block_ranks, occurrence_indices, side="right") - 1
        cumulative_counts = (
            np.unpackbits(self.planes[level, blocks], axis=1) == bit
        ).cumsum(1, np.int16)
        offsets = (
            cumulative_counts > (occurrence_indices - block_ranks[blocks])[:, None]
        ).argmax(axis=1)
        return blocks * _BLOCK_BITS + offsets
