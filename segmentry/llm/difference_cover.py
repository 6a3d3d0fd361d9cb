"""Longest common extension (LCE) queries on sampled suffixes (Burkhardt and Kärkkäinen, 2003).

Only suffixes starting at positions in the difference cover are sorted. For any two positions, some
offset below ``MODULUS`` moves both to sampled positions. A range minimum query over the sorted
sample then counts the matching full blocks of ``MODULUS`` symbols, and the final partial block is
compared directly. Each query therefore compares at most ``2 * MODULUS`` symbols.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

# A perfect difference set: every residue is the difference of two of its members.
MODULUS = 31
COVER = (0, 1, 3, 8, 12, 18)

_IS_SAMPLED = np.isin(np.arange(MODULUS), COVER)
_COVER_INDEX = np.cumsum(_IS_SAMPLED) - 1

# For each pair of residues, the smallest offset that moves both into the cover.
_IS_SAMPLED_AT_OFFSET = np.array(
    [np.roll(_IS_SAMPLED, -remainder) for remainder in range(MODULUS)]
)
_COMMON_SAMPLE_OFFSETS = (
    _IS_SAMPLED_AT_OFFSET[:, None] & _IS_SAMPLED_AT_OFFSET[None, :]
).argmax(axis=2)


class LongestCommonExtensionIndex:
    """Index for LCE queries over a sequence of non-negative integer symbols."""

    def __init__(self, symbols: np.ndarray):
        n_blocks = len(symbols) // MODULUS + 1
        # Pad with unique negative sentinels so that no match extends past the end of the input.
        padding = -1 - np.arange((n_blocks + 1) * MODULUS - len(symbols))
        self._symbols = np.concatenate([symbols, padding], dtype=np.int32)
        samples = (np.arange(n_blocks)[:, None] * MODULUS + COVER).ravel()
        prefix_ranks = _compute_prefix_ranks(
            sliding_window_view(self._symbols, MODULUS)[samples]
        )
        self._ranks = prefix_ranks[-1]
        self._minima = _build_sparse_table(_build_block_lcp_array(prefix_ranks))

    def extensions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common extension length for each pair of distinct positions."""
        offsets = _COMMON_SAMPLE_OFFSETS[left % MODULUS, right % MODULUS]
        lengths = self._compare(left, right, offsets)
        active = np.flatnonzero(lengths == offsets)
        left = left[active]
        right = right[active]
        offsets = offsets[active]
        offsets += MODULUS * self._blocks_shared(left + offsets, right + offsets)
        tail_lengths = self._compare(
            left + offsets, right + offsets, np.full(len(active), MODULUS)
        )
        lengths[active] = offsets + tail_lengths
        return lengths

    def _compare(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        lengths = np.zeros_like(limits)
        active = np.arange(len(limits))
        for offset in range(limits.max(initial=0)):
            is_match = (
                self._symbols[left[active] + offset]
                == self._symbols[right[active] + offset]
            )
            active = active[is_match & (offset < limits[active])]
            lengths[active] += 1
        return lengths

    def _blocks_shared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Count the full leading blocks shared by sampled suffixes, using a range minimum query."""
        blocks, remainders = np.divmod([left, right], MODULUS)
        ranks = self._ranks[blocks * len(COVER) + _COVER_INDEX[remainders]]
        low, high = ranks.min(axis=0), ranks.max(axis=0)
        level = np.frexp(high - low)[1] - 1
        return np.minimum(
            self._minima[level, low], self._minima[level, high - (1 << level)]
        )


def _compute_prefix_ranks(blocks: np.ndarray) -> list[np.ndarray]:
    """Rank the sampled suffixes by prefix doubling, treating each leading block as one symbol.

    At level k, two suffixes share a rank if their first 2^k blocks are equal. The last level holds
    the final, unique suffix ranks.
    """
    block_type = pa.binary(MODULUS * blocks.itemsize)
    packed = pa.Array.from_buffers(
        block_type, len(blocks), [None, pa.py_buffer(blocks)]
    )
    ranks = [packed.dictionary_encode().indices.to_numpy()]
    stride = len(COVER)
    while ranks[-1].max() + 1 < len(blocks):
        pairs = ranks[-1].astype(np.int64) << 32
        pairs[:-stride] += ranks[-1][stride:] + 1
        ranks.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
        stride *= 2
    return ranks


def _build_block_lcp_array(prefix_ranks: list[np.ndarray]) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in blocks, of adjacent sorted suffixes."""
    order = np.argsort(prefix_ranks[-1])
    lcp = np.zeros(len(order) - 1, np.int32)
    for level in reversed(range(len(prefix_ranks) - 1)):
        left, right = (
            samples + lcp * len(COVER) for samples in (order[:-1], order[1:])
        )
        lcp[prefix_ranks[level][left] == prefix_ranks[level][right]] += 1 << level
    return lcp


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a sparse table where entry [k, i] is the minimum of the 2^k values starting at i."""
    table = np.tile(values, (len(values).bit_length(), 1))
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return table
