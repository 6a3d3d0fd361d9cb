"""Knapsack selection of how many documents of each length fill a token budget."""

import numpy as np

# Minimum number of budget tokens reserved for the exact knapsack search.
KNAPSACK_SEARCH_TOKENS = 1 << 16


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many of the ``counts`` documents of each length to select. Lengths must be positive.

    Proportional allocation runs first, preserving the length distribution. A bounded knapsack then
    fits the remaining budget, so its DP table scales with the longest document, not the budget.
    """
    reserve = max(KNAPSACK_SEARCH_TOKENS, 2 * int(lengths.max(initial=0)))
    allocated = _allocate_proportionally(lengths, counts, max(budget - reserve, 0), rng)
    return allocated + bounded_knapsack(
        lengths, counts - allocated, budget - int(allocated @ lengths), rng
    )


def bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the document counts whose total length is closest to ``budget``, the lower on a tie.

    Each count is split into bundles of 1, 2, 4, ... documents. Bundles are added to the table of
    reachable sums until the budget is reachable, in random order to avoid bias towards any length.
    """
    bundles = [
        (i, n) for i, count in enumerate(counts.tolist()) for n in _bundle_sizes(count)
    ]
    rng.shuffle(bundles)
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(len(reachable), np.int32)
    for bundle_index, (i, n) in enumerate(bundles):
        if reachable[budget]:
            break
        tokens = n * int(lengths[i])
        new_sums = np.flatnonzero(reachable[:-tokens] & ~reachable[tokens:]) + tokens
        reachable[new_sums] = True
        backpointers[new_sums] = bundle_index

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros_like(counts)
    while total:
        i, n = bundles[backpointers[total]]
        selected[i] += n
        total -= n * lengths[i]
    return selected


def _bundle_sizes(count: int) -> list[int]:
    """Binary-split ``count`` into sizes whose subset sums cover every integer up to ``count``."""
    sizes = [1 << power for power in range((count + 1).bit_length() - 1)]
    return [*sizes, count - sum(sizes)] if count > sum(sizes) else sizes


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Select the same fraction of each count within ``budget``.

    Rounding error is carried over to the shorter lengths.
    """
    fraction = budget / max(int(counts @ lengths), 1)
    selected = np.zeros_like(counts)
    token_deficit = 0.0
    for i in np.argsort(-lengths):
        token_deficit += fraction * counts[i] * lengths[i]
        rounded = max(int(token_deficit / lengths[i] + rng.random()), 0)
        selected[i] = min(rounded, counts[i], budget // lengths[i])
        token_deficit -= selected[i] * lengths[i]
        budget -= selected[i] * lengths[i]
    return selected
