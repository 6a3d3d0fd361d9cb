"""Gradient-boosted trees with logistic loss, trained on a bounded sample and evaluated as SQL."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from segmentry.functions.sql_text import double, quote

_THRESHOLDS_PER_FEATURE = 63
_L2_REGULARISATION = 1.0
_MIN_GAIN = 1e-6


@dataclass(frozen=True)
class BoostedTrees:
    """Trees stored as nested SQL conditionals that sum to the log-odds of the positive class."""

    trees: Sequence[str]

    @classmethod
    def fit(
        cls,
        feature_names: Sequence[str],
        features: np.ndarray,
        labels: np.ndarray,
        trees: int,
        depth: int,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit labels in [0, 1] by Newton boosting. With no training rows, always predict 0.5."""
        if not len(labels):
            return cls([double(0)])
        builder = _TreeBuilder(feature_names, features, learning_rate)
        tree_exprs = []
        for _ in range(trees):
            probabilities = 1 / (1 + np.exp(-builder.log_odds))
            grad_hess = np.array(
                [labels - probabilities, probabilities * (1 - probabilities)]
            )
            tree_exprs.append(builder.grow(np.arange(len(labels)), grad_hess, depth))
        return cls(tree_exprs)

    def probability(self) -> Column:
        """Return the positive-class probability, reading the feature columns by name."""
        return 1 / (1 + F.exp(-F.expr(" + ".join(self.trees))))


class _TreeBuilder:
    """Builds trees on quantile-binned features and tracks each row's cumulative log-odds."""

    def __init__(
        self, feature_names: Sequence[str], features: np.ndarray, learning_rate: float
    ):
        quantiles = np.linspace(0, 1, _THRESHOLDS_PER_FEATURE)
        self.thresholds = [
            np.quantile(np.unique(f), quantiles, method="lower") for f in features.T
        ]
        self.bins = np.array([*map(np.searchsorted, self.thresholds, features.T)])
        self.names = feature_names
        self.learning_rate = learning_rate
        self.log_odds = np.zeros(len(features))

    def grow(self, rows: np.ndarray, grad_hess: np.ndarray, depth: int) -> str:
        """Build the subtree for the given row indices and return it as SQL.

        ``grad_hess`` holds the negative gradients (residuals) and Hessians of all training rows.
        """
        node_grad_hess = grad_hess[:, rows]
        if depth:
            gains = np.array(
                [_split_gains(bins, node_grad_hess) for bins in self.bins[:, rows]]
            )
            feature, split = np.unravel_index(gains.argmax(), gains.shape)
            if gains[feature, split] > _MIN_GAIN:
                is_left = self.bins[feature, rows] <= split
                left, right = (
                    self.grow(rows[mask], grad_hess, depth - 1)
                    for mask in (is_left, ~is_left)
                )
                cond = f"{quote(self.names[feature])} <= {double(self.thresholds[feature][split])}"
                return f"if({cond}, {left}, {right})"
        residual, hessian = node_grad_hess.sum(axis=1)
        leaf_value = self.learning_rate * residual / (hessian + _L2_REGULARISATION)
        self.log_odds[rows] += leaf_value
        return double(leaf_value)


def _split_gains(bins: np.ndarray, grad_hess: np.ndarray) -> np.ndarray:
    """Return the loss reduction from splitting after each bin."""
    left = np.array(
        [np.bincount(bins, w, _THRESHOLDS_PER_FEATURE).cumsum() for w in grad_hess]
    )
    total = left[:, -1:]
    return _leaf_gain(*left) + _leaf_gain(*(total - left)) - _leaf_gain(*total)


def _leaf_gain(residual: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return residual**2 / (hessian + _L2_REGULARISATION)
