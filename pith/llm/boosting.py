"""Gradient-boosted trees and isotonic calibration for a bounded table of labelled features.

Spark computes the features. The table is small enough that training locally is faster than a single
one of the hundreds of Spark jobs that distributed training would need. A fitted model can score
NumPy arrays inside a task or be compiled to a SQL expression.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_N_BINS = 64
_MIN_LEAF_ROWS = 3
_L2_PENALTY = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 * (1 + np.tanh(margins / 2))


@dataclass(frozen=True)
class _Split:
    """Internal tree node. Rows with feature value <= threshold go to ``low``; leaves are floats."""

    feature: int
    threshold: float
    low: "_Split | float"
    high: "_Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose predictions sum to the log odds of the positive class."""

    trees: tuple[_Split | float, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 40,
        depth: int = 3,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Minimise log loss by Newton steps. Empty or single-class data gives a constant model."""
        trees = [float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))]
        if len(np.unique(labels)) < 2:
            return cls(tuple(trees))
        grower = _TreeGrower(features, learning_rate)
        margins = np.full(len(labels), trees[0])
        for _ in range(n_trees):
            probabilities = sigmoid(margins)
            residuals = labels - probabilities
            hessians = probabilities * (1 - probabilities)
            trees.append(
                grower.grow(np.arange(len(labels)), residuals, hessians, depth)
            )
            margins += _predict_tree(trees[-1], features)
        return cls(tuple(trees))

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log odds for each row of ``features``."""
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )

    def sql(self, feature_exprs: Sequence[str]) -> str:
        """Return a Spark SQL expression that computes the log odds from ``feature_exprs``."""
        return " + ".join(_tree_to_sql(tree, feature_exprs) for tree in self.trees)


class _TreeGrower:
    """Grows trees from histograms of binned features."""

    def __init__(self, features: np.ndarray, learning_rate: float):
        self._rate = learning_rate
        self._cuts = [_compute_bin_thresholds(column) for column in features.T]
        bins = [
            np.searchsorted(cuts, column)
            for cuts, column in zip(self._cuts, features.T)
        ]
        self._cells = np.column_stack(bins) + _N_BINS * np.arange(len(bins))

    def grow(
        self, rows: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
    ):
        """Greedily grow a tree with maximum depth ``depth`` on the given row indices."""
        residual_sum = residuals[rows].sum()
        hessian_sum = hessians[rows].sum()
        leaf_value = float(self._rate * residual_sum / (hessian_sum + _L2_PENALTY))
        if depth == 0:
            return leaf_value
        bin_ids = self._cells[rows]
        n_features = len(self._cuts)

        def cumsum_by_bin(values):
            sums = np.bincount(
                bin_ids.ravel(), np.repeat(values, n_features), n_features * _N_BINS
            )
            return sums.reshape(n_features, _N_BINS).cumsum(axis=1).ravel()

        left_residual = cumsum_by_bin(residuals[rows])
        left_hessian = cumsum_by_bin(hessians[rows])
        gains = (
            left_residual**2 / (left_hessian + _L2_PENALTY)
            + (residual_sum - left_residual) ** 2
            / (hessian_sum - left_hessian + _L2_PENALTY)
            - residual_sum**2 / (hessian_sum + _L2_PENALTY)
        )
        n_left = cumsum_by_bin(np.ones(len(rows)))
        gains[np.minimum(n_left, len(rows) - n_left) < _MIN_LEAF_ROWS] = 0
        best_split = int(gains.argmax())
        if gains[best_split] <= 1e-9:
            return leaf_value
        feature, split_bin = divmod(best_split, _N_BINS)
        is_left = bin_ids[:, feature] <= best_split
        children = (
            self.grow(rows[mask], residuals, hessians, depth - 1)
            for mask in (is_left, ~is_left)
        )
        return _Split(feature, float(self._cuts[feature][split_bin]), *children)


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    values = np.unique(column)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < _N_BINS:
        return midpoints
    return midpoints[np.linspace(0, len(midpoints) - 1, _N_BINS - 1).astype(int)]


def _predict_tree(tree: _Split | float, features: np.ndarray) -> np.ndarray | float:
    if isinstance(tree, float):
        return tree
    is_left = features[:, tree.feature] <= tree.threshold
    return np.where(
        is_left, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )


def _tree_to_sql(tree: _Split | float, feature_exprs: Sequence[str]) -> str:
    if isinstance(tree, float):
        return f"{tree!r}D"
    left = _tree_to_sql(tree.low, feature_exprs)
    right = _tree_to_sql(tree.high, feature_exprs)
    return f"IF({feature_exprs[tree.feature]} <= {tree.threshold!r}D, {left}, {right})"


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear map from margins to probabilities."""

    margins: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit isotonic regression (pool adjacent violators). With no rows, all margins map to 0."""
        if not len(margins):
            return cls(np.zeros(1), np.zeros(1))
        unique_margins, inverse, sizes = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        blocks = []
        for upper, positives, size in zip(
            unique_margins, np.bincount(inverse, labels), sizes
        ):
            lower = upper
            while blocks and blocks[-1][2] * size >= positives * blocks[-1][3]:
                lower, _, prev_positives, prev_size = blocks.pop()
                positives, size = positives + prev_positives, size + prev_size
            blocks.append((lower, upper, positives, size))
        knots = {
            bound: positives / size
            for *bounds, positives, size in blocks
            for bound in bounds
        }
        return cls(np.array(list(knots)), np.array(list(knots.values())))

    def apply(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins to calibrated probabilities."""
        return np.interp(margins, self.margins, self.probabilities)

    def threshold(self, probability: float) -> float:
        """Return the lowest margin that reaches ``probability``: -inf if all do, inf if none do."""
        index = int(np.searchsorted(self.probabilities, probability))
        if index in (0, len(self.margins)):
            return np.inf if index else -np.inf
        segment = slice(index - 1, index + 1)
        return float(
            np.interp(probability, self.probabilities[segment], self.margins[segment])
        )
