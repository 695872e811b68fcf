"""Gradient-boosted trees for small integer features.

The model is just three arrays, so a task can score candidates in the same step that finds them, without a shuffle.
"""

from typing import NamedTuple

import numpy as np

from flightlens.llm.calibration import sigmoid


class BoostedTrees(NamedTuple):
    """Complete binary trees stored in heap order, one per row. Values above a node's threshold (``cuts``) go right."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        n_trees, n_splits = self.cuts.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), np.int64)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.cuts[trees, nodes])
        return self.leaves[trees, nodes - n_splits].sum(axis=1)


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    depth: int = 6,
    rate: float = 0.4,
    l2_reg: float = 1.0,
) -> BoostedTrees:
    """Fit trees by Newton boosting on log loss, choosing each level's splits from gradient and Hessian histograms."""
    n_features = rows.shape[1]
    n_bins = int(rows.max()) + 1
    feature_bins = np.arange(n_features) * n_bins + rows
    row_indexes = np.arange(len(rows))
    margins, trees = np.zeros(len(rows)), []
    for _ in range(n_trees):
        probs = sigmoid(margins)
        grad_stats = labels - probs, probs * (1 - probs)
        repeated_stats = [np.repeat(stat, n_features) for stat in grad_stats]
        nodes, splits = np.zeros(len(rows), np.int64), []
        for level in range(depth):
            shape = (1 << level, n_features, n_bins)
            bins = (nodes[:, None] * n_features * n_bins + feature_bins).ravel()
            grad, hess = (
                np.bincount(bins, stat, np.prod(shape)).reshape(shape).cumsum(2)
                for stat in repeated_stats
            )
            gains = grad**2 / (hess + l2_reg) + (grad[..., -1:] - grad) ** 2 / (
                hess[..., -1:] - hess + l2_reg
            )
            features, thresholds = np.divmod(
                gains.reshape(1 << level, -1).argmax(axis=1), n_bins
            )
            splits.append((features, thresholds))
            nodes = 2 * nodes + (rows[row_indexes, features[nodes]] > thresholds[nodes])
        grad, hess = (np.bincount(nodes, stat, 1 << depth) for stat in grad_stats)
        leaves = rate * grad / (hess + l2_reg)
        margins += leaves[nodes]
        trees.append((*map(np.concatenate, zip(*splits)), leaves))
    return BoostedTrees(*map(np.stack, zip(*trees)))
