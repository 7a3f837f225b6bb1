"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

from ordermill.llm.arrays import sigmoid


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for ensemble size and regularisation."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 2


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per row of each array.

    Node ``n`` has children ``2n+1`` and ``2n+2``. A sample goes right if its feature value exceeds
    the threshold. Nodes with no useful split have an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1, vectorised over rows and trees at each level."""
        tree_count, internal_count = self.features.shape
        trees = np.arange(tree_count)
        nodes = np.zeros((len(rows), tree_count), np.int64)
        for _ in range(internal_count.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(
            self.base + self.leaves[trees, nodes - internal_count].sum(axis=1)
        )


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Fit by Newton boosting on the logistic loss. With no training rows, it predicts 0.5."""
    edges = np.stack([_bin_edges(column, settings.bins) for column in rows.T])
    binned = np.stack(
        [np.searchsorted(*pair) for pair in zip(edges, rows.T, strict=True)]
    )
    base_log_odds = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))

    log_odds = np.full(len(labels), base_log_odds)
    trees = []
    for _ in range(settings.trees):
        predicted = sigmoid(log_odds)
        gradients, hessians = predicted - labels, predicted * (1 - predicted)
        features, split_bins, nodes = [], [], np.zeros(len(labels), np.int64)
        for level in range(settings.depth):
            feature, split_bin = _find_best_splits(
                binned, nodes, 2**level, gradients, hessians, settings
            )
            features.extend(feature)
            split_bins.extend(split_bin)
            nodes = 2 * nodes + (
                binned[feature[nodes], np.arange(len(labels))] > split_bin[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, x, 2**settings.depth) for x in (gradients, hessians)
        )
        leaf_values = -settings.learning_rate * grad_sum / (hess_sum + settings.l2)
        log_odds += leaf_values[nodes]
        trees.append((features, edges[features, split_bins], leaf_values))
    return Forest(base_log_odds, *map(np.array, zip(*trees, strict=True)))


def _bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return the upper edges of quantile bins, midway between values. The last is infinite."""
    distinct, counts = np.unique(values, return_counts=True)
    quantile_ranks = np.arange(1, bins) * len(values) / bins
    lower_indices = np.unique(np.searchsorted(np.cumsum(counts), quantile_ranks))
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    midpoints = (distinct[lower_indices] + distinct[lower_indices + 1]) / 2
    return np.append(midpoints, np.full(bins - len(lower_indices), np.inf))


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    node_count: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node of a level."""
    flat_bins = nodes * settings.bins + binned

    def compute_child_sums(weights: np.ndarray | None) -> np.ndarray:
        histograms = [
            np.bincount(row, weights, node_count * settings.bins) for row in flat_bins
        ]
        left = (
            np.reshape(histograms, (len(flat_bins), node_count, -1))
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )
        return np.stack([left, left[..., -1:] - left])

    grad_sum, hess_sum, count = map(compute_child_sums, (gradients, hessians, None))
    scores = (grad_sum**2 / (hess_sum + settings.l2)).sum(axis=0)
    gains = np.where(
        count.min(axis=0) >= settings.min_leaf_rows, scores - scores[..., -1:], 0
    )
    gains = gains.reshape(node_count, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), settings.bins)
    return feature, np.where(gains.max(axis=1) > 1e-9, split_bin, settings.bins - 1)
