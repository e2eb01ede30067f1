"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Features are binned by quantile, and trees are grown level by level from gradient histograms.
Every tree is complete: node `i` has children `2i + 1` and `2i + 2`, and a node with no useful
split sends all rows left. Every row therefore traverses every tree in the same number of steps.
"""

from dataclasses import dataclass

import numpy as np

from starkeep.llm.arrays import logistic


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for model size and regularization."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    ridge: float = 1.0
    min_leaf_curvature: float = 0.1


@dataclass(frozen=True)
class Forest:
    """A tree ensemble: a `feature` and `threshold` per internal node, and log odds per leaf."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaves: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of `features`."""
        n_trees, n_internal = self.feature.shape
        rows, tree = np.ogrid[: len(features), :n_trees]
        node = np.zeros((len(features), n_trees), int)
        for _ in range(n_internal.bit_length()):
            go_right = (
                features[rows, self.feature[tree, node]] > self.threshold[tree, node]
            )
            node = 2 * node + 1 + go_right
        return logistic(self.base + self.leaves[tree, node - n_internal].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit a forest by minimizing weighted log loss. With no training rows, it predicts 0.5."""
    edges = np.array([_bin_edges(column, params.bins) for column in features.T])
    binned = np.array([np.searchsorted(*pair) for pair in zip(edges, features.T)])
    base_log_odds = float(np.log((weights @ labels + 1) / (weights @ (1 - labels) + 1)))
    log_odds = np.full(len(labels), base_log_odds)
    trees = []
    for _ in range(params.trees):
        probs = logistic(log_odds)
        gradient, hessian = weights * (probs - labels), weights * probs * (1 - probs)
        node, splits = np.zeros(len(labels), int), []
        for level in range(params.depth):
            feature, split_bin = _best_splits(
                binned, node, 1 << level, gradient, hessian, params
            )
            node = 2 * node + (
                binned[feature[node], np.arange(len(node))] > split_bin[node]
            )
            splits.append((feature, edges[feature, split_bin]))
        grad_sum, hess_sum = (
            np.bincount(node, values, 1 << params.depth)
            for values in (gradient, hessian)
        )
        leaf_values = -params.learning_rate * grad_sum / (hess_sum + params.ridge)
        log_odds += leaf_values[node]
        trees.append((*map(np.concatenate, zip(*splits)), leaf_values))
    return Forest(base_log_odds, *map(np.array, zip(*trees)))


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute upper bin edges midway between each quantile and the next value, padded with inf."""
    edges = np.full(n_bins, np.inf)
    if len(values):
        distinct = np.append(np.unique(values), np.inf)
        quantiles = np.unique(
            np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
        )
        next_values = distinct[np.searchsorted(distinct, quantiles, side="right")]
        edges[: len(quantiles)] = (quantiles + next_values) / 2
    return edges


def _best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    histogram_indices = binned + node * params.bins

    def cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = np.array(
            [
                np.bincount(row, values, n_nodes * params.bins)
                for row in histogram_indices
            ]
        )
        return (
            histograms.reshape(len(binned), n_nodes, params.bins)
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )

    def score_node(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + params.ridge)

    left_grad = cumulative_histograms(gradient)
    left_hess = cumulative_histograms(hessian)
    total_grad = left_grad[:, :, -1:]
    total_hess = left_hess[:, :, -1:]
    gain = score_node(left_grad, left_hess) + score_node(
        total_grad - left_grad, total_hess - left_hess
    )
    gain -= score_node(total_grad, total_hess)
    gain[np.minimum(left_hess, total_hess - left_hess) < params.min_leaf_curvature] = 0
    gain = gain.reshape(n_nodes, -1)
    best_split = np.where(gain.max(axis=1) > 0, gain.argmax(axis=1), params.bins - 1)
    return np.divmod(best_split, params.bins)
