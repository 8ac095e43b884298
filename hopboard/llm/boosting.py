"""Gradient-boosted symmetric (oblivious) trees with logistic loss, trained on a bounded sample and scored on executors.

All nodes at the same depth of a symmetric tree share one split, so inference is a few comparisons and a lookup.
"""

from typing import NamedTuple

import numpy as np

NUM_TREES = 200
TREE_DEPTH = 7
LEARNING_RATE = 0.3
NUM_BINS = 32
L2 = 2.0
# Approximate sample size for each tree's split search. Rows are sampled by gradient magnitude and reweighted.
ROWS_PER_TREE = 3000


class Tree(NamedTuple):
    features: list[int]
    thresholds: list[float]
    values: np.ndarray

    def leaves(self, feature_matrix: np.ndarray) -> np.ndarray:
        leaf_ids = np.zeros(feature_matrix.shape[1], np.uint8)
        for feature, threshold in zip(self.features, self.thresholds):
            leaf_ids += leaf_ids + (feature_matrix[feature] > threshold)
        return leaf_ids


def predict_log_odds(trees: list[Tree], feature_matrix: np.ndarray) -> np.ndarray:
    """Predict the log-odds for each sample in ``feature_matrix``, which has shape (n_features, n_samples)."""
    return sum(tree.values[tree.leaves(feature_matrix)] for tree in trees)


def _find_best_splits(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
) -> list[tuple[int, int]]:
    """For each tree level, greedily choose the (feature, bin) split with the highest total gain across leaves."""
    leaf_ids = np.zeros(bins.shape[1], np.int64)
    splits = []
    bin_offsets = bins + NUM_BINS * np.arange(len(bins))[:, None]
    weights = [np.tile(values, len(bins)) for values in (gradients, hessians)]
    for level in range(TREE_DEPTH):
        shape = (1 << level, len(bins), NUM_BINS)
        hist_indices = (bin_offsets + leaf_ids * len(bins) * NUM_BINS).ravel()
        grad_sum, hess_sum = (
            np.bincount(hist_indices, values, np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for values in weights
        )
        gains = grad_sum**2 / (hess_sum + L2) + (
            grad_sum[..., -1:] - grad_sum
        ) ** 2 / (hess_sum[..., -1:] - hess_sum + L2)
        feature, split_bin = divmod(int(gains.sum(axis=0).argmax()), NUM_BINS)
        splits.append((feature, split_bin))
        leaf_ids = 2 * leaf_ids + (bins[feature] > split_bin)
    return splits


def fit(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    n_trees: int = NUM_TREES,
    seed: int = 0,
) -> list[Tree]:
    """Fit the ensemble to boolean ``labels``. ``feature_matrix`` has shape (n_features, n_samples)."""
    rng = np.random.default_rng(seed)
    bin_edges = np.quantile(
        feature_matrix, np.linspace(0, 1, NUM_BINS), axis=1, method="lower"
    ).T
    bins = np.array(
        [
            np.searchsorted(edges, values).astype(np.uint8)
            for edges, values in zip(bin_edges, feature_matrix)
        ]
    )
    trees, scores = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probabilities = 0.5 + 0.5 * np.tanh(scores / 2)
        gradients, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        sample_rates = (
            ROWS_PER_TREE * np.abs(gradients) / (np.abs(gradients).sum() + 1e-12)
        ).clip(max=1)
        sampled = np.flatnonzero(rng.random(len(labels)) < sample_rates)
        splits = _find_best_splits(
            bins[:, sampled],
            gradients[sampled] / sample_rates[sampled],
            hessians[sampled] / sample_rates[sampled],
        )
        tree = Tree(
            [feature for feature, _ in splits],
            [bin_edges[split] for split in splits],
            np.empty(0),
        )
        leaf_ids = tree.leaves(feature_matrix)
        grad_sum, hess_sum = (
            np.bincount(leaf_ids, values, 1 << TREE_DEPTH)
            for values in (gradients, hessians)
        )
        trees.append(
            tree._replace(
                values=(LEARNING_RATE * grad_sum / (hess_sum + L2)).astype(np.float32)
            )
        )
        scores += trees[-1].values[leaf_ids]
    return trees
