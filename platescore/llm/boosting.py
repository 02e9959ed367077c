"""Histogram-based gradient-boosted decision trees for binary classification, grown level-wise."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 16
_LEARNING_RATE = 0.3
_L2_REGULARIZATION = 2.0
# Subsample rows and features for each tree so that the model does not rely on a single feature.
_ROW_SHARE, _FEATURE_SHARE = 0.4, 0.5
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one per row in heap order.

    A sample moves from node n to 2n + 1 if its feature value exceeds the threshold, and to 2n otherwise.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, trees: int, depth: int
    ) -> "BoostedTrees":
        """Fit the ensemble by minimizing the logistic loss with Newton steps."""
        rng = np.random.default_rng(0)
        bin_edges = np.stack([_compute_bin_edges(column) for column in features.T])
        binned = np.stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, features.T)
            ]
        ).astype(np.uint8)
        feature, split_bin = np.zeros((2, trees, 1 << depth), np.intp)
        leaf = np.zeros((trees, 1 << depth))
        logits = np.zeros(len(labels))
        all_rows = np.arange(len(labels))
        for tree in range(trees):
            probs = 1 / (1 + np.exp(-logits))
            gradient, hessian = probs - labels, probs * (1 - probs)
            rows = np.flatnonzero(rng.random(len(labels)) < _ROW_SHARE)
            sampled_features = rng.permutation(len(binned))[
                : max(1, round(len(binned) * _FEATURE_SHARE))
            ]
            sample, node = binned[sampled_features].take(rows, axis=1), np.ones(
                len(labels), np.intp
            )
            for level_start in 1 << np.arange(depth):
                level = slice(level_start, 2 * level_start)
                best_features, split_bin[tree, level] = _find_best_splits(
                    sample,
                    node[rows] - level_start,
                    level_start,
                    gradient[rows],
                    hessian[rows],
                )
                feature[tree, level] = sampled_features[best_features]
                node = 2 * node + (
                    binned[feature[tree, node], all_rows] > split_bin[tree, node]
                )
            node -= 1 << depth
            grad_sum, hess_sum = (
                np.bincount(node, values, 1 << depth) for values in (gradient, hessian)
            )
            leaf[tree] = -_LEARNING_RATE * grad_sum / (hess_sum + _L2_REGULARIZATION)
            logits += leaf[tree, node]
        return cls(feature, bin_edges[feature, split_bin], leaf)

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each row."""
        (num_trees, num_leaves), result = self.leaf.shape, np.empty(len(features))
        tree_offsets = np.arange(num_trees) * num_leaves
        for start in range(0, len(features), _ROWS_PER_BATCH):
            rows = features[start : start + _ROWS_PER_BATCH]
            row_offsets = np.arange(len(rows))[:, None] * rows.shape[1]
            node = np.ones(num_trees, np.intp)
            for _ in range(num_leaves.bit_length() - 1):
                flat_idx = tree_offsets + node
                node = 2 * node + (
                    rows.take(row_offsets + self.feature.take(flat_idx))
                    > self.threshold.take(flat_idx)
                )
            result[start : start + _ROWS_PER_BATCH] = self.leaf.take(
                tree_offsets - num_leaves + node
            ).sum(axis=1)
        return result


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper bin edges: the minimum, then quantiles of the remaining values.

    The minimum gets its own bin so that sparse binary features can still be split.
    """
    min_value = values.min()
    remaining = np.append(values[values > min_value], values.max())
    return np.array(
        [
            min_value,
            *np.quantile(remaining, np.arange(1, _NUM_BINS - 1) / (_NUM_BINS - 1)),
            np.inf,
        ],
        np.float32,
    )


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split for each node in a level, as the feature and the last bin of the left child."""
    histogram_idx = binned + node * _NUM_BINS
    grad_sum, hess_sum = (
        np.stack(
            [np.bincount(idx, values, num_nodes * _NUM_BINS) for idx in histogram_idx]
        )
        .reshape(-1, num_nodes, _NUM_BINS)
        .cumsum(axis=2)
        for values in (gradient, hessian)
    )
    gain = grad_sum**2 / (hess_sum + _L2_REGULARIZATION)
    gain += (grad_sum[..., -1:] - grad_sum) ** 2 / (
        hess_sum[..., -1:] - hess_sum + _L2_REGULARIZATION
    )
    return np.divmod(
        gain.swapaxes(0, 1).reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS
    )
