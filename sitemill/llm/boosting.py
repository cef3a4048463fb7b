"""Histogram-based gradient-boosted trees with logistic loss (Friedman, 2001; Ke et al., 2017)."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

_BINS = 64
_L2_PENALTY = 1.0
_MIN_HESSIAN = 0.1
_MIN_GAIN = 1e-3
_ROW_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row. Node `i` has children `2i + 1` and `2i + 2`.

    A sample goes right if its value for the node's entry in `features` exceeds the entry in `thresholds`.
    A node that doesn't split has an infinite threshold. `leaves` holds the log odds added to `base`, and
    `sizes` holds the total training sample weight in each leaf.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    sizes: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        trees: int,
        depth: int,
        rate: float,
    ) -> "Forest":
        """Fit the ensemble to `samples` and 0/1 `labels`. The learning `rate` scales each tree's Newton step."""
        edges = np.array([_bin_edges(column) for column in samples.T])
        bins = np.array([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
        base_margin = float(
            np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 0.5))
        )
        margins = np.full(len(labels), base_margin)
        fitted_trees = []
        for _ in range(trees):
            probs = _logistic(margins)
            gradients, hessians = weights * (labels - probs), weights * probs * (
                1 - probs
            )
            features, split_bins, leaf_ids = _grow_tree(
                bins, gradients, hessians, depth
            )
            gradient_sums, hessian_sums, sizes = (
                np.bincount(leaf_ids, stat, 2**depth)
                for stat in (gradients, hessians, weights)
            )
            leaf_values = rate * gradient_sums / (hessian_sums + _L2_PENALTY)
            margins += leaf_values[leaf_ids]
            fitted_trees.append(
                (features, edges[features, split_bins], leaf_values, sizes)
            )
        return cls(base_margin, *map(np.array, zip(*fitted_trees)))

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's probability of label 1. Traversal is vectorized over samples and trees."""
        tree_ids = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        margins = np.full(len(samples), self.base)
        for batch, path in self._paths(samples):
            margins[batch] += self.leaves[tree_ids, path[-1] - num_internal_nodes].sum(
                axis=1
            )
        return _logistic(margins)

    def contributions(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's feature contributions, relative to the mean log odds of the training set.

        The change in mean leaf value from a parent to its child is attributed to the split feature.
        """
        tree_ids = np.arange(len(self.leaves))
        means = self._node_means()
        attributions = np.zeros(samples.shape)
        for batch, path in self._paths(samples):
            for parents, children in pairwise(path):
                indices = (
                    np.arange(len(parents))[:, None],
                    self.features[tree_ids, parents],
                )
                np.add.at(
                    attributions[batch],
                    indices,
                    means[tree_ids, children] - means[tree_ids, parents],
                )
        return attributions

    def _paths(self, samples: np.ndarray) -> Iterator[tuple[slice, list[np.ndarray]]]:
        """Yield each batch's slice and decision paths: the node per sample and tree at each level, root first."""
        tree_ids = np.arange(len(self.leaves))
        for start in range(0, len(samples), _ROW_BATCH_SIZE):
            batch = slice(start, start + _ROW_BATCH_SIZE)
            path = [np.zeros((len(samples[batch]), len(tree_ids)), np.int64)]
            for _ in range(self.features.shape[1].bit_length()):
                feature_values = np.take_along_axis(
                    samples[batch], self.features[tree_ids, path[-1]], axis=1
                )
                path.append(
                    2 * path[-1]
                    + 1
                    + (feature_values > self.thresholds[tree_ids, path[-1]])
                )
            yield batch, path

    def _node_means(self) -> np.ndarray:
        """Return the mean leaf value under each node of each tree, weighted by training sample weight."""

        def sum_subtrees(leaf_stats: np.ndarray) -> np.ndarray:
            widths = (2**level for level in range(leaf_stats.shape[1].bit_length()))
            return np.hstack(
                [
                    leaf_stats.reshape(len(leaf_stats), width, -1).sum(axis=2)
                    for width in widths
                ]
            )

        node_weights = sum_subtrees(self.sizes)
        return sum_subtrees(self.sizes * self.leaves) / np.where(
            node_weights > 0, node_weights, 1
        )


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return each bin's upper edge, midway between two values. The last bin and unused bins end at infinity.

    Half of the edges are at quantiles. The rest are placed in the widest gaps to isolate outliers.
    """
    distinct, counts = np.unique(column, return_counts=True)
    gaps = np.arange(max(len(distinct) - 1, 0))
    if len(distinct) > _BINS:
        quantiles = np.searchsorted(
            np.cumsum(counts), np.linspace(0, len(column), _BINS // 2 + 1)[1:-1]
        )
        gaps = np.union1d(
            quantiles.clip(max=gaps[-1]),
            np.argsort(np.diff(distinct), kind="stable")[-_BINS // 2 :],
        )
    return np.concatenate(
        [(distinct[gaps] + distinct[gaps + 1]) / 2, np.full(_BINS - len(gaps), np.inf)]
    )


def _grow_tree(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree level-wise. Return each internal node's feature and last left bin, and each sample's leaf."""
    nodes = np.zeros(len(gradients), np.int64)
    sample_ids = np.arange(len(gradients))
    level_splits = []
    for width in (2**level for level in range(depth)):
        node_bins = nodes * _BINS + bins
        histograms = [
            [np.bincount(row, stat, width * _BINS) for row in node_bins]
            for stat in (gradients, hessians)
        ]
        left_gradient, left_hessian = np.reshape(
            histograms, (2, len(bins), width, _BINS)
        ).cumsum(axis=3)
        parent_sums = left_gradient[..., -1:], left_hessian[..., -1:]
        right_sums = parent_sums[0] - left_gradient, parent_sums[1] - left_hessian
        gains = (
            _newton_gain(left_gradient, left_hessian)
            + _newton_gain(*right_sums)
            - _newton_gain(*parent_sums)
        )
        gains[np.minimum(left_hessian, right_sums[1]) < _MIN_HESSIAN] = 0
        gains = gains.transpose(1, 0, 2).reshape(width, -1)
        features, split_bins = np.divmod(gains.argmax(axis=1), _BINS)
        split_bins[gains.max(axis=1) < _MIN_GAIN] = _BINS - 1
        level_splits.append((features, split_bins))
        nodes = 2 * nodes + (bins[features[nodes], sample_ids] > split_bins[nodes])
    return *map(np.concatenate, zip(*level_splits)), nodes


def _newton_gain(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Return twice the loss reduction of a Newton step, given the gradient and Hessian sums."""
    return gradient**2 / (hessian + _L2_PENALTY)


def _logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
