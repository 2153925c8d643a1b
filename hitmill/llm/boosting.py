"""Histogram gradient-boosted trees and isotonic calibration, fitted on a bounded sample of labelled rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margins / 2))


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees as flat arrays, one row per tree. Node ``n`` has children ``2n + 1`` and ``2n + 2``."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of label 1. Traversal is vectorized over rows and trees, one level at a time."""
        n_trees, n_internal = self.feature.shape
        tree = np.arange(n_trees)
        row = np.arange(len(features))[:, None]
        node = np.zeros((len(features), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            node = (
                2 * node
                + 1
                + (features[row, self.feature[tree, node]] > self.threshold[tree, node])
            )
        return self.base + self.leaf[tree, node - n_internal].sum(axis=1)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.margins(features))


@dataclass(frozen=True)
class GradientBooster:
    """Newton boosting with logistic loss and histogram-based split finding."""

    trees: int = 60
    depth: int = 3
    bins: int = 64
    learning_rate: float = 0.2
    ridge: float = 1.0
    min_gain: float = 1.5
    feature_share: float = 0.5

    def _cuts(self, values: np.ndarray) -> np.ndarray:
        """Return bin edges midway between adjacent distinct values.

        If there are too many, keep only those at quantiles and in the widest gaps.
        """
        distinct = np.unique(values)
        edge_idx = np.arange(len(distinct) - 1)
        if len(edge_idx) >= self.bins:
            gap_idx = np.argsort(-np.diff(distinct), kind="stable")[: self.bins // 8]
            quantiles = np.linspace(0, 1, self.bins - 1 - len(gap_idx), endpoint=False)
            quantile_idx = np.searchsorted(
                distinct, np.quantile(values, quantiles, method="lower")
            )
            edge_idx = np.intersect1d(edge_idx, np.concatenate((gap_idx, quantile_idx)))
        bin_edges = np.full(self.bins, np.inf)
        bin_edges[: len(edge_idx)] = (distinct[edge_idx] + distinct[edge_idx + 1]) / 2
        return bin_edges

    def _best_splits(
        self,
        binned: np.ndarray,
        node: np.ndarray,
        n_nodes: int,
        gradient: np.ndarray,
        hessian: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split feature and the left child's last bin for each node in a level.

        All bins go left if no split reaches ``min_gain``.
        """
        hist_idx = binned + node * self.bins
        left_gradient, left_hessian = (
            np.stack(
                [
                    np.bincount(idx, w, n_nodes * self.bins).reshape(n_nodes, -1)
                    for idx in hist_idx
                ],
                1,
            ).cumsum(2)
            for w in (gradient, hessian)
        )
        right_gradient = left_gradient[..., -1:] - left_gradient
        right_hessian = left_hessian[..., -1:] - left_hessian
        score = left_gradient**2 / (
            left_hessian + self.ridge
        ) + right_gradient**2 / (right_hessian + self.ridge)
        score[..., -1] += self.min_gain
        return np.divmod(score.reshape(n_nodes, -1).argmax(axis=1), self.bins)

    def fit(self, features: np.ndarray, labels: np.ndarray) -> TreeEnsemble:
        """Fit an ensemble to 0/1 labels.

        With a single class, the model predicts a constant near that label. With no rows, it predicts 0.5.
        """
        n_rows, n_features = features.shape
        bin_edges = np.array([self._cuts(column) for column in features.T])
        binned = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, features.T)
            ]
        )
        n_leaves = 2**self.depth
        ensemble = TreeEnsemble(
            float(np.log((labels.sum() + 1) / (n_rows - labels.sum() + 1))),
            np.zeros((self.trees, n_leaves - 1), np.int64),
            np.zeros((self.trees, n_leaves - 1)),
            np.zeros((self.trees, n_leaves)),
        )
        margins = np.full(n_rows, ensemble.base)
        rng = np.random.default_rng(0)
        for tree in range(self.trees):
            predicted = _sigmoid(margins)
            gradient = labels - predicted
            hessian = predicted * (1 - predicted)
            sampled_features = rng.permutation(n_features)[
                : max(1, round(self.feature_share * n_features))
            ]
            node = np.zeros(n_rows, np.int64)
            for n_nodes in 2 ** np.arange(self.depth):
                best_idx, split_bin = self._best_splits(
                    binned[sampled_features], node, n_nodes, gradient, hessian
                )
                feature = sampled_features[best_idx]
                ensemble.feature[tree, n_nodes - 1 : 2 * n_nodes - 1] = feature
                ensemble.threshold[tree, n_nodes - 1 : 2 * n_nodes - 1] = bin_edges[
                    feature, split_bin
                ]
                node = 2 * node + (
                    binned[feature[node], np.arange(n_rows)] > split_bin[node]
                )
            newton_step = np.bincount(node, gradient, n_leaves) / (
                np.bincount(node, hessian, n_leaves) + self.ridge
            )
            ensemble.leaf[tree] = self.learning_rate * newton_step
            margins += ensemble.leaf[tree, node]
        return ensemble


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear map from margins to probabilities."""

    margins: np.ndarray
    probabilities: np.ndarray

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)


def fit_isotonic(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit isotonic regression by pooling adjacent violators (PAVA) and interpolating between pool means.

    Empty input gives a constant 0.
    """
    distinct, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools: list[np.ndarray] = []
    for pool in np.column_stack(
        (counts, np.bincount(inverse, labels), distinct * counts)
    ):
        while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    pool_sizes, positives, margin_sums = np.array(pools or [(1, 0, 0)]).T
    return Calibration(margin_sums / pool_sizes, positives / pool_sizes)
