"""Gradient-boosted trees for binary classification, fitted to a bounded sample.

The model is a few small arrays, so it can score rows either inside a task's Python code or as a
plain SQL expression. See Friedman, "Greedy Function Approximation" (2001), and for the second-order
split gain Chen and Guestrin, "XGBoost" (2016).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_N_QUANTILES = 32
_N_GAPS = 8
_N_BINS = _N_QUANTILES + _N_GAPS
_LEARNING_RATE = 0.3
_L2_REGULARIZATION = 1.0
_MIN_GAIN = 0.1


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class Tree:
    """A full binary tree. A row goes from node i to 2i + 2 if its feature exceeds the threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the leaf value for each sample."""
        indices = np.arange(len(samples))
        nodes = np.zeros(len(samples), np.int64)
        for _ in range(len(self.features).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (samples[indices, self.features[nodes]] > self.thresholds[nodes])
            )
        return self.leaves[nodes - len(self.features)]

    def sql(self, columns: Sequence[str], node: int = 0) -> str:
        """Return the SQL equivalent of ``predict`` over the feature ``columns``."""
        if node >= len(self.features):
            return f"{float(self.leaves[node - len(self.features)])!r}D"
        left_sql = self.sql(columns, 2 * node + 1)
        threshold = float(self.thresholds[node])
        if threshold == np.inf:
            return left_sql
        right_sql = self.sql(columns, 2 * node + 2)
        return f"if({columns[self.features[node]]} > {threshold!r}D, {right_sql}, {left_sql})"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose positive-class log odds are ``bias`` plus one leaf value per tree."""

    bias: float
    trees: tuple[Tree, ...]

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
    ) -> "BoostedTrees":
        """Fit by minimizing logistic loss. With no samples, every predicted probability is 0.5."""
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if not len(labels):
            return cls(bias, ())
        edges = np.array([_compute_bin_edges(values) for values in samples.T])
        bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(edges, samples.T)]
        )
        log_odds, trees = np.full(len(labels), bias), []
        for _ in range(n_trees):
            probs = sigmoid(log_odds)
            trees.append(
                _grow_tree(bins, edges, labels - probs, probs * (1 - probs), depth)
            )
            log_odds += trees[-1].predict(samples)
        return cls(bias, tuple(trees))

    def log_odds(self, samples: np.ndarray) -> np.ndarray:
        """Return the log odds for each row of a feature matrix."""
        return sum(
            (tree.predict(samples) for tree in self.trees),
            np.full(len(samples), self.bias),
        )

    def log_odds_sql(self, columns: Sequence[str]) -> str:
        """Return the SQL equivalent of ``log_odds`` over the feature ``columns``."""
        return " + ".join(
            [f"{self.bias!r}D", *[tree.sql(columns) for tree in self.trees]]
        )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Place bin edges midway between adjacent values, after each quantile and in the widest gaps.

    Quantiles alone can put both sides of the gap between two classes into one bin.
    """
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(values, np.linspace(0, 1, _N_QUANTILES), method="lower")
    gap_indices = np.resize(np.argsort(-np.diff(distinct), kind="stable"), _N_GAPS)
    edge_indices = np.sort(
        np.concatenate([np.searchsorted(distinct, quantiles), gap_indices])
    )
    return (distinct[edge_indices] + distinct[edge_indices + 1]) / 2


def _grow_tree(
    bins: np.ndarray,
    edges: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
) -> Tree:
    """Grow a tree level-wise by the highest-gain histogram split. The last edge means no split."""
    n_rows, n_features = bins.shape
    nodes, features, thresholds = np.zeros(n_rows, np.int64), [], []
    for level in range(depth):
        shape = (2**level, n_features, _N_BINS)
        cells = (
            (nodes[:, None] * n_features + np.arange(n_features)) * _N_BINS + bins
        ).ravel()
        residual_sum, hessian_sum = [
            np.bincount(cells, values.repeat(n_features), np.prod(shape))
            .reshape(shape)
            .cumsum(2)
            for values in (residuals, hessians)
        ]
        gain = residual_sum**2 / (hessian_sum + _L2_REGULARIZATION)
        gain += (residual_sum[..., -1:] - residual_sum) ** 2 / (
            hessian_sum[..., -1:] - hessian_sum + _L2_REGULARIZATION
        )
        gain[..., -1] += _MIN_GAIN
        feature, edge = np.divmod(gain.reshape(2**level, -1).argmax(axis=1), _N_BINS)
        features.append(feature)
        thresholds.append(edges[feature, edge])
        nodes = 2 * nodes + (bins[np.arange(n_rows), feature[nodes]] > edge[nodes])
    residual_sum, hessian_sum = [
        np.bincount(nodes, values, 2**depth) for values in (residuals, hessians)
    ]
    leaves = _LEARNING_RATE * residual_sum / (hessian_sum + _L2_REGULARIZATION)
    return Tree(np.concatenate(features), np.concatenate(thresholds), leaves)
