"""Gradient-boosted trees with isotonic calibration, trained on a bounded sample of dense features.

The fitted model is a few small arrays, so tasks can compute features and score them in a single pass.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BINS = 32
_RIDGE = 1.0


class Forest(NamedTuple):
    """Complete binary trees in heap order. A row goes right at a node if its feature exceeds the threshold."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log-odds for each row."""
        total = np.full(len(rows), self.base)
        row_indices = np.arange(len(rows))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves, strict=True
        ):
            node = np.ones(len(rows), np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                node = 2 * node + (rows[row_indices, features[node]] > thresholds[node])
            total += leaves[node - len(leaves)]
        return total


class CalibratedForest(NamedTuple):
    """A forest and the knots of the isotonic calibration curve that maps its margins to probabilities."""

    forest: Forest
    margins: np.ndarray
    rates: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return np.interp(self.forest.margins(rows), self.margins, self.rates)


def fit_forest(
    rows: np.ndarray, labels: np.ndarray, n_trees: int, depth: int, learning_rate: float
) -> Forest:
    """Fit a forest by Newton boosting on the logistic loss, choosing splits from quantile-binned histograms."""
    base = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    shape = (n_trees if len(rows) else 0, 1 << depth)
    forest = Forest(
        base, np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros(shape)
    )
    edges = [_bin_edges(column) for column in rows.T]
    bins = np.array(
        [
            np.searchsorted(edge, column)
            for edge, column in zip(edges, rows.T, strict=True)
        ]
    )
    margins = np.full(len(rows), base)
    row_indices = np.arange(len(rows))
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves, strict=True
    ):
        predicted = 1 / (1 + np.exp(-margins))
        residuals = labels - predicted
        hessians = predicted * (1 - predicted)
        node = np.ones(len(rows), np.int64)
        for width in (1 << level for level in range(depth)):
            for i, (feature, last_left_bin) in _best_splits(
                bins, node - width, width, residuals, hessians
            ).items():
                features[width + i], thresholds[width + i] = (
                    feature,
                    edges[feature][last_left_bin],
                )
            node = 2 * node + (rows[row_indices, features[node]] > thresholds[node])
        leaf = node - len(leaves)
        step = np.bincount(leaf, residuals, len(leaves)) / (
            np.bincount(leaf, hessians, len(leaves)) + _RIDGE
        )
        leaves[:] = learning_rate * step
        margins += leaves[leaf]
    return forest


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges sampled evenly from the midpoints between distinct values, padded with infinity."""
    unique_values = np.unique(values)
    midpoints = (unique_values[1:] + unique_values[:-1]) / 2
    indices = (
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), _BINS - 1))
        .round()
        .astype(np.int64)
    )
    return np.append(midpoints[indices], np.full(_BINS - len(indices), np.inf))


def _best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> dict[int, tuple[int, int]]:
    """Return the best split, as (feature, last left bin), for each node in a tree level that has positive gain."""
    node_bins = bins + node * _BINS

    def build_cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = np.array(
            [np.bincount(indices, values, n_nodes * _BINS) for indices in node_bins]
        )
        return histograms.reshape(len(bins), n_nodes, _BINS).cumsum(axis=2)

    cum_residual = build_cumulative_histograms(residuals)
    cum_hessian = build_cumulative_histograms(hessians)
    left = cum_residual**2 / (cum_hessian + _RIDGE)
    right = (cum_residual[..., -1:] - cum_residual) ** 2 / (
        cum_hessian[..., -1:] - cum_hessian + _RIDGE
    )
    gains = (left + right - left[..., -1:]).transpose(1, 0, 2).reshape(n_nodes, -1)
    return {
        i: divmod(int(gain.argmax()), _BINS)
        for i, gain in enumerate(gains)
        if gain.max() > 1e-9
    }


def fit_isotonic(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression of labels on margins with pool adjacent violators (PAVA) and return its knots."""
    unique_margins, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, float, float, int]] = []
    for high, positives, size in zip(
        unique_margins, np.bincount(inverse, labels), counts, strict=True
    ):
        low = high
        while pools and pools[-1][2] * size >= positives * pools[-1][3]:
            low, _, prev_positives, prev_size = pools.pop()
            positives, size = positives + prev_positives, size + prev_size
        pools.append((low, high, positives, size))
    knots = {
        margin: positives / size
        for low, high, positives, size in pools
        for margin in (low, high)
    } or {0.0: 0.0}
    return np.array(list(knots)), np.array(list(knots.values()))


def fit_calibrated_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    depth: int = 3,
    learning_rate: float = 0.2,
    n_folds: int = 4,
) -> CalibratedForest:
    """Fit a forest on all rows and calibrate it on out-of-fold margins from stratified cross-validation."""
    fold_ids = np.argsort(np.argsort(labels, kind="stable")) % n_folds
    oof_margins = np.zeros(len(rows))
    for holdout in (fold_ids == fold for fold in range(n_folds)):
        oof_margins[holdout] = fit_forest(
            rows[~holdout], labels[~holdout], n_trees, depth, learning_rate
        ).margins(rows[holdout])
    return CalibratedForest(
        fit_forest(rows, labels, n_trees, depth, learning_rate),
        *fit_isotonic(oof_margins, labels),
    )
