"""Gradient-boosted binary classification trees with monotonic constraints, stored as flat arrays.

Spark's built-in boosted trees don't support constraints and can't be evaluated inside a Python
task. These are trained on a bounded sample and sent to the executors for vectorized batch scoring.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_BINS = 32
_RIDGE = 1.0
# Rows with an absolute gradient below this are subsampled per tree and upweighted to compensate.
_SMALL_GRADIENT = 0.25
_TRAVERSAL_BATCH_SIZE = 2**16


class Forest(NamedTuple):
    """Complete binary trees of equal depth, one row per tree. Node i has children 2i and 2i + 1.

    A sample goes right if its `feature` exceeds `threshold`, which is infinite for nodes that
    don't split. `value` holds the log-odds that each leaf adds to `base`.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Predict log-odds in batches, traversing all trees one level at a time."""
        n_trees, n_leaves = self.value.shape
        offsets = np.arange(n_trees) * n_leaves
        result = np.empty(len(rows))
        batch_size = 1 + _TRAVERSAL_BATCH_SIZE // n_trees
        for start in range(0, len(rows), batch_size):
            batch = np.ascontiguousarray(rows[start : start + batch_size], np.float32)
            row_starts = np.arange(len(batch))[:, None] * batch.shape[1]
            node = np.ones((len(batch), n_trees), np.intp)
            for _ in range(n_leaves.bit_length() - 1):
                flat_idx = offsets + node
                values = batch.take(row_starts + self.feature.take(flat_idx))
                node += node + (values > self.threshold.take(flat_idx))
            result[start : start + len(batch)] = self.value.take(
                offsets + node - n_leaves
            ).sum(axis=1)
        return self.base + result

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self.log_odds(rows))


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int] | None = None,
    n_trees: int = 60,
    depth: int = 4,
    rate: float = 0.2,
    min_child_weight: float = 2.0,
    feature_share: float = 1.0,
) -> Forest:
    """Fit by Newton boosting on the logistic loss. With no rows, the model always predicts 0.5.

    In `constraints`, 1 makes the probability non-decreasing in that feature and -1 makes it
    non-increasing. `min_child_weight` is the minimum Hessian sum per leaf. Each tree samples a
    random `feature_share` of the features, which keeps the model from relying on only a few.
    """
    rows, n_features = rows.astype(np.float32), rows.shape[1]
    constraints = (
        np.zeros(n_features) if constraints is None else np.asarray(constraints)
    )
    base = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    shape = (n_trees, 2**depth)
    forest = Forest(
        np.zeros(shape, np.intp), np.full(shape, np.inf, "f4"), np.zeros(shape), base
    )
    if not len(rows):
        return forest

    edges = np.stack([_bin_edges(column) for column in rows.T])
    bins = np.stack(
        [np.searchsorted(*pair).astype(np.uint8) for pair in zip(edges, rows.T)]
    )
    margin = np.full(len(rows), base)
    rng = np.random.default_rng(0)
    for tree in range(n_trees):
        cols = np.sort(
            rng.permutation(n_features)[: max(1, round(feature_share * n_features))]
        )
        prob = _sigmoid(margin)
        residual = labels - prob
        hessian = prob * (1 - prob)
        keep_prob = np.minimum(np.abs(residual) / _SMALL_GRADIENT, 1)
        sample = np.flatnonzero(rng.random(len(rows)) < keep_prob)
        residual = residual[sample] / keep_prob[sample]
        hessian = hessian[sample] / keep_prob[sample]
        feature, split_bin, value = _grow_tree(
            bins[np.ix_(cols, sample)],
            residual,
            hessian,
            constraints[cols],
            depth,
            min_child_weight,
        )
        forest.feature[tree], forest.value[tree] = cols[feature], rate * value
        forest.threshold[tree] = edges[cols[feature], split_bin]
        margin += Forest(*(array[tree : tree + 1] for array in forest[:3]), 0).log_odds(
            rows
        )
    return forest


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute upper bin edges, half at quantiles and half evenly spaced, padded with infinity.

    Each edge is the midpoint of two adjacent observed values, which maximizes the margin to both.
    """
    distinct = np.unique(values)
    steps = np.linspace(0, 1, _BINS // 2, endpoint=False)
    targets = np.concatenate(
        [np.quantile(values, steps), distinct[0] + np.ptp(values) * steps[1:]]
    )
    upper_idx = np.unique(np.searchsorted(distinct, targets, "right"))
    upper_idx = upper_idx[upper_idx < len(distinct)]
    edges = np.full(_BINS, np.inf, np.float32)
    edges[: len(upper_idx)] = (distinct[upper_idx - 1] + distinct[upper_idx]) / 2
    return edges


def _grow_tree(
    bins: np.ndarray,
    residual: np.ndarray,
    hessian: np.ndarray,
    constraints: np.ndarray,
    depth: int,
    min_child_weight: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree level-wise; return each node's feature and last left bin, and the leaf values.

    A split on a constrained feature must have correctly ordered child values. Their midpoint then
    bounds all descendant values, so monotonicity holds across both subtrees.
    """
    feature = np.zeros(2**depth, np.intp)
    split_bin = np.full(2**depth, _BINS - 1)
    row_idx = np.arange(bins.shape[1])
    node = np.zeros(len(row_idx), np.intp)
    low = np.array([-np.inf])
    high = np.array([np.inf])
    for width in 2 ** np.arange(depth):
        hist_idx = bins + node * _BINS
        resid_sums, hess_sums = (
            _sum_split_weights(hist_idx, w, width) for w in (residual, hessian)
        )
        values = np.clip(
            resid_sums / (hess_sums + _RIDGE), low[:, None, None], high[:, None, None]
        )
        gain = (values * (2 * resid_sums - values * (hess_sums + _RIDGE))).sum(axis=0)
        is_monotonic = constraints[:, None] * (values[1] - values[0]) >= 0
        is_valid = is_monotonic & (hess_sums.min(axis=0) >= min_child_weight)
        # Splitting at the last bin sends every row left, which represents no split.
        is_valid[:, 0, -1] = True
        best_split = np.where(is_valid, gain, -np.inf).reshape(width, -1).argmax(axis=1)
        best_feature, best_bin = np.divmod(best_split, _BINS)
        feature[width : 2 * width], split_bin[width : 2 * width] = (
            best_feature,
            best_bin,
        )
        node = 2 * node + (bins[best_feature[node], row_idx] > best_bin[node])

        child_values = values[:, np.arange(width), best_feature, best_bin].T
        bound_sign = np.outer(
            constraints[best_feature] * (best_bin < _BINS - 1), [-1, 1]
        )
        midpoint = child_values.mean(axis=1, keepdims=True)
        low = np.where(bound_sign > 0, midpoint, low[:, None]).ravel()
        high = np.where(bound_sign < 0, midpoint, high[:, None]).ravel()
    return feature, split_bin, child_values.ravel()


def _sum_split_weights(
    hist_idx: np.ndarray, weights: np.ndarray, width: int
) -> np.ndarray:
    """Sum the weights on each side of every candidate split, as (side, node, feature, bin)."""
    hists = [
        np.bincount(idx, weights, width * _BINS).reshape(width, _BINS)
        for idx in hist_idx
    ]
    left = np.stack(hists, axis=1).cumsum(axis=2)
    return np.stack([left, left[:, :, -1:] - left])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
