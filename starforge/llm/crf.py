"""A binary linear-chain conditional random field (CRF), vectorized across sequences.

All sequences are stacked in one matrix, one row per item. Sequence i spans rows `offsets[i]` to
`offsets[i + 1]` and must be non-empty. An item's label depends on its own features and on the
features and labels of its two neighbours.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Clipping bound: larger log-odds are already saturated and would only make products underflow.
_MAX_LOG_ODDS = 30.0


class LinearChainCRF(NamedTuple):
    """A fitted CRF. `weights` map context features to the log-odds of label 1.
    `transitions[a, b]` is the log-potential of label b following label a."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its full sequence."""
        context = add_context_features((features - self.center) / self.scale, offsets)
        return forward_backward(
            context @ self.weights, self.transitions, offsets
        ).marginals


class Posterior(NamedTuple):
    """Per-item marginals of label 1, plus the expected transition counts and log partition
    function, both summed over all sequences."""

    marginals: np.ndarray
    transitions: np.ndarray
    log_partition: float


def fit_crf(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, ridge: float = 1.0
) -> LinearChainCRF:
    """Maximize the L2-regularized conditional likelihood. With no data, all marginals are 0.5."""
    n_features = features.shape[1]
    if not len(features):
        weights = np.zeros(3 * (n_features + 1))
        return LinearChainCRF(
            np.zeros(n_features), np.ones(n_features), weights, np.zeros((2, 2))
        )
    center = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.1)
    context = add_context_features((features - center) / scale, offsets).astype(
        np.float64
    )
    transition_ids = np.delete(2 * labels[:-1] + labels[1:], offsets[1:-1] - 1)
    observed = np.concatenate(
        [labels @ context, np.bincount(transition_ids, minlength=4)]
    )

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        posterior = forward_backward(
            context @ params[:-4], params[-4:].reshape(2, 2), offsets
        )
        expected = np.concatenate(
            [posterior.marginals @ context, posterior.transitions.ravel()]
        )
        loss = (
            posterior.log_partition - observed @ params + ridge * (params @ params) / 2
        )
        return loss / len(labels), (expected - observed + ridge * params) / len(labels)

    best_params = _minimize(loss_and_grad, np.zeros(len(observed)))
    return LinearChainCRF(
        center, scale, best_params[:-4], best_params[-4:].reshape(2, 2)
    )


def add_context_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Add a bias term, then append the previous and next rows, zero-padded at sequence ends."""
    current = np.column_stack([features, np.ones(len(features), features.dtype)])
    prev_rows = np.roll(current, 1, axis=0)
    next_rows = np.roll(current, -1, axis=0)
    prev_rows[offsets[:-1]], next_rows[offsets[1:] - 1] = 0, 0
    return np.hstack([current, prev_rows, next_rows])


def forward_backward(
    log_odds: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> Posterior:
    """Run exact inference in O(log n) array operations, where n is the maximum sequence length."""
    clipped = np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
    emission = np.stack([np.ones(len(clipped)), np.exp(clipped)])
    trans_matrix = np.exp(transitions)
    forward = _forward_pass(emission, trans_matrix, offsets)
    backward = _forward_pass(
        emission[:, ::-1], trans_matrix.T, offsets[-1] - offsets[::-1]
    )[:, ::-1]

    prev_forward = np.roll(forward, 1, axis=1)
    prev_forward[:, offsets[:-1]] = 0
    messages = trans_matrix.T @ prev_forward
    messages[:, offsets[:-1]] = 1
    backward = backward / (messages * backward).sum(axis=0)
    log_partition = np.log((messages * emission).sum(axis=0)) + np.maximum(
        log_odds - clipped, 0
    )
    expected_transitions = trans_matrix * (prev_forward @ backward.T)
    return Posterior(
        messages[1] * backward[1], expected_transitions, log_partition.sum()
    )


def _forward_pass(
    emission: np.ndarray, trans_matrix: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each item's label distribution given the sequence up to it, indexed by (label, item).

    Each is a row of the prefix product of 2 x 2 step matrices, computed by recursive doubling. A
    sequence's first matrix has identical rows, so earlier sequences only rescale the product.
    """
    product = trans_matrix[:, :, None] * emission
    product[:, :, offsets[:-1]] = emission[:, offsets[:-1]]
    stride, max_length = 1, np.diff(offsets).max()
    while stride < max_length:
        left = product[:, :, :-stride]
        right = product[:, :, stride:]
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        product[:, :, stride:] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    return product[0] / product[0].sum(axis=0)


def _minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 100,
) -> np.ndarray:
    """Minimize a strictly convex loss using L-BFGS with a backtracking line search."""
    loss, grad = loss_fn(params)
    history = deque(maxlen=20)
    for _ in range(max_iter):
        if np.abs(grad).max() < 1e-4:
            break
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for step, grad_diff in history:
            direction = direction + step * (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            )
        direction = direction / max(1, np.abs(direction).max())
        while (trial := loss_fn(params + direction))[0] > loss + 1e-4 * (
            grad @ direction
        ):
            direction = direction / 2
            if np.abs(direction).max() < 1e-12:
                return params
        history.append((direction, trial[1] - grad))
        params, (loss, grad) = params + direction, trial
    return params
