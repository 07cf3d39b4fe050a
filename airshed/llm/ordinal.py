"""Cumulative-link (proportional odds) regression with an L1 penalty (McCullagh, 1980).

A single linear score ``x . weights`` is shared across all ordered thresholds:
``P(label > k) = sigmoid(score - thresholds[k])``.
"""

from collections.abc import Callable

import numpy as np

_MAX_ITERATIONS = 2000
_TOLERANCE = 1e-5


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_cumulative_link(
    row_idx: np.ndarray,
    col_idx: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    num_features: int,
    l1_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model to ordinal labels (contiguous from 0) and return its weights and thresholds.

    The first three arguments are a sparse feature matrix in COO format, with one row per sample.
    """
    cdf = np.cumsum(np.bincount(labels))[:-1] / max(len(labels), 1)
    num_cutpoints = len(cdf)
    if not num_cutpoints:
        return np.zeros(num_features), np.zeros(0)

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = np.split(params, [num_features])
        if np.any(np.diff(thresholds) <= 0):
            return np.inf, np.zeros_like(params)
        scores = np.bincount(row_idx, values * weights[col_idx], len(labels))
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower = edges[labels] - scores
        upper = edges[labels + 1] - scores
        # Factor sigmoid(upper) - sigmoid(lower) so that its log is numerically stable in the tails.
        gap = -np.expm1(lower - upper)
        loss = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap)
        d_lower = sigmoid(lower) + 1 / gap - 1
        d_upper = sigmoid(upper) - 1 / gap
        d_edges = np.bincount(labels, d_lower, num_cutpoints + 2) + np.bincount(
            labels + 1, d_upper
        )
        d_weights = -np.bincount(
            col_idx, values * (d_lower + d_upper)[row_idx], num_features
        )
        return loss.sum(), np.concatenate([d_weights, d_edges[1:-1]])

    init_params = np.concatenate([np.zeros(num_features), np.log(cdf / (1 - cdf))])
    penalties = np.repeat([l1_penalty, 0.0], [num_features, num_cutpoints])
    weights, thresholds = np.split(
        _minimise(loss_and_grad, init_params, penalties), [num_features]
    )
    return weights, thresholds


def _minimise(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Run accelerated proximal gradient descent with backtracking and adaptive restarts."""
    prev_params, step, momentum_steps = params, 1.0, 0
    for _ in range(_MAX_ITERATIONS):
        lookahead = params + momentum_steps / (momentum_steps + 3) * (
            params - prev_params
        )
        loss, grad = loss_and_grad(lookahead)
        if loss == np.inf:
            momentum_steps = 0
            continue
        while True:
            candidate = lookahead - step * grad
            candidate = np.sign(candidate) * np.maximum(
                np.abs(candidate) - step * penalties, 0
            )
            delta = candidate - lookahead
            if loss_and_grad(candidate)[0] <= loss + grad @ delta + delta @ delta / (
                2 * step
            ):
                break
            step /= 2
        momentum_steps = 0 if delta @ (candidate - params) < 0 else momentum_steps + 1
        prev_params = params
        params = candidate
        step = step * 1.1
        if np.abs(delta).max() < _TOLERANCE:
            break
    return params
