"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse binary features.

An example's score is the sum of its feature weights, and ``P(level > k) = sigmoid(score - thresholds[k])``.
Weights are shared across levels, and the thresholds are increasing.
"""

from collections.abc import Callable

import numpy as np

from feedlens.llm.words import Ragged

_MIN_GAP = 1e-3
_MAX_STEPS = 2_000
_TOLERANCE = 1e-7


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def compute_scores(examples: Ragged, weights: np.ndarray) -> np.ndarray:
    """Sum the feature weights of each example."""
    return np.bincount(examples.owners, weights[examples.values], len(examples.sizes))


def fit_ordinal(
    examples: Ragged, levels: np.ndarray, n_features: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ``n_features`` weights and the thresholds to zero-based ``levels`` by penalized maximum likelihood.

    Weights are constrained to be non-negative, so adding benign text never lowers a score. ``penalty`` is the L1
    regularization strength, which drives most weights to zero.
    """
    n_thresholds = levels.max(initial=0)
    if not n_thresholds:
        return np.zeros(n_features), np.zeros(0)
    row_idx = examples.owners

    # Parameter layout: feature weights, the first threshold, then the gaps between consecutive thresholds.
    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        deltas = params[n_features:]
        thresholds = np.concatenate([[-np.inf], np.cumsum(deltas), [np.inf]])
        scores = np.bincount(row_idx, weights[examples.values], len(levels))
        upper_logit = scores - thresholds[levels + 1]
        lower_logit = thresholds[levels] - scores
        interior_counts = np.bincount(levels)[1:-1]

        # P(level) factors into sigmoid(-upper_logit) * sigmoid(-lower_logit) * (1 - exp(-gap)).
        upper_loss = np.logaddexp(0, upper_logit)
        lower_loss = np.logaddexp(0, lower_logit)
        loss = (
            upper_loss.sum()
            + lower_loss.sum()
            - interior_counts @ np.log(-np.expm1(-deltas[1:]))
            + penalty * weights.sum()
        )
        upper_grad = -np.expm1(-upper_loss)
        lower_grad = -np.expm1(-lower_loss)
        weight_grad = (
            np.bincount(examples.values, (upper_grad - lower_grad)[row_idx], n_features)
            + penalty
        )
        threshold_grad = (
            np.bincount(levels, lower_grad)[1:] - np.bincount(levels, upper_grad)[:-1]
        )
        delta_grad = np.cumsum(threshold_grad[::-1])[::-1]
        delta_grad[1:] += interior_counts * np.exp(-deltas[1:]) / np.expm1(-deltas[1:])
        return loss, np.concatenate([weight_grad, delta_grad])

    lower_bounds = np.concatenate(
        [np.zeros(n_features), [-np.inf], np.full(n_thresholds - 1, _MIN_GAP)]
    )
    counts = np.concatenate(
        [
            np.bincount(examples.values, minlength=n_features),
            np.full(n_thresholds, np.count_nonzero(levels)),
        ]
    )
    solution = _minimize(
        objective,
        np.concatenate([np.zeros(n_features), np.ones(n_thresholds)]),
        lower_bounds,
        np.maximum(counts, 1),
    )
    return solution[:n_features], np.cumsum(solution[n_features:])


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    lower_bounds: np.ndarray,
    scale: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient descent with backtracking and restarts.

    ``scale`` is a per-parameter curvature estimate, used as a diagonal preconditioner.
    """
    x = x0
    lookahead = x0
    momentum_steps = 0
    lipschitz = 1.0
    prev_loss = np.inf
    for _ in range(_MAX_STEPS):
        loss, gradient = objective(lookahead)
        while True:
            step = (
                np.maximum(lookahead - gradient / (lipschitz * scale), lower_bounds)
                - lookahead
            )
            new_loss, _ = objective(lookahead + step)
            if (
                new_loss
                <= loss
                + gradient @ step
                + lipschitz / 2 * (scale @ step**2)
                + _TOLERANCE
            ):
                break
            lipschitz *= 2
        if abs(prev_loss - new_loss) <= _TOLERANCE * new_loss:
            break
        momentum_steps = momentum_steps + 1 if new_loss < prev_loss else 0
        prev_x = x
        x = lookahead + step
        prev_loss = new_loss
        lookahead = np.maximum(
            x + momentum_steps / (momentum_steps + 3) * (x - prev_x), lower_bounds
        )
        lipschitz *= 0.9
    return x
