"""Regularized logistic regression for samples that fit in a single process's memory."""

from __future__ import annotations

import numpy as np

_MAX_NEWTON_STEPS = 50
_MAX_SWEEPS = 100
_TOLERANCE = 1e-4


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities using an overflow-safe logistic function."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    lasso: float = 0.0,
    ridge: float = 0.01,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Minimize summed log-loss with L1 and L2 penalties and return `[intercept, *weights]`.

    `lasso` is the L1 penalty on the weights and can shrink them to exactly 0. `ridge` is the L2
    penalty and shrinks all coefficients towards `prior`, which is returned for empty input. Each
    Newton step is solved by coordinate descent, as in Friedman, Hastie and Tibshirani (2010).
    """
    unique_rows, counts = np.unique(
        np.column_stack([features, labels]), axis=0, return_counts=True
    )
    design, labels = (
        np.column_stack([np.ones(len(unique_rows)), unique_rows[:, :-1]]),
        unique_rows[:, -1],
    )
    prior = np.zeros(design.shape[1]) if prior is None else np.asarray(prior, float)
    l1_penalties = np.append(0.0, np.full(features.shape[1], lasso))

    def objective(weights: np.ndarray) -> float:
        log_odds = design @ weights
        loss = counts @ (np.logaddexp(0, log_odds) - labels * log_odds)
        return (
            loss
            + l1_penalties @ np.abs(weights)
            + ridge / 2 * np.sum((weights - prior) ** 2)
        )

    weights = prior.copy()
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = probability(design @ weights)
        gradient = design.T @ (counts * (probabilities - labels)) + ridge * (
            weights - prior
        )
        hessian = (design.T * (counts * probabilities * (1 - probabilities))) @ design
        hessian += ridge * np.eye(len(weights))
        new_weights = _run_coordinate_descent(weights, gradient, hessian, l1_penalties)
        while (
            objective(new_weights) > objective(weights)
            and np.abs(new_weights - weights).max() > _TOLERANCE
        ):
            new_weights = (new_weights + weights) / 2
        weights, improvement = new_weights, objective(weights) - objective(new_weights)
        if improvement < _TOLERANCE:
            break
    return weights


def _run_coordinate_descent(
    weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    l1_penalties: np.ndarray,
) -> np.ndarray:
    """Minimize the L1-penalized quadratic approximation around `weights` by coordinate descent."""
    weights = weights.copy()
    gradient = gradient.copy()
    for _ in range(_MAX_SWEEPS):
        previous_weights = weights.copy()
        for i in np.flatnonzero((weights != 0) | (np.abs(gradient) > l1_penalties)):
            unpenalized = weights[i] - gradient[i] / hessian[i, i]
            new_weight = np.sign(unpenalized) * max(
                abs(unpenalized) - l1_penalties[i] / hessian[i, i], 0.0
            )
            gradient += (new_weight - weights[i]) * hessian[i]
            weights[i] = new_weight
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    return weights
