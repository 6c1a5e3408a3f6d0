"""A small weighted logistic regression for calibrating scores on few, maybe weighted, points."""

from __future__ import annotations

import numpy as np

_RIDGE = 1e-2


def probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def class_weights(label: np.ndarray, prior: float, number: np.ndarray | None = None) -> np.ndarray:
    """Weights that give rows picked by class the share ``prior`` of ones that all rows have; a row may stand for a ``number`` of them."""
    share = np.average(label, weights=number)
    return np.where(label == 1, prior / share, (1 - prior) / (1 - share))


def fit_logistic(x: np.ndarray, label: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Intercept and slopes by Newton steps; slopes are lightly held towards 0.

    A step that would make the fit worse is halved until it no longer does: where the classes lie far apart, whole steps lead away from the best fit.
    """
    design = np.column_stack([np.ones(len(x)), x])
    ridge = np.full(design.shape[1], _RIDGE)
    ridge[0] = 1e-6

    def loss(beta: np.ndarray) -> float:
        logit = design @ beta
        return weight @ (np.logaddexp(0, logit) - label * logit) + ridge @ beta**2 / 2

    beta = np.zeros(design.shape[1])
    reached = loss(beta)
    for _ in range(100):
        p = probability(design @ beta)
        hessian = (design * (weight * p * (1 - p))[:, None]).T @ design + np.diag(ridge)
        step = np.linalg.solve(hessian, design.T @ (weight * (label - p)) - ridge * beta)
        while (ahead := loss(beta + step)) > reached and np.abs(step).max() >= 1e-6:
            step /= 2
        beta, reached = beta + step, ahead
        if np.abs(step).max() < 1e-6:
            break
    return beta
