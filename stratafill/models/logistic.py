"""Ridge-penalized logistic regression on grouped counts, solved with Newton's method."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Derivatives = Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]]

_MAX_ITERATIONS = 100
# Clip log-odds to this magnitude to keep every probability strictly between 0 and 1.
MAX_LOG_ODDS = 30


def probability(log_odds: str) -> str:
    """Build SQL for the logistic function."""
    return f"(1 / (1 + exp(-greatest(least({log_odds}, {MAX_LOG_ODDS}), -{MAX_LOG_ODDS}))))"


def minimize(
    derivatives: Derivatives,
    initial_beta: np.ndarray,
    ridge: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimize a convex loss plus ``sum(ridge * beta**2) / 2`` until every coefficient update is below ``tolerance``.

    ``derivatives`` returns the loss, gradient and Hessian, and is called once per iteration. A Newton step that
    increases the loss is halved.
    """
    beta = initial_beta
    step = np.zeros_like(initial_beta)
    best_loss = np.inf
    for _ in range(_MAX_ITERATIONS):
        candidate = beta - step
        loss, gradient, hessian = derivatives(candidate)
        loss += ridge @ candidate**2 / 2
        if not loss <= best_loss + 1e-12 * abs(best_loss):
            step = step / 2
            continue
        beta, best_loss = candidate, loss
        gradient = gradient + ridge * beta
        step = np.linalg.solve(hessian + np.diag(ridge), gradient)
        # On very large datasets, the expected improvement can fall below the floating-point precision of the loss
        # while the step still exceeds the tolerance.
        if np.abs(step).max() < tolerance or gradient @ step < np.spacing(abs(loss)):
            return beta - step
    raise ArithmeticError(f"The model did not settle in {_MAX_ITERATIONS} steps.")


def fit_grouped_logistic(
    design: np.ndarray, n: np.ndarray, cases: np.ndarray, ridge: np.ndarray
) -> np.ndarray:
    """Fit coefficients to groups of ``n`` rows with ``cases`` positives; equivalent to fitting the ungrouped rows."""

    def compute_derivatives(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        log_odds = design @ beta
        probs = np.exp(-np.logaddexp(0, -log_odds))
        loss = cases @ np.logaddexp(0, -log_odds) + (n - cases) @ np.logaddexp(
            0, log_odds
        )
        return (
            loss,
            design.T @ (n * probs - cases),
            design.T * (n * probs * (1 - probs)) @ design,
        )

    return minimize(
        compute_derivatives, np.zeros(design.shape[1]), ridge, tolerance=1e-7
    )
