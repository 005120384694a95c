"""Two small convex solvers for fitting classifiers on samples of bounded size."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_LBFGS_HISTORY_SIZE = 20
# Armijo condition: a step must achieve this fraction of the decrease predicted by the gradient.
_SUFFICIENT_DECREASE = 1e-4

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def logistic(values: np.ndarray) -> np.ndarray:
    """Compute 1 / (1 + exp(-x)) without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def fit_logistic(rows: np.ndarray, weights: np.ndarray, penalty: float) -> np.ndarray:
    """Fit L2-regularized logistic regression using Newton's method.

    Returns the w that minimizes the weighted sum of log(1 + exp(-row . w)) plus penalty/2 |w|**2.
    """

    def compute_loss(coefs: np.ndarray) -> float:
        return weights @ np.logaddexp(0, -(rows @ coefs)) + penalty / 2 * coefs @ coefs

    coefs = np.zeros(rows.shape[1])
    while True:
        error_probs = logistic(-(rows @ coefs))
        gradient = penalty * coefs - (weights * error_probs) @ rows
        hessian = (rows.T * (weights * error_probs * (1 - error_probs))) @ rows
        step = np.linalg.solve(hessian + penalty * np.eye(len(coefs)), gradient)
        previous_loss = compute_loss(coefs)
        while compute_loss(coefs - step) > previous_loss:
            step /= 2
        coefs -= step
        if previous_loss - compute_loss(coefs) <= 1e-9 * previous_loss:
            return coefs


def minimize_with_lower_bounds(
    objective: Objective,
    x0: np.ndarray,
    lower_bounds: np.ndarray,
    hessian_diag: np.ndarray,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimize a smooth convex loss subject to `lower_bounds`.

    Uses projected L-BFGS (Kim, Sra and Dhillon, 2010), with `hessian_diag` as the initial diagonal
    Hessian estimate. Stops when the relative decrease in loss over the stored history is at most
    `tolerance`.
    """
    x, (loss, gradient) = x0, objective(x0)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    losses = deque([np.inf], _LBFGS_HISTORY_SIZE)
    while losses[0] - loss > tolerance * max(loss, 1):
        is_free = (x > lower_bounds) | (gradient < 0)
        free_history = [
            (delta_x * is_free, delta_grad * is_free) for delta_x, delta_grad in history
        ]
        step = _quasi_newton_step(gradient * is_free, free_history, hessian_diag)
        while True:
            trial_x = np.maximum(x - step, lower_bounds)
            trial_loss, trial_gradient = objective(trial_x)
            if trial_loss <= loss + _SUFFICIENT_DECREASE * min(
                gradient @ (trial_x - x), 0
            ):
                break
            step /= 2
        history.append((trial_x - x, trial_gradient - gradient))
        losses.append(loss)
        x = trial_x
        loss = trial_loss
        gradient = trial_gradient
    return x


def _quasi_newton_step(
    gradient: np.ndarray,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
    hessian_diag: np.ndarray,
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    valid_pairs = [
        (delta_x, delta_grad)
        for delta_x, delta_grad in history
        if delta_x @ delta_grad > 1e-12
    ]
    alphas = []
    for delta_x, delta_grad in reversed(valid_pairs):
        alphas.append(delta_x @ gradient / (delta_x @ delta_grad))
        gradient = gradient - alphas[-1] * delta_grad
    step = gradient / hessian_diag
    if valid_pairs:
        delta_x, delta_grad = valid_pairs[-1]
        step *= delta_x @ delta_grad / (delta_grad @ (delta_grad / hessian_diag))
    for (delta_x, delta_grad), alpha in zip(valid_pairs, reversed(alphas)):
        step += delta_x * (alpha - delta_grad @ step / (delta_x @ delta_grad))
    return step
