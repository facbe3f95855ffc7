"""Numerical helpers for fitting small models on bounded samples."""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable

import numpy as np

log = logging.getLogger(__name__)

# If the loss does not improve after this many step halvings, any further improvement is lost to rounding error.
_MAX_LINE_SEARCH_STEPS = 40

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimise(
    objective: Objective, x: np.ndarray, tolerance: float = 1e-4, max_steps: int = 500
) -> np.ndarray:
    """Run L-BFGS on `objective`, which returns (loss, gradient), until relative improvement is within `tolerance`."""
    loss, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(max_steps):
        step = -_compute_lbfgs_step(gradient, history)
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            new_loss, new_gradient = objective(x + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step = step / 2
        else:
            return x
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        x = x + step
        improvement = loss - new_loss
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * abs(loss):
            return x
    log.warning("the fit had not converged after %d steps", max_steps)
    return x


def _compute_lbfgs_step(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from recent (step, gradient difference) pairs."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result
