"""L-BFGS optimiser for the linear models. It only holds the weights; the objective handles access to training data."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4


def minimise(
    objective: Objective, n_weights: int, max_evaluations: int, tolerance: float
) -> np.ndarray:
    """Use L-BFGS to find the weights that minimise a smooth convex ``objective``, which returns (loss, gradient).

    Starts from zero and stops when the gradient norm falls below ``tolerance`` or ``max_evaluations`` is reached.
    """
    weights = np.zeros(n_weights)
    history = deque(maxlen=_HISTORY_SIZE)
    step_size = 1.0
    loss, gradient = objective(weights)
    for _ in range(max_evaluations - 1):
        if np.linalg.norm(gradient) < tolerance:
            break
        step = -step_size * _newton_direction(gradient, history)
        new_loss, new_gradient = objective(weights + step)
        if new_loss > loss + _SUFFICIENT_DECREASE * (gradient @ step):
            step_size /= 2
            continue
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        weights = weights + step
        loss = new_loss
        gradient = new_gradient
        step_size = 1.0
    return weights


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply ``gradient`` by the inverse Hessian approximated from ``history``, using the two-loop recursion."""
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
