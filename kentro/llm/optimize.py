"""Limited-memory BFGS (L-BFGS) optimizer for models fitted on bounded-size samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 8


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a single-threaded dot product; threading overhead outweighs the speedup here."""
    return float(np.einsum("i,i", a, b))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimize a smooth `objective` that returns `(loss, gradient)`, starting from `x0`.

    Stops when the improvement in a step, relative to the loss, is at most `tolerance`. Always
    terminates if the loss is bounded below.
    """
    x, (loss, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
        maxlen=_LBFGS_HISTORY_SIZE
    )
    while True:
        step = _lbfgs_direction(gradient, history)
        while not (trial := objective(x + step))[0] <= loss + 1e-4 * dot(
            gradient, step
        ):
            step = step / 2
            if not np.abs(step).max() > 1e-12:
                return x
        improvement = loss - trial[0]
        gradient_delta = trial[1] - gradient
        x, (loss, gradient) = x + step, trial
        if improvement <= tolerance * max(1.0, abs(loss)):
            return x
        if (curvature := dot(step, gradient_delta)) > 0:
            history.append((step, gradient_delta, curvature))


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the search direction with the two-loop recursion (Nocedal, 1980)."""
    if not history:
        return -gradient / max(1.0, dot(gradient, gradient) ** 0.5)
    direction, alphas = -gradient, []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(dot(step, direction) / curvature)
        direction -= alphas[-1] * gradient_delta
    _, gradient_delta, curvature = history[-1]
    direction *= curvature / dot(gradient_delta, gradient_delta)
    for step, gradient_delta, curvature in history:
        direction += step * (alphas.pop() - dot(gradient_delta, direction) / curvature)
    return direction
