"""Numerical utilities shared by several operators."""

from collections.abc import Callable
from fractions import Fraction

import numpy as np

from flowlens.errors import SettingError


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every input bit affects all output bits."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def to_exact_threshold(threshold: float) -> Fraction:
    """Convert a decimal similarity threshold to an exact fraction so that rounding cannot drop boundary cases."""
    if not 0 < threshold <= 1:
        raise SettingError(
            f"A similarity threshold must be above 0 and at most 1, got {threshold}."
        )
    return Fraction(threshold).limit_denominator(10_000)


def ceil_fraction_of(fraction: Fraction, count: int | np.ndarray) -> int | np.ndarray:
    """Return ``ceil(fraction * count)`` using integer arithmetic."""
    return -(-count * fraction.numerator // fraction.denominator)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    max_steps: int = 100,
) -> np.ndarray:
    """Minimise a smooth, strictly convex function with L-BFGS. ``objective`` returns its value and gradient."""
    point, history = initial_point, []
    value, gradient = objective(point)
    for _ in range(max_steps):
        step = -_newton_step(gradient, history[-10:])
        for _ in range(40):
            new_value, new_gradient = objective(point + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
            step = step / 2
        if value - new_value <= 1e-8 * max(1, abs(value)):
            break
        history.append((step, new_gradient - gradient))
        point = point + step
        value = new_value
        gradient = new_gradient
    return point


def _newton_step(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian, approximated from recent steps and gradient differences."""
    if not history:
        return gradient / max(1, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))
    return direction
