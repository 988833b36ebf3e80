"""Newton's method for L2-regularized linear models with a smooth loss.

Spark aggregates each fit's loss, gradient and Hessian in one pass. With at most a few hundred weights,
this is far cheaper than the many passes a first-order method needs, and it converges to within
rounding error even when features are collinear.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Keeps the Hessian invertible when a fit has only one class, so its intercept has no finite optimum.
_RIDGE = 1e-10


class LossTerms(NamedTuple):
    """The loss summed over all examples, and its gradient and Hessian with respect to the weights."""

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray


def expit(log_odds: np.ndarray) -> np.ndarray:
    """Compute the sigmoid without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def minimize(
    loss_fn: Callable[[dict[int, np.ndarray]], dict[int, LossTerms]],
    initial_weights: dict[int, np.ndarray],
    c: float,
    tolerance: float,
    max_passes: int,
) -> dict[int, np.ndarray]:
    """Minimize ``c * loss + |weights|^2 / 2`` and return each fit's weights, with the unpenalized intercept last.

    A fit converges once a step's predicted relative decrease in the objective is within
    ``tolerance``. A step that increases the objective is halved. Raises ``ArithmeticError`` if any
    fit has not converged after ``max_passes``.
    """
    weights = dict(initial_weights)
    best_objectives = dict.fromkeys(initial_weights, np.inf)
    steps = {fit: np.zeros_like(initial_weights[fit]) for fit in initial_weights}
    for _ in range(max_passes):
        trials = {fit: weights[fit] + step for fit, step in steps.items()}
        for fit, terms in loss_fn(trials).items():
            trial = trials[fit]
            penalty = np.append(np.ones(len(trial) - 1), _RIDGE)
            objective = c * terms.loss + penalty @ trial**2 / 2
            if objective > best_objectives[fit] * (1 + 1e-12):
                steps[fit] /= 2
                continue
            gradient = c * terms.gradient + penalty * trial
            weights[fit], best_objectives[fit] = trial, objective
            steps[fit] = -np.linalg.solve(
                c * terms.hessian + np.diag(penalty), gradient
            )
            if -gradient @ steps[fit] <= tolerance * max(objective, 1.0):
                weights[fit] = trial + steps.pop(fit)
        if not steps:
            return weights
    raise ArithmeticError(f"The fit did not converge within {max_passes} passes.")
