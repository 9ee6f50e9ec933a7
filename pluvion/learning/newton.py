"""Newton's method for many small convex problems that share each pass over the data."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping
from typing import NamedTuple

import numpy as np

MAX_ITERATIONS = 1000


class ObjectiveEvaluation(NamedTuple):
    """The loss, gradient and Hessian of an objective at one point."""

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray


class Solution(NamedTuple):
    """The optimization result for one problem."""

    weights: np.ndarray
    objective: float
    n_iterations: int


def minimize(
    evaluate_objectives: Callable[
        [dict[Hashable, np.ndarray]], Mapping[Hashable, ObjectiveEvaluation]
    ],
    init_weights: Mapping[Hashable, np.ndarray],
    tolerance: float = 1e-8,
) -> dict[Hashable, Solution]:
    """Minimize every objective. ``evaluate_objectives`` evaluates all unconverged problems in one Spark job.

    Second-order steps need a handful of passes where gradient methods need dozens. A step that increases the
    loss is halved. A problem converges once the predicted relative decrease of its next step is below ``tolerance``.
    """
    active = dict(init_weights)
    best: dict[Hashable, Solution] = {}
    for iteration in range(1, MAX_ITERATIONS + 1):
        if not active:
            break
        evaluations = evaluate_objectives(active)
        for key, weights in list(active.items()):
            loss, gradient, hessian = evaluations[key]
            abs_tolerance = tolerance * max(abs(loss), 1.0)
            if key in best and not loss <= best[key].objective + abs_tolerance:
                active[key] = (weights + best[key].weights) / 2
                continue
            step = np.linalg.lstsq(hessian, gradient)[0]
            predicted_decrease = float(gradient @ step) / 2
            best[key], active[key] = (
                Solution(weights, float(loss), iteration),
                weights - step,
            )
            if predicted_decrease <= abs_tolerance:
                best[key] = Solution(
                    active.pop(key), float(loss) - predicted_decrease, iteration
                )
    return best
