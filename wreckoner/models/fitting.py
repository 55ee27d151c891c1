"""Fit the parameters of a small model to counts that Spark has already aggregated.

The optimizer compares only gradients, never objective values. A log-likelihood summed over many
rows stops changing in floating point while parameters of rare features are still off in the sixth
digit, which is where MLlib's optimizers have to stop.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_STEPS = 2000
_TOLERANCE = 1e-7
# Newton steps below this size shrink quickly. One that does not is rounding noise from huge counts.
_NEAR_OPTIMUM_THRESHOLD = 1e-4


class LocalDerivatives(NamedTuple):
    """The gradient (slope) and negated Hessian (curvature) of a concave function at one point."""

    slope: np.ndarray
    curvature_diagonal: np.ndarray
    curvature_times: Callable[[np.ndarray], np.ndarray]


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -log_odds))


def maximize(
    derivatives_fn: Callable[[np.ndarray], LocalDerivatives], n_params: int
) -> np.ndarray:
    """Return the parameters that maximize a logistic log-likelihood, using Newton's method from 0.

    Steps are scaled so no parameter changes by more than 1, which keeps the local quadratic
    approximation accurate.
    """
    params, step_norm = np.zeros(n_params), np.inf
    for _ in range(_MAX_STEPS):
        step = _newton_step(derivatives_fn(params))
        step_norm, prev_step_norm = np.abs(step).max(initial=0.0), step_norm
        params = params + step / max(1.0, step_norm)
        if (
            step_norm < _TOLERANCE
            or prev_step_norm <= step_norm < _NEAR_OPTIMUM_THRESHOLD
        ):
            return params
    raise ArithmeticError(f"the fit did not settle in {_MAX_STEPS} steps")


def _newton_step(derivatives: LocalDerivatives) -> np.ndarray:
    """Solve ``-Hessian @ step = gradient`` by matrix-free preconditioned conjugate gradients."""
    step = np.zeros_like(derivatives.slope)
    residual = derivatives.slope
    direction = residual / derivatives.curvature_diagonal
    sq_norm = initial_sq_norm = residual @ direction
    for _ in range(10 * len(step)):
        if sq_norm <= 1e-16 * initial_sq_norm:
            break
        curvature_product = derivatives.curvature_times(direction)
        alpha = sq_norm / (direction @ curvature_product)
        step = step + alpha * direction
        residual = residual - alpha * curvature_product
        preconditioned = residual / derivatives.curvature_diagonal
        sq_norm, prev_sq_norm = residual @ preconditioned, sq_norm
        direction = preconditioned + sq_norm / prev_sq_norm * direction
    return step
