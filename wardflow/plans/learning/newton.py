"""Optimisers for convex loss functions, where each evaluation is one Spark aggregation."""

from collections import deque
from collections.abc import Callable

import numpy as np

Derivatives = tuple[float, np.ndarray, np.ndarray]

_MAX_NEWTON_PASSES = 200
_MAX_QUASI_NEWTON_PASSES = 20_000
_MAX_CONDITION = 1e12
# Convergence is quadratic: after a step of this size, the error is about its square.
_STEP_TOLERANCE = 1e-6
# The loss is a floating-point sum, so a relative increase this small is rounding error.
_LOSS_TOLERANCE = 1e-10
_LBFGS_HISTORY_SIZE = 50


def is_singular(gram_matrix: np.ndarray) -> bool:
    """Return whether the columns underlying ``gram_matrix`` are linearly dependent, regardless of their scale."""
    scale = np.sqrt(np.diag(gram_matrix))
    return (
        not (scale > 0).all()
        or np.linalg.cond(gram_matrix / np.outer(scale, scale)) > _MAX_CONDITION
    )


def minimize_newton(
    objective: Callable[[np.ndarray], Derivatives], initial_params: np.ndarray
) -> np.ndarray:
    """Minimise over a few parameters with Newton's method. ``objective`` returns the loss, gradient and Hessian.

    The loss must have a unique, finite minimum. Any step that increases the loss is halved.
    """
    params = initial_params
    step = np.zeros_like(initial_params)
    best_loss = np.inf
    for _ in range(_MAX_NEWTON_PASSES):
        loss, gradient, hessian = objective(params + step)
        if not _is_within_loss_tolerance(loss, best_loss):
            step = step / 2
            continue
        params, best_loss = params + step, loss
        scale = np.sqrt(np.diag(hessian))
        step = (
            -np.linalg.solve(hessian / np.outer(scale, scale), gradient / scale) / scale
        )
        if np.abs(step).max() < _STEP_TOLERANCE:
            return params + step
    raise ArithmeticError(f"The fit did not converge in {_MAX_NEWTON_PASSES} passes.")


def minimize_lbfgs(
    objective: Callable[[np.ndarray], Derivatives],
    initial_params: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimise with L-BFGS, for problems with too many parameters for a full Hessian.

    ``objective`` returns the loss, its gradient and per-parameter scales, which are upper bounds on the Hessian's
    diagonal. Converges when every gradient component's magnitude is below ``tolerance`` times its scale.
    """
    params, (loss, gradient, scales) = initial_params, objective(initial_params)
    step = -gradient / scales
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_QUASI_NEWTON_PASSES):
        if np.abs(gradient / scales).max() < tolerance:
            return params
        trial = objective(params + step)
        if not _is_within_loss_tolerance(trial[0], loss):
            step = step / 2
            continue
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, (loss, gradient, scales) = params + step, trial
        step, alphas = -gradient, []
        for param_delta, gradient_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ gradient_delta))
            step = step - alphas[-1] * gradient_delta
        step = step / scales
        for (param_delta, gradient_delta), alpha in zip(history, reversed(alphas)):
            step = (
                step
                + (alpha - gradient_delta @ step / (param_delta @ gradient_delta))
                * param_delta
            )
    raise ArithmeticError(
        f"The fit did not converge in {_MAX_QUASI_NEWTON_PASSES} passes."
    )


def _is_within_loss_tolerance(loss: float, best_loss: float) -> bool:
    return loss <= best_loss + _LOSS_TOLERANCE * abs(best_loss)
