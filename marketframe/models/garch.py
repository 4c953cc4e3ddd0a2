"""Per-fund GARCH(1,1) models with variance targeting (long-run variance fixed at the sample's)."""

import numpy as np
from pyspark.sql import DataFrame

from marketframe.models.algebra import map_vectors

GRID_STEP = 0.03
MAX_PERSISTENCE = 0.99
FUNDS_PER_BATCH = 64


def garch_models(vectors: DataFrame, refinements: int = 6) -> DataFrame:
    """Return each fund's fitted `alpha`, `beta`, Gaussian `loss` and next-session volatility.

    The loss often has several local minima, so a grid search runs before the best point is refined.
    """

    def fit_batch(percent_changes: np.ndarray) -> np.ndarray:
        splits = range(FUNDS_PER_BATCH, len(percent_changes), FUNDS_PER_BATCH)
        return np.vstack(
            [
                _fit_grid_search(chunk / 100, refinements)
                for chunk in np.split(percent_changes, splits)
            ]
        )

    fit_result = map_vectors(fit_batch)
    output_cols = ("alpha", "beta", "loss", "next_volatility")
    return vectors.select(
        "ticker", *(fit_result[i].alias(name) for i, name in enumerate(output_cols))
    )


def _fit_grid_search(returns: np.ndarray, refinements: int) -> np.ndarray:
    n_steps = round(MAX_PERSISTENCE / GRID_STEP)
    grid = (
        np.array([(a, b) for a in range(n_steps + 1) for b in range(n_steps + 1 - a)])
        * GRID_STEP
    )
    best = _select_best_params(returns, grid[:, 0], grid[:, 1])
    directions = np.array([(a, b) for a in (0, -1, 1) for b in (0, -1, 1)])
    for level in range(1, refinements + 1):
        offsets = directions * GRID_STEP / 2**level
        best = _select_best_params(
            returns, best[:, [0]] + offsets[:, 0], best[:, [1]] + offsets[:, 1]
        )
    return best


def _select_best_params(
    returns: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> np.ndarray:
    """Evaluate all candidates (columns) for all funds (rows) and return each fund's best fit."""
    # The margin keeps alpha + beta within MAX_PERSISTENCE despite floating-point rounding.
    limit = MAX_PERSISTENCE - 1e-15
    alpha = np.clip(alpha, 0, limit)
    beta = np.clip(beta, 0, limit - alpha)
    squared_returns = returns**2
    long_run_variance = squared_returns.mean(axis=1, keepdims=True)
    omega = (1 - alpha - beta) * long_run_variance
    variance = np.broadcast_to(long_run_variance, omega.shape)
    loss = np.zeros_like(omega)
    for squared_return in squared_returns.T[:, :, None]:
        loss += np.log(variance) + squared_return / variance
        variance = omega + alpha * squared_return + beta * variance
    results = np.stack(
        np.broadcast_arrays(alpha, beta, loss, np.sqrt(variance)), axis=-1
    )
    return results[np.arange(len(returns)), loss.argmin(axis=1)]
