"""Lasso feature selection, computed from the covariance matrix alone."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from marketframe.models.correlation import pair_moments

SELECTION_SCHEMA = (
    "feature string, weight double, is_selected boolean, objective double"
)


def select_features(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, penalty: float = 0.02
) -> DataFrame:
    """Return the lasso `weight` of each standardised feature.

    Expects rows without nulls; an empty input gives an empty result. The `objective` is half the
    mean squared error plus `penalty` times the L1 norm of the weights.
    """
    moments = pair_moments(df, [*feature_cols, label_col]).toArrow()
    a, b, n_rows, sum_squares, comoment = (
        moments[name].to_numpy()
        for name in ("a", "b", "n_rows", "spread_a", "comoment")
    )
    if not n_rows.any():
        return df.sparkSession.createDataFrame([], SELECTION_SCHEMA)
    covariance = np.zeros((len(feature_cols) + 1,) * 2)
    covariance[a, b] = covariance[b, a] = (
        np.where(a == b, sum_squares, comoment) / n_rows
    )

    stddev = np.sqrt(np.diag(covariance)[:-1])
    scale = np.divide(1, stddev, out=np.zeros_like(stddev), where=stddev > 0)
    gram = covariance[:-1, :-1] * np.outer(scale, scale)
    label_cov = covariance[:-1, -1] * scale
    weights = _coordinate_descent(gram, label_cov, penalty)

    mse = covariance[-1, -1] - 2 * weights @ label_cov + weights @ gram @ weights
    objective = float(mse / 2 + penalty * np.abs(weights).sum())
    result_rows = [
        (name, w, w != 0, objective) for name, w in zip(feature_cols, weights.tolist())
    ]
    return df.sparkSession.createDataFrame(result_rows, SELECTION_SCHEMA)


def _coordinate_descent(
    gram: np.ndarray, label_cov: np.ndarray, penalty: float, max_sweeps: int = 10_000
) -> np.ndarray:
    """Minimise w'Gw / 2 - w'c + penalty |w|, with G = `gram` and c = `label_cov`.

    The diagonal of G must contain only ones and zeros.
    """
    weights = np.zeros(len(label_cov))
    tolerance = 1e-10 * max(1.0, np.abs(label_cov).max(initial=0))
    for _ in range(max_sweeps):
        for j in np.flatnonzero(np.diag(gram)):
            ols_weight = label_cov[j] - gram[j] @ weights + weights[j]
            weights[j] = ols_weight - np.clip(ols_weight, -penalty, penalty)
        _solve_active_set(gram, label_cov, penalty, weights)
        # KKT conditions: at the optimum, the negative gradient is a subgradient of the L1 penalty.
        neg_gradient = label_cov - gram @ weights
        subgradient = np.where(
            weights == 0,
            np.clip(neg_gradient, -penalty, penalty),
            penalty * np.sign(weights),
        )
        if np.abs(neg_gradient - subgradient).max(initial=0) <= tolerance:
            return weights
    raise RuntimeError(f"the lasso did not converge in {max_sweeps} sweeps")


def _solve_active_set(
    gram: np.ndarray, label_cov: np.ndarray, penalty: float, weights: np.ndarray
) -> None:
    """Optimise the non-zero weights in place with their signs fixed, dropping any that reach zero.

    Coordinate descent alone would need many sweeps to converge on collinear features.
    """
    while len(active := np.flatnonzero(weights)):
        neg_gradient = (label_cov - gram @ weights - penalty * np.sign(weights))[active]
        step = np.linalg.solve(
            gram[np.ix_(active, active)] + 1e-12 * np.eye(len(active)), neg_gradient
        )
        overshoot_ratios = -step / weights[active]
        weights[active] += step / max(overshoot_ratios.max(), 1)
        if overshoot_ratios.max() < 1:
            return
        weights[active[overshoot_ratios.argmax()]] = 0
