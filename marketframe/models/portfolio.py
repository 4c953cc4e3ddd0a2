"""Market factor loadings and risk parity weights, computed without a fund-by-fund matrix."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from marketframe.models.algebra import minimize_convex, map_vectors, sum_over_rows
from marketframe.models.vectors import principal_axes, unit_vectors, vector_shape


def market_factor_loadings(vectors: DataFrame) -> DataFrame:
    """Return each fund's correlation with the dominant factor and its explained variance ratio."""
    n_funds, n_sessions = vector_shape(vectors)
    eigenvalues, axes = principal_axes(vectors, max(n_sessions, 1))
    factor = axes[:, 0]
    loading = map_vectors(
        lambda returns: np.clip(unit_vectors(returns) @ factor, -1, 1)
    )[0]
    explained_ratio = float(eigenvalues[0]) / max(n_funds, 1)
    return vectors.select(
        "ticker",
        loading.alias("loading"),
        lit(explained_ratio).alias("explained_share"),
    )


def risk_parity_weights(vectors: DataFrame, shrinkage: float = 0.1) -> DataFrame:
    """Compute long-only weights with equal risk contributions, shrinking covariances by `shrinkage`.

    A fund's exposure is its weight times its volatility. Given the portfolio's return series, the
    exposure at which a fund contributes one unit of risk is the root of a quadratic. The solver
    therefore optimises over that series, with one variable per session. The series must equal the
    exposure-weighted sum of the funds' unit vectors, and this fixed point is the minimum of a
    convex objective.
    """
    if not 0 < shrinkage < 1:
        raise ValueError(f"shrinkage must lie between 0 and 1: {shrinkage}")
    cov_scale = 1 - shrinkage
    n_sessions = max(vector_shape(vectors)[1], 1)

    def compute_exposures(
        normalized: np.ndarray, portfolio_returns: np.ndarray
    ) -> np.ndarray:
        sqrt_shrinkage = np.sqrt(shrinkage)
        return (
            np.exp(
                -np.arcsinh(
                    cov_scale * (normalized @ portfolio_returns) / (2 * sqrt_shrinkage)
                )
            )
            / sqrt_shrinkage
        )

    def evaluate_objective(portfolio_returns: np.ndarray) -> tuple[np.ndarray, ...]:
        def compute_terms(returns: np.ndarray) -> tuple[np.ndarray, ...]:
            normalized = unit_vectors(returns)
            exposure = compute_exposures(normalized, portfolio_returns)
            value = np.sum(np.log(exposure) + shrinkage * exposure**2 / 2 - 1)
            return (
                value,
                exposure @ normalized,
                (normalized.T / (shrinkage + exposure**-2)) @ normalized,
            )

        value, implied_returns, curvature = sum_over_rows(
            vectors, compute_terms, [(), (n_sessions,), (n_sessions, n_sessions)]
        )
        return (
            value + cov_scale * (portfolio_returns @ portfolio_returns) / 2,
            cov_scale * (portfolio_returns - implied_returns),
            cov_scale * (np.eye(n_sessions) + cov_scale * curvature),
        )

    portfolio_returns = minimize_convex(evaluate_objective, np.zeros(n_sessions))

    def compute_weight_and_risk(returns: np.ndarray) -> np.ndarray:
        normalized = unit_vectors(returns)
        exposure = compute_exposures(normalized, portfolio_returns)
        risk_contribution = exposure * (
            cov_scale * (normalized @ portfolio_returns) + shrinkage * exposure
        )
        return np.column_stack([exposure / returns.std(axis=1), risk_contribution])

    (totals,) = sum_over_rows(
        vectors, lambda batch: [compute_weight_and_risk(batch).sum(axis=0)], [(2,)]
    )
    shares = map_vectors(lambda batch: compute_weight_and_risk(batch) / totals)
    return vectors.select(
        "ticker", shares[0].alias("weight"), shares[1].alias("risk_share")
    )
