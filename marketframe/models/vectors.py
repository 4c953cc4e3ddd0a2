"""Per-fund vectors of the last year's returns, used as input to the fund-level models."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    broadcast,
    desc,
    size,
    zeroifnull,
)

from marketframe.models.algebra import sum_over_rows
from marketframe.operators.technicals import recent_changes


def return_vectors(technicals: DataFrame, length: int) -> DataFrame:
    """Return each `ticker` with a `vector` of its last `length` percent changes, oldest first.

    Only tickers with positive volatility over those sessions are included: no change is missing,
    and the changes are not all equal.
    """
    is_complete = size(array_compact("vector")) == length
    has_variance = array_min("vector") < array_max("vector")
    vectors = technicals.groupBy("ticker").agg(recent_changes(length).alias("vector"))
    return vectors.filter(is_complete & has_variance)


def unit_vectors(returns: np.ndarray) -> np.ndarray:
    """Centre and L2-normalise each row, so the dot product of two rows is their correlation."""
    centred = returns - returns.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


def vector_shape(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of funds and the length of their vectors."""
    return tuple(vectors.agg(F.count("*"), zeroifnull(F.max(size("vector")))).first())


def top_vectors(vectors: DataFrame, score: Column, count: int) -> np.ndarray:
    """Collect the vectors of the `count` funds with the highest non-null score as matrix rows."""
    scored = vectors.select("ticker", score.alias("score"))
    # Rank without the vectors, so that tasks do not each send their local top vectors.
    top_tickers = broadcast(
        scored.orderBy(desc("score"), "ticker").limit(count).dropna()
    )
    return np.array(
        [row.vector for row in sorted(vectors.join(top_tickers, "ticker").collect())]
    )


def principal_axes(vectors: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the fund correlation matrix's eigenvalues, largest first, and the principal axes.

    The correlation matrix has a row per fund, but shares its nonzero eigenvalues with the Gram
    matrix, which has a row per session and is a plain sum over funds. Each axis is a column,
    signed so that the funds' correlations with it have a non-negative sum.
    """

    def compute_partial_sums(returns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        normalized = unit_vectors(returns)
        return normalized.T @ normalized, normalized.sum(axis=0)

    gram, vector_sum = sum_over_rows(
        vectors, compute_partial_sums, [(length, length), (length,)]
    )
    eigenvalues, axes = np.linalg.eigh(gram)
    signed_axes = axes * np.where(vector_sum @ axes < 0, -1, 1)
    return eigenvalues[::-1], signed_axes[:, ::-1]
