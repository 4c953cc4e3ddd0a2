"""Logistic regression for the probability that a fund's price rises."""

import datetime as dt
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit

from marketframe.columns import KEY_COLUMNS
from marketframe.models.algebra import minimize_convex, sum_over_rows
from marketframe.scratch import materialize


def classify_direction(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    train_before: dt.date,
    score_from: dt.date,
    penalty: float = 0.001,
) -> DataFrame:
    """Train on earlier rows and return `probability_up` and the actual `went_up` for later rows."""
    # The label is a difference of two ratios, so rounding can make a zero return slightly positive.
    df = materialize(
        df.select(*KEY_COLUMNS, *feature_cols, (col(label_col) > 1e-9).alias("went_up"))
    )
    train_df = df.filter(col("date") < train_before)
    weights = fit_logistic(train_df, feature_cols, col("went_up"), penalty)
    probability = lit(None).cast("double")
    if weights is not None:
        terms = (col(name) * weight for name, weight in zip(feature_cols, weights[1:]))
        probability = 1 / (1 + exp(-sum(terms, lit(weights[0]))))
    scoring_df = df.filter(col("date") >= score_from)
    return scoring_df.select(
        *KEY_COLUMNS, probability.alias("probability_up"), "went_up"
    )


def fit_logistic(
    df: DataFrame, feature_cols: Sequence[str], label: Column, penalty: float
) -> list[float] | None:
    """Fit the intercept and weights that minimise log loss plus `penalty` times the squared weights.

    Returns None unless both classes occur, as no minimum exists otherwise. Newton's method is
    used because unscaled features with outliers make gradient methods take hundreds of passes.
    """
    n_rows, n_positive = df.agg(count("*"), count_if(label)).first()
    if not 0 < n_positive < n_rows:
        return None
    examples_df = df.select(
        array(lit(1.0), *feature_cols, label.cast("double")).alias("vector")
    )
    n_params = len(feature_cols) + 1
    l2_hessian = 2 * penalty * np.diag(np.arange(n_params) > 0)

    def evaluate_objective(weights: np.ndarray) -> tuple[np.ndarray, ...]:
        def compute_terms(batch: np.ndarray) -> tuple[np.ndarray, ...]:
            x, y = batch[:, :-1], batch[:, -1]
            log_odds = x @ weights
            pos_loss = np.logaddexp(0, -log_odds)
            neg_loss = np.logaddexp(0, log_odds)
            loss = np.where(y > 0, pos_loss, neg_loss).sum()
            return (
                loss,
                (np.exp(-pos_loss) - y) @ x,
                (x.T * np.exp(-pos_loss - neg_loss)) @ x,
            )

        loss, gradient, hessian = sum_over_rows(
            examples_df, compute_terms, [(), (n_params,), (n_params, n_params)]
        )
        l2_gradient = l2_hessian @ weights
        return (
            loss + weights @ l2_gradient / 2,
            gradient + l2_gradient,
            hessian + l2_hessian,
        )

    initial_weights = np.zeros(n_params)
    initial_weights[0] = np.log(n_positive / (n_rows - n_positive))
    return minimize_convex(evaluate_objective, initial_weights).tolist()
