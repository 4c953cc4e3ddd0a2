"""Ridge regression from sums of products, computed in one aggregation for any number of groups.

All models minimise the sum of squared errors plus `penalty` times the sum of squared weights.
The intercept is not penalised and features are not rescaled. Training rows must not contain nulls.
"""

import datetime as dt
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    col,
    count,
    date_add,
    element_at,
    expr,
    get,
    inline,
    lit,
    posexplode,
    struct,
    trunc,
    when,
)

from marketframe import columns
from marketframe.columns import KEY_COLUMNS
from marketframe.config import FeatureConfig
from marketframe.models.algebra import map_vectors
from marketframe.scratch import materialize

DEFAULT_PENALTY = 0.001
INTERCEPT = "intercept"
SEARCH_RESULT_SCHEMA = "horizon int, periods int, n_train long, n_test long, test_rmse double, baseline_rmse double"


def fit_ridge(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    per: Sequence[str] = (),
    min_rows: int = 1,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit one model per group and return a row per `term` with `weight`, `n_rows` and `rmse`."""
    sum_exprs = _product_sums([*features, label])
    groups = df.groupBy(*per).agg(
        count("*").alias("n_rows"), array(*sum_exprs).alias("sums")
    )

    def solve(sums: np.ndarray) -> np.ndarray:
        moments = _unpack_moments(sums)
        weights = _solve_ridge(moments, penalty)
        return np.column_stack([weights, _rmse(moments, weights)])

    fitted = groups.filter(col("n_rows") >= min_rows).withColumn(
        "fit", map_vectors(solve, "sums")
    )
    terms = fitted.select(
        "*", posexplode(lit([INTERCEPT, *features])).alias("place", "term")
    )
    weight = get("fit", "place")
    rmse = element_at("fit", -1)
    return terms.select(
        *per, "term", weight.alias("weight"), "n_rows", rmse.alias("rmse")
    )


def score(df: DataFrame, model: DataFrame) -> DataFrame:
    """Apply a pooled model. Rows with a null feature are left unscored; nothing is imputed."""
    forecast = prediction_expr(model, df.columns)
    return df.select(
        *KEY_COLUMNS,
        forecast.alias("scaled_forecast"),
        forecast.isNotNull().alias("is_scored"),
    )


def prediction_expr(model: DataFrame, available_columns: Sequence[str]) -> Column:
    """Build a pooled model's prediction expression, which is null if the model is empty."""
    weights = dict(sorted(model.select("term", "weight").collect()))
    intercept = lit(weights.pop(INTERCEPT, None)).cast("double")
    columns.require_columns(weights, available_columns)
    return sum((col(name) * weight for name, weight in weights.items()), intercept)


def walk_forward(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    gap_days: int = 14,
    min_rows: int = 100,
    penalty: float = DEFAULT_PENALTY,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Forecast each month with a model trained on rows dated more than `gap_days` before it.

    Rows are aggregated once, by the first month that can use them for training. Each month's model
    is then fitted from these partial sums, of which there are two per month. Unlabelled rows are
    excluded from training but still get a forecast. The columns in `keep` are passed through.
    """
    df = materialize(df.withColumn("month", trunc("date", "month")))
    usable_from = add_months(trunc(date_add("date", gap_days), "month"), 1)
    sum_exprs = array(*_product_sums([*features, label]))
    is_labelled = col(label).isNotNull().alias("is_labelled")
    partial_sums = (
        df.groupBy("month", usable_from, is_labelled).agg(sum_exprs).collect()
    )
    labelled_sums = sorted(row for row in partial_sums if row.is_labelled)

    fits = []
    for month in {row.month for row in partial_sums}:
        train = np.array(
            [sums for _, first_month, _, sums in labelled_sums if first_month <= month]
        )
        if len(train) and (n_train := int(train[:, 0].sum())) >= min_rows:
            weights = _solve_ridge(
                _unpack_moments(train.sum(axis=0, keepdims=True)), penalty
            )[0]
            fits.append((month, n_train, weights.tolist()))
    models = df.sparkSession.createDataFrame(
        fits, "month date, n_train long, fit array<double>"
    )

    coefs = col("fit")
    forecast = sum(
        (col(name) * coefs[i] for i, name in enumerate(features, 1)), coefs[0]
    )
    # One row per month, so it is safe to broadcast.
    scored = df.join(broadcast(models), "month")
    output_cols = forecast.alias("forecast"), col(label).alias("actual"), "n_train"
    return scored.select(*KEY_COLUMNS, *output_cols, *keep)


def search_horizons(
    feature_matrix: DataFrame,
    config: FeatureConfig,
    train_before: dt.date,
    test_from: dt.date,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Compute the held-out RMSE of each horizon's scaled label using 1, 2, ... trailing returns.

    Models with fewer periods use a submatrix of the same moments, and test errors are derived from
    the test set's moments, so the whole search takes one pass over the feature matrix.
    """
    names = [*(f"x{period}" for period in range(config.periods)), "y"]

    def build_example(horizon: int) -> Column:
        returns = [
            *columns.trailing_return_names(horizon, config.periods),
            columns.forward_return_name(horizon),
        ]
        values = [
            col(columns.scaled(column)).alias(name)
            for column, name in zip(returns, names)
        ]
        return struct(lit(horizon).alias("horizon"), *values)

    date = col("date")
    split = (
        when(date < train_before, "train").when(date >= test_from, "test").alias("use")
    )
    examples = feature_matrix.select(
        split, inline(array(*map(build_example, config.horizons)))
    ).dropna()
    sum_rows = (
        examples.groupBy("horizon", "use").agg(array(*_product_sums(names))).collect()
    )
    moments = {
        (horizon, split): _unpack_moments(np.array([sums]))
        for horizon, split, sums in sum_rows
    }

    zero_moments = np.zeros((1, len(names) + 1, len(names) + 1))
    results = []
    for horizon in config.horizons:
        train, test = (
            moments.get((horizon, split), zero_moments) for split in ("train", "test")
        )
        for periods in range(1, config.periods + 1):
            counts = int(train[0, 0, 0]), int(test[0, 0, 0])
            errors = (
                _held_out_rmse(train, test, n_features, penalty)
                for n_features in (periods, 0)
            )
            results.append((horizon, periods, *counts, *errors))
    return feature_matrix.sparkSession.createDataFrame(results, SEARCH_RESULT_SCHEMA)


def _held_out_rmse(
    train: np.ndarray, test: np.ndarray, n_features: int, penalty: float
) -> float | None:
    if not (train[0, 0, 0] and test[0, 0, 0]):
        return None
    indices = [*range(n_features + 1), -1]
    train, test = (moments[:, indices][:, :, indices] for moments in (train, test))
    return float(_rmse(test, _solve_ridge(train, penalty))[0])


def _product_sums(names: Sequence[str]) -> list[Column]:
    """Build aggregates for the upper triangle of the summed outer products of (1, names...)."""
    factors = ["1D", *(f"`{name}`" for name in names)]
    return [
        expr(f"sum({a} * {b})") for a, b in combinations_with_replacement(factors, 2)
    ]


def _unpack_moments(sums: np.ndarray) -> np.ndarray:
    """Unpack rows of `_product_sums` into a stack of symmetric moment matrices."""
    size = int(np.sqrt(2 * sums.shape[1]))
    row_idx, col_idx = np.triu_indices(size)
    moments = np.empty((len(sums), size, size))
    moments[:, row_idx, col_idx] = moments[:, col_idx, row_idx] = sums
    return moments


def _solve_ridge(moments: np.ndarray, penalty: float) -> np.ndarray:
    """Solve for the intercept and weights of each moment matrix in the stack."""
    regularizer = penalty * np.diag(np.arange(moments.shape[1] - 1) > 0)
    return np.linalg.solve(moments[:, :-1, :-1] + regularizer, moments[:, :-1, -1:])[
        :, :, 0
    ]


def _rmse(moments: np.ndarray, weights: np.ndarray) -> np.ndarray:
    residual_coefs = np.column_stack([weights, -np.ones(len(weights))])
    sse = np.einsum("gi,gij,gj->g", residual_coefs, moments, residual_coefs)
    return np.sqrt(np.maximum(sse, 0) / moments[:, 0, 0])
