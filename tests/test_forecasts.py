"""Tests for the return models against NumPy references, and for the resulting rebalance orders."""

import datetime as dt
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from marketframe import Settings, columns
from marketframe.columns import DEFAULT_LABEL as LABEL
from marketframe.models import forest, lasso, logistic, ridge
from marketframe.models.correlation import correlation_matrix
from marketframe.operators.accounts import rebalance_orders, compute_trading_rate
from marketframe.plans import accounts, forecasts
from tests.compare import run_reference_query
from tests.market import RUN_DATE, session_options, weekdays

FEATURES = list(columns.CORE_FEATURES)


@pytest.fixture(scope="module")
def settings(tmp_path_factory):
    """Share one output directory across the module so the feature matrix is built only once."""
    return Settings(output_dir=str(tmp_path_factory.mktemp("output")))


def design_matrix(pdf, features=FEATURES):
    return np.column_stack([np.ones(len(pdf)), pdf[features]])


def ridge_weights(pdf, features=FEATURES, label=LABEL):
    """Solve ridge regression as least squares augmented with one penalty row per feature."""
    penalty_rows = np.sqrt(0.001) * np.eye(len(features) + 1)[1:]
    targets = np.append(pdf[label], np.zeros(len(penalty_rows)))
    return np.linalg.lstsq(
        np.vstack([design_matrix(pdf, features), penalty_rows]), targets
    )[0]


def rmse(errors):
    return np.sqrt(np.mean(errors**2))


def assert_model_matches_reference(model, pdf):
    weights = ridge_weights(pdf)
    actual = model.set_index("term").loc[["intercept", *FEATURES]]
    np.testing.assert_allclose(actual.weight, weights, rtol=1e-7)
    np.testing.assert_allclose(
        actual.rmse, rmse(design_matrix(pdf) @ weights - pdf[LABEL]), rtol=1e-9
    )
    assert len(model) == 8 and set(model.n_rows) == {len(pdf)}


def test_score_does_not_impute_and_requires_model_features(spark):
    df = spark.createDataFrame(
        [("A", RUN_DATE, 2.0), ("B", RUN_DATE, None)],
        "ticker string, date date, x double",
    )
    model_df = spark.createDataFrame(
        [("intercept", 1.0), ("x", 3.0)], "term string, weight double"
    )
    assert [row[2:] for row in ridge.score(df, model_df).collect()] == [
        (7, True),
        (None, False),
    ]
    assert [row[2:] for row in ridge.score(df, model_df.limit(0)).collect()] == [
        (None, False)
    ] * 2
    with pytest.raises(ValueError, match="unknown columns: x"):
        ridge.score(df.drop("x"), model_df)


def test_grid_search_returns_null_metrics_for_empty_test_set(
    spark, small_dir, settings
):
    result_df = forecasts.horizon_period_search(
        spark, small_dir, settings, test_from="2030-01-01"
    )
    assert [row[3:] for row in result_df.collect()] == [(0, None, None)] * 12


def test_logistic_handles_separable_outliers_and_requires_both_classes(spark):
    df = spark.createDataFrame(
        [(x,) for x in (-1e5, -2.0, -1.0, 1.0, 2.0, 1e5)], "x double"
    )
    intercept, slope = logistic.fit_logistic(df, ["x"], df.x > 0, penalty=0.001)
    assert intercept == pytest.approx(0, abs=1e-8)
    assert 2 / (1 + np.exp(slope)) + 4 / (1 + np.exp(2 * slope)) == pytest.approx(
        0.002 * slope
    )
    assert logistic.fit_logistic(df, ["x"], df.x > 1e6, penalty=0.001) is None


def assert_is_lasso_optimum(selection, pdf, label):
    inputs = pdf[selection.feature]
    weights = selection.weight.to_numpy()
    standardized = ((inputs - inputs.mean()) / inputs.std(ddof=0)).loc[
        :, inputs.nunique() > 1
    ]
    standardized = standardized.reindex(columns=inputs.columns, fill_value=0).to_numpy()
    residuals = pdf[label] - pdf[label].mean() - standardized @ weights
    neg_gradient = standardized.T @ residuals / len(pdf)
    assert (
        selection.is_selected == (weights != 0)
    ).all() and selection.is_selected.any()
    np.testing.assert_allclose(
        neg_gradient[weights != 0], 0.02 * np.sign(weights[weights != 0]), atol=1e-8
    )
    assert (np.abs(neg_gradient) <= 0.02 + 1e-8).all()
    objective = np.mean(residuals**2) / 2 + 0.02 * np.abs(weights).sum()
    np.testing.assert_allclose(selection.objective, objective, rtol=1e-9)


@pytest.mark.parametrize("n_rows", [3, 300])
def test_lasso_handles_constant_and_collinear_features(spark, n_rows):
    a, b, noise = np.random.default_rng(1).normal(size=(3, n_rows))
    inputs = {
        "a": a,
        "copy": a,
        "near": a + 1e-5 * noise,
        "sum": a + b,
        "b": b,
        "flat": 0.1,
    }
    pdf = pd.DataFrame(inputs | {"y": 3 * a - b + noise})
    df = spark.createDataFrame(pdf)
    assert_is_lasso_optimum(
        lasso.select_features(df, list(inputs), "y").toPandas(), pdf, "y"
    )
    assert lasso.select_features(df.limit(0), list(inputs), "y").isEmpty()


def assert_pairwise_correlations(actual, pdf):
    assert len(actual) == pdf.shape[1] * (pdf.shape[1] - 1) // 2
    for a, b, n_rows, correlation in actual:
        complete_rows = pdf[[a, b]].dropna()
        assert a < b and n_rows == len(complete_rows)
        if complete_rows.nunique().min() < 2:
            assert correlation is None
        else:
            assert correlation == pytest.approx(
                np.corrcoef(complete_rows.T)[0, 1], rel=1e-9, abs=1e-11
            )


@pytest.mark.parametrize("n_rows", [0, 1, 200])
def test_correlation_uses_pairwise_complete_rows(spark, n_rows):
    x = np.random.default_rng(2).normal(size=n_rows)
    sparse = np.where(x > 0, x**2, np.nan)
    pdf = pd.DataFrame(
        {"far": 1e5 + x, "sparse": sparse, "step": np.where(x > 0, 0.1, x)}
    )
    pdf["void"] = np.nan
    df = spark.createDataFrame(
        pdf, "far double, sparse double, step double, void double"
    )
    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_pairwise_correlations(correlation_matrix(df).collect(), pdf)


def test_forest_learns_nonlinear_signal_and_generalizes_to_later_dates(spark):
    signal, noise = np.random.default_rng(4).uniform(-1, 1, size=(2, 3000))
    values = {"signal": signal, "noise": noise, "y": np.abs(signal)}
    df = spark.createDataFrame(
        pd.DataFrame({"ticker": "A", "date": weekdays(100) * 30} | values)
    )
    train_df, test_df = forest.split_by_time(df)
    assert min(test_df.toPandas().date) - max(train_df.toPandas().date) > dt.timedelta(
        14
    )
    model = forest.fit_forest(train_df, ["signal", "noise"], "y")
    report = forest.forest_report(model, test_df, "y").toPandas()
    scored = report[report.kind == "forecast"]
    assert (
        len(scored) == 600
        and rmse(scored.forecast - scored.actual) < 0.3 * scored.actual.std()
    )
    assert report.set_index("feature").importance["signal"] > 0.9


@pytest.mark.parametrize(("limit", "expected"), [(5.0, 5.0), (None, 80.0)])
def test_forest_label_clipping_can_be_disabled(spark, limit, expected):
    df = spark.range(100).selectExpr("double(id) AS x", "80D AS y")
    model = forest.fit_forest(df, ["x"], "y", limit, n_trees=2)
    assert model.transform(df).first().forecast == expected


def test_saved_forest_matches_reported_importances(spark, small_dir, settings):
    report = forecasts.tree_return_model(spark, small_dir, settings).toPandas()
    importances = report[report.kind == "importance"].sort_values("feature").importance
    assert len(importances) == 41 and importances.sum() == pytest.approx(1)
    assert report[report.kind == "forecast"].forecast.notna().all() and len(report) > 41
    saved_importances = (
        forecasts.saved_forest(spark, small_dir, settings).stages[-1].featureImportances
    )
    np.testing.assert_allclose(saved_importances.toArray(), importances)


def test_orders_partially_rebalance_and_preserve_gross_exposure(spark):
    lots = [(1, "UP", 60.0), (1, "UP", 40.0), (1, "DOWN", 150.0), (1, "UNSCORED", 5.0)]
    lots += [(2, "UP", 7.0)]
    positions_df = spark.createDataFrame(
        lots, "account_id long, ticker string, shares double"
    )
    forecast_rows = [("UP", 10.0, 0.3), ("DOWN", 20.0, -0.1), ("UNSCORED", 1.0, None)]
    forecasts_df = spark.createDataFrame(
        forecast_rows, "ticker string, price double, forecast double"
    )
    orders = (
        rebalance_orders(positions_df, forecasts_df, pace=0.5)
        .orderBy("ticker")
        .collect()
    )
    assert [order[:4] for order in orders] == [
        (1, "DOWN", "sell", 100),
        (1, "UP", "buy", 100),
    ]
    assert [order.target_shares for order in orders] == pytest.approx([-50, 300])


def test_trading_rate_decreases_as_index_rises():
    rates = [compute_trading_rate(level, 0.2, 15) for level in (10, 15, 60)]
    assert rates == pytest.approx([0.2, 0.2, 0.05])
    with pytest.raises(ValueError, match="positive"):
        compute_trading_rate(0, 0.2, 15)


def test_orders_require_assumed_level_when_index_quote_is_missing(
    spark, small_dir, caplog
):
    no_quote_settings = Settings(run_date="2018-11-01")
    with pytest.raises(LookupError, match="no usable VIX quote on 2018-11-01"):
        accounts.rebalance_orders(spark, small_dir, no_quote_settings)
    accounts.rebalance_orders(spark, small_dir, no_quote_settings, assumed_level=30.0)
    assert "trading on a level of 30.0" in caplog.text


def test_orders_match_run_date_forecasts_and_positions(spark, small_dir):
    keys = ["account_id", "ticker"]
    orders = accounts.rebalance_orders(spark, small_dir).toPandas().set_index(keys)
    held_shares = (
        run_reference_query("etf_positions", small_dir)
        .to_pandas()
        .groupby(keys)
        .shares.sum()
    )
    index_levels = (
        run_reference_query("index_open", small_dir)
        .to_pandas()
        .set_index("run_date")
        .index_open
    )
    assert len(orders) > 0 and orders.index.is_unique
    np.testing.assert_allclose(orders.held_shares, held_shares[orders.index])
    assert (np.sign(orders.target_shares) == np.sign(orders.forecast)).all()
    share_deltas = (orders.target_shares - orders.held_shares) * compute_trading_rate(
        index_levels[RUN_DATE], 0.25, 15
    )
    signed_quantities = np.where(
        orders.side == "buy", orders.quantity, -orders.quantity
    )
    np.testing.assert_array_equal(signed_quantities, np.trunc(share_deltas.round(6)))
