"""Tests for the scorecard, backtest and drift against hand-computed and pandas references."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from marketframe import Settings
from marketframe.columns import CORE_FEATURES, DEFAULT_LABEL, OVERNIGHT_RETURN
from marketframe.operators import evaluation
from marketframe.plans import forecasts, live
from tests.compare import assert_same_rows, run_reference_query
from tests.market import (
    FUNDS,
    RUN_DATE,
    generate_edge_case_market,
    write_landing_tables,
    weekdays,
)


@pytest.fixture(scope="module")
def settings(tmp_path_factory):
    """Share one output directory across the module so the feature matrix is built only once."""
    return Settings(output_dir=str(tmp_path_factory.mktemp("output")))


@pytest.fixture(scope="module")
def forecast_rows(spark, awkward_dir, settings):
    pdf = forecasts.walk_forward_forecasts(spark, awkward_dir, settings).toPandas()
    assert len(pdf) > 100
    return pdf


def test_scorecard_computes_monthly_metrics(
    spark, awkward_dir, settings, forecast_rows
):
    monthly_groups = forecast_rows.groupby(
        forecast_rows.date.map(lambda day: day.replace(day=1))
    )
    expected = [
        {
            "month": month,
            "n_rows": len(group),
            "rmse": np.sqrt(np.mean((group.forecast - group.actual) ** 2)),
            "zero_rmse": np.sqrt(np.mean(group.actual**2)),
            "correlation": group.forecast.corr(group.actual),
            "hit_rate": np.mean((group.forecast > 0) == (group.actual > 1e-9)),
        }
        for month, group in monthly_groups
    ]
    scorecard_df = forecasts.forecast_scorecard(spark, awkward_dir, settings)
    assert_same_rows(scorecard_df, spark.createDataFrame(pd.DataFrame(expected)))


def test_missing_close_does_not_affect_earlier_results(
    spark, tmp_path, awkward_dir, settings
):
    market = generate_edge_case_market()
    missing_date = dt.date(2018, 10, 17)
    bars = [
        bar
        for bar in market["daily_bars"]
        if (bar[0], bar[-1]) != ("ZQBEN", missing_date)
    ]
    with_gap_df = forecasts.forecast_backtest(
        spark, write_landing_tables(tmp_path, **market | {"daily_bars": bars})
    )
    baseline_df = forecasts.forecast_backtest(spark, awkward_dir, settings)
    before_gap = "date < '2018-10-16'"
    assert_same_rows(with_gap_df.where(before_gap), baseline_df.where(before_gap))
    assert baseline_df.agg({"date": "max"}).first()[0] == RUN_DATE


def test_live_forecasts_apply_model_to_opening_trades(spark, tmp_path):
    # Exclude UNLISTED: its Saturday bar would leave a gap in every fund's longest moving average.
    market = generate_edge_case_market()
    settings = Settings(output_dir=str(tmp_path / "output"))
    bars = [bar for bar in market["daily_bars"] if bar[0] != "UNLISTED"]
    landing_dir = write_landing_tables(tmp_path / "in", **market | {"daily_bars": bars})
    model_df = forecasts.pooled_return_model(spark, landing_dir, settings)
    weights = dict(model_df.select("term", "weight").collect())
    feature_tables = (
        run_reference_query(f"{kind}_features", landing_dir).to_pandas()
        for kind in ("horizon", "trend")
    )
    eod_features = pd.merge(*feature_tables).sort_values("date")
    ticks = (
        run_reference_query("clean_ticks", landing_dir)
        .to_pandas()
        .sort_values(["time_ms", "tick_id"])
    )
    opening_ticks = ticks[ticks.is_regular].groupby(["sym", "session_date"]).first()

    actual = live.stream_forecasts(spark, landing_dir, settings).toPandas()
    assert len(actual) == opening_ticks.index.isin(FUNDS, level="sym").sum()
    assert 0 < actual.scaled_forecast.count() < len(actual)
    for ticker, date, *values in actual.itertuples(index=False):
        fund_tick = opening_ticks.loc[ticker, date]
        index_tick = opening_ticks.loc["VIX", date]
        history = eod_features[
            (eod_features.ticker == ticker) & (eod_features.date < date)
        ]
        inputs = (
            history.iloc[-1].to_dict()
            if len(history)
            else dict.fromkeys(history, np.nan)
        )
        inputs |= {"intercept": 1, "vix_open": index_tick.price / 100}
        inputs[OVERNIGHT_RETURN] = fund_tick.price / inputs["px_last"] - 1
        forecast = sum(inputs[term] * weight for term, weight in weights.items())
        expected = [
            max(fund_tick.time_ms, index_tick.time_ms),
            fund_tick.price,
            index_tick.price / 100,
            forecast,
        ]
        np.testing.assert_allclose(values, expected, atol=1e-9)


def test_backtest_charges_entry_and_exit_costs_and_unpriced_positions_return_zero(
    spark,
):
    days = weekdays(4)
    open_prices = {"A": [10.0, 11.0, 11.0, 11.0], "B": [20.0, 18.0, 0.0, None]}
    panel = [
        (ticker, *pair)
        for ticker, prices in open_prices.items()
        for pair in zip(days, prices)
    ]
    signals = [
        ("A", days[0], 3.0),
        ("B", days[0], -1.0),
        ("B", days[1], 2.0),
        ("A", days[3], 0.0),
    ]
    backtest_df = evaluation.backtest(
        spark.createDataFrame(signals, "ticker string, date date, forecast double"),
        spark.createDataFrame(panel, "ticker string, date date, open double"),
        cost=0.01,
    )
    assert {row.date: row[1:] for row in backtest_df.collect()} == {
        days[0]: pytest.approx((1, 1, 0, 1, 0.1, 0.09, 0.09)),
        days[1]: pytest.approx((1, 0, 1, 2, 0, -0.02, 0.07)),
        days[2]: pytest.approx((0, 0, 0, 1, 0, -0.01, 0.06)),
    }


def test_drift_distinguishes_stable_shifted_and_missing_features(spark):
    baseline_date = dt.date(2018, 1, 2)
    recent_date = dt.date(2018, 10, 2)
    values = [-1e300, -2.0, 0.0, 1.7e308]
    rows = [("A", baseline_date, value, value, value) for value in values]
    rows += [("A", recent_date, value, abs(value), None) for value in values * 2]
    schema = "ticker string, date date, steady double, shifted double, vanished double"
    drift_df = evaluation.feature_drift(
        spark.createDataFrame(rows, schema), recent_date
    )
    assert {row.feature: row[1:] for row in drift_df.collect()} == {
        "steady": (4, 8, 0, 0),
        "shifted": (4, 8, 0, 0.5),
        "vanished": (4, 0, 8, None),
    }
