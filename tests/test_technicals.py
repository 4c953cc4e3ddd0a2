"""Tests for the bar panel, trading calendar and technical indicators on hand-computed examples."""

import statistics

import pytest
from pyspark.sql.functions import count_distinct, desc, explode, lit

from marketframe import FeatureConfig, Settings
from marketframe.operators.bars import merge_duplicate_bars
from marketframe.operators.calendar import pack_histories, read_calendar
from marketframe.operators.signals import ewma_volatility, index_sensitivity
from marketframe.operators.technicals import session_changes, technicals
from marketframe.plans.run import Run
from tests.compare import assert_same_rows
from tests.market import get_ticker_series, typed_bars


def compute_technicals(spark, config=FeatureConfig(), **series):
    return technicals(typed_bars(spark, **series), config)


def stale_flags(spark, keep_open_only=True, **series):
    histories = pack_histories(merge_duplicate_bars(typed_bars(spark, **series)))
    calendar = read_calendar(histories, FeatureConfig(keep_open_only=keep_open_only))
    return [day.is_stale for day in calendar]


def test_duplicate_bars_are_averaged_per_field(spark):
    bars = typed_bars(spark, A=[(10, 20)]).union(typed_bars(spark, A=[(12, None)]))
    (bar,) = merge_duplicate_bars(bars).collect()
    assert (bar.open, bar.high, bar.close) == (11, None, 20)


def test_merging_identical_bars_preserves_exact_open_and_close(spark):
    duplicates = typed_bars(spark, A=[0.1]).withColumn("copy", explode(lit([1, 2, 3])))
    assert merge_duplicate_bars(duplicates).select("open", "close").first() == (
        0.1,
        0.1,
    )


def test_missing_close_has_zero_change_and_next_change_spans_gap(spark):
    df = compute_technicals(spark, A=[100, None, 110], B=[30, 31, 31], VIX=[30, 31, 32])
    assert get_ticker_series(df, "chg_pct_1d", "A") == [None, 0, 10]
    assert get_ticker_series(df, "close", "A") == [100, None, 110]
    assert get_ticker_series(df, "chg_pct_1d", "B")[1] == 3.3333
    assert get_ticker_series(df, "chg_pct_1d", "VIX")[1] == pytest.approx(3.33)


def test_date_is_stale_only_if_all_tickers_have_zero_change(spark):
    assert stale_flags(spark, A=[1, 1, 1, 1], VIX=[2, 2, 3, None]) == [
        False,
        True,
        False,
        True,
    ]
    assert stale_flags(spark, A=[1, 1, 1, 1], B=[None, None, 2, 2]) == [
        False,
        False,
        False,
        True,
    ]
    assert stale_flags(spark, A=[1, 1, 1, 1], B=[0, None, 2, 2]) == [
        False,
        False,
        False,
        True,
    ]


def test_open_only_session_is_kept_unless_disabled(spark):
    assert stale_flags(spark, A=[1, (2, None)]) == [False, False]
    assert stale_flags(spark, keep_open_only=False, A=[1, (2, None)]) == [False, True]


def test_latest_close_can_come_from_stale_date(spark):
    sessions = session_changes(
        typed_bars(spark, VIX=[900, 1000, 1000.01]), FeatureConfig()
    )
    assert get_ticker_series(sessions, "latest_close", "VIX") == [1000.01, 1000.01]


def test_moving_averages_require_full_window_and_skip_stale_dates(spark):
    config = FeatureConfig(ma_windows=(3,))
    df = compute_technicals(
        spark, config, A=[1, 2, 2, 3, None, 5, 6, 7], B=[1, 2, 2, 3, 4, 5, 6, 7]
    )
    assert get_ticker_series(df, "mov_avg_3d", "A") == [
        None,
        None,
        2,
        None,
        None,
        None,
        6,
    ]


def test_moving_averages_round_half_to_even(spark):
    config = FeatureConfig(ma_windows=(2,))
    df = compute_technicals(
        spark, config, A=[1.0001, 1.0002, 1.0003], VIX=[0.54, 0.55, 0.6]
    )
    assert get_ticker_series(df, "mov_avg_2d", "A") == [None, 1.0002, 1.0002]
    assert get_ticker_series(df, "mov_avg_2d", "VIX") == [None, 0.54, 0.58]


def test_volatility_is_sample_stddev_over_full_windows(spark):
    df = compute_technicals(
        spark, FeatureConfig(vol_window=3), A=[100, 110, 99, 99], B=[1, 2, 3, 4]
    )
    assert get_ticker_series(df, "stdev_1d", "A") == [
        None,
        None,
        None,
        pytest.approx(0.1),
    ]


def test_outlier_has_no_effect_after_leaving_window(spark):
    config = FeatureConfig(ma_windows=(2,), vol_window=2)
    df = compute_technicals(
        spark, config, A=[1.01, 1e8, 1, 2, 4, 8.01], B=[1, 1e300, 1, 2, 4, 8]
    )
    expected = statistics.stdev([100, 100.25]) / 100
    assert get_ticker_series(df, "stdev_1d", "A")[-2:] == [
        0,
        pytest.approx(expected, rel=1e-14),
    ]
    assert get_ticker_series(df, "mov_avg_2d", "B")[1:] == [
        pytest.approx(5e299)
    ] * 2 + [1.5, 3, 6]


@pytest.mark.parametrize("extreme", [1e13, 1e-14, -1e17, 1e100])
def test_rolling_statistics_include_extreme_close(spark, extreme):
    closes = [2, 2.5, extreme, 3, 4, 5, 4.5, 6]
    config = FeatureConfig(ma_windows=(3,), vol_window=3)
    df = compute_technicals(
        spark, config, A=closes, VIX=[10, 11, 13, 12, 15, 14, 14.5, 13]
    )
    ticker_changes, index_changes = (
        get_ticker_series(df, "chg_pct_1d", ticker) for ticker in ("A", "VIX")
    )
    windows = [slice(end - 3, end) for end in range(3, 9)]
    means = [round(statistics.fmean(closes[window]), 4) for window in windows]
    assert get_ticker_series(df, "mov_avg_3d", "A")[2:] == pytest.approx(
        means, rel=1e-12
    )
    stddevs = [statistics.stdev(ticker_changes[window]) / 100 for window in windows[1:]]
    assert get_ticker_series(df, "stdev_1d", "A")[3:] == pytest.approx(
        stddevs, rel=1e-12
    )
    fits = [
        statistics.linear_regression(index_changes[window], ticker_changes[window])
        for window in windows[1:]
    ]
    betas = get_ticker_series(index_sensitivity(df, ["A"], "VIX", 3), "beta", "A")
    assert betas == pytest.approx([fit.slope for fit in fits], rel=1e-9)


def test_technicals_are_independent_of_input_order_and_partitioning(spark, awkward_dir):
    run = Run(spark, awkward_dir, Settings())
    shuffled = run.bars().repartition(5).sortWithinPartitions(desc("close"))
    df = technicals(shuffled, run.config)
    assert_same_rows(df, run.technicals())
    n_tickers, n_sessions = df.agg(
        count_distinct("ticker"), count_distinct("date")
    ).first()
    assert df.count() == n_tickers * n_sessions


@pytest.mark.parametrize("decay", [0.94, 0.01])
def test_ewma_volatility_matches_recursive_formula(spark, decay):
    # With the fast decay, this series is long enough to push the weights outside the double range.
    closes = [None, 5, 0, 0, *(10 + (day * 7) % 5 for day in range(200)), *[12] * 70]
    df = compute_technicals(spark, A=closes, B=list(range(1, len(closes) + 1)))
    variance, expected = None, []
    for change in get_ticker_series(df, "chg_pct_1d", "A"):
        if change is not None:
            squared_return = (change / 100) ** 2
            variance = (
                squared_return
                if variance is None
                else decay * variance + (1 - decay) * squared_return
            )
        expected.append(None if variance is None else variance**0.5)
    actual = get_ticker_series(ewma_volatility(df, decay), "ewma_volatility", "A")
    assert actual[:2] == expected[:2] == [None, None]
    assert actual[2:] == pytest.approx(expected[2:], rel=1e-11, abs=0)
