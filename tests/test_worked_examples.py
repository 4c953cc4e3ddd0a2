"""Check jobs against hand-calculated results on small inputs with ties, boundaries and nulls."""

import datetime as dt
import math

import pytest

from marketframe import FeatureConfig, Settings
from marketframe.cli import discover_jobs
from marketframe.operators import cross_section, datasets
from marketframe.scratch import create_literal_df
from tests.market import (
    NAN,
    RUN_DATE,
    at,
    daily_bar,
    write_landing_tables,
    position,
    tick,
    update,
    weekdays,
)

DAYS = weekdays(6)
TUE, WED, THU, FRI, MON, LAST = DAYS
SHORT_WINDOW_SETTINGS = Settings(
    features=FeatureConfig(horizons=(1,), periods=1, ma_windows=(1, 2), vol_window=2)
)


def bars_from_closes(**closes_by_ticker):
    """Build daily bars from closes aligned to the end of `DAYS`; None marks a missing bar."""
    return [
        daily_bar(ticker, day, close)
        for ticker, prices in closes_by_ticker.items()
        for day, close in zip(DAYS[-len(prices) :], prices)
        if close is not None
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables with short windows. A to D are funds."""

    def run_job(name, options=None, **tables):
        instruments = [(ticker, True, True, True) for ticker in "ABCD"] + [
            ("VIX", True, False, False)
        ]
        landing_dir = write_landing_tables(tmp_path, instruments=instruments, **tables)
        return discover_jobs()[name](
            spark, landing_dir, SHORT_WINDOW_SETTINGS, **options or {}
        )

    return run_job


def assert_rows(df, *expected):
    actual_rows = sorted(
        df.collect(), key=lambda row: [(value is not None, value) for value in row]
    )
    expected_rows = [
        [pytest.approx(v) if isinstance(v, float) else v for v in row]
        for row in expected
    ]
    assert list(map(list, actual_rows)) == expected_rows


def panel(spark, value_columns, *rows):
    value_schema = ", ".join(f"{name} double" for name in value_columns.split())
    return create_literal_df(spark, rows, f"ticker string, date date, {value_schema}")


def test_period_bars(run):
    bars = bars_from_closes(A=[10, None, 12, 8, 9, 10], B=[0, 5, None])
    assert_rows(
        run("period_bars", {"periods": ["week"]}, daily_bars=bars).drop("period"),
        ("A", dt.date(2018, 10, 22), 10, 12, 8, 8, 3, None),
        ("A", MON, 9, 10, 9, 10, 2, 0.25),
        ("B", dt.date(2018, 10, 22), 0, 0, 0, 0, 1, None),
        ("B", MON, 5, 5, 5, 5, 1, None),
    )


def test_bar_gaps(run):
    bars = bars_from_closes(A=[None, 1, None, None, 2, None], B=[1] * 6)
    expected_gaps = ("A", THU, FRI, 2, 1, 2), ("A", LAST, LAST, 1, 2, None)
    assert_rows(run("bar_gaps", daily_bars=bars), *expected_gaps)


def test_price_spikes(run):
    bars = bars_from_closes(A=[2, 10, 2, 3, 3, 300], B=[10, 0, 1, None, 10, 11])
    assert_rows(run("price_spikes", daily_bars=bars), ("B", THU, 1, 10, 10))


def test_open_quote_reconciliation(run):
    day = "20181030"
    quotes = [
        ("A", None, NAN),
        ("A", "20181029", NAN),
        ("B", day, NAN),
        ("B", day, 1.0),
    ]
    quotes += [("A", day, 10.0005), ("A", "2018-10-30", 10.0), ("A", day, 10.002)]
    quotes = [(i, LAST, *quote) for i, quote in enumerate(quotes)]
    result_df = run(
        "open_quote_reconciliation",
        daily_bars=bars_from_closes(A=[10]),
        open_quotes=quotes,
    )
    assert_rows(result_df, (LAST, 1, 1, 1, 1, 2, 1))


def test_label_and_date_coverage(spark):
    rows = [
        ("A", TUE, 1, None),
        ("B", TUE, 1, None),
        ("A", WED, 1, 1),
        ("B", WED, None, None),
    ]
    panel_df = panel(spark, "x y", *rows, ("A", THU, 1, 1))
    assert_rows(
        datasets.label_coverage(panel_df, ["A", "B", "C"], "y"),
        ("A", 2, 1, WED, THU, True),
        ("B", 0, 2, None, None, False),
        ("C", 0, 0, None, None, False),
    )
    assert_rows(
        datasets.date_coverage(panel_df, "y"),
        (TUE, 2, 2, 2, 2, "A", False),
        (WED, 2, 1, 1, 2, "B", False),
        (THU, 1, 0, 0, 0, None, True),
    )


def test_trailing_return_leaders(run):
    bars = bars_from_closes(A=[3, 3.3, 6.6, 6.6, 13.2], B=[1, 1.1, 1.1, 2.2, None])
    assert_rows(
        run("trailing_return_leaders", {"horizon": 1, "places": 1}, daily_bars=bars),
        (THU, 1, "A", 0.1, 1),
        (FRI, 1, "A", 1, 2),
        (MON, 1, "B", 1, 1),
        (LAST, 1, "A", 1, 1),
    )


def test_cross_section_scores(run):
    bars = bars_from_closes(A=[1, 3, 3.3], B=[1, 1.1], C=[1, 1.4])
    z_score = math.sqrt(1 / 3)
    assert_rows(
        run("cross_section_scores", {"horizon": 1}, daily_bars=bars),
        ("A", MON, 1, None, 0),
        ("A", LAST, 3, -z_score, 0),
        ("B", LAST, 3, -z_score, 0),
        ("C", LAST, 3, 2 * z_score, 1),
    )


def test_quintile_returns(spark):
    rows = [("A", TUE, 1, 0.1), ("B", TUE, 1, 0.2), ("C", TUE, 0, None)]
    rows += [("A", WED, 1, 0.3), ("B", WED, 2, 0.4), ("C", WED, 3, 0.5)]
    assert_rows(
        cross_section.quintile_returns(panel(spark, "x y", *rows), "x", "y", 3),
        (TUE, 1, 1, 0.1, 1),
        (TUE, 3, 1, 0.2, 1),
        (WED, 1, 1, 0.3, 0),
        (WED, 2, 1, 0.4, 1),
        (WED, 4, 1, 0.5, 1),
    )


def test_feature_rank_correlations(spark):
    rows = ("A", TUE, 1, 7, 1, 1), ("B", TUE, 1, 7, 2, 2), ("C", TUE, 9, 7, None, 3)
    panel_df = panel(spark, "tied flat sparse y", *rows)
    assert_rows(
        cross_section.rank_correlations(panel_df, ["tied", "flat", "sparse"], "y", 3),
        (TUE, "flat", 3, None),
        (TUE, "tied", 3, math.sqrt(3) / 2),
    )


def test_index_regime_returns(spark):
    rows = (
        ("A", TUE, 12.99, 0.1),
        ("A", WED, 13, 0),
        ("A", THU, 18, -0.1),
        ("A", FRI, None, 5),
    )
    result_df = cross_section.regime_returns(
        panel(spark, "vix y", *rows), "vix", "y", 13, 18
    )
    regimes = [("all", 3, 0.0, 0.1, 1 / 3), ("calm", 1, 0.1, None, 1)]
    regimes += [("normal", 1, 0, None, 0), ("stressed", 1, -0.1, None, 0)]
    scopes = ("fund", "A"), ("universe", "")
    assert_rows(
        result_df, *((*scope, *regime) for scope in scopes for regime in regimes)
    )


def test_index_sensitivity(run):
    bars = bars_from_closes(
        A=[100, 80, 96, 90], B=[5, 5, 5, 6], C=[1, 2, 3], VIX=[10, 11, 9.9, 8.91]
    )
    result_df = run("index_sensitivity", {"length": 2}, daily_bars=bars)
    assert_rows(result_df, ("A", MON, -2.0, -1.0), ("B", MON, 0, None))


def test_max_drawdowns(run):
    bars = bars_from_closes(A=[10, 10, 5, 0, 5, 10], B=[1, 2], C=[4, 3])
    assert_rows(
        run("max_drawdowns", daily_bars=bars),
        ("A", -0.5, TUE, THU, LAST),
        ("B", 0, None, None, None),
        ("C", -0.25, MON, LAST, None),
    )


def test_moving_average_crossovers(run):
    bars = bars_from_closes(A=[1, 2, 2, 1, 1, 3], B=[1, 2, 3, 3, 4, 5])
    result_df = run(
        "moving_average_crossovers", {"fast": 1, "slow": 2}, daily_bars=bars
    )
    assert_rows(result_df, ("A", FRI, "down", 1, 1, 1.5), ("A", LAST, "up", 3, 3, 2))


def test_market_breadth(run):
    bars = bars_from_closes(A=[10, 11, None], B=[10, 12, 6], C=[5, 5])
    assert_rows(
        run("market_breadth", {"trend_length": 2}, daily_bars=bars),
        (FRI, 2, 0, 0, 0, None, 0),
        (MON, 3, 2, 0, 2, 15, 2),
        (LAST, 2, 0, 1, 1, -25, 0),
    )


def test_account_exposure(run):
    lots = [(1, "A", 1), (1, "A", 1), (1, "B", -3), (1, "C", 1), (1, "D", NAN)]
    lots = [position(*lot) for lot in [*lots, (2, "A", 5), (2, "A", -5)]]
    result_df = run(
        "account_exposure",
        daily_bars=bars_from_closes(A=[5, None], B=[10]),
        account_positions=lots,
    )
    assert_rows(result_df, (1, 3, 1, 10, -30, 0.75), (2, 1, 0, 0, 0, None))


@pytest.mark.parametrize(("scenarios", "risks"), [(250, (2.0, 4.0)), (2, (None, None))])
def test_account_value_at_risk(run, scenarios, risks):
    lots = [position(1, "A", 1), position(1, "A", -0.5), position(2, "B", 1)]
    tables = {
        "daily_bars": bars_from_closes(A=[100, 50, 25, 20, 20]),
        "account_positions": lots,
    }
    assert_rows(
        run("account_value_at_risk", {"scenarios": scenarios}, **tables), (1, *risks)
    )


def test_position_marks(run):
    ticks = [tick(2, "12:00", "A", 3.0), tick(1, "12:00", "A", 9.0)]
    ticks += [tick(3, "12:00:00.001", "A", 9.0), tick(4, "15:00", "B", 4.0, LAST)]
    lots = [position(1, "A", 2), position(2, "B", NAN), position(3, None, 1)]
    assert_rows(
        run("position_marks", trade_ticks=ticks, account_positions=lots).drop(
            "reported_at"
        ),
        (1, "A", 2, at("12:00"), 3, 6),
        (2, "B", None, at("15:00", LAST), 4, None),
        (3, None, 1, None, None, None),
    )


def test_late_tick_report(run):
    ticks = [
        tick(1, "10:00", "A", 1.0),
        tick(2, "10:00", "A", NAN),
        tick(5, "09:00", None, 1.0),
    ]
    ticks += [tick(3, "09:59", "A", 1.0)] * 2 + [tick(4, "10:00", "A", 1.0, LAST)]
    result_df = run("late_tick_report", trade_ticks=ticks)
    assert_rows(
        result_df, ("A", LAST, 1, 0, 1, 86_400_000), ("A", RUN_DATE, 3, 1, 1, 60_000)
    )


def test_intraday_price_statistics(run):
    ticks = [
        tick(1, "12:00", "A", 99.0),
        tick(2, "12:00", "A", 10.0),
        tick(3, "15:00", "A", 20.0),
    ]
    ticks += [tick(4, "16:00", "A", 99.0), tick(5, "09:30", "B", 7.0), ticks[2]]
    assert_rows(
        run("intraday_price_statistics", trade_ticks=ticks),
        ("A", RUN_DATE, 3, 12.5, math.log(2)),
        ("B", RUN_DATE, 1, 7, None),
    )


def test_intraday_panel(run):
    ticks = [tick(1, "10:30", "A", 10.0), tick(2, "10:30:00.001", "A", 15.0)]
    result_df = run("intraday_panel", trade_ticks=[*ticks, tick(3, "11:00", "A", -1.0)])
    assert result_df.count() == 13
    assert_rows(
        result_df.orderBy("mark_time").limit(4),
        ("A", at("10:00"), None, None),
        ("A", at("10:30"), 10, None),
        ("A", at("11:00"), 15, 0.5),
        ("A", at("11:30"), 15, 0),
    )


def test_ticks_with_index_level(run):
    trade_times = "09:59:59.999", "10:00", "15:00"
    ticks = [tick(i, trade_time, "A", 1.0) for i, trade_time in enumerate(trade_times)]
    ticks += [tick(9, "10:00", "VIX", 16.0), tick(8, "10:00", "VIX", 15.0)]
    result_df = run(
        "ticks_with_index_level",
        trade_ticks=[*ticks, tick(7, "09:00", "VIX", 1.0, LAST)],
    )
    index_levels_df = result_df.select("tick_id", "vix_price", "vix_age_ms")
    assert_rows(index_levels_df, (0, None, None), (1, 16, 0), (2, 16, 18_000_000))


def test_tick_bar_reconciliation(run):
    trades = [("10:00", "A", 10.0005), ("10:00", "A", 11.0), ("16:00", "A", 50.0)]
    trades += [("10:00", "B", 1.0), ("10:00", "C", 1.0)]
    ticks = [tick(i, *trade, LAST) for i, trade in enumerate(trades)]
    result_df = run(
        "tick_bar_reconciliation",
        trade_ticks=ticks * 2,
        daily_bars=bars_from_closes(A=[10], B=[0]),
    )
    assert_rows(
        result_df, ("A", LAST, 2, 11, 10, 0.1, 1), ("B", LAST, 1, 1, 0, None, 1)
    )


def test_unserved_subscriptions(run):
    subscriptions = [
        (i, "trade", sym) for i, sym in enumerate(["A", "*", " a", "B", None])
    ]
    tables = {
        "subscriptions": [*subscriptions, (5, None, "A")],
        "trade_ticks": [tick(1, "10:00", "A", 1)],
    }
    assert_rows(
        run("unserved_subscriptions", **tables).select("subscriber_id", "reason"),
        *enumerate(["misspelt", "never_traded", "no_symbol", "unknown_table"], 2),
    )


def test_stream_last_price(run):
    trades = [
        ("10:00", "A", 1.0),
        ("10:00", "A", 2.0),
        ("09:00", "A", 3.0),
        ("11:00", "A", NAN),
    ]
    ticks = [tick(i, *trade) for i, trade in enumerate([*trades, ("11:00", None, 1.0)])]
    assert_rows(run("stream_last_price", trade_ticks=ticks), ("A", 1, at("10:00"), 2))


def test_stream_moving_average(run):
    ticks = [tick(1, "10:04:59.999", "A", 1.0), *[tick(2, "10:05", "A", 3.0)] * 2]
    assert_rows(
        run("stream_moving_average", trade_ticks=ticks),
        ("A", at("09:50"), 1, 1, 1, 0),
        ("A", at("09:55"), 2, 2, 3, 0.5),
        ("A", at("10:00"), 2, 2, 3, 0.5),
        ("A", at("10:05"), 1, 3, 3, 0),
    )


def test_stream_opening_gaps(run):
    bars = bars_from_closes(A=[100, 110, 99], B=[0], C=[4, 4, 4, None]) + [
        daily_bar("A", RUN_DATE, 1)
    ]
    trades = [("09:29:59.999", "A", 1.0), ("09:30", "A", 108.9), ("09:30", "A", 1.0)]
    trades += [("10:00", sym, 5.0) for sym in "BCD"]
    ticks = [tick(i, *trade) for i, trade in enumerate(trades)]
    assert_rows(
        run("stream_opening_gaps", daily_bars=bars, trade_ticks=ticks).drop("date"),
        ("A", 108.9, 99, 0.1, math.sqrt(0.5)),
        ("B", 5, 0, None, None),
        ("C", 5, 4, 0.25, None),
    )


def test_stream_move_alerts(run):
    trades = [("11:00", "A", 198.0), ("08:00", "A", 148.5), ("07:00", "A", 140.0)]
    trades += [("12:00", "A", 49.5), ("12:00", "B", 99.0)]
    ticks = [tick(i, *trade) for i, trade in enumerate(trades)] * 2
    bars = bars_from_closes(A=[100, 110, 99], B=[4, 4, 4])
    assert_rows(
        run("stream_move_alerts", daily_bars=bars, trade_ticks=ticks).drop(
            "session_date"
        ),
        ("A", "down", 3, 43_200_000, 49.5, -math.sqrt(12.5), 1),
        ("A", "up", 1, 28_800_000, 148.5, math.sqrt(12.5), 2),
    )


def test_stream_account_values(run):
    lots = [(1, "A", 2), (1, "A", -1), (1, "B", 1), (1, "A", NAN), (2, "B", 1)]
    tables = {"account_positions": [position(*lot) for lot in lots]}
    result_df = run(
        "stream_account_values", trade_ticks=[tick(1, "15:00", "A", 5.0)], **tables
    )
    assert_rows(result_df, (1, 3, 1, 10, -5, at("15:00")), (2, 1, 1, 0, 0, None))


def test_stream_message_relay(run):
    batch = ("10:00", "A", NAN), ("10:01", "B", 1.0), ("10:02", None, 1.0)
    subscriptions = [
        (1, "trade", "A"),
        (1, "trade", "*"),
        (2, "trade", "A"),
        (3, "quote", "A"),
    ]
    messages = [update(1, *batch), update(2, batch[0])]
    assert_rows(
        run(
            "stream_message_relay",
            feed_messages=messages,
            subscriptions=subscriptions * 2,
        ),
        (1, RUN_DATE, 3, 2, 2, at("10:01")),
        (2, RUN_DATE, 2, 2, 1, at("10:00")),
    )


def test_stream_message_audit(run):
    messages = [update(1, ("10:00", "A", 1.0)), update(2)]
    messages += [(3, RUN_DATE, "SYNC", 3, "upd", None, [None, None], None)]
    messages += [(4, RUN_DATE, None, None, "UPD", None, None, "made-up error reply")]
    messages += [(5, RUN_DATE, "ASYNC", 3, "UPD", None, [None], None)]
    assert_rows(
        run("stream_message_audit", feed_messages=messages).drop("session_date"),
        ("accepted", 2, 1, 0, 3, 2),
        ("empty", 1, 0, 0, 0, 0),
        ("other_tag", 1, 0, 0, 1, 1),
        ("wrong_shape", 1, 1, 1, 0, 0),
    )
