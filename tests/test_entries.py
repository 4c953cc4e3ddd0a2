"""Tests for entry threshold selection, with a trade-by-trade reference implementation."""

import datetime as dt

import pyarrow as pa
import pytest
from marketframe.operators.entries import EntryRules, choose_thresholds
from marketframe.scratch import create_literal_df

SIGNALS_SCHEMA = "ticker string, date date, session int, forecast double, gain double"


def reference_trades(signals, threshold):
    trades, last_entry = [], None
    for date, session, forecast, gain in sorted(signals):
        if abs(forecast) > threshold and (
            last_entry is None or session - last_entry > 4
        ):
            trades.append((date, (gain if forecast > 0 else -gain) - 0.001))
            last_entry = session
    return trades


def reference_threshold_choices(ticker, signals):
    for month in {date.replace(day=1) for date, *_ in signals}:
        candidates = []
        for threshold in (0.0, 0.1, 0.2, 0.4, 0.8):
            trades = reference_trades(signals, threshold)
            settled_pnl = sum(pnl for date, pnl in trades if (month - date).days > 14)
            month_pnls = [pnl for date, pnl in trades if date.replace(day=1) == month]
            candidates.append(
                (
                    round(settled_pnl, 10),
                    threshold,
                    settled_pnl,
                    len(month_pnls),
                    sum(month_pnls),
                )
            )
        yield ticker, month, *max(candidates)[1:]


def test_threshold_selection_applies_four_session_cooldown_and_uses_only_settled_trades(
    spark,
):
    def make_signal(month, day, session, forecast, gain):
        return "A", dt.date(2018, month, day), session, forecast, gain

    signals = [
        make_signal(1, 10, 1, -0.3, -0.021),
        make_signal(1, 16, 5, 0.3, -0.5),
        make_signal(1, 17, 6, 0.2, -0.5),
        make_signal(1, 18, 7, 0.3, -0.5),
        make_signal(2, 1, 11, 0.3, 0.5),
        make_signal(2, 2, 12, 0.3, 0.011),
    ]
    actual = sorted(
        choose_thresholds(create_literal_df(spark, signals, SIGNALS_SCHEMA)).collect()
    )
    assert [row[2:] for row in actual] == [
        (0.8, 0, 0, 0),
        pytest.approx((0.2, 0.02, 1, 0.01)),
    ]
    assert not choose_thresholds(create_literal_df(spark, [], SIGNALS_SCHEMA)).collect()
    with pytest.raises(ValueError, match="no trade"):
        EntryRules(thresholds=())
