"""Test that late-arriving bars and positions are applied incrementally and match a full rerun."""

import datetime as dt
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from marketframe import FeatureConfig, Settings
from marketframe.cli import discover_jobs
from marketframe.plans import live, upkeep
from marketframe.plans.run import Run
from marketframe.sources.table import Table
from marketframe.streaming.outputs import LiveResult
from tests.compare import assert_same_rows, run_reference_query
from tests.market import (
    at,
    generate_edge_case_market,
    daily_bar,
    write_landing_tables,
    tick,
    update,
    weekdays,
)
from tests.stops import crash_after_commit

*EARLIER, MONDAY, TUESDAY, WEDNESDAY = weekdays(7, dt.date(2018, 10, 31))
CLOSES = dict(zip([*EARLIER, MONDAY], [10.0, 10.1, 10.0, 10.1, 10.0]))
HISTORY = [
    daily_bar(ticker, day, close) for ticker in "AB" for day, close in CLOSES.items()
]


@pytest.fixture
def settings(tmp_path):
    return Settings(
        output_dir=str(tmp_path / "output"), features=FeatureConfig(vol_window=3)
    )


@pytest.fixture
def table(spark, settings):
    return lambda name: Table(
        spark, str(next(Path(settings.output_dir).glob(f"**/{name}")))
    )


def trades(price):
    sessions = ((day, sym) for day in (MONDAY, TUESDAY, WEDNESDAY) for sym in "AB")
    return [tick(n, "10:00", sym, price, day) for n, (day, sym) in enumerate(sessions)]


@pytest.mark.parametrize(
    "name", ["stream_move_alerts", "stream_opening_gaps", "stream_account_profits"]
)
def test_output_matches_reference_when_bars_arrive_after_ticks(
    spark, tmp_path, settings, name
):
    market = generate_edge_case_market()
    settings = replace(settings, features=FeatureConfig())
    bars = market.pop("daily_bars")
    ticks = market.pop("trade_ticks")
    early_bars = [bar for bar in bars if bar[-1] < MONDAY and bar[0] != "ZQBEN"]
    late_bars = [bar for bar in bars if bar[-1] >= MONDAY or bar[0] == "ZQBEN"]
    landing_dir = write_landing_tables(
        tmp_path, daily_bars=early_bars, trade_ticks=ticks[::2], **market
    )
    discover_jobs()[name](spark, landing_dir, settings)
    write_landing_tables(tmp_path, daily_bars=late_bars, trade_ticks=ticks[1::2])
    assert_same_rows(
        discover_jobs()[name](spark, landing_dir, settings),
        run_reference_query(name, landing_dir),
    )


def test_late_close_retracts_false_alert_and_emits_missed_alert(
    spark, tmp_path, settings, table
):
    def run_alerts():
        alerts_df = live.stream_move_alerts(spark, str(tmp_path), settings)
        return sorted(
            alerts_df.select("sym", "session_date", "direction", "n_breaches").collect()
        )

    ticks = [tick(1, "10:00", "A", 10.5), tick(2, "10:00", "B", 10.0)]
    write_landing_tables(
        tmp_path,
        daily_bars=HISTORY,
        trade_ticks=[*ticks, tick(0, "10:00", "A", 20.0, MONDAY)],
    )
    assert run_alerts() == [("A", MONDAY, "up", 1), ("A", WEDNESDAY, "up", 1)]
    monday_files = table("alerts").read([MONDAY]).inputFiles()

    corrections = [daily_bar("B", EARLIER[-1], 9.7), daily_bar("B", MONDAY, 9.6)]
    tuesday_bars = [daily_bar("A", TUESDAY, 10.5), daily_bar("B", TUESDAY, 9.7)]
    write_landing_tables(tmp_path, daily_bars=corrections + tuesday_bars)
    with crash_after_commit("bases"), pytest.raises(StreamingQueryException):
        run_alerts()
    assert run_alerts() == [("A", MONDAY, "up", 1), ("B", WEDNESDAY, "up", 1)]
    assert table("alerts").read([MONDAY]).inputFiles() == monday_files


def test_running_stream_reevaluates_ticks_when_only_bars_arrive(
    spark, tmp_path, settings
):
    landing_dir = write_landing_tables(
        tmp_path, daily_bars=[], trade_ticks=[tick(1, "10:00", "A", 10.5)]
    )
    with patch.object(LiveResult, "finish", lambda result: result):
        stream = live.stream_move_alerts(
            spark, landing_dir, replace(settings, trigger="0 seconds")
        )

    def ingest_and_get_breaches(**tables):
        write_landing_tables(tmp_path, **tables)
        stream.catch_up()
        return stream.read()["tick_id", "n_breaches"].collect()

    try:
        assert ingest_and_get_breaches() == []
        assert ingest_and_get_breaches(daily_bars=HISTORY) == [(1, 1)]
        duplicate_and_late_ticks = [
            tick(1, "10:00", "A", 10.5),
            tick(2, "09:00", "A", 10.6),
        ]
        assert ingest_and_get_breaches(trade_ticks=duplicate_and_late_ticks) == [(2, 2)]
        assert ingest_and_get_breaches(daily_bars=[daily_bar("A", TUESDAY, 10.5)]) == []
    finally:
        stream.stop()


def test_bar_correction_rewrites_only_affected_gap_rows(
    spark, tmp_path, settings, table
):
    def ingest_and_get_written_keys(*bars):
        live.stream_opening_gaps(
            spark, write_landing_tables(tmp_path, daily_bars=bars), settings
        )
        return sorted(
            table("gaps").read_last_write().select("ticker", "date").collect()
        )

    write_landing_tables(tmp_path, trade_ticks=trades(11.0))
    assert len(ingest_and_get_written_keys(*HISTORY)) == 6
    assert ingest_and_get_written_keys(daily_bar("A", MONDAY, 12.0)) == [
        ("A", TUESDAY),
        ("A", WEDNESDAY),
    ]
    # The latest end-of-day bars only affect future sessions, so nothing is recomputed.
    with patch.object(Run, "technicals", side_effect=AssertionError):
        assert ingest_and_get_written_keys(daily_bar("B", WEDNESDAY, 9.0)) == [
            ("A", TUESDAY),
            ("A", WEDNESDAY),
        ]


def test_opening_gaps_reuse_saved_technicals(spark, tmp_path, settings):
    def ingest_and_get_prev_closes(*bars):
        upkeep.technicals_refresh(
            spark, write_landing_tables(tmp_path, daily_bars=bars), settings
        )
        with patch.object(Run, "technicals", side_effect=AssertionError):
            gaps_df = live.stream_opening_gaps(spark, str(tmp_path), settings)
        return [row.prev_close for row in gaps_df.collect()]

    settings = replace(settings, use_saved_technicals=True)
    write_landing_tables(tmp_path, trade_ticks=[tick(1, "10:00", "A", 11.0)])
    assert ingest_and_get_prev_closes(*HISTORY) == [10]
    assert ingest_and_get_prev_closes(daily_bar("A", TUESDAY, 12.0)) == [12]


def test_daily_load_does_not_rewrite_earlier_profit_partitions(
    spark, tmp_path, settings, table
):
    def ingest_and_list_profit_files(account_id, day, *bars):
        position_row = (account_id, "A", "STK", 2.0, None, at("08:00", day))
        landing_dir = write_landing_tables(
            tmp_path, daily_bars=bars, account_positions=[position_row]
        )
        profits_df = live.stream_account_profits(spark, landing_dir, settings)
        assert_same_rows(
            profits_df, run_reference_query("stream_account_profits", landing_dir)
        )
        return sorted(table("profits").read([MONDAY, TUESDAY]).inputFiles())

    write_landing_tables(
        tmp_path, trade_ticks=trades(11.0), instruments=[("A", True, True, True)]
    )
    assert ingest_and_list_profit_files(
        1, MONDAY, *HISTORY
    ) == ingest_and_list_profit_files(2, WEDNESDAY, daily_bar("A", TUESDAY, 12.0))


def test_end_of_day_close_validates_only_updated_sessions_without_copying_valid_ticks(
    spark, tmp_path, settings
):
    def run_close(*ticks):
        landing_dir = write_landing_tables(tmp_path, trade_ticks=ticks)
        result_df = upkeep.end_of_day_close(
            spark, landing_dir, replace(settings, features=FeatureConfig())
        )
        assert_same_rows(
            result_df, run_reference_query("end_of_day_close", landing_dir)
        )
        return (
            Table(spark, run.folder("tick_bars"))
            .read_last_write()
            .select("date")
            .collect()
        )

    instruments = [(ticker, True, True, True) for ticker in "AB"]
    run = Run(
        spark,
        write_landing_tables(tmp_path, daily_bars=HISTORY, instruments=instruments),
        settings,
    )
    assert len(run_close(*trades(11.0), tick(8, "10:00", "A", -1.0, MONDAY))) == 6
    assert run_close(tick(9, "11:00", "A", 12.0, TUESDAY)) == [(TUESDAY,)] * 2
    assert upkeep.rejected_ticks(run).read()["tick_id", "verdict"].collect() == [
        (8, "bad_price")
    ]
    assert not Path(settings.output_dir, "screened_ticks").exists()


def test_relay_upserts_summary_only_for_subscribers_in_batch(
    spark, tmp_path, settings, table
):
    write_landing_tables(tmp_path, subscriptions=[(1, "trade", "*"), (2, "trade", "B")])
    for message_id, symbols in enumerate(("AAB", "AC")):
        message = update(message_id, *(("10:00", sym, 1.0) for sym in symbols))
        live.stream_message_relay(
            spark, write_landing_tables(tmp_path, feed_messages=[message]), settings
        )
    columns = "subscriber_id", "n_ticks", "n_messages", "n_symbols"
    assert sorted(table("summary").read()[columns].collect()) == [
        (1, 5, 2, 3),
        (2, 1, 1, 1),
    ]
    assert table("summary").read_last_write()[columns].collect() == [(1, 5, 2, 3)]
