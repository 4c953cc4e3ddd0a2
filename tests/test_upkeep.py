"""Tests for the incremental technicals refresh, inference backfill and end-of-day close."""

import datetime as dt
from dataclasses import replace

import pyarrow as pa
import pytest

from marketframe import FeatureConfig, Settings
from marketframe.operators import revisions
from marketframe.plans import sql, upkeep
from marketframe.plans.refresh import get_technicals_table
from marketframe.plans.run import Run
from tests.compare import assert_same_rows, connect_duckdb, run_reference_query
from tests.market import daily_bar, write_landing_tables, weekdays
from tests.stops import SimulatedCrash, stopping_before_commit


@pytest.fixture
def settings(tmp_path):
    return Settings(output_dir=str(tmp_path / "output"))


def saved(spark, data_dir, settings):
    return get_technicals_table(Run(spark, data_dir, settings)).read()


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, medium_dir, settings):
    changes = upkeep.technicals_refresh(spark, medium_dir, settings)
    assert_same_rows(changes, run_reference_query("technicals_refresh", medium_dir))
    assert upkeep.technicals_refresh(spark, medium_dir, settings).isEmpty()
    assert_same_rows(
        saved(spark, medium_dir, settings),
        run_reference_query("technicals", medium_dir),
    )


def test_correction_deletes_session_and_crash_preserves_previous_snapshot(
    spark, tmp_path, settings
):
    days = weekdays(4, last=dt.date(2018, 10, 1))

    def make_bars(closes, received_on):
        dated_closes = [
            (day.isoformat(), close) for day, close in zip(days, closes) if close
        ]
        return [
            ("A", day, None, None, None, close, 1, received_on)
            for day, close in dated_closes
        ]

    landing_dir = write_landing_tables(
        tmp_path / "landing", daily_bars=make_bars([1.0, 2.0, 3.0, 4.0], days[-1])
    )
    upkeep.technicals_refresh(spark, landing_dir, settings)
    before_correction = run_reference_query("technicals", landing_dir)

    write_landing_tables(
        tmp_path / "landing",
        daily_bars=make_bars([None, None, 1.0, None], dt.date(2018, 10, 25)),
    )
    with stopping_before_commit("technicals"), pytest.raises(SimulatedCrash):
        upkeep.technicals_refresh(spark, landing_dir, settings)
    assert_same_rows(saved(spark, landing_dir, settings), before_correction)

    # The next refresh is a week later, and catches up on the delivery that was missed.
    changes = upkeep.technicals_refresh(
        spark, landing_dir, settings, delivered_from="2018-11-01"
    )
    changes = changes.orderBy("date").collect()
    assert [(row.date, row.action) for row in changes] == [
        (days[2], "delete"),
        (days[3], "update"),
    ]
    assert_same_rows(
        saved(spark, landing_dir, settings),
        run_reference_query("technicals", landing_dir),
    )


def test_refresh_matches_full_rebuild_after_each_delivery(spark, tmp_path, settings):
    settings = replace(settings, features=FeatureConfig(ma_windows=(2,), vol_window=3))
    days = weekdays(12, last=dt.date(2018, 10, 9))
    history = [
        ("A", i, close)
        for i, close in enumerate([1, 2, 2, 3, 0, 4, 6, 5, 7, 8])
        if close
    ]
    deliveries = [
        (24, [*history, ("ENDED", 0, 5), ("ENDED", 1, 6)]),
        (25, [("A", 10, 9), ("ENDED", 10, 3)]),
        # Second delivery that day: a stale date becomes a session, and a session becomes stale.
        (25, [("A", 2, 2.5), ("A", 7, 7)]),
        # A late bar for a missing date, and a new ticker that makes the stale date a session again.
        (26, [("A", 4, 3.5), ("NEW", 8, 1)]),
    ]
    for day_of_month, closes in deliveries:
        received_on = dt.date(2018, 10, day_of_month)
        bars = [
            (t, str(days[i]), None, None, None, px, 1, received_on)
            for t, i, px in closes
        ]
        landing_dir = write_landing_tables(tmp_path / "landing", daily_bars=bars)
        if day_of_month == 26:
            with stopping_before_commit("technicals_panel"), pytest.raises(
                SimulatedCrash
            ):
                upkeep.technicals_refresh(spark, landing_dir, settings, shown=["close"])
        upkeep.technicals_refresh(spark, landing_dir, settings, shown=["close"])
        rebuilt_df = Run(spark, landing_dir, settings).technicals()
        assert_same_rows(saved(spark, landing_dir, settings), rebuilt_df)


def test_invalid_rows_do_not_block_updates_to_latest_day(spark, tmp_path, settings):
    monday, tuesday = weekdays(2, last=dt.date(2018, 10, 23))
    friday = dt.date(2018, 10, 26)
    # Synthetic invalid bars: null ticker, unparseable date, null prices and null received date.
    invalid_bars = [
        daily_bar(None, tuesday, 7.0),
        ("A", "soon", 1.0, 1.0, 1.0, 1.0, 1, friday),
        ("A", str(friday), None, None, None, None, 1, friday),
        ("A", str(friday), 1.0, 1.0, 1.0, 1.0, 1, None),
    ]
    bars = [
        daily_bar("A", monday, 10.0),
        daily_bar("A", tuesday, 11.0),
        *invalid_bars,
    ] * 2
    landing_dir = write_landing_tables(tmp_path / "landing", daily_bars=bars)
    assert upkeep.technicals_refresh(spark, landing_dir, settings).isEmpty()
    write_landing_tables(
        tmp_path / "landing", daily_bars=[daily_bar("A", tuesday, 14.0)]
    )
    changes = upkeep.technicals_refresh(
        spark, landing_dir, settings, shown=["close", "chg_pct_1d"]
    )
    assert changes.collect() == [("A", tuesday, "update", 12.0, 20.0)]


def test_daily_refresh_processes_only_one_lookback_window(
    spark, tmp_path, settings, monkeypatch
):
    settings = replace(settings, features=FeatureConfig(ma_windows=(5,), vol_window=20))
    days = weekdays(400, last=dt.date(2018, 10, 25))
    bars = [
        ("A", str(day), None, None, None, i + 1.0, 1, day) for i, day in enumerate(days)
    ]
    row_counts = []
    original_sliding_statistics = revisions.sliding_statistics

    def spy_sliding_statistics(df, config):
        row_counts.append(df.count())
        return original_sliding_statistics(df, config)

    monkeypatch.setattr(revisions, "sliding_statistics", spy_sliding_statistics)
    landing_dir = write_landing_tables(tmp_path / "landing", daily_bars=bars)
    changes = upkeep.technicals_refresh(
        spark, landing_dir, settings, shown=["mov_avg_5d"]
    )
    assert changes.collect() == [("A", days[-1], "insert", 398.0)]
    assert row_counts == [399, 21]


def test_backfill_reads_daily_bars_once_for_all_as_of_dates(
    spark, awkward_dir, monkeypatch
):
    tables_read, read_table = [], Run.table
    monkeypatch.setattr(
        Run,
        "table",
        lambda run, name: tables_read.append(name) or read_table(run, name),
    )
    assert (
        upkeep.inference_backfill(spark, awkward_dir).select("as_of").distinct().count()
        > 1
    )
    assert tables_read.count("daily_bars") == 1


def test_close_falls_back_to_clean_ticks_until_broker_bar_arrives(
    spark, tmp_path, settings
):
    monday, tuesday = weekdays(2)

    def make_bar(ticker, day, close):
        return (ticker, str(day), 9.0, None, None, close, 1, day)

    prices = [10.0, 12.0, 110.0, 8.0, 11.0]
    ticks = [(i, tuesday, 36_000_000 + i, "A", price) for i, price in enumerate(prices)]
    ticks += [(i, tuesday, 36_000_000, sym, 5.0) for i, sym in enumerate("BCD", 10)]
    landing_dir = write_landing_tables(
        tmp_path / "landing",
        instruments=[(ticker, ticker != "D", True, True) for ticker in "ABCD"],
        daily_bars=[
            *(make_bar(t, monday, 10.0) for t in "ABD"),
            make_bar("B", tuesday, None),
        ],
        trade_ticks=ticks,
    )

    def run_close():
        close_df = upkeep.end_of_day_close(spark, landing_dir, settings).filter(
            f"date = '{tuesday}'"
        )
        added_bars = (
            Run(spark, landing_dir, settings).snapshot("added_bars").read().collect()
        )
        return (
            sorted(close_df.select("ticker", "source", "chg_pct_1d").collect()),
            added_bars,
        )

    unchanged_rows = [("B", "broker", 0), ("D", "none", 0)]
    assert run_close() == (
        [("A", "ticks", 10), *unchanged_rows],
        [("A", tuesday, 10, 12, 8, 11)],
    )
    write_landing_tables(
        tmp_path / "landing", daily_bars=[make_bar("A", tuesday, 12.0)]
    )
    assert run_close() == ([("A", "broker", 20), *unchanged_rows], [])
