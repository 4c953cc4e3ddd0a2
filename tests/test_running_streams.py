"""Test the output visible to concurrent readers of a running stream and the I/O per micro-batch."""

import datetime as dt
import os
import time
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from marketframe import Settings
from marketframe.cli import discover_jobs
from marketframe.plans import live
from marketframe.sources.files import FilePath
from marketframe.sources.table import Table
from marketframe.streaming import mailboxes, pubsub
from marketframe.streaming.outputs import LiveResult
from tests.compare import assert_same_rows, run_reference_query
from tests.market import (
    RUN_DATE,
    at,
    daily_bar,
    write_landing_tables,
    position,
    tick,
    update,
)
from tests.stops import SimulatedCrash

YESTERDAY = RUN_DATE - dt.timedelta(1)
INSTRUMENT_ROWS = [(ticker, True, True, True) for ticker in "AB"]


@pytest.fixture
def settings(tmp_path):
    return Settings(output_dir=str(tmp_path / "output"))


@pytest.fixture
def running(spark, tmp_path, settings):
    """Provide a context manager that runs a job with a processing-time trigger.

    It yields a function that writes input files and waits until they have been processed.
    """

    @contextmanager
    def start_stream(job, **initial_tables):
        landing_dir = write_landing_tables(tmp_path / "in", **initial_tables)
        with patch.object(LiveResult, "finish", lambda result: result):
            stream = job(
                spark, landing_dir, replace(settings, trigger="100 milliseconds")
            )

        def ingest(**tables):
            write_landing_tables(tmp_path / "in", **tables)
            stream.catch_up()

        try:
            ingest()
            yield ingest
        finally:
            stream.stop()

    return start_stream


@pytest.fixture
def table(spark, settings):
    """Provide a function that opens an output table by path, as an external reader would."""
    return lambda name: Table(
        spark, str(next(Path(settings.output_dir).glob(f"*/*/{name}")))
    )


def content(table, *columns):
    return sorted(map(tuple, table.read().select(*columns).collect()))


@pytest.mark.parametrize(
    ("name", "source", "rows"),
    [
        (
            "stream_unique_ticks",
            "trade_ticks",
            [tick(n, "10:00", "A", 1.0) for n in (1, 2)],
        ),
        (
            "stream_decoded_ticks",
            "feed_messages",
            [update(n, ("10:00", "A", 1.0)) for n in (1, 2)],
        ),
        (
            "stream_bar_upsert",
            "daily_bars",
            [daily_bar(t, YESTERDAY, 1.0) for t in "AB"],
        ),
    ],
)
def test_file_with_month_old_mtime_is_ingested(
    spark, tmp_path, settings, name, source, rows
):
    landing_dir = write_landing_tables(tmp_path / "in", **{source: rows[:1]})
    discover_jobs()[name](spark, landing_dir, settings)
    write_landing_tables(tmp_path / "in", **{source: rows[1:]})
    os.utime(
        f"{landing_dir}/{source}.parquet/001.parquet", (time.time() - 30 * 86_400,) * 2
    )
    assert discover_jobs()[name](spark, landing_dir, settings).count() == 2


def test_gaps_table_updates_on_late_ticks_and_new_closes(running, table):
    bars = [daily_bar("A", dt.date(2018, 10, 29), 10.0)]
    ticks = [tick(1, "09:31", "A", 11.0, YESTERDAY), tick(2, "09:31", "A", 12.0)]
    with running(
        live.stream_opening_gaps, daily_bars=bars, trade_ticks=ticks
    ) as ingest:
        assert content(table("gaps"), "open", "prev_close") == [(11, 10), (12, 10)]
        ingest(
            trade_ticks=[
                tick(3, "09:30", "A", 15.0),
                tick(4, "09:32", "A", 1.0, YESTERDAY),
            ]
        )
        assert table("gaps").read_last_write().collect()[0][1:5] == (
            RUN_DATE,
            15,
            10,
            0.5,
        )
        assert table("gaps").read_last_write().count() == 1
        ingest(daily_bars=[daily_bar("A", YESTERDAY, 20.0)])
        assert content(table("gaps"), "open", "prev_close") == [(11, 10), (15, 20)]


def test_averages_table_updates_on_late_tick(running, table):
    with running(
        live.stream_moving_average, trade_ticks=[tick(1, "10:01", "A", 3.0)]
    ) as ingest:
        ingest(trade_ticks=[tick(2, "10:00", "A", 1.0), tick(1, "10:01", "A", 3.0)])
        columns = "n_ticks", "mov_avg", "px_last", "px_last_to_mov_avg"
        assert content(table("averages"), *columns) == [(2, 2, 3, 0.5)] * 3


def test_bursts_merge_across_midnight_without_reading_older_partitions(running, table):
    ticks = [
        tick(n, tick_time, "A", 1.0, YESTERDAY)
        for n, tick_time in enumerate(("10:00", "23:56"))
    ]
    with running(live.stream_trading_bursts, trade_ticks=ticks) as ingest:
        ingest(trade_ticks=[tick(2, "00:06", "A", 2.0)])
        (morning_uri,) = (
            table("bursts").read(table("bursts").partitions()[:1]).inputFiles()
        )
        morning_file = Path(morning_uri.removeprefix("file://"))
        original_bytes = morning_file.read_bytes()
        # Corrupt the file for one micro-batch to verify that the batch does not read it.
        morning_file.write_bytes(b"?" * len(original_bytes))
        ingest(trade_ticks=[tick(3, "00:01", "A", 3.0)])
        morning_file.write_bytes(original_bytes)
        assert content(table("bursts"), "burst_start", "burst_end", "n_ticks") == [
            (at("10:00", YESTERDAY), at("10:00", YESTERDAY), 1),
            (at("23:56", YESTERDAY), at("00:06"), 3),
        ]


def test_differences_appear_on_first_session_message_and_resolve_on_late_message(
    running, table
):
    ticks = [tick(1, "10:00", "A", 1.0), tick(2, "11:00", None, None)]
    with running(
        live.stream_feed_reconciliation, trade_ticks=ticks, feed_messages=[]
    ) as ingest:
        columns = "tick_time", "n_published", "n_received"
        assert content(table("differences"), *columns) == []
        ingest(feed_messages=[update(1, ("10:00", "A", 1.0), ("10:00", "A", 1.0))])
        assert content(table("differences"), *columns) == [
            (at("10:00"), 1, 2),
            (at("11:00"), 1, 0),
        ]
        ingest(feed_messages=[update(2, ("11:00", None, float("nan")))])
        assert content(table("differences"), *columns) == [(at("10:00"), 1, 2)]


def test_forecasts_wait_for_vix_across_restart_and_update_on_late_vix_tick(
    running, table
):
    tables = {"instruments": INSTRUMENT_ROWS, "daily_bars": [], "open_quotes": []}
    columns = "ticker", "ready_ms", "open", "vix_open"
    with running(
        live.stream_forecasts, trade_ticks=[tick(1, "09:31", "A", 5.0)], **tables
    ):
        assert content(table("forecasts"), *columns) == []
    with running(
        live.stream_forecasts, trade_ticks=[tick(2, "09:32", "VIX", 20.0)]
    ) as ingest:
        assert content(table("forecasts"), *columns) == [("A", 34_320_000, 5, 0.2)]
        ingest(trade_ticks=[tick(3, "09:30", "VIX", 10.0)])
        assert content(table("forecasts"), *columns) == [("A", 34_260_000, 5, 0.1)]


def test_profits_update_on_new_closes_and_positions_without_new_ticks(running, table):
    tables = {
        "instruments": INSTRUMENT_ROWS,
        "daily_bars": [],
        "account_positions": [position(1, "A", 2)],
    }
    ticks = [tick(1, "10:00", "A", 13.0)]
    with running(live.stream_account_profits, trade_ticks=ticks, **tables) as ingest:
        columns = "account_id", "n_positions", "n_unpriced", "profit"
        assert content(table("profits"), *columns) == [(1, 1, 1, 0)]
        bar_after_cutoff = (*daily_bar("A", YESTERDAY, 50.0)[:-1], RUN_DATE)
        ingest(daily_bars=[daily_bar("A", YESTERDAY, 10.0), bar_after_cutoff])
        assert content(table("profits"), *columns) == [(1, 1, 0, 6)]
        ingest(account_positions=[position(2, "B", -1)])
        ingest(trade_ticks=[tick(2, "10:01", "A", 9.0)])
        assert content(table("profits"), *columns) == [(1, 1, 0, -2), (2, 1, 1, 0)]
        assert table("profits").read_last_write().count() == 1


@pytest.mark.parametrize(
    ("job", "name"),
    [(live.stream_last_price, "prices"), (live.stream_account_values, "accounts")],
)
def test_upsert_into_large_table_writes_only_changed_rows(running, table, job, name):
    ids = range(100_000)
    tables = {
        "trade_ticks": [tick(n, "10:00", str(n), 1.0) for n in ids],
        "instruments": [(str(n), True, True, True) for n in ids],
        "account_positions": [position(n, str(n), 1) for n in ids],
    }
    with running(job, **tables) as ingest:
        ingest(
            trade_ticks=[tick(-n, "10:01", str(n * 1000), 2.0) for n in range(1, 51)]
        )
    last_write_df = table(name).read_last_write()
    assert last_write_df.count() == 50 and len(last_write_df.inputFiles()) <= 8
    assert (
        table(name).read().count() == 100_000 and not table(name).superseded_folders()
    )


def received_tick_ids(spark, settings, subscriber_id):
    publisher_dir = str(next(Path(settings.output_dir).glob("publisher/*")))
    rows = pubsub.read_deliveries(spark, publisher_dir, subscriber_id).collect()
    return sorted(row.tick_id for row in rows)


def test_running_publisher_applies_subscription_changes(
    spark, tmp_path, settings, running
):
    initial_tables = {
        "trade_ticks": [tick(1, "10:00", "A", 1.0)],
        "subscriptions": [(1, "trade", "A")],
    }
    with running(live.tick_publisher, **initial_tables) as ingest:
        ingest(subscriptions=[(2, "trade", "*")])
        ingest(trade_ticks=[tick(2, "10:00", "A", 1.0)])
        (tmp_path / "in/subscriptions.parquet/000.parquet").unlink()
        ingest(trade_ticks=[tick(3, "10:00", "A", 1.0)])
    assert [
        received_tick_ids(spark, settings, subscriber_id) for subscriber_id in (1, 2)
    ] == [[1, 2], [2, 3]]


def test_retried_batch_uses_subscriptions_from_first_attempt(spark, tmp_path, settings):
    original_publish = FilePath.publish

    def crash_on_delivery_publish(target, staging_path):
        if "/deliveries/" in str(target):
            raise SimulatedCrash("made-up stop")
        original_publish(target, staging_path)

    initial_tables = {
        "trade_ticks": [tick(1, "10:00", "A", 1.0)],
        "subscriptions": [(1, "trade", "A")],
    }
    landing_dir = write_landing_tables(tmp_path / "in", **initial_tables)
    with patch.object(FilePath, "publish", crash_on_delivery_publish), pytest.raises(
        StreamingQueryException
    ):
        live.tick_publisher(spark, landing_dir, settings)
    write_landing_tables(
        Path(landing_dir),
        trade_ticks=[tick(2, "10:00", "A", 1.0)],
        subscriptions=[(2, "trade", "A")],
    )
    Path(landing_dir, "subscriptions.parquet/000.parquet").unlink()
    live.tick_publisher(spark, landing_dir, settings)
    assert [
        received_tick_ids(spark, settings, subscriber_id) for subscriber_id in (1, 2)
    ] == [[1], [2]]


@pytest.mark.parametrize(("per_mailbox", "most_files"), [(200_000, 1), (1000, 32)])
def test_batch_file_count_is_bounded_by_target_mailbox_size(
    spark, tmp_path, settings, monkeypatch, per_mailbox, most_files
):
    monkeypatch.setattr(mailboxes, "DELIVERIES_PER_MAILBOX", per_mailbox)
    landing_dir = write_landing_tables(
        tmp_path / "in", subscriptions=[(n, "trade", str(n % 20)) for n in range(3200)]
    )
    for file_index in range(4):
        ticks = [
            tick(n, "10:00", str(n % 20), 1.0)
            for n in range(50 * file_index, 50 * file_index + 50)
        ]
        write_landing_tables(tmp_path / "in", trade_ticks=ticks)
    deliveries_df = live.tick_publisher(spark, landing_dir, settings)
    assert_same_rows(deliveries_df, run_reference_query("tick_publisher", landing_dir))
    assert len(deliveries_df.inputFiles()) <= most_files
    assert received_tick_ids(spark, settings, 3199) == list(range(19, 200, 20))
