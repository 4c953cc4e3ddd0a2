"""Compaction makes the trade log cheaper to read without changing its contents."""

import datetime as dt
import shutil
from dataclasses import replace
from unittest.mock import patch
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from marketframe import Settings
from marketframe.plans import live
from marketframe.plans.run import Run
from marketframe.sources.table import Table
from marketframe.streaming import pubsub
from marketframe.streaming.outputs import LiveResult
from marketframe.streaming.trade_log import TradeLog
from tests.market import RUN_DATE, write_landing_tables, tick

MONDAY, TUESDAY, THURSDAY = (RUN_DATE + dt.timedelta(days) for days in (-2, -1, 1))


@pytest.fixture
def settings(tmp_path):
    return Settings(output_dir=str(tmp_path / "saved output"), files_per_batch=1)


@pytest.fixture
def log(spark, tmp_path, settings):
    return TradeLog(spark, Run(spark, tmp_path, settings).folder("trade_log"))


def trade(tick_id, session_date, sym="A"):
    return tick(tick_id, "10:00", sym, 12.75, session_date)


def collect_tick_ids(df):
    return sorted(row.tick_id for row in df.collect())


def read_stored_ticks(file_uri):
    rows = pq.ParquetFile(unquote(file_uri).removeprefix("file://")).read().to_pylist()
    return [(row["sym"], row["tick_id"]) for row in rows]


def test_compaction_preserves_unknown_columns(spark, tmp_path, settings, log):
    run = Run(
        spark, write_landing_tables(tmp_path, trade_ticks=[trade(1, TUESDAY)]), settings
    )
    trades = run.stream("trade_ticks").withColumn("venue", lit("X"))
    live_result = pubsub.append_trades(trades, run.destination("trade_log"))
    before = live_result.finish().collect()
    log.merge(RUN_DATE)
    assert log.superseded_files() and live_result.read().collect() == before


def test_log_can_be_compacted_while_publisher_is_running(spark, tmp_path, settings):
    landing = write_landing_tables(
        tmp_path, subscriptions=[(1, "trade", "A")], trade_ticks=[trade(1, TUESDAY)]
    )
    with patch.object(LiveResult, "finish", lambda result: result):
        publisher = live.tick_publisher(
            spark, landing, replace(settings, trigger="0 seconds")
        )
    publisher_dir = Run(spark, landing, settings).folder("publisher")
    try:
        for n_trades in (1, 2):
            publisher.catch_up()
            (session,) = live.merged_trade_log(
                spark, landing, settings, publisher=publisher_dir
            ).collect()
            assert session.n_trades == session.n_merged == n_trades
            write_landing_tables(tmp_path, trade_ticks=[trade(n_trades + 1, TUESDAY)])
        publisher.catch_up()
    finally:
        publisher.stop()
    replay_settings = replace(settings, run_date=TUESDAY)
    assert collect_tick_ids(
        live.session_replay(spark, landing, replay_settings, publisher=publisher_dir)
    ) == [1, 2, 3]
