"""Streaming results are consistent across micro-batch boundaries, restarts and crashes."""

import logging
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from marketframe import Settings
from marketframe.cli import discover_jobs
from marketframe.operators.bars import merge_duplicate_bars, normalize_bars
from marketframe.plans import live
from marketframe.plans.run import Run
from marketframe.streaming import bars
from marketframe.streaming.archive import archive_table, read_dedup_candidates
from tests.compare import assert_same_rows, run_reference_query
from tests.market import RUN_DATE, generate_edge_case_market, write_landing_tables
from tests.stops import crash_after_commit

STREAMING_TABLES = ("trade_ticks", "feed_messages")

# The table whose commit triggers each job's simulated crash, or None for plain Parquet sinks.
CRASH_TABLE_BY_JOB = {
    "tick_publisher": None,
    "tick_subscriber_table": None,
    "tick_listener": "notices",
    "stream_decoded_ticks": None,
    "stream_message_relay": None,
    "stream_message_audit": "audit",
    "stream_feed_reconciliation": "heard",
    "stream_unique_ticks": "archive",
    "stream_last_price": "prices",
    "stream_minute_bars": "archive",
    "stream_daily_bars": "bars",
    "stream_moving_average": "averages",
    "stream_trading_bursts": "archive",
    "stream_bar_upsert": "bars",
    "stream_bar_archive": "archive",
    "stream_opening_gaps": "opens",
    "stream_move_alerts": "alerts",
    "stream_account_values": "prices",
    "stream_account_profits": "profits",
}


@pytest.fixture
def settings(tmp_path):
    return Settings(output_dir=str(tmp_path / "output"), files_per_batch=1)


def remove_last_checkpoint_commits(settings):
    """Simulate a crash between each query's last batch write and its checkpoint commit."""
    for commits_dir in Path(settings.output_dir).glob("*/*/checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


@pytest.mark.parametrize("name", CRASH_TABLE_BY_JOB)
def test_batching_restarts_and_crashes_do_not_change_result(
    spark, tmp_path, settings, name
):
    market = generate_edge_case_market()
    job = discover_jobs()[name]
    streamed_tables = (
        ["daily_bars"] if name.startswith("stream_bar_") else STREAMING_TABLES
    )
    landing = write_landing_tables(
        tmp_path / "in",
        **{t: rows for t, rows in market.items() if t not in streamed_tables},
    )

    def write_batch(batch_index):
        write_landing_tables(
            tmp_path / "in",
            **{table: market[table][batch_index::3] for table in streamed_tables},
        )

    write_batch(0)
    if CRASH_TABLE_BY_JOB[name] is None:
        job(spark, landing, settings)
        remove_last_checkpoint_commits(settings)
    else:
        with crash_after_commit(CRASH_TABLE_BY_JOB[name]), pytest.raises(
            StreamingQueryException
        ):
            job(spark, landing, settings)
    write_batch(1)
    write_batch(2)
    assert_same_rows(job(spark, landing, settings), run_reference_query(name, landing))
    assert not spark.streams.active


def test_uncommitted_batch_is_invisible_and_late_tick_merges_bursts(
    spark, tmp_path, settings
):
    def make_tick(tick_id, minute):
        return (tick_id, RUN_DATE, minute * 60_000, "A", 1.0)

    landing = write_landing_tables(
        tmp_path / "in", trade_ticks=[make_tick(1, 600), make_tick(2, 610)]
    )
    assert live.stream_trading_bursts(spark, landing, settings).count() == 2
    write_landing_tables(
        tmp_path / "in", trade_ticks=[make_tick(3, 605), make_tick(1, 600)]
    )
    with crash_after_commit("archive"), pytest.raises(StreamingQueryException):
        live.stream_trading_bursts(spark, landing, settings)
    assert (
        Run(spark, landing, settings)
        .destination("bursts")
        .table("bursts")
        .read()
        .count()
        == 2
    )
    for _ in range(2):
        bursts = live.stream_trading_bursts(spark, landing, settings)
        assert [burst.n_ticks for burst in bursts.collect()] == [3]


def test_new_subscriber_receives_only_subsequent_ticks(spark, tmp_path, settings):
    for i in (1, 2):
        tick = (i, RUN_DATE, 0, "A", 1.0)
        subscription = (i, "trade", "A")
        landing = write_landing_tables(
            tmp_path / "in", trade_ticks=[tick], subscriptions=[subscription]
        )
        deliveries = live.tick_publisher(spark, landing, settings)
    received = deliveries.select("subscriber_id", "tick_id").collect()
    assert sorted(received) == [(1, 1), (1, 2), (2, 2)]


def test_listener_logs_schema_and_unexpected_messages(
    spark, awkward_dir, settings, caplog
):
    with caplog.at_level(logging.INFO, "marketframe"):
        live.tick_listener(spark, awkward_dir, settings)
    assert "tick_time:timestamp_ntz" in caplog.text
    assert "were not ASYNC, 1 were error replies, 11 were skipped" in caplog.text
    destination = Run(spark, awkward_dir, settings).destination(
        "listener", symbols=["ZQBEN", "ZQGÖM"]
    )
    errors = destination.table("notices").read().select("error_text").dropna()
    assert errors.collect() == [("made-up error reply",)]


def test_non_update_messages_are_quarantined(spark, awkward_dir, settings):
    live.stream_decoded_ticks(spark, awkward_dir, settings)
    output_dir = Run(spark, awkward_dir, settings).destination("decoder").folder
    reason_counts = (
        spark.read.parquet(f"{output_dir}/quarantine").groupBy("reason").count()
    )
    assert dict(reason_counts.collect()) == {"wrong_shape": 5, "other_tag": 6}


def test_streamed_bars_with_bad_dates_are_quarantined(spark, awkward_dir, settings):
    live.stream_bar_upsert(spark, awkward_dir, settings)
    quarantine = (
        Run(spark, awkward_dir, settings).destination("merged_bars").table("quarantine")
    )
    assert quarantine.read().count() == 8


def test_archive_read_prunes_to_requested_session(spark, awkward_dir, settings):
    all_ticks = live.stream_unique_ticks(spark, awkward_dir, settings)
    archive = archive_table(
        Run(spark, awkward_dir, settings).destination("unique_ticks")
    )
    session_ticks = archive.read([RUN_DATE])
    assert all(str(RUN_DATE) in file for file in session_ticks.inputFiles())
    assert_same_rows(session_ticks, all_ticks.filter(col("session_date") == RUN_DATE))


def test_dedup_candidates_skip_ids_between_replayed_and_new_ticks(
    spark, tmp_path, settings
):
    ticks = spark.range(10_000).select(col("id").alias("tick_id"), lit(RUN_DATE))
    ticks = ticks.toDF("tick_id", "session_date")
    archive = archive_table(Run(spark, str(tmp_path), settings).destination("ticks"))
    archive.append(ticks.filter("tick_id < 9900"))
    batch = ticks.filter("tick_id BETWEEN 10 AND 19 OR tick_id >= 9890")
    candidate_ids = sorted(
        row.tick_id for row in read_dedup_candidates(archive, batch).collect()
    )
    assert candidate_ids == [*range(10, 20), *range(9890, 9900)]
    assert read_dedup_candidates(archive, batch.limit(0)).isEmpty()


def test_streamed_daily_bars_are_compatible_with_batch_operators(spark, small_dir):
    daily_bars = live.stream_daily_bars(spark, small_dir)
    assert (
        merge_duplicate_bars(normalize_bars(daily_bars)).dropna().count()
        == daily_bars.count()
    )


@pytest.mark.parametrize(
    ("name", "echo"),
    [
        ("tick_subscriber_table", True),
        ("tick_listener", True),
        ("tick_publisher", [7]),
    ],
)
def test_echo_prints_without_changing_result(spark, tmp_path, capsys, name, echo):
    landing = write_landing_tables(
        tmp_path,
        trade_ticks=[(1, RUN_DATE, 0, "ZQALU", 12.75)],
        feed_messages=[
            (1, RUN_DATE, "ASYNC", 3, "upd", "trade", [(0, b"ZQBEN", 12.75)], None)
        ],
        subscriptions=[(7, "trade", "*")],
    )
    assert_same_rows(
        discover_jobs()[name](spark, landing, echo=echo),
        run_reference_query(name, landing),
    )
    assert "|12.75|" in capsys.readouterr().out


def test_output_tables_are_empty_until_input_arrives(spark, tmp_path, settings):
    (tmp_path / "in" / "trade_ticks.parquet").mkdir(parents=True)
    for job in (
        live.stream_minute_bars,
        live.stream_last_price,
        live.tick_subscriber_table,
    ):
        assert job(spark, str(tmp_path / "in"), settings).isEmpty()
    landing = write_landing_tables(
        tmp_path / "in", trade_ticks=[(1, RUN_DATE, 0, "ZQALU", 1.0)]
    )
    assert live.stream_minute_bars(spark, landing, settings).count() == 1


def test_stream_with_processing_time_trigger_is_readable_while_running(
    spark, tmp_path, settings
):
    landing = write_landing_tables(
        tmp_path / "in", trade_ticks=[(2, RUN_DATE, 500, "A", 2.0)]
    )
    run = Run(spark, landing, replace(settings, trigger="1 second"))
    live_result = bars.minute_bars(
        run.stream("trade_ticks"), run.destination("minutes")
    )
    try:
        live_result.queries[0].processAllAvailable()
        assert live_result.read().first().open == 2.0
        write_landing_tables(
            tmp_path / "in", trade_ticks=[(3, RUN_DATE, 100, "A", 1.0)]
        )
        live_result.queries[0].processAllAvailable()
        assert live_result.read().first().open == 1.0
    finally:
        live_result.stop()


def test_bounded_summary_retains_heavy_hitters_among_rare_symbols(
    spark, tmp_path, settings
):
    counts = {"HUGE": 1500, "AT LIMIT": 60, "BELOW": 47}
    for batch in range(3):
        symbols = [sym for sym, count in counts.items() for _ in range(count)]
        symbols += [f"{batch}-{n // 3}" for n in range(6000 - len(symbols))] + [
            None
        ] * 50
        landing = write_landing_tables(
            tmp_path / "in", trade_ticks=[(1, RUN_DATE, 0, s, None) for s in symbols]
        )
    heavy_hitters = live.approx_busiest_symbols(spark, landing, settings).collect()
    assert {row.sym for row in heavy_hitters} == {"HUGE", "AT LIMIT"}
    for row in heavy_hitters:
        assert row.session_rows == 18_000
        assert 0 < 3 * counts[row.sym] - row.estimated_rows <= 0.002 * 18_000
    summary = Run(spark, landing, settings).destination("traffic").table("traffic")
    assert summary.read().count() <= 801
