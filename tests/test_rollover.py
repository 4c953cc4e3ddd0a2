"""Test that streams roll over between landing directories without losing tables or input files."""

import shutil
import time
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from marketframe import Settings
from marketframe.cli import discover_jobs
from marketframe.plans import live
from marketframe.plans.run import Run
from marketframe.streaming import rollover
from marketframe.streaming.outputs import LiveResult
from tests.compare import assert_same_rows, run_reference_query
from tests.market import generate_edge_case_market, write_landing_tables, tick, update
from tests.stops import SimulatedCrash, crash_after_commit, stopping_before_commit

STREAMING_TABLES = ("trade_ticks", "feed_messages")


@pytest.fixture
def settings(tmp_path):
    return Settings(output_dir=str(tmp_path / "output"))


def make_message_rows(message_id):
    return [update(message_id, ("10:00", "A", 1.0))]


def count_audited_messages(audit_df):
    return sum(row.n_messages for row in audit_df.collect())


@pytest.mark.parametrize(
    "name",
    ["tick_publisher", "stream_minute_bars", "stream_feed_reconciliation"],
)
def test_rollover_with_late_file_matches_single_directory_result(
    spark, tmp_path, settings, awkward_dir, name
):
    market = generate_edge_case_market()
    job = discover_jobs()[name]
    landing_dir = write_landing_tables(tmp_path, subscriptions=market["subscriptions"])

    def write_slice(offset, subdir, tables=STREAMING_TABLES):
        write_landing_tables(
            tmp_path, subdir, **{table: market[table][offset::3] for table in tables}
        )

    write_slice(0, "")
    job(spark, landing_dir, settings)
    write_slice(1, "landing-1", ["trade_ticks"])
    job(spark, landing_dir, settings)
    write_slice(1, "landing-1", ["feed_messages"])
    write_slice(2, "")
    assert_same_rows(
        job(spark, landing_dir, settings), run_reference_query(name, awkward_dir)
    )
    assert not spark.streams.active


def test_checkpoints_are_per_directory_and_old_input_can_be_deleted(
    spark, tmp_path, settings
):
    for day in (1, 2, 3):
        landing_dir = write_landing_tables(
            tmp_path, f"landing-{day}", feed_messages=make_message_rows(day)
        )
    assert (
        count_audited_messages(live.stream_message_audit(spark, landing_dir, settings))
        == 3
    )
    assert Run(spark, landing_dir, settings).table("feed_messages").count() == 3
    (job_dir,) = Path(settings.output_dir).glob("*/*")
    source_log = "".join(
        map(Path.read_text, job_dir.glob("landing-3/*/*/sources/0/[0-9]"))
    )
    assert "landing-3" in source_log and "landing-2" not in source_log

    shutil.rmtree(tmp_path / "feed_messages.parquet/landing-1")
    write_landing_tables(tmp_path, "landing-3", feed_messages=make_message_rows(4))
    assert (
        count_audited_messages(live.stream_message_audit(spark, landing_dir, settings))
        == 4
    )
    assert len(list(job_dir.glob("turns/*.json"))) == 3


def test_crash_during_batch_or_rollover_does_not_double_count(
    spark, tmp_path, settings
):
    def run_audit():
        return live.stream_message_audit(spark, str(tmp_path), settings)

    write_landing_tables(tmp_path, "landing-2", feed_messages=make_message_rows(1))
    with crash_after_commit("audit"), pytest.raises(StreamingQueryException):
        run_audit()
    write_landing_tables(tmp_path, "landing-1", feed_messages=make_message_rows(2))
    with stopping_before_commit("turns"), pytest.raises(SimulatedCrash):
        run_audit()
    write_landing_tables(tmp_path, "landing-2", feed_messages=make_message_rows(3))
    assert count_audited_messages(run_audit()) == 3


def test_running_stream_rolls_over_and_revisits_old_dirs(
    spark, tmp_path, settings, monkeypatch
):
    monkeypatch.setattr(rollover, "SECONDS_BETWEEN_LOOKS", 0)
    landing_dir = write_landing_tables(
        tmp_path, "landing-1", trade_ticks=[tick(1, "10:00", "A", 1.0)]
    )
    with patch.object(LiveResult, "finish", lambda result: result):
        stream = live.stream_unique_ticks(
            spark, landing_dir, replace(settings, trigger="0 seconds")
        )
    try:
        stream.catch_up()
        for tick_id, day in enumerate((2, 3, 1), 2):
            ticks = [tick(n, "10:00", "A", 1.0) for n in (1, tick_id)]
            write_landing_tables(tmp_path, f"landing-{day}", trade_ticks=ticks)
            deadline = time.monotonic() + 120
            while stream.read().count() < tick_id:
                assert not stream.has_ended(0.1) and time.monotonic() < deadline
        assert len(spark.streams.active) == 1
    finally:
        stream.stop()
    assert sorted(row.tick_id for row in stream.read().collect()) == [1, 2, 3, 4]
