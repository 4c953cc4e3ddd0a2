"""Test that delivery log reads stay cheap as the log grows and that consumption is exactly-once."""

import datetime as dt
import shutil
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import DataType

from marketframe import Settings, cli
from marketframe.plans import live
from marketframe.plans.run import Run
from marketframe.sources.files import FilePath
from marketframe.streaming import mailboxes, pubsub
from marketframe.streaming.inbox import Inbox
from marketframe.streaming.mailboxes import DeliveryLog, BatchRange
from marketframe.streaming.outputs import BackgroundTask, LiveResult
from tests.market import RUN_DATE, write_landing_tables, tick
from tests.stops import SimulatedCrash, unreadable

SUBSCRIBER_IDS = range(19, -1, -1)


@pytest.fixture
def settings(tmp_path):
    return Settings(output_dir=str(tmp_path / "output"), files_per_batch=1)


@pytest.fixture
def log(spark, tmp_path):
    log = DeliveryLog(spark, str(tmp_path / "log"))
    log.create(DataType.fromDDL("subscriber_id long, tick_id long"))
    return log


def write_batches(log, batch_ids):
    """Write batches in the publisher's layout, each with one tick per subscriber."""
    for batch_id in batch_ids:
        partition_dir = Path(log.path, f"1/{batch_id}/mailbox=1")
        partition_dir.mkdir(parents=True)
        rows = [
            {"subscriber_id": n, "tick_id": batch_id, "batch": batch_id}
            for n in SUBSCRIBER_IDS
        ]
        pq.write_table(pa.Table.from_pylist(rows), partition_dir / "rows.parquet")


def collect_tick_ids(df):
    return sorted(row.tick_id for row in df.collect())


def list_files_before_batch(log, batch_id):
    return [
        file
        for file in Path(log.path).glob("*/*/*/*.parquet")
        if int(file.parts[-3]) < batch_id
    ]


def test_compaction_reduces_200_batches_to_four_ranges(log, monkeypatch):
    monkeypatch.setattr(mailboxes, "DELIVERIES_PER_MAILBOX", 300)
    write_batches(log, range(200))
    log.merge_closed()
    assert log.spans() == [
        BatchRange(0, 64),
        BatchRange(64, 64),
        BatchRange(128, 64),
        BatchRange(192, 8),
    ]
    assert len(log.read().inputFiles()) == 3 * 4 + 1 and log.read().count() == 200 * 20
    assert len(log.read(7).inputFiles()) == 4 and collect_tick_ids(log.read(7)) == list(
        range(200)
    )
    for file in log.read().inputFiles():
        subscriber_ids = (
            pq.ParquetFile(file.removeprefix("file://"))
            .read()["subscriber_id"]
            .to_pylist()
        )
        assert subscriber_ids == sorted(subscriber_ids)


def test_inbox_reads_only_from_saved_offset_and_survives_retention(log, tmp_path):
    inbox = Inbox(log, str(tmp_path / "inbox"))
    write_batches(log, range(5))
    assert collect_tick_ids(inbox.take([1, 2, 2])) == sorted([*range(5)] * 2)
    write_batches(log, range(5, 26))
    log.merge_closed()
    assert log.spans(5) == [
        *map(BatchRange, (5, 6, 7)),
        BatchRange(8, 8),
        BatchRange(16, 8),
        BatchRange(24),
        BatchRange(25),
    ]
    with unreadable([*list_files_before_batch(log, 5), *inbox.table().inputFiles()]):
        assert collect_tick_ids(inbox.take([1])) == list(range(5, 26))
        assert inbox.take([1]).isEmpty()
    assert sorted(inbox.places().collect()) == [(1, 26, 0), (2, 5, 21)]

    assert len(log.superseded_folders()) == 24
    for superseded_dir in log.superseded_folders():
        shutil.rmtree(superseded_dir)
    reopened_inbox = Inbox(DeliveryLog(log.spark, log.path), str(tmp_path / "inbox"))
    assert collect_tick_ids(reopened_inbox.take([1, 2, 3, 99])) == sorted(
        [*range(5, 26), *range(26)]
    )
    assert all(
        collect_tick_ids(reopened_inbox.table(n)) == list(range(26)) for n in (1, 2, 3)
    )


def test_crash_during_read_or_compaction_causes_no_loss_or_duplicates(
    log, tmp_path, monkeypatch
):
    monkeypatch.setattr(mailboxes, "SPAN_SIZES", (1, 2, 4))
    inbox = Inbox(log, str(tmp_path / "inbox"))
    write_batches(log, range(2))
    inbox.take([1])
    write_batches(log, range(2, 4))
    for operation in (lambda: inbox.take([1]), log.merge_closed):
        with patch.object(
            FilePath, "publish", side_effect=SimulatedCrash
        ), pytest.raises(SimulatedCrash):
            operation()
    assert collect_tick_ids(inbox.table(1)) == [0, 1]
    write_batches(log, [4])
    log.merge_closed()
    assert collect_tick_ids(inbox.take([1])) == [2, 3, 4]

    inbox.tidy()
    for superseded_dir in inbox.superseded_folders():
        shutil.rmtree(superseded_dir)
    assert len(inbox.table(1).inputFiles()) == 1 and collect_tick_ids(
        inbox.table(1)
    ) == list(range(5))
    assert inbox.places().collect() == [(1, 5, 0)]


def test_append_rejects_non_contiguous_batch_id(log):
    with pytest.raises(RuntimeError, match="lacks the batch before 3"):
        log.append(3, log.read().drop("batch"), 0)


def test_background_task_error_is_raised_on_stop():
    task = BackgroundTask(lambda: 1 / 0)
    task.request()
    with pytest.raises(ZeroDivisionError):
        task.stop()


def test_subscriber_polls_running_publisher_during_background_compaction(
    spark, tmp_path, settings, monkeypatch, capsys
):
    monkeypatch.setattr(mailboxes, "SPAN_SIZES", (1, 2, 4))
    subscriptions = [(1, "trade", "A"), (2, "trade", "*")]
    landing_dir = write_landing_tables(
        tmp_path, subscriptions=subscriptions, trade_ticks=[tick(0, "10:00", "A", 1.0)]
    )
    with patch.object(LiveResult, "finish", lambda result: result):
        publisher = live.tick_publisher(
            spark, landing_dir, replace(settings, trigger="0 seconds")
        )
    publisher_dir = Run(spark, landing_dir, settings).destination("publisher").folder
    log = pubsub.open_delivery_log(spark, publisher_dir)
    batches = Inbox(log, str(tmp_path / "first")).follow([1], poll_seconds=0.05)
    try:
        publisher.catch_up()
        assert collect_tick_ids(next(batches)) == [0]
        for tick_id, sym in enumerate("BAA", 1):
            write_landing_tables(
                tmp_path, trade_ticks=[tick(tick_id, "10:00", sym, 12.75)]
            )
            assert collect_tick_ids(next(batches)) == [tick_id] * (sym == "A")
        publisher.catch_up()
    finally:
        publisher.stop()
    assert log.spans() == [BatchRange(0, 4)]
    assert (
        sum(
            path.endswith(".txt")
            for path in pubsub.superseded_paths(spark, publisher_dir)
        )
        == 4
    )
    for n_new_ticks in (3, 0):
        cli.main(["take", publisher_dir, str(tmp_path / "second"), "2"])
        assert capsys.readouterr().out.count("12.75") == n_new_ticks


def test_trade_log_read_prunes_partitions_by_session(spark, tmp_path, settings, capsys):
    yesterday = RUN_DATE - dt.timedelta(1)
    for tick_id in (1, 3):
        late_tick = tick(tick_id + 1, "10:00", "A", 5.25, yesterday)
        landing_dir = write_landing_tables(
            tmp_path, trade_ticks=[tick(tick_id, "10:00", "A", 12.75), late_tick]
        )
    trade_log_df = live.tick_subscriber_table(
        spark, landing_dir, settings, symbols=None
    )
    job_dir = (
        Run(spark, landing_dir, settings).destination("subscriber", symbols=None).folder
    )
    with unreadable(
        file for file in trade_log_df.inputFiles() if str(RUN_DATE) in file
    ):
        assert collect_tick_ids(pubsub.read_trade_log(spark, job_dir, [yesterday])) == [
            2,
            4,
        ]
        cli.main(["trades", job_dir, "--sessions", "20181030"])
        write_landing_tables(
            tmp_path, subscriptions=[(7, "trade", "A"), (8, "trade", "*")]
        )
        replay_settings = replace(settings, run_date=yesterday)
        replayed_df = live.session_replay(
            spark, landing_dir, replay_settings, subscribers=[7], publisher=job_dir
        )
        assert collect_tick_ids(replayed_df) == [2, 4]
    assert capsys.readouterr().out.count("5.25") == 2
    assert collect_tick_ids(pubsub.read_trade_log(spark, job_dir)) == [1, 2, 3, 4]
