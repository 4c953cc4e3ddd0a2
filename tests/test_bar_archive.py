"""Tests that bar range reads prune partitions while the quarantine stays complete."""

import datetime as dt
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import dayofyear, desc

from marketframe import Settings, cli
from marketframe.plans import loading
from marketframe.plans.run import Run
from marketframe.sources.bar_archive import BarArchive
from marketframe.sources.landing import read_table, scan_bars
from tests.compare import assert_same_rows, run_reference_query
from tests.market import daily_bar, write_landing_tables
from tests.stops import SimulatedCrash, stopping_before_commit, unreadable

FULL_DATE_RANGE = "00010101", "9999-12-31"


@pytest.fixture
def archive(spark, tmp_path):
    return BarArchive(spark, str(tmp_path / "archive"))


@pytest.fixture
def deliveries(spark, awkward_dir):
    raw_df = Run(spark, awkward_dir, Settings()).table("daily_bars")
    return [raw_df.filter(dayofyear("received_on") % 2 == parity) for parity in (0, 1)]


def test_archive_retains_all_rows_and_skips_unrelated_files_on_ingest_and_read(
    spark, tmp_path, awkward_dir, archive, deliveries
):
    assert archive.file("first", deliveries[0])
    with unreadable(tmp_path.rglob("*.parquet")):
        assert archive.file("second", deliveries[1])
        assert not archive.file("first", deliveries[0].orderBy(desc("ticker")))
    all_bars_df = archive.read(None, *FULL_DATE_RANGE).union(archive.quarantine())
    assert_same_rows(all_bars_df, run_reference_query("typed_bars", awkward_dir))

    expected = all_bars_df.filter(
        "ticker = 'VIX' AND date BETWEEN '2018-08-31' AND '2018-09-03'"
    )
    expected = expected.toArrow()
    out_of_range_files = (
        f
        for f in all_bars_df.inputFiles()
        if "=2018-08" not in f and "=2018-09" not in f
    )
    with unreadable(out_of_range_files):
        assert_same_rows(archive.read(["VIX"], "20180831", "2018/09/03"), expected)
    assert expected.num_rows and archive.read(None, "20180903", "20180831").isEmpty()

    settings = Settings(
        bar_archive=str(tmp_path / "archive"), sources={"daily_bars": "nowhere"}
    )
    snapshot_df = loading.history_snapshot(spark, awkward_dir, settings)
    assert_same_rows(snapshot_df, run_reference_query("history_snapshot", awkward_dir))
    with pytest.raises(ValueError, match="unreadable date"):
        loading.history_snapshot(spark, awkward_dir, replace(settings, strict=True))


def test_ingest_is_atomic_and_rejects_conflicting_delivery_name(archive, deliveries):
    first_df, second_df = (
        df.filter("received_on >= '2018-10-01'") for df in deliveries
    )
    archive.file("first", first_df)
    with stopping_before_commit("archive"), pytest.raises(SimulatedCrash):
        archive.file("second", second_df)
    assert archive.serve(None, {"all": FULL_DATE_RANGE}).count() == first_df.count()
    with pytest.raises(ValueError, match="other rows"):
        archive.file("first", second_df)
    assert archive.file("second", second_df) and archive.file("second again", second_df)

    original_df = archive.serve(None, {"all": FULL_DATE_RANGE})
    assert original_df.count() == first_df.count() + 2 * second_df.count()
    archive.compact(*FULL_DATE_RANGE)
    compacted_df = archive.serve(None, {"all": FULL_DATE_RANGE})
    assert_same_rows(compacted_df, original_df)
    assert (
        len(compacted_df.inputFiles()) < len(original_df.inputFiles())
        and len(archive.deliveries()) == 3
    )
    for file in archive.read(None, *FULL_DATE_RANGE).inputFiles():
        dates = pq.ParquetFile(file.removeprefix("file://")).read()["date"].to_pylist()
        assert dates == sorted(dates)


def test_read_rejects_invalid_date_bound(archive):
    with pytest.raises(ValueError, match="20180230"):
        archive.read(None, "20180230", "20180301")


def test_scan_prunes_date_partitions_but_returns_all_invalid_dates(spark, tmp_path):
    in_range_dates = ["20180301", "2018-03-30", "2018/03/31"]
    invalid_dates = ["20170230", "soon", "", None]
    out_of_range_dates = ["20180228", "2018-04-02", "20170301"]
    bar = daily_bar("A", dt.date(2018, 4, 2), 1.0)
    write_landing_tables(
        tmp_path,
        daily_bars=[
            ("A", text, *bar[2:])
            for text in in_range_dates + invalid_dates + out_of_range_dates
        ],
    )
    raw_df = read_table(spark, str(tmp_path / "daily_bars.parquet"), "daily_bars")
    raw_df.write.partitionBy("bar_date").parquet(str(tmp_path / "by_date"))

    pruned_dirs = (tmp_path / f"by_date/bar_date={text}" for text in out_of_range_dates)
    with unreadable(
        file for folder in pruned_dirs for file in folder.glob("*.parquet")
    ):
        partitioned_df = read_table(spark, str(tmp_path / "by_date"), "daily_bars")
        actual = scan_bars(partitioned_df, ["A"], "2018-03-01", "20180331").collect()
    assert sorted(row.date.day for row in actual if row.date) == [1, 30, 31]
    assert sum(row.date is None for row in actual) == len(invalid_dates)


def test_cli_ingests_idempotently_and_reads_date_range(spark, tmp_path, capsys):
    bars = [
        daily_bar(ticker, dt.date(2018, 3, day), day + 0.5)
        for ticker in "AB"
        for day in (1, 2)
    ]
    archive_dir = str(tmp_path / "archive")
    landing_dir = write_landing_tables(Path(tmp_path), daily_bars=bars)
    for _ in range(2):
        cli.main(["file", archive_dir, f"{landing_dir}/daily_bars.parquet"])
    cli.main(["bars", archive_dir, "20180302", "2018-03-31", "--tickers", "A"])
    stdout = capsys.readouterr().out
    assert stdout.startswith("filed\nalready filed\n")
    assert stdout.count("2.5|") == 4 and "1.5|" not in stdout
