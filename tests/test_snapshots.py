"""Tests for reading landing tables and for snapshot persistence, reuse and atomicity."""

import datetime as dt
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from marketframe import FeatureConfig, Settings
from marketframe.plans import accounts, history, loading
from marketframe.plans.loading import InputLoader
from marketframe.plans.run import Run
from marketframe.scratch import new_scratch_path, get_checkpoint_dir
from marketframe.sources.snapshots import QUARANTINE, BadDateError
from tests.compare import assert_same_rows, run_reference_query
from tests.market import RUN_DATE, write_landing_tables
from tests.stops import SimulatedCrash, stopping_before_commit


def make_bar(ticker, bar_date, close=1.0):
    return (ticker, bar_date, close, close, close, close, 1, dt.date(2018, 10, 30))


@pytest.fixture
def landing(tmp_path):
    return write_landing_tables(
        tmp_path / "landing",
        instruments=[("A", True, True, True), ("B", False, True, True)],
        daily_bars=[
            make_bar("A", "20181029"),
            make_bar("A", "2018-10-30", 2.0),
            make_bar("A", "soon"),
        ],
        open_quotes=[
            (1, RUN_DATE, "A", "20181031", 3.0),
            (2, RUN_DATE, "A", "soon", 3.0),
        ],
    )


@pytest.fixture
def settings(tmp_path):
    config = FeatureConfig(horizons=(5,), periods=1, ma_windows=(2,))
    return Settings(output_dir=str(tmp_path / "output"), features=config)


def test_snapshot_is_reused_until_run_date_or_parameters_change(
    spark, landing, settings
):
    def count_rows(**overrides):
        return loading.history_snapshot(
            spark, landing, replace(settings, **overrides)
        ).count()

    assert count_rows() == 2
    write_landing_tables(
        Path(landing), daily_bars=[make_bar("A", "20181026"), make_bar("B", "20181026")]
    )
    assert (
        count_rows() == count_rows(start="20170101") == count_rows(loaded=("A",)) == 2
    )
    assert count_rows(run_date="2018-11-01") == count_rows(start="2018-10-26") == 3
    assert count_rows(loaded=("B", "A")) == 4
    assert count_rows() == 2


def test_bad_dates_are_quarantined_with_snapshot(spark, landing, settings):
    run = Run(spark, landing, settings)
    loader = InputLoader(run)
    loader.saved_history()
    quarantine = run.snapshot("history", **loader.parameters).table().read([QUARANTINE])
    assert [(row.ticker, row.bad_date) for row in quarantine.collect()] == [
        ("A", "soon")
    ]


@pytest.mark.parametrize(
    "job",
    [
        loading.history_snapshot,
        loading.open_snapshot,
        history.technicals,
        history.bar_panel,
    ],
)
def test_strict_mode_raises_on_bad_date(spark, landing, job):
    with pytest.raises(BadDateError, match="'soon' for A"):
        job(spark, landing, Settings(strict=True))


def test_invalid_bars_are_quarantined_with_all_failure_reasons(
    spark, landing, settings
):
    write_landing_tables(
        Path(landing), daily_bars=[("A", None, 0.0, 1.0, 2.0, 1.0, 1, RUN_DATE)]
    )
    history.bar_quality_report(spark, landing, settings)
    quarantine = Run(spark, landing, settings).snapshot("faulty_bars").read()
    reasons = sorted(row.reasons for row in quarantine.collect())
    assert reasons == [
        ["bad_date"],
        ["bad_date", "nonpositive_price", "high_below_low"],
    ]


def test_uncommitted_snapshot_is_not_reused(spark, landing, settings):
    with stopping_before_commit("history"), pytest.raises(SimulatedCrash):
        loading.history_snapshot(spark, landing, settings)
    write_landing_tables(Path(landing), daily_bars=[make_bar("A", "20181026")])
    assert loading.history_snapshot(spark, landing, settings).count() == 3


@pytest.mark.parametrize("source_format", ["csv", "json", "orc"])
def test_history_loads_from_other_formats_partitioned_by_ticker(
    spark, small_dir, tmp_path, source_format
):
    run = Run(spark, small_dir, Settings())
    for name, partition_col in (("daily_bars", "ticker"), ("instruments", None)):
        path = str(tmp_path / f"{name}.{source_format}")
        run.table(name).write.save(
            path, source_format, partitionBy=partition_col, header=True
        )
    actual = loading.history_snapshot(
        spark, str(tmp_path), Settings(source_format=source_format)
    )
    assert_same_rows(actual, run_reference_query("history_snapshot", small_dir))


def test_missing_source_error_includes_table_name(spark, landing):
    with pytest.raises(
        FileNotFoundError, match="account_positions source is unavailable"
    ):
        accounts.etf_positions(spark, landing)


def test_source_path_can_be_outside_data_dir(spark, landing, small_dir):
    source_overrides = {"account_positions": f"{small_dir}/account_positions.parquet"}
    settings = Settings(sources=source_overrides, traded=("ZQALU",))
    positions = accounts.etf_positions(spark, landing, settings)
    assert {row.ticker for row in positions.collect()} == {"ZQALU"}


def test_index_open_level_requires_quote_for_run_date(spark, awkward_dir):
    assert loading.index_open_level(spark, awkward_dir) == 19.5
    assert (
        loading.index_open_level(spark, awkward_dir, Settings(run_date="20181026"))
        is None
    )
    for run_date in ("20181027", "20181028"):
        with pytest.raises(LookupError, match="no VIX quote"):
            loading.index_open_level(spark, awkward_dir, Settings(run_date=run_date))


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
