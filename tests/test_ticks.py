"""Tests for tick quality checks and the error bounds of approximate aggregations."""

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit

from marketframe import Settings
from marketframe.operators import joins, ranking, sketches, tick_quality
from marketframe.plans import ticks
from marketframe.plans.run import Run
from tests.compare import assert_same_rows, run_reference_query
from tests.market import RUN_DATE


def assert_near_quantile(values, estimate, quantile, error):
    """Assert that `estimate` occurs in `values` within the allowed rank error of `quantile`."""
    ranks = 1 + np.flatnonzero(
        np.isclose(np.sort(values), estimate, rtol=1e-9, atol=1e-12)
    )
    assert np.abs(ranks - quantile * len(values)).min() <= error * len(values) + 1


@pytest.mark.parametrize("block_size", [2, 11])
def test_neighbours_are_found_across_block_boundaries(
    spark, awkward_dir, monkeypatch, block_size
):
    # Treat every symbol as skewed so that it is split into blocks.
    monkeypatch.setattr(ranking, "ROWS_PER_TASK", 0)
    monkeypatch.setattr(joins, "LANES_PER_TASK", 10**6)
    trades = Run(spark, awkward_dir, Settings()).table("trade_ticks")
    screened = tick_quality.flag_bad_prints(trades, block_size=block_size)
    bad_prints = screened.where(col("verdict") == tick_quality.BAD_PRINT).drop(
        "verdict"
    )
    assert_same_rows(bad_prints, run_reference_query("bad_prints", awkward_dir))


def test_each_tick_appears_once_in_clean_table_or_quarantine(
    spark, awkward_dir, tmp_path
):
    settings = Settings(output_dir=str(tmp_path))
    n_bad = ticks.bad_prints(spark, awkward_dir, settings).count()
    screened = ticks.screened_ticks(Run(spark, awkward_dir, settings))
    assert screened.partitions() == ["bad_price", "bad_print", "clean", "no_symbol"]
    all_ticks = screened.read().drop("verdict", "neighbour_median")
    assert_same_rows(all_ticks, run_reference_query("stream_unique_ticks", awkward_dir))
    assert (
        screened.read(["clean"]).count() + n_bad
        == run_reference_query("clean_ticks", awkward_dir).num_rows
    )


def test_price_bands_are_within_one_percent_rank_error(spark, medium_dir):
    prices = (
        run_reference_query("clean_ticks", medium_dir)
        .to_pandas()
        .groupby(["sym", "session_date"])
        .price
    )
    bands = ticks.approx_price_bands(spark, medium_dir).collect()
    assert len(bands) == prices.ngroups
    for row in bands:
        values = prices.get_group((row.sym, row.session_date))
        assert row.n_ticks == len(values) and row.p05 <= row.p50 <= row.p95
        for estimate, quantile in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            assert_near_quantile(values, estimate, quantile, error=0.01)


@pytest.mark.parametrize("rows", [[], [(None,)]])
def test_empty_or_all_null_feature_returns_null_quantiles(spark, rows):
    quantiles = sketches.feature_quantiles(
        spark.createDataFrame(rows, "x double"), [1, 50]
    )
    assert sorted(quantiles.collect()) == [("x", 1, 0, None), ("x", 50, 0, None)]


def test_approx_distinct_symbol_count_is_within_five_percent(spark):
    trades = spark.range(300_000).select(
        col("id").cast("string").alias("sym"),
        lit(RUN_DATE).alias("session_date"),
        (col("id") % 2 * 3_600_000).alias("time_ms"),
    )
    last_hour = sketches.active_symbols(trades).orderBy(desc("hour_start")).first()
    assert last_hour[2:] == pytest.approx((150_000, 300_000), rel=0.05)
