"""Daily history jobs: the cleaned panel, calendar, technicals, exports and data quality checks."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketframe import columns
from marketframe.config import DEFAULT_SETTINGS, Settings
from marketframe.operators import bars, calendar, quality, reshape
from marketframe.operators.technicals import (
    pct_change,
    sliding_statistics,
    unpack_sessions,
)
from marketframe.plans.run import Run
from marketframe.sources.snapshots import write_snapshot

log = logging.getLogger(__name__)


def bar_panel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per ticker and date, averaging duplicate bars and flagging missing ones."""
    return (
        Run(spark, data_dir, settings).panel().withColumn("has_bar", bars.has_price())
    )


def daily_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each ticker's quoted one-day percent change, forward-filling across gaps."""
    run = Run(spark, data_dir, settings)
    changes = pct_change(run.panel(), run.config.index_ticker)
    return changes.select(*columns.KEY_COLUMNS, "filled_close", "chg_pct_1d")


def stale_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the calendar, flagging stale dates on which the source repeated its previous prices."""
    run = Run(spark, data_dir, settings)
    return calendar.mark_stale_dates(
        calendar.pack_histories(run.merged_bars()), run.config
    )


def technicals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute prices, changes, moving averages and volatility; quarantine bars with a null date."""
    run = Run(spark, data_dir, settings)
    quarantine = run.snapshot("undated_bars")
    undated_bars = run.bars().filter(col("date").isNull())
    technicals_df, _ = run.in_parallel(
        [run.technicals, lambda: write_snapshot(quarantine, undated_bars)]
    )
    return technicals_df


def period_bars(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    periods: Sequence[str] = ("week", "month"),
) -> DataFrame:
    """Resample daily bars to `periods` (weekly and monthly by default) and compute their returns."""
    return bars.period_bars(Run(spark, data_dir, settings).merged_bars(), periods)


def wide_panel_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    tickers: Sequence[str] = ("VIX", "ZQALU", "ZQBEN", "ZQCOR"),
    fields: Sequence[str] = ("chg_pct_1d", "mov_avg_30d", "open", "px_last"),
) -> DataFrame:
    """Export technicals in wide format for spreadsheets: one row per session, one column per series."""
    run = Run(spark, data_dir, settings)
    histories = calendar.pack_histories(run.merged_bars())
    # Add an arbitrary ticker so that every session appears even if no requested ticker has a bar.
    tickers_to_unpack = [
        *tickers,
        *(row.ticker for row in histories.select("ticker").take(1)),
    ]
    technicals_df = sliding_statistics(
        unpack_sessions(histories, run.config, tickers_to_unpack), run.config
    )
    wide_df = reshape.sort_panel(reshape.pivot_panel(technicals_df, tickers, fields))
    snapshot = run.snapshot("wide_panel", tickers=tickers, fields=fields)
    return write_snapshot(snapshot, wide_df).orderBy("date")


def field_slice(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the fund technicals listed in `field_list` in long format; report unmatched entries."""
    run = Run(spark, data_dir, settings)
    technicals_df = run.technicals()
    fields = columns.non_key_columns(technicals_df.columns)
    matched, unmatched = reshape.match_field_list(run.table("field_list"), fields)
    report = run.snapshot("unmatched_fields")
    unmatched_sample = [
        row.entry for row in write_snapshot(report, unmatched).orderBy("entry").take(20)
    ]
    if unmatched_sample:
        log.warning(
            "no field matches %s; all such entries are in %s",
            unmatched_sample,
            report.path,
        )
    return reshape.melt_panel(
        reshape.select_fields(technicals_df, run.universe, names=matched)
    )


def bar_quality_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count data quality issues per ticker and quarantine invalid bars with their failure reasons."""
    run = Run(spark, data_dir, settings)
    write_snapshot(run.snapshot("faulty_bars"), quality.faulty_bars(run.bars()))
    return quality.bar_quality_report(run.bars())


def bar_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find runs of missing closes, to identify gaps to backfill and discontinued tickers."""
    return quality.bar_gaps(Run(spark, data_dir, settings).panel())


def price_spikes(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    factor: float = 5.0,
) -> DataFrame:
    """Find closes that spike and immediately revert. A single spike inflates volatility for a year."""
    return quality.price_spikes(Run(spark, data_dir, settings).merged_bars(), factor)


def open_quote_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile each morning's quotes with the opens later delivered in the daily history."""
    run = Run(spark, data_dir, settings)
    quotes = bars.normalize_bars(run.table("open_quotes"), keep=["run_date"])
    return quality.reconcile_open_quotes(quotes, run.bars())
