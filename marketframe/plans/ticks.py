"""Batch jobs on the trade log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketframe.config import DEFAULT_SETTINGS, Settings
from marketframe.operators import intraday, sketches, tick_quality
from marketframe.operators.prevailing import attach_index_level
from marketframe.plans.run import Run
from marketframe.sources.table import Table
from marketframe.streaming import pubsub


def tick_bar_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile the broker's daily bars with the trades for the same ticker and day."""
    run = Run(spark, data_dir, settings)
    return tick_quality.reconcile_ticks_with_bars(run.table("trade_ticks"), run.bars())


def late_tick_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report out-of-order and duplicate tick counts, and lateness, per symbol and session."""
    return tick_quality.late_tick_report(
        Run(spark, data_dir, settings).table("trade_ticks")
    )


def unserved_subscriptions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the subscriptions that silently receive no data, with the reason for each."""
    run = Run(spark, data_dir, settings)
    return pubsub.unserved_subscriptions(
        run.table("subscriptions"), run.table("trade_ticks")
    )


def bad_prints(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the ticks to clean and quarantine partitions, and return the price outliers."""
    run = Run(spark, data_dir, settings)
    screened_table = screened_ticks(run)
    screened_table.overwrite(tick_quality.flag_bad_prints(run.table("trade_ticks")))
    return screened_table.read([tick_quality.BAD_PRINT]).select(
        "tick_id", "sym", "session_date", "time_ms", "price", "neighbour_median"
    )


def screened_ticks(run: Run) -> Table:
    """Return the `bad_prints` output table: a "clean" partition and one per quarantine reason."""
    return run.snapshot("screened_ticks").table(col("verdict"))


def intraday_price_statistics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the time-weighted average price and realised volatility per symbol and session."""
    return intraday.price_statistics(
        Run(spark, data_dir, settings).table("trade_ticks")
    )


def ticks_with_index_level(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """As-of join each trade to the prevailing level of the volatility index."""
    run = Run(spark, data_dir, settings)
    return attach_index_level(run.table("trade_ticks"), run.config.index_ticker)


def intraday_panel(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    step_minutes: int = 30
) -> DataFrame:
    """Resample irregular ticks onto a common time grid and compute the return for each interval."""
    return intraday.price_grid(
        Run(spark, data_dir, settings).table("trade_ticks"), step_minutes
    )


def approx_price_bands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate outlier-resistant low, median and high trade prices per symbol and session."""
    return sketches.price_bands(Run(spark, data_dir, settings).table("trade_ticks"))


def approx_active_symbols(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the number of distinct symbols traded per hour and cumulatively for the day."""
    return sketches.active_symbols(Run(spark, data_dir, settings).table("trade_ticks"))
