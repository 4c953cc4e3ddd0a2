"""Account jobs: positions, exposure, risk and morning rebalance orders."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketframe.columns import CORE_FEATURES, DEFAULT_LABEL
from marketframe.config import DEFAULT_SETTINGS, Settings
from marketframe.functions.numeric import finite_or_null
from marketframe.operators import accounts
from marketframe.operators.bars import latest_closes
from marketframe.operators.prevailing import mark_to_market
from marketframe.operators.quotes import first_index_quotes
from marketframe.operators.technicals import session_changes
from marketframe.plans.forecasts import forecast_morning
from marketframe.plans.matrix import Matrix
from marketframe.plans.run import Run

log = logging.getLogger(__name__)


def etf_positions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the accounts' open stock positions in the traded funds, one row per lot."""
    run = Run(spark, data_dir, settings)
    return accounts.open_positions(run.table("account_positions"), run.traded)


def account_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each account's long and short exposure and concentration in the traded funds."""
    closes = latest_closes(Run(spark, data_dir, settings).merged_bars())
    positions = etf_positions(spark, data_dir, settings)
    return accounts.compute_exposure(accounts.valued_holdings(positions, closes))


def account_value_at_risk(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    scenarios: int = 250,
    tail: int = 3,
) -> DataFrame:
    """Compute each account's one-day 99% VaR and expected shortfall by historical simulation."""
    run = Run(spark, data_dir, settings)
    positions = etf_positions(spark, data_dir, settings)
    changes = session_changes(run.bars(), run.config, run.traded)
    return accounts.value_at_risk(positions, changes, scenarios, tail)


def position_marks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Mark each stock position to market at the last trade before its account was reported."""
    run = Run(spark, data_dir, settings)
    positions = accounts.stock_positions(run.table("account_positions"))
    return mark_to_market(positions, run.table("trade_ticks"))


def rebalance_orders(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    calm_pace: float = 0.25,
    calm_level: float = 15.0,
    assumed_level: float | None = None,
) -> DataFrame:
    """Generate buy and sell orders that tilt each account towards the run date's forecasts.

    Each account trades the fraction `calm_pace` of the gap to its target, and less the further the
    index opens above `calm_level`. If there are positions but no valid index quote on the run date,
    the job falls back to `assumed_level`, or raises `LookupError` if that is not set.
    """
    run = Run(spark, data_dir, settings)
    positions = etf_positions(spark, data_dir, settings)
    index_level = (
        calm_level if positions.isEmpty() else _index_level(run, assumed_level)
    )
    matrix = Matrix(run)
    forecasts = forecast_morning(matrix, CORE_FEATURES, DEFAULT_LABEL)
    run_date_rows = matrix.rows.filter(col("date") == settings.run_date)
    priced_forecasts = forecasts.join(run_date_rows, "ticker").select(
        "ticker", col("open").alias("price"), col("scaled_forecast").alias("forecast")
    )
    trading_rate = accounts.compute_trading_rate(index_level, calm_pace, calm_level)
    return accounts.rebalance_orders(positions, priced_forecasts, trading_rate)


def _index_level(run: Run, assumed_level: float | None) -> float:
    """Return the run date's first positive index quote, falling back to `assumed_level`."""
    index_ticker = run.config.index_ticker
    run_date = run.settings.run_date
    quotes = run.table("open_quotes").filter(col("run_date") == run_date)
    quote = (
        first_index_quotes(quotes.filter(finite_or_null("px_open") > 0), index_ticker)
        .dropna()
        .first()
    )
    if quote is not None:
        return quote.index_open
    if assumed_level is None:
        raise LookupError(f"no usable {index_ticker} quote on {run_date}")
    log.warning(
        "no usable %s quote on %s; trading on a level of %s",
        index_ticker,
        run_date,
        assumed_level,
    )
    return assumed_level
