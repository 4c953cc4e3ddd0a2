"""Model evaluation: forecast error metrics, backtests net of costs, and feature drift."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    get,
    lit,
    log1p,
    min_by,
    posexplode,
    rint,
    signum,
    sqrt,
    stddev_pop,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from marketframe import columns
from marketframe.columns import KEY_COLUMNS
from marketframe.functions.dates import MARKET_OPEN_MS, MINUTE_MS
from marketframe.functions.numeric import relative_change
from marketframe.functions.windows import all_rows, sessions_ago, up_to_now
from marketframe.operators.ticks import (
    SYMBOL_SESSION_KEYS,
    regular_ticks,
    trade_sort_key,
)

# Histogram bins are log-scaled with a 2% relative width, and approach a fixed width near zero.
BINS_PER_LOG_UNIT = 50
MIN_BIN_SCALE = 1e-4
IS_ACTIVE = "weight != 0 OR trade != 0"


def compute_scorecard(forecasts: DataFrame) -> DataFrame:
    """Score `forecast` against `actual` by month; `zero_rmse` is the zero-forecast baseline."""
    forecast = col("forecast")
    actual = col("actual")
    stddev_product = stddev_pop(forecast) * stddev_pop(actual)
    # A label is a difference of two ratios, so rounding can make a zero return slightly positive.
    is_hit = (forecast > 0) == (actual > 1e-9)
    return forecasts.groupBy(trunc("date", "month").alias("month")).agg(
        count("*").alias("n_rows"),
        sqrt(avg(F.pow(forecast - actual, 2))).alias("rmse"),
        sqrt(avg(F.pow(actual, 2))).alias("zero_rmse"),
        try_divide(covar_pop(forecast, actual), stddev_product).alias("correlation"),
        avg(is_hit.cast("double")).alias("hit_rate"),
    )


def build_portfolio(forecasts: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute each fund's forecast-proportional `weight` and rebalancing `trade` per session.

    `panel` has the `open` of every fund and session. Absolute weights sum to 1. Non-positive
    `open` prices are set to null, and `gain` is the return to the next session's open.
    """
    # One row per session, so it is safe to broadcast.
    daily_totals = broadcast(
        forecasts.groupBy("date").agg(F.sum(F.abs("forecast")).alias("stake"))
    )
    weighted = (
        panel.select(*KEY_COLUMNS, when(col("open") > 0, col("open")).alias("open"))
        .join(forecasts, list(KEY_COLUMNS), "left")
        .join(daily_totals, "date", "left")
        .select(
            *KEY_COLUMNS,
            "open",
            zeroifnull(try_divide("forecast", "stake")).alias("weight")
        )
    )
    return weighted.withColumns(
        {
            "gain": relative_change(sessions_ago("open", -1), col("open")),
            "trade": col("weight") - zeroifnull(sessions_ago("weight", 1)),
        }
    )


def backtest(forecasts: DataFrame, panel: DataFrame, cost: float) -> DataFrame:
    """Compute the open-to-open return of `build_portfolio` for sessions with positions or trades.

    `cost` is charged per unit of turnover. A position without a positive open at the start or end
    of the period is counted in `n_unpriced` and has zero return. Returns are not compounded.
    """
    weight, gain = col("weight"), col("gain")
    gross_return = zeroifnull(F.sum(weight * gain))
    turnover = F.sum(F.abs("trade"))
    daily_returns = (
        build_portfolio(forecasts, panel)
        .filter(IS_ACTIVE)
        .groupBy("date")
        .agg(
            count_if(weight > 0).alias("n_long"),
            count_if(weight < 0).alias("n_short"),
            count_if((weight != 0) & gain.isNull()).alias("n_unpriced"),
            turnover.alias("turnover"),
            gross_return.alias("gross_return"),
            (gross_return - turnover * cost).alias("net_return"),
        )
    )
    # Only one row per session remains, so an unpartitioned window is safe.
    cumulative_window = up_to_now(Window.orderBy("date"))
    return daily_returns.withColumn(
        "total_return", F.sum("net_return").over(cumulative_window)
    )


def slippage(
    portfolio: DataFrame, ticks: DataFrame, delays: Sequence[int]
) -> DataFrame:
    """Compute the slippage of `build_portfolio` trades per session and execution delay in minutes.

    A fund with an open price is filled at its first regular-hours tick at or after the market open
    plus the delay. Slippage is the trade times the fill price's relative change from the open.
    Sessions with no positions or trades are omitted.
    """

    def fill_price(delay: int) -> Column:
        is_after_delay = col("time_ms") >= MARKET_OPEN_MS + delay * MINUTE_MS
        return min_by("price", when(is_after_delay, trade_sort_key()))

    fills = (
        regular_ticks(ticks)
        .groupBy(*SYMBOL_SESSION_KEYS)
        .agg(array(*map(fill_price, delays)))
    )
    exploded_delays = posexplode(lit(list(delays))).alias("place", "delay_minutes")
    orders = portfolio.join(
        fills.toDF(*KEY_COLUMNS, "fills"), list(KEY_COLUMNS), "left"
    ).select("*", exploded_delays)
    price_change = relative_change(get("fills", "place"), col("open"))
    is_filled = price_change.isNotNull()
    is_unfilled = price_change.isNull() & col("open").isNotNull()
    daily_slippage = orders.groupBy("date", "delay_minutes").agg(
        count_if(is_filled).alias("n_filled"),
        count_if(is_unfilled).alias("n_unfilled"),
        zeroifnull(F.sum(when(is_filled, F.abs("trade")))).alias("filled_turnover"),
        zeroifnull(F.sum(when(is_unfilled, F.abs("trade")))).alias("unfilled_turnover"),
        zeroifnull(F.sum(col("trade") * price_change)).alias("slippage"),
        bool_or(expr(IS_ACTIVE)).alias("is_active"),
    )
    return daily_slippage.filter("is_active").drop("is_active")


def feature_drift(dataset: DataFrame, recent_from: dt.date) -> DataFrame:
    """Compare each non-key column's distribution since `recent_from` with its earlier distribution.

    `distance` is the Kolmogorov-Smirnov distance between the two histograms: 0 if they match,
    1 if they do not overlap, null if either is empty. Bins are fixed, so one pass is enough, and
    only counts are shuffled.
    """
    feature_names = columns.non_key_columns(dataset.columns)
    unpivoted = dataset.select(
        (col("date") >= recent_from).alias("is_recent"),
        posexplode(array(*feature_names)).alias("column", "value"),
    )
    log_magnitude = log1p(F.abs("value") / MIN_BIN_SCALE)
    bin_number = signum("value") * rint(log_magnitude * BINS_PER_LOG_UNIT)
    histograms = unpivoted.groupBy("column", bin_number.alias("bin")).agg(
        count_if(~col("is_recent")).alias("earlier"),
        count_if("is_recent").alias("recent"),
    )
    bin_window = Window.partitionBy("column").orderBy("bin")

    def count_non_null(period: str) -> Column:
        return F.sum(when(col("bin").isNotNull(), col(period)).otherwise(0))

    def empirical_cdf(period: str) -> Column:
        cumulative, total = (
            count_non_null(period).over(frame(bin_window))
            for frame in (up_to_now, all_rows)
        )
        return try_divide(cumulative, total)

    cdf_diffs = histograms.withColumn(
        "gap", F.abs(empirical_cdf("earlier") - empirical_cdf("recent"))
    )
    return cdf_diffs.groupBy(get(lit(feature_names), "column").alias("feature")).agg(
        count_non_null("earlier").alias("n_earlier"),
        count_non_null("recent").alias("n_recent"),
        (F.sum("recent") - count_non_null("recent")).alias("n_recent_missing"),
        F.max("gap").alias("distance"),
    )
