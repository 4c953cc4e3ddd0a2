"""Per-ticker time-series signals: beta, drawdown, moving average crossovers and volatility."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    greatest,
    last,
    lead,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from marketframe import columns
from marketframe.columns import KEY_COLUMNS
from marketframe.functions.numeric import relative_change, round_quote
from marketframe.functions.windows import (
    SlidingSums,
    preceding_rows,
    ticker_window,
    up_to_now,
)
from marketframe.operators.technicals import CLOSE_DECIMALS, change_units
from marketframe.operators.tickers import Tickers, filter_tickers


def index_sensitivity(
    technicals: DataFrame, universe: Tickers, index_ticker: str, window_size: int = 60
) -> DataFrame:
    """Compute each fund's rolling beta and correlation to the index over complete windows."""
    index = technicals.filter(col("ticker") == index_ticker)
    index = index.select("date", change_units("chg_pct_1d").alias("x"))
    funds = filter_tickers(technicals, universe).select(
        *KEY_COLUMNS, change_units("chg_pct_1d").alias("y")
    )
    # The index has one row per session, so it is safe to broadcast.
    pairs = funds.join(broadcast(index), "date", "left")

    x, y = col("x"), col("y")
    sums = SlidingSums(x=[x], y=[y], xx=[x, x], yy=[y, y], xy=[x, y])

    def comoment(a: str, b: str) -> Column:
        products = sums.total(a + b, window_size) * window_size
        return (
            products - sums.total(a, window_size) * sums.total(b, window_size)
        ).alias(a + b)

    is_complete = sums.is_complete("xy", window_size).alias("is_complete")
    comoments = comoment("x", "x"), comoment("y", "y"), comoment("x", "y")
    moments = sums.accumulate(pairs).select(*KEY_COLUMNS, is_complete, *comoments)
    return moments.filter("is_complete AND xx > 0").select(
        *KEY_COLUMNS,
        (col("xy") / col("xx")).alias("beta"),
        try_divide("xy", sqrt(col("xx") * col("yy"))).alias("correlation"),
    )


def max_drawdowns(merged_bars: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown in close, with its peak, trough and recovery dates."""
    closes = merged_bars.filter("close > 0").select(
        *KEY_COLUMNS, round_quote(col("close"), CLOSE_DECIMALS).alias("close")
    )
    peaks = closes.withColumn("peak", F.max("close").over(up_to_now(ticker_window())))
    drawdown = zeroifnull(relative_change(col("close"), col("peak"))).alias("drawdown")
    trough = F.min(struct(drawdown, "date", "peak")).over(Window.partitionBy("ticker"))
    with_trough = peaks.withColumn("worst", trough)

    has_drawdown = col("worst.drawdown") < 0
    at_peak = has_drawdown & (col("close") >= col("worst.peak"))
    is_recovered = at_peak & (col("date") > col("worst.date"))
    return with_trough.groupBy("ticker").agg(
        F.min("worst.drawdown").alias("max_drawdown"),
        F.min(when(at_peak, col("date"))).alias("peak_date"),
        F.min(when(has_drawdown, col("worst.date"))).alias("trough_date"),
        F.min(when(is_recovered, col("date"))).alias("recovery_date"),
    )


def moving_average_crossovers(
    technicals: DataFrame, fast_window: int = 10, slow_window: int = 30
) -> DataFrame:
    """Return the sessions on which the fast moving average crosses the slow one."""
    fast_name = columns.moving_average(fast_window)
    slow_name = columns.moving_average(slow_window)
    columns.require_columns([fast_name, slow_name], technicals.columns)
    spread = col(fast_name) - col(slow_name)
    with_direction = technicals.withColumn(
        "direction", when(spread > 0, "up").when(spread < 0, "down")
    )
    previous_direction = last("direction", ignorenulls=True).over(
        preceding_rows(ticker_window())
    )
    crossovers = with_direction.withColumn("earlier", previous_direction).filter(
        "direction != earlier"
    )
    return crossovers.select(*KEY_COLUMNS, "direction", "px_last", fast_name, slow_name)


def ewma_volatility(technicals: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute EWMA volatility with the given `decay`, seeded with the first squared return.

    After step k the variance is the sum of each step j's input times decay^(k - j), which is a
    running sum of input / decay^j, times decay^k. Those powers would overflow in a long history,
    so the exponent resets in each block of steps (`era`), and the totals of completed blocks are
    carried forward.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie between 0 and 1: {decay}")
    block_size = max(1, int(100 / -math.log10(decay)))
    n_changes = count("chg_pct_1d").over(up_to_now(ticker_window()))
    with_step = technicals.withColumn("step", greatest(n_changes - 1, lit(0)))
    squared_return = F.pow(col("chg_pct_1d") / 100, 2)
    weighted = with_step.withColumns(
        {
            "era": expr(f"step div {block_size}"),
            "fade": F.pow(decay, col("step") % block_size + 1),
            "input": when(col("step") == 0, squared_return).otherwise(
                squared_return * (1 - decay)
            ),
        }
    )
    block_window = up_to_now(Window.partitionBy("ticker", "era").orderBy("date"))
    block_sum = F.sum(col("input") / col("fade")).over(block_window) * col("fade")
    # `era` increases with the date, so this is date order and reuses the sort of `block_window`.
    history_window = Window.partitionBy("ticker").orderBy("era", "date")
    summed = weighted.withColumn("own", block_sum).withColumn(
        "next_era", lead("era").over(history_window)
    )
    block_total = when(col("next_era") > col("era"), col("own"))
    summed = summed.withColumn(
        "totals", collect_list(block_total).over(preceding_rows(history_window))
    )
    carryover = aggregate(
        "totals", lit(0.0), lambda acc, x: acc * decay**block_size + x
    )
    variance = col("own") + carryover * col("fade")
    return summed.select(*KEY_COLUMNS, sqrt(variance).alias("ewma_volatility"))
