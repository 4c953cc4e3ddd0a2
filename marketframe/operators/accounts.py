"""Filtering, valuation, risk measures and rebalancing for account positions."""

import math
from functools import reduce

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    nanvl,
    sort_array,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from marketframe.functions.numeric import finite_or_null
from marketframe.operators.joins import (
    fits_broadcast,
    lookup_join,
    shuffle_partition_count,
)
from marketframe.operators.technicals import recent_changes
from marketframe.operators.tickers import Tickers, filter_tickers
from marketframe.scratch import materialize

STOCK = "STK"
SCENARIO_BLOCKS = (1, 2, 4, 8, 16, 32, 64)


def stock_positions(positions: DataFrame) -> DataFrame:
    """Return positions in stocks and funds, excluding derivatives, bonds and cash."""
    return positions.filter(col("sec_type") == STOCK)


def open_positions(positions: DataFrame, traded_tickers: Tickers) -> DataFrame:
    """Return stock positions in traded funds with nonzero or unknown shares. NaN becomes null."""
    shares = nanvl("shares", lit(None).cast("double"))
    stocks = stock_positions(positions).withColumn("shares", shares)
    return filter_tickers(stocks.filter(~col("shares").eqNullSafe(0)), traded_tickers)


def positions_with_valid_shares(positions: DataFrame) -> DataFrame:
    """Return positions whose share count is non-null and finite."""
    return positions.filter(finite_or_null("shares").isNotNull())


def valued_holdings(positions: DataFrame, closes: DataFrame) -> DataFrame:
    """Return total `shares` and `value` per account and ticker. `value` is null without a close."""
    priced = lookup_join(aggregate_holdings(positions), closes, ["ticker"], "left")
    return priced.withColumn("value", col("shares") * col("close")).drop("close")


def aggregate_holdings(positions: DataFrame) -> DataFrame:
    """Sum the shares of all lots per account and ticker."""
    lots = positions_with_valid_shares(positions).groupBy("account_id", "ticker")
    return lots.agg(F.sum("shares").alias("shares"))


def compute_exposure(holdings: DataFrame) -> DataFrame:
    """Compute each account's long and short value and the weight of its largest holding."""
    value, zero = col("value"), lit(0.0)
    long_value = F.sum(greatest(value, zero))
    short_value = F.sum(least(value, zero))
    return holdings.groupBy("account_id").agg(
        count("*").alias("n_holdings"),
        count_if(value.isNull()).alias("n_unvalued"),
        long_value.alias("long_value"),
        short_value.alias("short_value"),
        try_divide(F.max(F.abs(value)), long_value - short_value).alias("top_weight"),
    )


def value_at_risk(
    positions: DataFrame,
    session_changes: DataFrame,
    n_scenarios: int = 250,
    tail_size: int = 3,
) -> DataFrame:
    """Compute each account's historical VaR (its `tail_size`-th worst loss) and expected shortfall.

    Each holding's P&L across scenarios is one vector. Range partitioning by account and ticker
    keeps a typical account in one task, which shuffles a single sum for it, and splits a huge one.
    Price changes too large to broadcast at once are sent in blocks of scenarios, keeping only each
    block's worst P&L. If no block size fits, the holdings are shuffled for the join instead.
    """
    market = session_changes.groupBy("ticker").agg(
        recent_changes(n_scenarios).alias("changes"),
        F.max("latest_close").alias("close"),
    )
    market, holdings = materialize(market.dropna()), aggregate_holdings(positions)
    by_account = holdings.repartitionByRange(
        shuffle_partition_count(holdings), "account_id", "ticker"
    )

    def slice_scenarios(start: int, size: int) -> DataFrame:
        return market.withColumn("changes", F.slice("changes", start + 1, size))

    block_sizes = (math.ceil(n_scenarios / n_blocks) for n_blocks in SCENARIO_BLOCKS)
    block_size = next(
        (size for size in block_sizes if fits_broadcast(slice_scenarios(0, size))), None
    )
    if block_size is None:
        accounts = _tail_pnl(lookup_join(holdings, market, ["ticker"]), tail_size)
    elif block_size == n_scenarios:
        accounts = _tail_pnl(by_account.join(broadcast(market), "ticker"), tail_size)
    else:
        by_account = materialize(by_account)
        blocks = (
            broadcast(slice_scenarios(start, block_size))
            for start in range(0, n_scenarios, block_size)
        )
        # Materialize each result before the next broadcast, so executors hold one block at a time.
        block_tails = (
            materialize(_tail_pnl(by_account.join(b, "ticker"), tail_size))
            for b in blocks
        )
        worst_pnl = F.slice(sort_array(flatten(collect_list("worst"))), 1, tail_size)
        accounts = (
            reduce(DataFrame.union, block_tails)
            .groupBy("account_id")
            .agg(worst_pnl.alias("worst"))
        )
    var_loss = 0.0 - get("worst", tail_size - 1)
    # Compute the shortfall as VaR plus the mean excess loss, so it cannot round to below VaR.
    excess_loss = aggregate("worst", lit(0.0), lambda acc, pnl: acc - (pnl + var_loss))
    return accounts.select(
        "account_id",
        var_loss.alias("value_at_risk"),
        (var_loss + excess_loss / tail_size).alias("expected_shortfall"),
    )


def compute_trading_rate(
    index_open: float, base_rate: float, calm_level: float
) -> float:
    """Return the fraction of the gap to target to trade today, lower when stress raises costs."""
    if not index_open > 0:
        raise ValueError(f"the index level must be positive: {index_open}")
    return base_rate * min(1.0, calm_level / index_open)


def rebalance_orders(
    positions: DataFrame, forecasts: DataFrame, pace: float
) -> DataFrame:
    """Generate orders that close the fraction `pace` of each account's gap to its target portfolio.

    `forecasts` holds each fund's opening `price` and `forecast`. The target reallocates the gross
    value of an account's forecast holdings across those same funds in proportion to their
    forecasts, long if positive and short if negative. Holdings without a forecast or a price are
    left unchanged. Order quantities are rounded down to whole shares.
    """
    if not 0 <= pace <= 1:
        raise ValueError(f"pace must lie between 0 and 1: {pace}")
    tradable = forecasts.filter("price > 0 AND forecast IS NOT NULL")
    holdings = lookup_join(aggregate_holdings(positions), tradable, ["ticker"])
    scale_factors = holdings.groupBy("account_id").agg(
        try_divide(
            F.sum(F.abs("shares") * col("price")), F.sum(F.abs("forecast"))
        ).alias("value_per_forecast")
    )
    target = col("value_per_forecast") * col("forecast") / col("price")
    with_targets = lookup_join(holdings, scale_factors, ["account_id"]).withColumn(
        "target_shares", target
    )
    share_delta = (col("target_shares") - col("shares")) * pace
    orders = with_targets.withColumn(
        "quantity", floor(F.abs(share_delta) + 1e-9)
    ).filter("quantity > 0")
    return orders.select(
        "account_id",
        "ticker",
        when(share_delta > 0, "buy").otherwise("sell").alias("side"),
        "quantity",
        "price",
        col("shares").alias("held_shares"),
        "target_shares",
        "forecast",
    )


def _tail_pnl(holdings: DataFrame, tail_size: int) -> DataFrame:
    """Return each account's `tail_size` lowest P&L values across the scenarios in `changes`."""
    value = col("shares") * col("close")
    pnl = transform("changes", lambda change: value * zeroifnull(change) / 100)
    total_pnl = vector_to_array(Summarizer.sum(array_to_vector(col("profits"))))
    per_account = holdings.select("account_id", pnl.alias("profits")).groupBy(
        "account_id"
    )
    return per_account.agg(F.slice(sort_array(total_pnl), 1, tail_size).alias("worst"))
