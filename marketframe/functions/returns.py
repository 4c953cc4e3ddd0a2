"""Price change and return expressions for a table with one row per ticker and session.

`lag(name, sessions)` returns a column's value that many sessions ago; pass `sessions_ago` or an
`OffsetCache`. Missing prices are never filled, so a return is null if either endpoint is missing.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import try_divide, when

from marketframe import columns
from marketframe.functions.numeric import relative_change, round_quote

Lookup = Callable[[str, int], Column]

TOTAL_RETURN_INDEX = "tot_return_index_gross_dvd"
CHANGE_DECIMALS = 4


def quoted_pct_change(new: Column, old: Column, is_index: Column) -> Column:
    """Compute the percent change, rounded as market-data terminals quote it."""
    change = relative_change(new, old)
    fund_change = round_quote(change * 100, CHANGE_DECIMALS)
    return when(is_index, index_pct_change(change)).otherwise(fund_change)


def index_pct_change(change: Column) -> Column:
    """Round the index's fractional change, then convert it to a percentage with two decimals."""
    return round_quote(change, CHANGE_DECIMALS) * 100


def trailing_return(lag: Lookup, horizon: int, skip: int = 0) -> Column:
    """Compute the return over `horizon` sessions ending `skip` sessions ago."""
    return relative_change(
        lag(TOTAL_RETURN_INDEX, skip), lag(TOTAL_RETURN_INDEX, skip + horizon)
    )


def lagged_returns(lag: Lookup, horizon: int, periods: int) -> dict[str, Column]:
    """Compute the latest `periods` non-overlapping trailing returns, keyed by column name."""
    skips = range(0, horizon * periods, horizon)
    return {
        columns.trailing_return_name(horizon, skip): trailing_return(lag, horizon, skip)
        for skip in skips
    }


def forward_return(lag: Lookup, horizon: int) -> Column:
    """Compute the return from the current session's close over the next `horizon` sessions."""
    return trailing_return(lag, horizon, skip=-horizon)


def overnight_return(lag: Lookup, skip: int = 0) -> Column:
    """Compute the return from the previous close to the open, as of `skip` sessions ago."""
    return relative_change(lag("open", skip), lag("close", skip + 1))


def intraday_return(lag: Lookup) -> Column:
    """Compute the current session's open-to-close return."""
    return relative_change(lag("close", 0), lag("open", 0))


def adjust_forward_to_open(lag: Lookup, horizon: int) -> Column:
    """Compute the forward return minus the overnight return that an order at the next open misses."""
    return forward_return(lag, horizon) - overnight_return(lag, skip=-1)


def scale_returns(
    lag: Lookup, returns: dict[str, Column], horizon: int = 1
) -> dict[str, Column]:
    """Build the `_scaled` columns: returns divided by the current volatility over `horizon`."""
    volatility = lag("stdev_1d", 0) * math.sqrt(horizon)
    return {
        columns.scaled(name): try_divide(value, volatility)
        for name, value in returns.items()
    }


def price_to_moving_average(lag: Lookup, length: int) -> Column:
    """Compute the relative distance of the last price from its quoted moving average."""
    return relative_change(lag("px_last", 0), lag(columns.moving_average(length), 0))


def lag_eod_features(lag: Lookup) -> Lookup:
    """Return a lookup lagged by one more session, so expressions use only data known at the open."""
    return lambda name, sessions: lag(name, sessions + 1)
