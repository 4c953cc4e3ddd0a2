"""Daily opening prices, taken from the fetched quotes or from the trade log."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, when

from marketframe.functions.numeric import finite_or_null
from marketframe.operators.ticks import (
    SYMBOL_SESSION_KEYS,
    regular_ticks,
    trade_sort_key,
    valid_ticks,
)


def first_index_quotes(open_quotes: DataFrame, index_ticker: str) -> DataFrame:
    """Return the index's first `quote_id` and price per run date, or nulls if it has no quote."""
    index_quote_id = when(col("ticker") == index_ticker, col("quote_id"))
    return open_quotes.groupBy("run_date").agg(
        F.min(index_quote_id).alias("quote_id"),
        min_by(finite_or_null("px_open"), index_quote_id).alias("index_open"),
    )


def opening_trades(ticks: DataFrame, session_date: dt.date) -> DataFrame:
    """Return each symbol's first regular trade of the session as `ticker`, `date` and `open`."""
    trades = valid_ticks(regular_ticks(ticks)).filter(
        col("session_date") == session_date
    )
    first_trades = trades.groupBy(*SYMBOL_SESSION_KEYS).agg(
        min_by("price", trade_sort_key())
    )
    return first_trades.toDF("ticker", "date", "open")
