"""Helpers for ticker lists, given as a short sequence or a DataFrame too large to collect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

Tickers = DataFrame | Sequence[str]


def ticker_table(spark: SparkSession, tickers: Tickers) -> DataFrame:
    """Return the tickers as a DataFrame with a single `ticker` column."""
    if isinstance(tickers, DataFrame):
        return tickers.select("ticker")
    ticker_array = lit(sorted(set(tickers))).cast("array<string>")
    return spark.tvf.explode(ticker_array).toDF("ticker")


def add_ticker(tickers: Tickers, ticker: str) -> Tickers:
    """Return `tickers` with `ticker` appended."""
    if isinstance(tickers, DataFrame):
        return tickers.select("ticker").union(
            ticker_table(tickers.sparkSession, [ticker])
        )
    return [*tickers, ticker]


def filter_tickers(df: DataFrame, tickers: Tickers) -> DataFrame:
    """Keep the rows whose ticker exactly matches one of `tickers`.

    A sequence becomes a predicate that is pushed down to the scan. A DataFrame becomes a semi join,
    which Spark broadcasts if it is small and otherwise shuffles, splitting skewed partitions.
    """
    if isinstance(tickers, DataFrame):
        return df.join(tickers.select("ticker"), "ticker", "left_semi").select(
            df.columns
        )
    return df.filter(col("ticker").isin(list(tickers)))


def ticker_fingerprint(spark: SparkSession, tickers: Tickers) -> str:
    """Return a short, order-independent hash of the tickers."""
    digest = F.sum(xxhash64("ticker").cast("decimal(20,0)"))
    return str(ticker_table(spark, tickers).agg(digest).first()[0])
