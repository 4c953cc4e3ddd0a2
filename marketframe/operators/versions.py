"""Point-in-time bars, for jobs that must avoid look-ahead bias from late-arriving data.

A bar gets a new version on each day that more of its rows become known. Each ticker's versions are
packed into one row, so its history as of any date can be derived without another scan or merge.
"""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    date_add,
    greatest,
    inline,
    lead,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from marketframe.columns import KEY_COLUMNS
from marketframe.functions.dates import date_array
from marketframe.functions.windows import all_rows, up_to_now
from marketframe.operators.bars import has_price
from marketframe.operators.calendar import merge_skewed_tickers
from marketframe.scratch import materialize_by

VERSION_KEYS = (*KEY_COLUMNS, "known_from")


def pack_versions(
    bars: DataFrame, quotes: DataFrame | None = None, crowded: DataFrame | None = None
) -> DataFrame:
    """Collect each ticker's bar versions into a `versions` array.

    Each version has `date`, `known_from`, `known_until` (exclusive, null if open-ended), and the
    mean `open` and `close`. A normalized bar is visible from the day after it was received, but not
    before its own date. A normalized quote is visible only on its `run_date`.

    Duplicates are pre-aggregated in a separate shuffle, so that no task receives all raw rows of a
    ticker. If `crowded` (from `find_skewed_tickers`) is given, only those tickers are pre-aggregated.
    """
    known_from = greatest(date_add("received_on", 1), "date").alias("known_from")
    rows = bars.filter(has_price()).select(*KEY_COLUMNS, known_from, "open", "close")
    rows = rows.withColumns({"is_bar": lit(True), "quote": lit(None).cast("double")})
    if quotes is not None:
        quote_validity_expr = (
            "stack(2, run_date, open, run_date + 1, NULL) AS (known_from, quote)"
        )
        quote_events = quotes.filter("open IS NOT NULL").selectExpr(
            *KEY_COLUMNS, quote_validity_expr
        )
        rows = rows.unionByName(quote_events, allowMissingColumns=True)

    rows = rows.filter("date IS NOT NULL")
    version_window = Window.partitionBy(*KEY_COLUMNS).orderBy("known_from")
    running_window = up_to_now(version_window)

    def running_mean(price_col: str) -> Column:
        total, count = (
            F.sum(f"{price_col}_{stat}").over(running_window)
            for stat in ("sum", "count")
        )
        low = F.min(f"{price_col}_min").over(running_window)
        high = F.max(f"{price_col}_max").over(running_window)
        if price_col == "open":
            total = zeroifnull(total) + zeroifnull("quote_sum")
            count += col("quote_count")
            low = least(low, "quote_min")
            high = greatest(high, "quote_max")
        # Return identical prices as is: averaging them would introduce floating-point error.
        return (
            when(low == high, high).otherwise(try_divide(total, count)).alias(price_col)
        )

    known_until = lead("known_from").over(version_window).alias("known_until")
    version = struct(
        "date", "known_from", known_until, running_mean("open"), running_mean("close")
    )
    has_data = bool_or("is_bar").over(running_window) | (col("quote_count") > 0)

    def collect_versions(df: DataFrame) -> DataFrame:
        by_ticker = df.withColumn("version", when(has_data, version)).groupBy("ticker")
        return by_ticker.agg(sort_array(collect_list("version")).alias("versions"))

    if crowded is None:
        return materialize_by(_aggregate_versions(rows), "ticker", collect_versions)
    pre_aggregated = merge_skewed_tickers(rows, crowded, _aggregate_versions)
    return materialize_by(
        pre_aggregated,
        "ticker",
        lambda df: collect_versions(_aggregate_versions_sorted(df)),
    )


def histories_as_of(packed: DataFrame, as_of_date: dt.date) -> DataFrame:
    """Return the packed histories as known on the morning of `as_of_date`, with null highs and lows."""
    null_high_low = [lit(None).cast("double").alias(name) for name in ("high", "low")]

    def to_bar(version: Column) -> Column:
        date, open_price, close_price = (
            version[name].alias(name) for name in ("date", "open", "close")
        )
        return struct(date, open_price, *null_high_low, close_price)

    valid_versions = F.filter(
        "versions", lambda version: _is_valid_on(version, lit(as_of_date))
    )
    return packed.select(
        "ticker", transform(valid_versions, to_bar).alias("bars")
    ).filter("size(bars) > 0")


def closes_known_before(packed: DataFrame, sessions: Collection[dt.date]) -> DataFrame:
    """Return the latest positive prior `close` per `sym` and `session_date`, as known on that date."""

    def is_prior_close(version: Column, session: Column) -> Column:
        return (
            _is_valid_on(version, session)
            & (version["date"] < session)
            & (version["close"] > 0)
        )

    def get_prior_close(session: Column) -> Column:
        candidates = F.filter(
            "versions", lambda version: is_prior_close(version, session)
        )
        close = try_element_at(candidates, lit(-1))["close"]
        return struct(session.alias("session_date"), close.alias("close"))

    prior_closes = inline(transform(date_array(sessions), get_prior_close))
    return packed.select(col("ticker").alias("sym"), prior_closes)


def _aggregate_versions(rows: DataFrame) -> DataFrame:
    """Compute `_price_aggregates` per ticker, date and `known_from`."""
    aggs = (agg.alias(name) for name, agg in _price_aggregates(rows).items())
    return rows.groupBy(*VERSION_KEYS).agg(*aggs)


def _aggregate_versions_sorted(rows: DataFrame) -> DataFrame:
    """Window-based `_aggregate_versions` that reuses the version sort to avoid hash aggregation."""
    key_window = Window.partitionBy(*VERSION_KEYS).orderBy("is_bar")
    aggs = (
        agg.over(all_rows(key_window)).alias(name)
        for name, agg in _price_aggregates(rows).items()
    )
    numbered = rows.select(
        *VERSION_KEYS, *aggs, row_number().over(key_window).alias("number")
    )
    return numbered.filter("number = 1").drop("number")


def _price_aggregates(rows: DataFrame) -> dict[str, Column]:
    """Return price aggregates by column name, merging partial aggregates where rows have them."""
    aggs = {"is_bar": bool_or("is_bar")}
    for price_col in ("open", "close", "quote"):
        value = col(price_col)
        for name, agg_func, row_value in (
            (f"{price_col}_sum", F.sum, value),
            (f"{price_col}_count", F.sum, value.isNotNull().cast("long")),
            (f"{price_col}_min", F.min, value),
            (f"{price_col}_max", F.max, value),
        ):
            aggs[name] = agg_func(
                coalesce(name, row_value) if name in rows.columns else row_value
            )
    return aggs


def _is_valid_on(version: Column, as_of_date: Column) -> Column:
    return (version["known_from"] <= as_of_date) & coalesce(
        as_of_date < version["known_until"], lit(True)
    )
