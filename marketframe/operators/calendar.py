"""The trading calendar shared by all tickers. Lags, leads and window lengths count its dates.

Each ticker's merged bars are first packed into one row, whose size is bounded by the calendar.
Price changes and gap filling are computed within that row, so the dense ticker-by-date grid is
never joined or shuffled. The packed rows stay partitioned by ticker for all downstream windows.
"""

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_prepend,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from marketframe.columns import PRICE_COLUMNS
from marketframe.config import FeatureConfig
from marketframe.functions.dates import date_array
from marketframe.functions.returns import quoted_pct_change
from marketframe.functions.windows import all_rows, preceding_rows
from marketframe.operators import ranking
from marketframe.operators.bars import merge_duplicate_bars
from marketframe.operators.groups import Transformation
from marketframe.operators.joins import find_hot_keys
from marketframe.scratch import materialize_by


class CalendarDay(NamedTuple):
    """A calendar date. There are only a few hundred per year, regardless of data volume."""

    date: dt.date
    is_stale: bool


def pack_histories(
    bars: DataFrame, merge_fn: Transformation = lambda df: df
) -> DataFrame:
    """Pack each ticker's `bars` into one row in date order, checkpointed as it is always reused.

    The bars must already be deduplicated, unless `merge_fn` does so after the shuffle by ticker.
    """
    packed = sort_array(collect_list(struct("date", *PRICE_COLUMNS))).alias("bars")
    # Packing does not reduce the data size, so it is cheaper after the shuffle than before it.
    return materialize_by(
        bars, "ticker", lambda df: merge_fn(df).groupBy("ticker").agg(packed)
    )


def merge_and_pack(bars: DataFrame) -> DataFrame:
    """Deduplicate and pack bars in one shuffle. Intended for stored bars, which are cheap to count.

    Only skewed tickers are also pre-aggregated, so that no single task gets all their duplicates.
    """
    pre_merged = merge_skewed_tickers(
        bars, find_skewed_tickers(bars), merge_duplicate_bars
    )
    return pack_histories(pre_merged, merge_duplicate_bars)


def find_skewed_tickers(df: DataFrame) -> DataFrame:
    """Return the `key_hash` of each ticker with too many rows for one task; always a small set."""
    return find_hot_keys(df, xxhash64("ticker"), ranking.ROWS_PER_TASK)


def merge_skewed_tickers(
    df: DataFrame, skewed_keys: DataFrame, merge_fn: Transformation
) -> DataFrame:
    """Apply `merge_fn` to the tickers from `find_skewed_tickers`, leaving other rows unchanged."""
    if skewed_keys.isEmpty():
        return df
    join_args = broadcast(skewed_keys), xxhash64("ticker") == col("key_hash")
    merged = merge_fn(df.join(*join_args, "left_semi"))
    return df.join(*join_args, "left_anti").unionByName(
        merged, allowMissingColumns=True
    )


def align_calendar(
    histories: DataFrame, dates: Sequence[dt.date] | None = None
) -> DataFrame:
    """Explode histories, filling missing `dates` (default: all observed dates) with null prices."""
    if dates is None:
        dates = histories.select(inline("bars")).agg(collect_set("date")).first()[0]
    missing_dates = array_except(date_array(dates), "bars.date")
    null_prices = [lit(None).cast("double").alias(name) for name in PRICE_COLUMNS]
    filler_bars = transform(
        missing_dates, lambda date: struct(date.alias("date"), *null_prices)
    )
    return histories.select("ticker", inline(concat("bars", filler_bars)))


def mark_stale_dates(histories: DataFrame, config: FeatureConfig) -> DataFrame:
    """Return every date that has a bar, with `is_stale` set if all tickers were unchanged on it.

    This happens when the source repeats its last prices on a holiday. A date with no closes also
    shows no change, but is the current session, so it is stale only if `keep_open_only` is off.

    A ticker is unchanged if it has a base price (a nonzero previous close) and has not moved from
    it. Counting moves and base prices gained or lost is therefore enough; gaps need no rows.
    """
    # The counts have one row per date, so an unpartitioned window is safe.
    date_window = Window.orderBy("date")
    n_base_prices = zeroifnull(F.sum("bases_gained").over(preceding_rows(date_window)))
    days = _count_per_date(histories, config.index_ticker).select(
        "date",
        F.sum("n_first").over(all_rows(date_window)).alias("n_tickers"),
        "n_closes",
        (n_base_prices - col("n_moved")).alias("n_unchanged"),
    )
    can_be_stale = (col("n_closes") > 0) | (not config.keep_open_only)
    return days.withColumn(
        "is_stale", can_be_stale & (col("n_unchanged") == col("n_tickers"))
    )


def read_calendar(histories: DataFrame, config: FeatureConfig) -> list[CalendarDay]:
    """Collect the dates from `mark_stale_dates` in order, for use as literals in a query plan."""
    marked = mark_stale_dates(histories, config).select(*CalendarDay._fields)
    return sorted(map(CalendarDay._make, marked.collect()))


def drop_stale_sessions(panel: DataFrame, days: Sequence[CalendarDay]) -> DataFrame:
    """Remove the calendar's stale dates for all tickers."""
    stale_dates = date_array(day.date for day in days if day.is_stale)
    return panel.filter(~array_contains(stale_dates, col("date")))


def _count_per_date(histories: DataFrame, index_ticker: str) -> DataFrame:
    # Put bars with a close first, so that each close directly follows the previous non-null close.
    with_close = F.filter("bars", lambda bar: bar["close"].isNotNull())
    without_close = F.filter("bars", lambda bar: bar["close"].isNull())
    reordered = histories.select(
        "ticker", concat(with_close, without_close).alias("bars")
    )
    lagged_closes = array_prepend("bars.close", lit(None).cast("double"))
    exploded = reordered.withColumn(
        "previous", F.slice(lagged_closes, 1, size("bars"))
    ).select(
        "ticker", posexplode(arrays_zip("bars", "previous")).alias("place", "step")
    )
    close = col("step.bars.close")
    prev_close = col("step.previous")
    has_moved = quoted_pct_change(close, prev_close, col("ticker") == index_ticker) != 0
    return exploded.groupBy(col("step.bars.date").alias("date")).agg(
        count_if(col("place") == 0).alias("n_first"),
        count(close).alias("n_closes"),
        count_if(has_moved).alias("n_moved"),
        F.sum(
            _nonzero_close_flag(close) - zeroifnull(_nonzero_close_flag(prev_close))
        ).alias("bases_gained"),
    )


def _nonzero_close_flag(close: Column) -> Column:
    return (close != 0).cast("int")
