"""Helpers for trading dates and exchange-local times, independent of the Spark session time zone."""

import datetime as dt
import json
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    expr,
    from_json,
    lit,
    pmod,
    regexp_replace,
    timestamp_add,
    timestamp_diff,
    unix_date,
    when,
)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
MARKET_OPEN_MS = 9 * HOUR_MS + 30 * MINUTE_MS
MARKET_CLOSE_MS = 16 * HOUR_MS


def as_date(value: dt.date | str) -> dt.date:
    """Convert a value such as `20181031` or `2018-10-31` to a date, or raise a ValueError."""
    if isinstance(value, dt.date):
        return dt.date(value.year, value.month, value.day)
    digits = re.sub("[^0-9]", "", str(value))
    try:
        if len(digits) != 8:
            raise ValueError("it needs eight digits")
        return dt.date.fromisoformat(digits)
    except ValueError as error:
        raise ValueError(f"{value!r} is not a yyyyMMdd date: {error}") from None


def parse_trade_date(text: Column) -> Column:
    """Parse the digits of `text` as a yyyyMMdd date, returning null if they are invalid."""
    digits = regexp_replace(text, "[^0-9]", "")
    slow_path = regexp_replace(
        digits, r"^(?!0000)(\d{4})(\d\d)(\d\d)$|^.*$", "$1-$2-$3"
    )
    # Nearly all values are exactly eight digits and can skip both regex replacements.
    fast_path = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return (
        when(text.rlike(r"\A[1-9][0-9]{7}\z"), fast_path)
        .otherwise(slow_path)
        .try_cast("date")
    )


def date_array(dates: Iterable[dt.date]) -> Column:
    """Build a constant date array, passed to Spark as a single literal regardless of length."""
    dates_json = json.dumps([date.isoformat() for date in dates])
    return from_json(lit(dates_json), "array<string>").cast("array<date>")


def epoch_ms(session_date: Column, time_ms: Column) -> Column:
    """Return epoch milliseconds in exchange-local time, comparable across sessions."""
    return unix_date(session_date).cast("long") * DAY_MS + time_ms


def epoch_ms_to_timestamp(milliseconds: Column) -> Column:
    """Convert an `epoch_ms` value to a TIMESTAMP_NTZ."""
    return timestamp_add("MILLISECOND", milliseconds, _epoch())


def timestamp_to_epoch_ms(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch milliseconds, rounding down."""
    return interval_index(timestamp_diff("MICROSECOND", _epoch(), timestamp), 1000)


def epoch_hour(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to hours since the epoch, rounding down."""
    return interval_index(timestamp_to_epoch_ms(timestamp), HOUR_MS)


def interval_index(time_col: Column, width: int) -> Column:
    """Return the zero-based index of the tumbling window of size `width` containing `time_col`."""
    return call_function("div", floor_to_interval(time_col, width), lit(width))


def floor_to_interval(time_col: Column, width: int) -> Column:
    """Round `time_col` down to a multiple of `width`."""
    return time_col.cast("long") - pmod(time_col, lit(width))


def in_regular_hours(time_ms: Column) -> Column:
    """Check whether `time_ms` is between market open (inclusive) and close (exclusive)."""
    return (time_ms >= MARKET_OPEN_MS) & (time_ms < MARKET_CLOSE_MS)


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
