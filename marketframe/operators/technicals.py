"""The technicals table: daily changes, moving averages and volatility, excluding stale sessions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    last,
    lit,
    nanvl,
    reverse,
    rint,
    sort_array,
    sqrt,
    struct,
    when,
)

from marketframe import columns
from marketframe.columns import KEY_COLUMNS, PRICE_COLUMNS
from marketframe.config import FeatureConfig
from marketframe.functions.numeric import to_fixed_point
from marketframe.functions.returns import (
    CHANGE_DECIMALS,
    TOTAL_RETURN_INDEX,
    quoted_pct_change,
)
from marketframe.functions.windows import (
    SlidingSums,
    all_rows,
    preceding_rows,
    ticker_window,
)
from marketframe.operators import calendar
from marketframe.operators.bars import merge_duplicate_bars
from marketframe.operators.tickers import Tickers, filter_tickers

CLOSE_DECIMALS = 6


def technicals(
    bars: DataFrame, config: FeatureConfig, tickers: Tickers | None = None
) -> DataFrame:
    """Compute technicals per ticker and session from typed bars that may have duplicates and gaps.

    `tickers` limits the rows that are computed; the calendar is still derived from all tickers.
    """
    return sliding_statistics(session_changes(bars, config, tickers), config)


def sliding_statistics(sessions: DataFrame, config: FeatureConfig) -> DataFrame:
    """Compute rolling statistics over consecutive sessions that have prices and `chg_pct_1d`."""
    change = change_units("chg_pct_1d")
    close = to_fixed_point(col("close"), CLOSE_DECIMALS)
    sums = SlidingSums(close=[close], change=[change], square=[change, change])
    statistics = [
        *moving_averages(sums, config),
        rolling_volatility(sums, config.vol_window),
    ]
    return sums.accumulate(sessions).select(
        *KEY_COLUMNS,
        *PRICE_COLUMNS,
        col("close").alias("px_last"),
        # The bars carry no dividends, so the total-return index is the close.
        col("close").alias(TOTAL_RETURN_INDEX),
        "chg_pct_1d",
        *statistics,
    )


def session_changes(
    bars: DataFrame, config: FeatureConfig, tickers: Tickers | None = None
) -> DataFrame:
    """Build the panel and compute its percent changes, then drop stale dates.

    `latest_close` is the ticker's last non-null close overall, which may come from a stale date.
    """
    return unpack_sessions(
        calendar.pack_histories(merge_duplicate_bars(bars)), config, tickers
    )


def unpack_sessions(
    histories: DataFrame, config: FeatureConfig, tickers: Tickers | None = None
) -> DataFrame:
    """Compute `session_changes` from bars that are already deduplicated and packed."""
    days = calendar.read_calendar(histories, config)
    selected = histories if tickers is None else filter_tickers(histories, tickers)
    panel = calendar.align_calendar(selected, [day.date for day in days])
    latest_close = last("close", ignorenulls=True).over(all_rows(ticker_window()))
    changes = pct_change(panel, config.index_ticker).withColumn(
        "latest_close", latest_close
    )
    return calendar.drop_stale_sessions(changes, days)


def pct_change(panel: DataFrame, index_ticker: str) -> DataFrame:
    """Add the forward-filled close, `filled_close`, and its percent change, `chg_pct_1d`.

    A missing close therefore has zero change, and the next close's change spans the gap.
    """
    preceding_window = preceding_rows(ticker_window())
    with_base = panel.withColumn(
        "base", last("close", ignorenulls=True).over(preceding_window)
    )
    filled_close = coalesce("close", "base")
    change = quoted_pct_change(filled_close, col("base"), col("ticker") == index_ticker)
    return with_base.withColumns(
        {"filled_close": filled_close, "chg_pct_1d": change}
    ).drop("base")


def moving_averages(sums: SlidingSums, config: FeatureConfig) -> list[Column]:
    """Return the mean close for each window size at quote precision, null if any close is missing.

    Closes are summed exactly, so rounding ties are always resolved the same way.
    """
    is_index = col("ticker") == config.index_ticker
    scale = when(is_index, 10.0**config.index_decimals).otherwise(10.0**config.decimals)
    units_per_increment = 10.0**CLOSE_DECIMALS / scale

    def average(window_size: int) -> Column:
        scaled_mean = sums.total("close", window_size) / (
            units_per_increment * window_size
        )
        return when(sums.is_complete("close", window_size), rint(scaled_mean) / scale)

    return [
        average(size).alias(columns.moving_average(size)) for size in config.ma_windows
    ]


def rolling_volatility(sums: SlidingSums, window_size: int) -> Column:
    """Return `stdev_1d`, the sample standard deviation of the last `window_size` changes.

    The result is a fraction, and is null if any change is missing. The sums are exact, so equal
    changes give exactly zero, and scaling by it gives null instead of a huge number. It is
    infinite if the square of a change overflows a double.
    """
    numerator = sums.total("square", window_size) * window_size - F.pow(
        sums.total("change", window_size), 2
    )
    variance = greatest(nanvl(numerator, lit(math.inf)), lit(0.0)) / (
        window_size * (window_size - 1)
    )
    stdev = sqrt(variance) / (100 * 10.0**CHANGE_DECIMALS)
    return when(sums.is_complete("change", window_size), stdev).alias("stdev_1d")


def recent_changes(n_sessions: int) -> Column:
    """Aggregate a ticker's last `n_sessions` percent changes into an array, oldest first."""
    latest_first = sort_array(collect_list(struct("date", "chg_pct_1d")), asc=False)
    return reverse(F.slice(latest_first, 1, n_sessions)["chg_pct_1d"])


def change_units(column_name: str) -> Column:
    """Convert a quoted percent change to fixed-point integer units."""
    return to_fixed_point(col(column_name), CHANGE_DECIMALS)
