"""Intraday price metrics. Ticks of high-volume symbols are pre-aggregated by time slot."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    log,
    map_from_entries,
    max_by,
    sequence,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from marketframe.functions.dates import (
    MARKET_CLOSE_MS,
    MARKET_OPEN_MS,
    MINUTE_MS,
    epoch_ms,
    interval_index,
    epoch_ms_to_timestamp,
)
from marketframe.functions.numeric import relative_change
from marketframe.functions.windows import preceding_rows, up_to_now
from marketframe.operators.groups import transform_groups_with_skew
from marketframe.operators.ticks import (
    SYMBOL_SESSION_KEYS,
    is_replay,
    regular_ticks,
    session_trade_window,
    trade_sort_key,
    unique_ticks,
    valid_ticks,
)


def price_statistics(ticks: DataFrame, sampling_minutes: int = 5) -> DataFrame:
    """Compute regular-hours time-weighted price and realized volatility per symbol and session."""
    slot_ms = sampling_minutes * MINUTE_MS
    transform_normal, transform_skewed = (
        partial(fn, slot_ms=slot_ms)
        for fn in (_statistics_by_window, _statistics_by_slots)
    )
    return transform_groups_with_skew(
        valid_ticks(regular_ticks(ticks)),
        SYMBOL_SESSION_KEYS,
        transform_normal,
        transform_skewed,
    )


def price_grid(ticks: DataFrame, step_minutes: int = 30) -> DataFrame:
    """Resample each symbol to forward-filled prices and returns at fixed intervals after the open."""
    step_ms = step_minutes * MINUTE_MS
    n_marks = (MARKET_CLOSE_MS - MARKET_OPEN_MS) // step_ms
    if n_marks < 1:
        raise ValueError(f"no step of {step_minutes} minutes fits into regular hours")
    ms_since_open = col("time_ms").cast("long") - MARKET_OPEN_MS
    next_mark = greatest(interval_index(ms_since_open - 1, step_ms) + 1, lit(1))
    interval_closes = (
        valid_ticks(ticks)
        .groupBy(*SYMBOL_SESSION_KEYS, least(next_mark, lit(n_marks + 1)).alias("mark"))
        .agg(max_by("price", trade_sort_key()).alias("price"))
    )
    session_prices = interval_closes.groupBy(*SYMBOL_SESSION_KEYS).agg(
        map_from_entries(collect_list(struct("mark", "price"))).alias("prices")
    )
    grid = session_prices.withColumn("mark", explode(sequence(lit(1), lit(n_marks))))

    mark_window = Window.partitionBy(*SYMBOL_SESSION_KEYS).orderBy("mark")
    last_price = last(col("prices")[col("mark")], ignorenulls=True).over(
        up_to_now(mark_window)
    )
    mark_ms = epoch_ms(col("session_date"), col("mark") * step_ms + MARKET_OPEN_MS)
    return grid.withColumn("price", last_price).select(
        "sym",
        epoch_ms_to_timestamp(mark_ms).alias("mark_time"),
        "price",
        relative_change(col("price"), lag("price").over(mark_window)).alias(
            "interval_return"
        ),
    )


def _statistics_by_window(ticks: DataFrame, slot_ms: int) -> DataFrame:
    """Compute statistics with a per-session window. A tick followed by its duplicate has zero duration."""
    time_ms = col("time_ms")
    next_ms = col("next_ms")
    with_next_time = ticks.withColumns(
        {
            "next_ms": lead(time_ms).over(session_trade_window()),
            "n_ticks": (~is_replay(session_trade_window())).cast("int"),
        }
    )
    is_last_in_slot = ~interval_index(next_ms, slot_ms).eqNullSafe(
        interval_index(time_ms, slot_ms)
    )
    slot_close = when(is_last_in_slot, col("price"))
    prev_slot_close = last(slot_close, ignorenulls=True).over(
        preceding_rows(session_trade_window())
    )
    metrics = {
        "first_ms": time_ms,
        "area": col("price") * (coalesce(next_ms, lit(MARKET_CLOSE_MS)) - time_ms),
        "log_return": log(slot_close / prev_slot_close),
    }
    return _aggregate_sessions(with_next_time.withColumns(metrics))


def _statistics_by_slots(ticks: DataFrame, slot_ms: int) -> DataFrame:
    """Compute statistics in two stages: aggregate within each slot, then combine across slots.

    Only the last trade in a millisecond has a nonzero duration, so ticks are first aggregated to
    one row per millisecond. This bounds the rows per slot regardless of the symbol's volume.
    """
    ms_prices = (
        unique_ticks(ticks)
        .groupBy(*SYMBOL_SESSION_KEYS, "time_ms")
        .agg(count("*").alias("n_ticks"), max_by("price", "tick_id").alias("price"))
        .withColumn("slot", interval_index(col("time_ms"), slot_ms))
    )
    slot_window = Window.partitionBy(*SYMBOL_SESSION_KEYS, "slot").orderBy("time_ms")
    slot_stats = (
        ms_prices.withColumn(
            "held_ms", lead("time_ms").over(slot_window) - col("time_ms")
        )
        .groupBy(*SYMBOL_SESSION_KEYS, "slot")
        .agg(
            F.sum("n_ticks").alias("n_ticks"),
            F.min("time_ms").alias("first_ms"),
            F.max("time_ms").alias("last_ms"),
            max_by("price", "time_ms").alias("last_price"),
            zeroifnull(F.sum(col("price") * col("held_ms"))).alias("area"),
        )
    )

    session_window = Window.partitionBy(*SYMBOL_SESSION_KEYS).orderBy("slot")
    last_price = col("last_price")
    last_duration_ms = lead("first_ms", 1, MARKET_CLOSE_MS).over(session_window) - col(
        "last_ms"
    )
    partial_stats = slot_stats.withColumns(
        {
            "area": col("area") + last_price * last_duration_ms,
            "log_return": log(last_price / lag(last_price).over(session_window)),
        }
    )
    return _aggregate_sessions(partial_stats)


def _aggregate_sessions(partial_stats: DataFrame) -> DataFrame:
    return partial_stats.groupBy(*SYMBOL_SESSION_KEYS).agg(
        F.sum("n_ticks").alias("n_ticks"),
        (F.sum("area") / (MARKET_CLOSE_MS - F.min("first_ms"))).alias(
            "time_weighted_price"
        ),
        sqrt(F.sum(F.pow("log_return", 2))).alias("realized_volatility"),
    )
