"""Tick data quality checks: late and replayed ticks, bad prints, reconciliation with daily bars.

The data is skewed: one symbol may have a third of all ticks, so no step here sends all rows of a
hot symbol to a single task.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_size,
    broadcast,
    col,
    count,
    count_if,
    explode,
    first,
    floor,
    get,
    greatest,
    lag,
    lit,
    max_by,
    sequence,
    sort_array,
    when,
)

from marketframe.columns import KEY_COLUMNS
from marketframe.functions.dates import interval_index
from marketframe.functions.numeric import relative_change
from marketframe.functions.windows import preceding_rows, up_to_now
from marketframe.operators.bars import merge_duplicate_bars
from marketframe.operators.groups import transform_groups_with_skew
from marketframe.operators.joins import lookup_join, shuffle_partition_count
from marketframe.operators.ranking import sort_into_chunks, with_position
from marketframe.operators.ticks import (
    SYMBOL_SESSION_KEYS,
    TICK_COLUMNS,
    has_valid_price,
    is_replay,
    regular_ticks,
    session_trade_window,
    trade_sort_key,
    trade_epoch_ms,
    unique_ticks,
    valid_ticks,
)
from marketframe.scratch import materialize

CLEAN = "clean"
BAD_PRINT = "bad_print"


def late_tick_report(ticks: DataFrame) -> DataFrame:
    """Count replayed and late ticks per symbol and session.

    A tick is late if it arrived after a more recent trade of the same symbol.
    """
    ticks_with_symbol = ticks.filter(col("sym").isNotNull())
    return transform_groups_with_skew(
        ticks_with_symbol, ["sym"], _lateness_by_window, _lateness_by_chunks
    )


def aggregate_ticks(ticks: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute and checkpoint the valid tick `count` and any `extra_aggs` per symbol and session.

    Each invalid tick forms its own group, which keeps its column values and gets a `verdict`. A
    single scan thus provides everything `flag_bad_prints` needs besides the valid ticks themselves.
    """
    invalid_reason = when(col("sym").isNull(), "no_symbol").when(
        has_valid_price(), None
    )
    invalid_reason = invalid_reason.otherwise("bad_price")

    def value_if_invalid(name: str) -> Column:
        return when(invalid_reason.isNotNull(), col(name))

    keys = (
        *SYMBOL_SESSION_KEYS,
        invalid_reason.alias("verdict"),
        value_if_invalid("tick_id").alias("tick_id"),
    )
    value_columns = ticks.drop(*SYMBOL_SESSION_KEYS, "tick_id").columns
    value_aggs = (first(value_if_invalid(name)).alias(name) for name in value_columns)
    return materialize(
        ticks.groupBy(*keys).agg(count("*").alias("count"), *value_aggs, *extra_aggs)
    )


def flag_bad_prints(
    ticks: DataFrame,
    reach: int = 5,
    min_neighbours: int = 4,
    factor: float = 2.0,
    block_size: int = 4096,
    tally: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate ticks and add a `verdict`: clean, bad_print, no_symbol or bad_price.

    A bad print is more than `factor` times above or below the median of the `reach` trades on
    either side of it in the same symbol and session. `neighbour_median` holds that median for bad
    prints only. Pass a precomputed `aggregate_ticks` result as `tally` to save a scan.
    """
    if tally is None:
        tally = aggregate_ticks(ticks)
    valid_counts = tally.filter(col("verdict").isNull())
    default_transform = partial(_with_neighbours, reach=reach)
    skew_transform = partial(
        _with_neighbours_by_blocks, reach=reach, block_size=block_size
    )
    price, median = col("price"), col("median")
    # Skip the median for most trades: a price within `factor` of all its neighbours is always clean.
    is_candidate = (price > array_min("nearby") * factor) | (
        price < array_max("nearby") / factor
    )
    with_neighbours = transform_groups_with_skew(
        valid_ticks(ticks),
        SYMBOL_SESSION_KEYS,
        default_transform,
        skew_transform,
        valid_counts,
    ).withColumn("neighbours", when(is_candidate, sort_array(array_compact("nearby"))))
    n_neighbours = array_size("neighbours")
    median_low = get("neighbours", floor((n_neighbours - 1) / 2).cast("int"))
    median_high = get("neighbours", floor(n_neighbours / 2).cast("int"))
    with_neighbours = with_neighbours.withColumn(
        "median", when(n_neighbours >= min_neighbours, median_low / 2 + median_high / 2)
    )
    is_bad_print = (price > median * factor) | (price < median / factor)
    valid = with_neighbours.select(
        *TICK_COLUMNS,
        when(is_bad_print, BAD_PRINT).otherwise(CLEAN).alias("verdict"),
        when(is_bad_print, median).alias("neighbour_median"),
    )

    invalid = tally.filter(col("verdict").isNotNull()).select(*ticks.columns, "verdict")
    return valid.unionByName(unique_ticks(invalid), allowMissingColumns=True)


def reconcile_ticks_with_bars(
    ticks: DataFrame, bars: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Compare regular-hours ticks with normalized daily bars for each ticker and date in both."""
    # One row per session of the trade log, so it is safe to broadcast.
    session_dates = broadcast(
        ticks.select(col("session_date").alias("date")).distinct()
    )
    daily_bars = merge_duplicate_bars(
        bars.join(session_dates, "date", "left_semi")
    ).drop("open")
    daily_bars = daily_bars.withColumnsRenamed(
        dict(zip(KEY_COLUMNS, SYMBOL_SESSION_KEYS))
    )
    price = col("price")
    is_out_of_range = (price - col("high") > tolerance) | (
        col("low") - price > tolerance
    )
    tick_close = max_by("price", trade_sort_key())
    bar_close = F.max("close")
    trades = valid_ticks(regular_ticks(ticks))
    # Join first to keep symbols without bars out of the deduplication shuffle.
    return (
        unique_ticks(
            lookup_join(trades, daily_bars, SYMBOL_SESSION_KEYS), trades.count()
        )
        .groupBy(col("sym").alias("ticker"), col("session_date").alias("date"))
        .agg(
            count("*").alias("n_ticks"),
            tick_close.alias("tick_close"),
            bar_close.alias("bar_close"),
            relative_change(tick_close, bar_close).alias("close_gap"),
            count_if(is_out_of_range).alias("n_outside"),
        )
    )


def _lateness_by_window(ticks: DataFrame) -> DataFrame:
    arrival_window = Window.partitionBy("sym").orderBy("tick_id")
    trade_times = ticks.select(
        *SYMBOL_SESSION_KEYS, "tick_id", trade_epoch_ms().alias("at_ms")
    )
    running_max_ms = F.max("at_ms").over(up_to_now(arrival_window))
    return _count_delays(
        trade_times.withColumn("n_rows", lit(1)),
        running_max_ms,
        ~is_replay(arrival_window),
    )


def _lateness_by_chunks(ticks: DataFrame) -> DataFrame:
    """Compute lateness in evenly sized chunks, carrying the running max trade time across them."""
    by_tick = ticks.groupBy(
        *SYMBOL_SESSION_KEYS, "tick_id", trade_epoch_ms().alias("at_ms")
    )
    chunked = sort_into_chunks(
        by_tick.agg(count("*").alias("n_rows")), ["sym", "tick_id"]
    )
    chunk_max = chunked.groupBy("sym", "chunk").agg(F.max("at_ms").alias("at_ms"))
    prior_chunks_window = preceding_rows(Window.partitionBy("sym").orderBy("chunk"))
    prior_max = chunk_max.select(
        "sym", "chunk", F.max("at_ms").over(prior_chunks_window).alias("carried")
    )
    # Only a chunk's first symbol can start in an earlier chunk, so this is at most one row per chunk.
    prior_max = broadcast(prior_max.filter(col("carried").isNotNull()))

    running_window = up_to_now(Window.partitionBy("sym", "chunk").orderBy("tick_id"))
    repartitioned = chunked.repartitionById(shuffle_partition_count(ticks), "chunk")
    running_max_ms = greatest(F.max("at_ms").over(running_window), "carried")
    return _count_delays(
        repartitioned.join(prior_max, ["sym", "chunk"], "left"),
        running_max_ms,
        lit(True),
    )


def _count_delays(
    df: DataFrame, running_max_ms: Column, is_first_occurrence: Column
) -> DataFrame:
    delay = when(is_first_occurrence, running_max_ms - col("at_ms"))
    by_session = df.withColumn("delay_ms", delay).groupBy(*SYMBOL_SESSION_KEYS)
    return by_session.agg(
        count("delay_ms").alias("n_ticks"),
        (F.sum("n_rows") - count("delay_ms")).alias("n_replayed"),
        count_if(col("delay_ms") > 0).alias("n_late"),
        F.max("delay_ms").alias("max_delay_ms"),
    )


def _with_neighbours(ticks: DataFrame, reach: int) -> DataFrame:
    """Deduplicate ticks and add `nearby`, the prices of the `reach` trades on either side."""
    deduplicated = ticks.withColumn(
        "is_replay", is_replay(session_trade_window())
    ).filter("NOT is_replay")
    return deduplicated.select(
        *TICK_COLUMNS, _neighbour_prices(session_trade_window(), reach)
    )


def _with_neighbours_by_blocks(
    ticks: DataFrame, reach: int, block_size: int
) -> DataFrame:
    """Skew-safe variant of `_with_neighbours` that splits the sorted ticks into fixed-size blocks.

    Ticks near a block boundary are replicated to the adjacent block, where they serve only as
    neighbours.
    """
    indexed = with_position(
        unique_ticks(ticks), SYMBOL_SESSION_KEYS, ["time_ms", "tick_id"]
    )
    position = col("position")
    block_ids = sequence(
        interval_index(position - reach, block_size),
        interval_index(position + reach, block_size),
    )
    block_window = Window.partitionBy("block", *SYMBOL_SESSION_KEYS).orderBy("position")
    replicated = indexed.withColumn("block", explode(block_ids)).select(
        "*", _neighbour_prices(block_window, reach)
    )
    primary_rows = replicated.filter(
        col("block") == interval_index(position, block_size)
    )
    return primary_rows.select(*TICK_COLUMNS, "nearby")


def _neighbour_prices(window: WindowSpec, reach: int) -> Column:
    offsets = (offset for offset in range(-reach, reach + 1) if offset)
    return array(*(lag("price", offset).over(window) for offset in offsets)).alias(
        "nearby"
    )
