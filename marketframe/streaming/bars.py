"""Streaming aggregation of bars, stored in each job's `bars` table, and moving averages.

Alongside its prices, a stored bar has the state needed to merge it with more rows in any order:
its first and last trades, or sums and counts. A late row therefore updates the bar it belongs to,
and high-volume symbols are partially aggregated in each task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    max_by,
    replace,
    struct,
    trunc,
)

from marketframe.columns import KEY_COLUMNS, PRICE_COLUMNS
from marketframe.functions.dates import (
    MINUTE_MS,
    floor_to_interval,
    epoch_ms_to_timestamp,
)
from marketframe.operators.bars import has_price, normalize_bars
from marketframe.operators.ticks import (
    regular_ticks,
    trade_sort_key,
    trade_sort_key_sql,
    trade_epoch_ms,
    valid_ticks,
)
from marketframe.sources.bar_archive import BarArchive
from marketframe.sources.snapshots import fingerprint
from marketframe.sources.table import empty_df
from marketframe.streaming.archive import archive_new_ticks, archive_table
from marketframe.streaming.outputs import Destination, LiveResult

STATE_COLUMNS = ("first", "last", "price_total")


def minute_bars(
    ticks: DataFrame, destination: Destination, minutes: int = 1
) -> LiveResult:
    """Maintain OHLC bars for each symbol and interval with a trade, including extended hours."""
    start = epoch_ms_to_timestamp(
        floor_to_interval(trade_epoch_ms(), minutes * MINUTE_MS)
    ).alias("minute_start")
    day = col("minute_start").cast("date")
    result = _trade_bars(ticks, destination, [col("sym"), start], PRICE_COLUMNS, day)
    return result.view(lambda bars: bars.drop(*STATE_COLUMNS))


def daily_bars(ticks: DataFrame, destination: Destination) -> LiveResult:
    """Maintain a regular-hours bar per symbol and session, in the raw historical bar schema."""
    bar_date = replace(col("session_date").cast("string"), lit("-"))
    keys = [col("sym").alias("ticker"), bar_date.alias("bar_date")]
    price_cols = [f"px_{name}" for name in PRICE_COLUMNS]
    result = _trade_bars(
        regular_ticks(ticks), destination, keys, price_cols, col("bar_date")
    )
    return result.view(lambda bars: bars.drop(*STATE_COLUMNS))


def moving_average(
    ticks: DataFrame, destination: Destination, minutes: int = 15, step_minutes: int = 5
) -> LiveResult:
    """Maintain each symbol's moving average and the last price's relative deviation in `averages`.

    Each batch is pre-aggregated to one row per symbol and step, which is then exploded into every
    sliding window that contains it.
    """
    if minutes % step_minutes:
        raise ValueError("the interval must be a whole number of steps")
    archive = archive_table(destination)
    step_ms = step_minutes * MINUTE_MS
    offsets = lit(list(range(0, minutes * MINUTE_MS, step_ms)))

    def build_window_partials(batch_df: DataFrame, batch_id: int) -> DataFrame:
        new_ticks = archive_new_ticks(archive, batch_df, batch_id)
        last_trade_cols = (
            max_by(name, trade_sort_key()).alias(name) for name in ("tick_id", "price")
        )
        steps_df = new_ticks.groupBy(
            "sym", floor_to_interval(trade_epoch_ms(), step_ms).alias("step")
        ).agg(
            count("*").alias("n_ticks"),
            F.sum("price").alias("price_total"),
            struct(F.max(trade_epoch_ms()).alias("at_ms"), *last_trade_cols).alias(
                "last"
            ),
        )
        start = epoch_ms_to_timestamp(col("step") - col("offset")).alias(
            "interval_start"
        )
        # A symbol has few steps per day. Repartition first to avoid shuffling the exploded rows.
        exploded_df = steps_df.repartition("sym").withColumn("offset", explode(offsets))
        return exploded_df.select("sym", start, "n_ticks", "price_total", "last")

    mean_sql = "sum(price_total) / sum(n_ticks)"
    deviation_sql = f"try_divide(max(last).price, {mean_sql}) - 1"
    aggregates = {
        "n_ticks": "sum(n_ticks)",
        "mov_avg": mean_sql,
        "px_last": "max(last).price",
        "px_last_to_mov_avg": f"if(abs({deviation_sql}) < 1e-10, 0, {deviation_sql})",
        "price_total": "sum(price_total)",
        "last": "max(last)",
    }
    day = col("interval_start").cast("date")
    result = destination.accumulate(
        "averages", valid_ticks(ticks), build_window_partials, aggregates, day
    )
    return result.view(lambda averages: averages.drop(*STATE_COLUMNS))


def upsert_bars(raw: DataFrame, destination: Destination) -> LiveResult:
    """Maintain mean prices per ticker and date over all rows; invalid dates go to `quarantine`."""
    quarantine = destination.table("quarantine")
    initial_state = {"n_rows": lit(1), "last_received_on": col("received_on")}
    aggregates = {"n_rows": "sum(n_rows)", "last_received_on": "max(last_received_on)"}
    for price_col in PRICE_COLUMNS:
        sum_col = f"{price_col}_total"
        count_col = f"n_{price_col}"
        initial_state |= {
            sum_col: col(price_col),
            count_col: col(price_col).isNotNull().cast("int"),
        }
        aggregates |= {sum_col: f"sum({sum_col})", count_col: f"sum({count_col})"}
        aggregates[price_col] = f"try_divide(sum({sum_col}), sum({count_col}))"

    def prepare_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        quarantine.append(batch_df.filter(col("date").isNull()), batch_id)
        valid_df = batch_df.filter(col("date").isNotNull() & has_price())
        return valid_df.withColumns(initial_state).select(*KEY_COLUMNS, *aggregates)

    normalized_df = normalize_bars(raw, keep=["received_on"])
    result = destination.accumulate(
        "bars", normalized_df, prepare_batch, aggregates, trunc("date", "quarter")
    )
    return result.view(
        lambda bars: bars.select(
            *KEY_COLUMNS, *PRICE_COLUMNS, "n_rows", "last_received_on"
        )
    )


def file_bars(
    raw: DataFrame, destination: Destination, path: str | None = None
) -> LiveResult:
    """Write each batch of raw bars to a `BarArchive` as a delivery; the result is its inventory.

    The archive is stored at `path`, which defaults to `archive` in the job's directory.
    """
    archive = BarArchive(destination.spark, path or f"{destination.folder}/archive")
    stream_name = fingerprint({"folder": destination.folder})

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        archive.file(f"{stream_name}-{batch_id}", batch_df)

    def read_inventory() -> DataFrame:
        if not (archive.deliveries() or destination.trigger):
            process_batch(empty_df(destination.spark, raw.schema), -1)
        return archive.inventory()

    return LiveResult(
        destination.each_batch("archive", raw, process_batch).queries, read_inventory
    )


def _trade_bars(
    ticks: DataFrame,
    destination: Destination,
    keys: Sequence[Column],
    price_cols: Sequence[str],
    partition: Column,
) -> LiveResult:
    """Aggregate valid, deduplicated ticks into a bar per key. `price_cols` names the OHLC columns."""
    archive = archive_table(destination)
    trade_position = struct(trade_epoch_ms().alias("at_ms"), "tick_id")

    def build_single_tick_bars(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return archive_new_ticks(archive, batch_df, batch_id).select(
            *keys,
            *(col("price").alias(name) for name in (*price_cols, "price_total")),
            *(trade_position.alias(name) for name in ("first", "last")),
            lit(1).alias("n_ticks"),
        )

    open_col, high_col, low_col, close_col = price_cols
    first_key, last_key = (
        trade_sort_key_sql(f"{name}.at_ms", f"{name}.tick_id")
        for name in ("first", "last")
    )
    aggregates = {
        open_col: f"min_by({open_col}, {first_key})",
        high_col: f"max({high_col})",
        low_col: f"min({low_col})",
        close_col: f"max_by({close_col}, {last_key})",
        "n_ticks": "sum(n_ticks)",
        "first": f"struct(min(first.at_ms) AS at_ms, min_by(first.tick_id, {first_key}) AS tick_id)",
        "last": f"struct(max(last.at_ms) AS at_ms, max_by(last.tick_id, {last_key}) AS tick_id)",
        "price_total": "sum(price_total)",
    }
    return destination.accumulate(
        "bars", valid_ticks(ticks), build_single_tick_bars, aggregates, partition
    )
