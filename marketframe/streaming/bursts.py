"""Sessionize each symbol's trades into bursts separated by inactivity gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from marketframe.functions.dates import (
    MINUTE_MS,
    epoch_hour,
    floor_to_interval,
    epoch_ms_to_timestamp,
)
from marketframe.functions.windows import preceding_rows, up_to_now
from marketframe.operators.joins import lookup_join
from marketframe.operators.ticks import trade_epoch_ms, valid_ticks
from marketframe.scratch import materialize
from marketframe.sources.table import Table
from marketframe.streaming.archive import archive_new_ticks, archive_table
from marketframe.streaming.outputs import Destination, LiveResult


def trading_bursts(
    ticks: DataFrame, destination: Destination, silence_minutes: int = 5
) -> LiveResult:
    """Maintain the `bursts` table: runs of trades with no gap longer than `silence_minutes`.

    Such a gap cannot fit inside a time bucket of that length, so each batch is first aggregated to
    one partial burst per symbol and bucket. These are merged with adjacent stored bursts, and only
    the hourly partitions in which those bursts end are rewritten.
    """
    archive = archive_table(destination)
    bursts_table = destination.table("bursts", epoch_hour(col("burst_end")))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if bursts_table.holds(batch_id):
            return
        partial_df = materialize(
            _build_partial_bursts(
                archive_new_ticks(archive, batch_df, batch_id), silence_minutes
            )
        )
        adjacent_df = _find_adjacent_bursts(bursts_table, partial_df, silence_minutes)
        merged_df = _merge_bursts(partial_df.unionByName(adjacent_df), silence_minutes)
        changes = merged_df.withColumn("is_new", lit(True))
        changes = changes.unionByName(adjacent_df, allowMissingColumns=True)
        bursts_table.merge(materialize(changes), _apply_burst_changes, batch_id)

    return destination.each_batch("bursts", valid_ticks(ticks), process_batch)


def _build_partial_bursts(ticks: DataFrame, gap_minutes: int) -> DataFrame:
    buckets = ticks.groupBy(
        "sym",
        floor_to_interval(trade_epoch_ms(), gap_minutes * MINUTE_MS).alias("slot"),
    )
    return buckets.agg(
        epoch_ms_to_timestamp(F.min(trade_epoch_ms())).alias("burst_start"),
        epoch_ms_to_timestamp(F.max(trade_epoch_ms())).alias("burst_end"),
        count("*").alias("n_ticks"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
    ).drop("slot")


def _find_adjacent_bursts(
    bursts_table: Table, partial_df: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return stored bursts within `gap_minutes` of the time range of their symbol's partial bursts."""
    max_gap = expr(f"INTERVAL {gap_minutes} MINUTES")
    bounds_df = partial_df.groupBy("sym").agg(
        (F.min("burst_start") - max_gap).alias("reach_start"),
        (F.max("burst_end") + max_gap).alias("reach_end"),
    )
    if not bursts_table.exists() or partial_df.isEmpty():
        return partial_df.limit(0)
    first_hour = bounds_df.agg(epoch_hour(F.min("reach_start"))).first()[0]
    recent_df = bursts_table.read(
        hour for hour in bursts_table.partitions() if int(hour) >= first_hour
    )
    overlaps_bounds = "burst_end >= reach_start AND burst_start <= reach_end"
    return (
        lookup_join(recent_df, bounds_df, ["sym"])
        .filter(overlaps_bounds)
        .select(partial_df.columns)
    )


def _merge_bursts(partial_df: DataFrame, gap_minutes: int) -> DataFrame:
    window = Window.partitionBy("sym").orderBy("burst_start", "burst_end")
    previous_end = F.max("burst_end").over(preceding_rows(window))
    starts_new_burst = col("burst_start") > previous_end + expr(
        f"INTERVAL {gap_minutes} MINUTES"
    )
    return (
        partial_df.withColumn("is_first", starts_new_burst)
        .withColumn("burst", count_if("is_first").over(up_to_now(window)))
        .groupBy("sym", "burst")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("n_ticks").alias("n_ticks"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
        )
        .drop("burst")
    )


def _apply_burst_changes(saved: DataFrame, changes: DataFrame) -> DataFrame:
    unchanged_df = saved.join(changes, ["sym", "burst_start"], "left_anti").drop(
        "is_new"
    )
    return unchanged_df.unionByName(changes.filter("is_new").drop("is_new"))
