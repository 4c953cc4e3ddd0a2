"""Deduplicated tick archive, partitioned by session. Other jobs also use it to detect replays."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr

from marketframe.sources.table import Table
from marketframe.streaming.outputs import Destination, LiveResult

ID_RANGES = 64
TRADE_ORDER = ("session_date", "time_ms", "tick_id")


def archive_table(destination: Destination) -> Table:
    """Return the job's archive table. `read([date])` reads only that session's partition."""
    return destination.table("archive", col("session_date"))


def archive_new_ticks(archive: Table, batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Archive and return the ticks not seen in earlier batches. A retry returns the same ticks.

    Ticks are range-partitioned by trade time for deduplication. Each file then holds consecutive
    trades, so the task that reads it can pre-aggregate them into near-final bars before a shuffle.
    """
    if not archive.holds(batch_id):
        new_ticks = batch_df
        if archive.exists():
            new_ticks = new_ticks.join(
                read_dedup_candidates(archive, batch_df), "tick_id", "left_anti"
            )
        deduped_df = new_ticks.repartitionByRange(*TRADE_ORDER).dropDuplicates(
            [*TRADE_ORDER, "sym"]
        )
        archive.append(deduped_df, batch_id)
    return archive.read_last_write()


def read_dedup_candidates(archive: Table, batch_df: DataFrame) -> DataFrame:
    """Read the archived ticks that the batch could duplicate.

    Replays are exact copies, so only the batch's sessions are read. Tick IDs increase with arrival
    order, so a few ID ranges cover the batch and Parquet statistics skip the files outside them.
    A replay of old ticks gets its own range, so the ticks archived after them are not read.
    """
    min_id, max_id = batch_df.agg(F.min("tick_id"), F.max("tick_id")).first()
    if min_id is None:
        return archive.read([])
    id_bucket = expr(f"tick_id div {(max_id - min_id) // ID_RANGES + 1}")
    id_ranges_df = batch_df.groupBy(id_bucket).agg(
        F.min("tick_id").alias("first"),
        F.max("tick_id").alias("last"),
        collect_set("session_date").alias("sessions"),
    )
    id_ranges = id_ranges_df.collect()
    predicates = (
        col("tick_id").between(id_range.first, id_range.last) for id_range in id_ranges
    )
    sessions = {session for id_range in id_ranges for session in id_range.sessions}
    return archive.read(sessions).filter(reduce(operator.or_, predicates))


def archive_ticks(ticks: DataFrame, destination: Destination) -> LiveResult:
    """Archive each tick unchanged and exactly once, however late it or its duplicates arrive."""
    archive = archive_table(destination)
    return destination.each_batch(
        "archive", ticks, lambda df, batch_id: archive_new_ticks(archive, df, batch_id)
    )
