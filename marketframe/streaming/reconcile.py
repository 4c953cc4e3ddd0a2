"""Reconcile the ticks sent by the publisher with those received by a listener."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, lit, struct

from marketframe.functions.dates import epoch_hour, epoch_ms_to_timestamp
from marketframe.functions.numeric import finite_or_null
from marketframe.operators.ticks import TICK_COLUMNS, trade_epoch_ms
from marketframe.scratch import materialize
from marketframe.sources.table import Table
from marketframe.streaming.answers import collect_session_dates
from marketframe.streaming.archive import archive_new_ticks, archive_table
from marketframe.streaming.messages import decode_ticks, explode_updates
from marketframe.streaming.outputs import Destination, LiveResult

JOIN_KEYS = ("tick_time", "ticker", "price")
COUNT_AGGREGATIONS = {
    "n_published": "sum(n_published)",
    "n_received": "sum(n_received)",
}


def reconcile_feed(
    ticks: DataFrame, messages: DataFrame, destination: Destination
) -> LiveResult:
    """Maintain in `differences` the (time, ticker, price) keys whose counts differ between streams.

    Either stream may lag indefinitely, so counts for all keys are stored in a table rather than in
    stream-stream join state. Each batch reads and updates only the hourly partitions it affects.
    Published ticks are counted only once the listener has received a message for their session.
    """
    hour_partition = coalesce(
        epoch_hour(col("tick_time")).cast("string"), lit("untimed")
    )
    archive = archive_table(destination)
    sessions_table = destination.table("heard")
    counts_table = destination.table("counts", hour_partition, COUNT_AGGREGATIONS)
    differences_table = destination.table("differences", hour_partition)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if differences_table.holds(batch_id):
            return
        batch_messages = batch_df.filter("msg_id IS NOT NULL").select(messages.columns)
        new_ticks = archive_new_ticks(
            archive, batch_df.filter("msg_id IS NULL").select(*TICK_COLUMNS), batch_id
        )
        seen_sessions, new_sessions = _record_sessions(
            sessions_table, batch_messages, batch_id
        )
        published = new_ticks.filter(col("session_date").isin(list(seen_sessions)))
        counts_table.append(
            _build_tick_counts(
                published.union(archive.read(new_sessions)), batch_messages
            ),
            batch_id,
        )

        batch_counts = counts_table.read_last_write()
        affected_hours = batch_counts.agg(collect_set(hour_partition)).first()[0]
        changes = materialize(
            _null_safe_join(
                counts_table.read(affected_hours), batch_counts, "left_semi"
            )
        )
        differences_table.merge(changes, _upsert_mismatches, batch_id)

    combined_stream = ticks.unionByName(messages, allowMissingColumns=True)
    return destination.each_batch("differences", combined_stream, process_batch)


def _record_sessions(
    sessions_table: Table, messages: DataFrame, batch_id: int
) -> tuple[set, set]:
    """Record the batch's sessions and return the (previously seen, new) sets. Safe to retry."""
    sessions = messages.select("session_date").distinct()
    sessions_table.append(
        (
            sessions.subtract(sessions_table.read())
            if sessions_table.exists()
            else sessions
        ),
        batch_id,
    )
    new_sessions = collect_session_dates(sessions_table.read_last_write())
    return collect_session_dates(sessions_table.read()) - new_sessions, new_sessions


def _build_tick_counts(published: DataFrame, messages: DataFrame) -> DataFrame:
    zero, one = lit(0), lit(1)
    sent = published.select(
        epoch_ms_to_timestamp(trade_epoch_ms()),
        "sym",
        finite_or_null("price"),
        one,
        zero,
    )
    decoded = decode_ticks(explode_updates(messages))
    received = decoded.select("tick_time", "ticker", finite_or_null("price"), zero, one)
    return sent.union(received).toDF(*JOIN_KEYS, *COUNT_AGGREGATIONS)


def _upsert_mismatches(saved: DataFrame, changes: DataFrame) -> DataFrame:
    return _null_safe_join(saved, changes, "left_anti").union(
        changes.filter("n_published != n_received")
    )


def _null_safe_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    # Wrap the join keys in a struct, where nulls compare as equal.
    right_keys = right.select(struct(*JOIN_KEYS).alias("key"))
    return (
        left.withColumn("key", struct(*JOIN_KEYS))
        .join(right_keys, "key", how)
        .drop("key")
    )
