"""Validate raw feed messages, explode their tick batches and decode the ticks."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    posexplode,
    try_validate_utf8,
    when,
    zeroifnull,
)

from marketframe.functions.dates import epoch_ms_to_timestamp
from marketframe.operators.joins import lookup_join
from marketframe.operators.ticks import trade_epoch_ms
from marketframe.sources.changing import Changing
from marketframe.streaming.answers import ResultTable, collect_session_dates
from marketframe.streaming.outputs import Destination, LiveResult
from marketframe.streaming.pubsub import deliver, filter_by_symbols

log = logging.getLogger(__name__)

# An update is an asynchronous message of three items: this tag, a table name and a batch of ticks.
UPDATE_TAG = "upd"
UPDATE_ITEMS = 3
EXPECTED_TYPE = "ASYNC"
SUBSCRIBER_SESSION_KEYS = ("subscriber_id", "session_date")
RELAY_AGGREGATIONS = {
    "n_ticks": "sum(n_ticks)",
    "n_messages": "sum(n_messages)",
    "last_tick_time": "max(last_tick_time)",
}


def rejection_reason() -> Column:
    """Return the reason a message is rejected, or null if it is a valid update."""
    return when(~col("item_count").eqNullSafe(UPDATE_ITEMS), "wrong_shape").when(
        ~col("tag").eqNullSafe(UPDATE_TAG), "other_tag"
    )


def is_unexpected() -> Column:
    """Flag non-asynchronous messages. They trigger a warning but are still processed."""
    return ~col("msg_type").eqNullSafe(EXPECTED_TYPE)


def explode_updates(messages: DataFrame) -> DataFrame:
    """Explode valid updates into one row per `tick`, with its index `pos` in the message."""
    updates = messages.filter(rejection_reason().isNull())
    return updates.select(
        "msg_id", "session_date", posexplode("ticks").alias("pos", "tick")
    )


def decode_ticks(exploded_ticks: DataFrame) -> DataFrame:
    """Decode each tick's timestamp and symbol, recording any validation error in `problem`."""
    ticker = try_validate_utf8(col("sym").cast("string"))
    validation_error = (
        when(col("tick").isNull(), "null_tick")
        .when(col("time_ms").isNull(), "no_time")
        .when(col("sym").isNull(), "no_symbol")
        .when(ticker.isNull(), "bad_encoding")
    )
    return exploded_ticks.select("*", "tick.*").select(
        "msg_id",
        "pos",
        epoch_ms_to_timestamp(trade_epoch_ms()).alias("tick_time"),
        ticker.alias("ticker"),
        "price",
        validation_error.alias("problem"),
        "session_date",
    )


def listen(
    messages: DataFrame,
    symbols: Sequence[str] | None,
    destination: Destination,
    echo: bool = False,
) -> LiveResult:
    """Append decoded ticks for the given symbols to `ticks`, and report anomalous messages."""
    filtered = filter_by_symbols(
        decode_ticks(explode_updates(messages)), symbols, "ticker"
    )
    ticks = filtered.filter(col("ticker").isNotNull()).drop("problem", "session_date")
    log.info(
        "subscribed to %s; tick schema: %s",
        symbols or "all",
        ticks.schema.simpleString(),
    )
    listener = destination.append("ticks", ticks).alongside(
        report_notices(messages, destination)
    )
    return listener.alongside(destination.echo(ticks)) if echo else listener


def report_notices(messages: DataFrame, destination: Destination) -> LiveResult:
    """Write error replies and skipped or unexpected messages to `notices`; log counts per batch."""
    notices = messages.select(
        "msg_id",
        "session_date",
        is_unexpected().alias("is_unexpected"),
        rejection_reason().alias("skipped_as"),
        "error_text",
    ).filter("is_unexpected OR skipped_as IS NOT NULL OR error_text IS NOT NULL")
    table = destination.table("notices", col("session_date"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(batch_df, batch_id)
        count_exprs = [
            count_if("is_unexpected"),
            count("error_text"),
            count("skipped_as"),
        ]
        counts = table.read_last_write().agg(*count_exprs).first()
        if any(counts):
            template = "%d messages were not ASYNC, %d were error replies, %d were skipped; see %s"
            log.warning(template, *counts, table.path)

    return destination.each_batch("notices", notices, process_batch)


def decode_feed(messages: DataFrame, destination: Destination) -> LiveResult:
    """Append all ticks, valid or not, to `decoded`, and rejected messages to `quarantine`."""
    decoded = decode_ticks(explode_updates(messages))
    rejected = messages.withColumn("reason", rejection_reason()).filter(
        col("reason").isNotNull()
    )
    result = destination.append("decoded", decoded, partition_by=["session_date"])
    return result.alongside(destination.append("quarantine", rejected))


def decode_valid_ticks(messages: DataFrame) -> DataFrame:
    """Return the decoded ticks that have a timestamp and a valid symbol."""
    return (
        decode_ticks(explode_updates(messages))
        .filter(col("problem").isNull())
        .drop("problem")
    )


def relay(
    messages: DataFrame, subscriptions: Changing, destination: Destination
) -> LiveResult:
    """Deliver valid ticks and maintain delivery counts per subscriber and session in `summary`.

    A message belongs to exactly one batch, so message counts are additive. Distinct symbol counts
    are not, so `tallies` stores one row per symbol, from which each batch re-aggregates the
    subscribers and sessions it affects.
    """
    counts_table = destination.table("tallies", col("session_date"), RELAY_AGGREGATIONS)
    summary = ResultTable(
        destination, "summary", SUBSCRIBER_SESSION_KEYS, "session_date"
    )

    def update_summary(delivered: DataFrame, batch_id: int) -> None:
        counts_table.append(_count_deliveries(delivered), batch_id)
        affected_keys = (
            counts_table.read_last_write()
            .filter("ticker IS NULL")
            .select(*SUBSCRIBER_SESSION_KEYS)
        )
        counts = counts_table.read(collect_session_dates(affected_keys))
        summary.commit(
            _aggregate_delivery_counts(
                lookup_join(counts, affected_keys, SUBSCRIBER_SESSION_KEYS)
            ),
            batch_id,
        )

    def read_summary() -> DataFrame:
        if summary.table.exists():
            return summary.table.read().drop("revision")
        return _aggregate_delivery_counts(_count_deliveries(deliveries.read().limit(0)))

    deliveries = deliver(
        decode_valid_ticks(messages),
        subscriptions,
        destination,
        "ticker",
        update_summary,
    )
    return LiveResult(deliveries.queries, read_summary)


def audit(messages: DataFrame, destination: Destination) -> LiveResult:
    """Maintain running message counts per session and outcome in `audit`."""
    n_ticks = zeroifnull(array_size("ticks")).cast("long")
    outcome = coalesce(
        rejection_reason(), when(n_ticks == 0, "empty").otherwise("accepted")
    )
    counters = {
        "n_messages": lit(1),
        "n_not_async": is_unexpected().cast("int"),
        "n_errors": isnotnull("error_text").cast("int"),
        "n_ticks": n_ticks,
    }
    aggregations = {name: f"sum({name})" for name in counters} | {
        "largest_batch": "max(largest_batch)"
    }
    with_metrics = messages.withColumns(
        counters | {"outcome": outcome, "largest_batch": n_ticks}
    )
    counts = with_metrics.select("session_date", "outcome", *aggregations)
    return destination.accumulate(
        "audit", counts, lambda batch_df, _: batch_df, aggregations
    )


def _count_deliveries(delivered: DataFrame) -> DataFrame:
    """Count ticks per subscriber, session and `ticker`; message counts go in a null-ticker row."""
    tick_counts = delivered.groupBy(*SUBSCRIBER_SESSION_KEYS, "ticker").agg(
        count("*").alias("n_ticks"), F.max("tick_time").alias("last_tick_time")
    )
    n_messages = count_distinct("msg_id").alias("n_messages")
    message_counts = delivered.groupBy(*SUBSCRIBER_SESSION_KEYS).agg(n_messages)
    return tick_counts.unionByName(message_counts, allowMissingColumns=True)


def _aggregate_delivery_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*SUBSCRIBER_SESSION_KEYS).agg(
        F.sum("n_ticks").alias("n_ticks"),
        F.sum("n_messages").alias("n_messages"),
        count("ticker").alias("n_symbols"),
        F.max("last_tick_time").alias("last_tick_time"),
    )
