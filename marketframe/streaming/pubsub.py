"""Publish ticks to subscribers according to their symbol subscriptions."""

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    lit,
    trim,
    upper,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from marketframe.operators.joins import fits_broadcast, lookup_join, split_join
from marketframe.operators.ticks import unique_ticks
from marketframe.scratch import materialize
from marketframe.sources.changing import Changing
from marketframe.sources.files import FilePath
from marketframe.streaming.mailboxes import (
    DeliveryLog,
    BatchRange,
    is_last_batch_in_range,
)
from marketframe.streaming.outputs import (
    BatchHandler,
    BackgroundTask,
    Destination,
    LiveResult,
)
from marketframe.streaming.trade_log import APPEND_TABLE, TradeLog

TRADE_TABLE = "trade"
ALL_SYMBOLS = "*"
SUBSCRIBER_ID_FIELD = StructField("subscriber_id", LongType())


def filter_by_symbols(
    trades: DataFrame, symbols: Sequence[str] | None, symbol_col: str = "sym"
) -> DataFrame:
    """Filter trades to exact matches on `symbols`, or return all trades if it is None."""
    return (
        trades
        if symbols is None
        else trades.filter(col(symbol_col).isin(list(symbols)))
    )


def build_routes(subscriptions: DataFrame) -> DataFrame:
    """Return the distinct topics per `subscriber_id`. A wildcard replaces any explicit symbols."""
    trade_subscriptions = subscriptions.filter(col("table_name") == TRADE_TABLE)
    routes = (
        trade_subscriptions.select("subscriber_id", col("sym").alias("topic"))
        .dropna()
        .distinct()
    )
    wildcard_routes = routes.filter(col("topic") == ALL_SYMBOLS)
    return routes.join(wildcard_routes, "subscriber_id", "left_anti").unionByName(
        wildcard_routes
    )


def count_deliveries_by_route(
    trades: DataFrame, routes: DataFrame, symbol_col: str = "sym"
) -> DataFrame:
    """Return the routes that match at least one trade, with the match count as `n_deliveries`."""
    topic_counts = trades.select(_explode_topics(symbol_col)).groupBy("topic").count()
    return lookup_join(routes, topic_counts.toDF("topic", "n_deliveries"), ["topic"])


def fan_out(trades: DataFrame, routes: DataFrame, symbol_col: str = "sym") -> DataFrame:
    """Return one row per trade and matching subscriber.

    If the routes can be broadcast, each trade is exploded into its symbol and wildcard topics and
    joined once. Otherwise that would shuffle both copies, so the few wildcard routes are joined
    separately.
    """
    routes = materialize(routes.select("subscriber_id", "topic"))
    output_columns = ["subscriber_id", *trades.columns]
    if fits_broadcast(routes):
        keyed_trades = trades.select("*", _explode_topics(symbol_col))
        return keyed_trades.join(broadcast(routes), "topic").select(output_columns)
    is_wildcard = col("topic") == ALL_SYMBOLS
    symbol_routes = routes.filter(~is_wildcard).withColumnRenamed("topic", symbol_col)
    keyed_trades = trades.withColumn("topic", lit(ALL_SYMBOLS))
    wildcard_matches = lookup_join(keyed_trades, routes.filter(is_wildcard), ["topic"])
    return (
        split_join(trades, symbol_routes, [symbol_col])
        .select(output_columns)
        .union(wildcard_matches.select(output_columns))
    )


def unserved_subscriptions(subscriptions: DataFrame, trade_log: DataFrame) -> DataFrame:
    """Return the distinct subscriptions that match no logged trade, each with a `reason`.

    A symbol is "misspelt" if it would match after trimming and uppercasing.
    """
    traded_symbols = materialize(trade_log.select("sym").distinct())
    candidates = subscriptions.distinct().withColumn("tidied", upper(trim("sym")))
    for join_key in ("sym", "tidied"):
        traded_flags = traded_symbols.toDF(join_key).withColumn(
            f"{join_key}_trades", lit(True)
        )
        candidates = lookup_join(candidates, traded_flags, [join_key], "left")
    reason = (
        when(~col("table_name").eqNullSafe(TRADE_TABLE), "unknown_table")
        .when(col("sym").isNull(), "no_symbol")
        .when(col("sym_trades") | (col("sym") == ALL_SYMBOLS), None)
        .when(col("tidied_trades"), "misspelt")
        .otherwise("never_traded")
    )
    classified = candidates.select(
        "subscriber_id", "table_name", "sym", reason.alias("reason")
    )
    return classified.filter(col("reason").isNotNull())


def append_trades(
    trades: DataFrame, destination: Destination, echo: bool = False
) -> LiveResult:
    """Append trades to the job's `TradeLog` without deduplication, partitioned by session."""
    trade_log = TradeLog(destination.spark, destination.folder, trades.schema)
    result = LiveResult(
        destination.append(APPEND_TABLE, trades, ["session_date"]).queries,
        trade_log.read,
    )
    return result.alongside(destination.echo(trades)) if echo else result


def read_trade_log(
    spark: SparkSession, folder: str, sessions: Iterable[dt.date | str] | None = None
) -> DataFrame:
    """Read a job's trade log. If `sessions` is given, scan only those sessions' files."""
    return TradeLog(spark, folder).read(sessions)


def replay(logged_ticks: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Deduplicate logged ticks and fan them out to current subscribers, ignoring past deliveries."""
    return fan_out(unique_ticks(logged_ticks), build_routes(subscriptions))


def deliver(
    trades: DataFrame,
    subscriptions: Changing,
    destination: Destination,
    symbol_col: str = "sym",
    then: BatchHandler | None = None,
) -> LiveResult:
    """Fan trades out to the job's delivery log, compacting closed batches in the background.

    Each batch is routed using the subscriptions as of its first attempt and committed atomically.
    Its deliveries are passed to the `then` callback, which may see them again after a restart.
    """
    delivery_log = open_delivery_log(destination.spark, destination.folder)
    delivery_log.create(StructType([SUBSCRIBER_ID_FIELD, *trades.schema]))
    compaction = BackgroundTask(delivery_log.merge_closed)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if delivery_log.holds(batch_id + 1):
            raise RuntimeError(
                f"{delivery_log.path} is ahead of its stream; is its checkpoint lost?"
            )
        if not delivery_log.holds(batch_id):
            routes = _get_or_create_route_snapshot(subscriptions, destination, batch_id)
            matched_routes = materialize(
                count_deliveries_by_route(batch_df, routes, symbol_col)
            )
            n_deliveries = matched_routes.agg(F.sum("n_deliveries")).first()[0] or 0
            delivery_log.append(
                batch_id, fan_out(batch_df, matched_routes, symbol_col), n_deliveries
            )
        if is_last_batch_in_range(batch_id):
            compaction.request()
        if then is not None:
            then(delivery_log.scan([BatchRange(batch_id)]).drop("batch"), batch_id)

    result = destination.each_batch("deliveries", trades, process_batch)
    return LiveResult(
        [*result.queries, compaction], lambda: delivery_log.read().drop("batch")
    )


def publish(
    trades: DataFrame,
    subscriptions: Changing,
    destination: Destination,
    echo: Sequence[int] = (),
) -> LiveResult:
    """Log every trade, subscribed to or not, and deliver it. The result contains all deliveries.

    Deliveries to the subscriber IDs in `echo` are also printed.
    """

    def show_deliveries(delivered: DataFrame, batch_id: int) -> None:
        for subscriber_id in echo:
            delivered.filter(col("subscriber_id") == subscriber_id).show(truncate=False)

    deliveries = deliver(
        trades, subscriptions, destination, then=show_deliveries if echo else None
    )
    return deliveries.alongside(append_trades(trades, destination))


def open_delivery_log(spark: SparkSession, folder: str) -> DeliveryLog:
    """Return the delivery log in a job's folder, which an `Inbox` consumes from."""
    return DeliveryLog(spark, f"{folder}/deliveries")


def read_deliveries(spark: SparkSession, folder: str, subscriber_id: int) -> DataFrame:
    """Read one subscriber's deliveries from a job's folder without scanning other mailboxes."""
    return open_delivery_log(spark, folder).read(subscriber_id).drop("batch")


def superseded_paths(spark: SparkSession, folder: str) -> list[str]:
    """List obsolete paths: already compacted batches and trades, and route pins kept for retries."""
    delivery_log = open_delivery_log(spark, folder)
    pin_dir = f"{folder}/routes/batches"
    end_batch_id = delivery_log.end()
    pinned_ids = (
        int(name.removesuffix(".txt"))
        for name in FilePath(spark, pin_dir).children("*.txt")
    )
    obsolete_pins = [
        f"{pin_dir}/{batch_id}.txt"
        for batch_id in sorted(pinned_ids)
        if batch_id < end_batch_id
    ]
    return [
        *delivery_log.superseded_folders(),
        *obsolete_pins,
        *TradeLog(spark, folder).superseded_files(),
    ]


def summarize_deliveries(
    deliveries: DataFrame, group_col: str = "session_date"
) -> DataFrame:
    """Return tick and symbol counts and the tick ID range per subscriber and `group_col`."""
    return deliveries.groupBy("subscriber_id", group_col).agg(
        count("tick_id").alias("n_ticks"),
        count_distinct("sym").alias("n_symbols"),
        F.min("tick_id").alias("first_tick_id"),
        F.max("tick_id").alias("last_tick_id"),
    )


def _get_or_create_route_snapshot(
    subscriptions: Changing, destination: Destination, batch_id: int
) -> DataFrame:
    """Return the routes as of the batch's first attempt. Each version is built and saved once."""
    pin_file = FilePath(
        destination.spark, f"{destination.folder}/routes/batches/{batch_id}.txt"
    )
    if not pin_file.exists():
        version = subscriptions.version()
        routes_table = destination.table(f"routes/{version}")
        if not routes_table.exists():
            routes_table.overwrite(build_routes(subscriptions.read()))
        pin_file.publish_text(version)
    return destination.table(f"routes/{pin_file.read_text()}").read()


def _explode_topics(symbol_col: str) -> Column:
    return explode(array_distinct(array(symbol_col, lit(ALL_SYMBOLS)))).alias("topic")
