"""Track the latest trade per symbol and use it to compute account values and profits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from marketframe.functions.dates import date_array, epoch_ms_to_timestamp
from marketframe.operators.accounts import positions_with_valid_shares
from marketframe.operators.joins import lookup_join
from marketframe.operators.ticks import (
    SYMBOL_SESSION_KEYS,
    trade_sort_key_sql,
    trade_epoch_ms,
    valid_ticks,
)
from marketframe.operators.versions import closes_known_before, pack_versions
from marketframe.scratch import materialize
from marketframe.sources.changing import (
    Changing,
    CachedTable,
    SessionLookupCache,
    Sessions,
)
from marketframe.sources.table import DEFAULT_PARTITION
from marketframe.streaming.answers import (
    ResultTable,
    in_sessions,
    collect_session_dates,
)
from marketframe.streaming.outputs import Destination, LiveResult

ACCOUNT_SESSION_KEYS = ("account_id", "session_date")
TICK_MS_SQL = (
    "(tick_time - TIMESTAMP_NTZ '1970-01-01 00:00:00') div INTERVAL '0.001' SECOND"
)
TRADE_RANK_SQL = trade_sort_key_sql(TICK_MS_SQL, "tick_id")
# Taking a maximum is idempotent, so replayed ticks need no deduplication here.
LAST_TRADE_AGGREGATIONS = {
    "tick_id": f"max_by(tick_id, {TRADE_RANK_SQL})",
    "tick_time": "max(tick_time)",
    "price": f"max_by(price, {TRADE_RANK_SQL})",
}


def last_prices(ticks: DataFrame, destination: Destination) -> LiveResult:
    """Maintain each symbol's latest trade in `prices`, by event time rather than arrival order."""
    trades = _trades(ticks).drop("session_date")
    return destination.accumulate(
        "prices", trades, lambda batch_df, _: batch_df, LAST_TRADE_AGGREGATIONS
    )


def account_values(
    ticks: DataFrame, positions: Changing, destination: Destination
) -> LiveResult:
    """Maintain each account's long and short market value at the latest prices in `accounts`.

    Each batch revalues the accounts holding any of its symbols, or all if positions have changed.
    """
    position_cache = CachedTable(positions.then(_aggregate_long_short_positions))
    prices_table = destination.table("prices", totals=LAST_TRADE_AGGREGATIONS)
    result_table = ResultTable(destination, "accounts", ["account_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prices_table.append(batch_df, batch_id)
        versions = {DEFAULT_PARTITION: position_cache.refresh()}
        affected_positions = position_cache.rows
        if not result_table.outdated(versions):
            traded_symbols = prices_table.read_last_write().select("sym")
            holders = lookup_join(
                affected_positions, traded_symbols, ["sym"], "left_semi"
            ).select("account_id")
            affected_positions = lookup_join(
                affected_positions, holders.distinct(), ["account_id"], "left_semi"
            )
        result_table.commit(
            _compute_account_values(affected_positions, prices_table.read()),
            batch_id,
            versions,
        )

    return result_table.follow(_trades(ticks).drop("session_date"), process_batch)


def account_profits(
    ticks: DataFrame, positions: Changing, bars: Changing, destination: Destination
) -> LiveResult:
    """Maintain each account's P&L per session in `profits`, against the last close known before it.

    Each batch recomputes the accounts holding any of its symbols. A session is fully recomputed if
    it is new, or if the positions or typed `bars` known as of that session have changed.
    """
    position_cache = SessionLookupCache(positions, _get_positions_as_of_sessions)
    close_cache = SessionLookupCache(bars.then(pack_versions), closes_known_before)
    prices_table = destination.table(
        "prices", col("session_date"), LAST_TRADE_AGGREGATIONS
    )
    result_table = ResultTable(
        destination, "profits", ACCOUNT_SESSION_KEYS, "session_date"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prices_table.append(batch_df, batch_id)
        position_versions, close_versions = (
            cache.stamps(prices_table.partitions())
            for cache in (position_cache, close_cache)
        )
        versions = {
            session: f"{position_versions[session]} {close_versions[session]}"
            for session in position_versions
        }
        stale_sessions = result_table.outdated_sessions(versions)
        traded_symbols = (
            prices_table.read_last_write()
            .select(*SYMBOL_SESSION_KEYS)
            .filter(~in_sessions(stale_sessions))
        )
        sessions = collect_session_dates(traded_symbols) | stale_sessions
        if not sessions and result_table.table.exists():
            return
        affected_positions = position_cache.covering(sessions)
        if sessions != stale_sessions:
            holders = lookup_join(
                affected_positions, traded_symbols, SYMBOL_SESSION_KEYS, "left_semi"
            )
            holders = holders.select(*ACCOUNT_SESSION_KEYS).distinct()
            holder_positions = lookup_join(
                affected_positions, holders, ACCOUNT_SESSION_KEYS, "left_semi"
            )
            affected_positions = affected_positions.filter(
                in_sessions(stale_sessions)
            ).unionByName(holder_positions)
        with_close = prices_table.read(sessions).join(
            close_cache.covering(sessions), list(SYMBOL_SESSION_KEYS)
        )
        price_moves = with_close.select(
            *SYMBOL_SESSION_KEYS, (col("price") - col("close")).alias("move")
        )
        profit = zeroifnull(F.sum(col("shares") * col("move"))).alias("profit")
        by_account = lookup_join(
            affected_positions, price_moves, SYMBOL_SESSION_KEYS, "left"
        ).groupBy(*ACCOUNT_SESSION_KEYS)
        result_table.commit(
            by_account.agg(*_position_counts("move"), profit), batch_id, versions
        )

    return result_table.follow(_trades(ticks), process_batch)


def _trades(ticks: DataFrame) -> DataFrame:
    tick_time = epoch_ms_to_timestamp(trade_epoch_ms()).alias("tick_time")
    return valid_ticks(ticks).select(
        *SYMBOL_SESSION_KEYS, "tick_id", tick_time, "price"
    )


def _aggregate_long_short_positions(positions: DataFrame) -> DataFrame:
    shares, zero = col("shares"), lit(0.0)
    return materialize(
        positions_with_valid_shares(positions)
        .groupBy("account_id", col("ticker").alias("sym"))
        .agg(
            count("*").alias("n_positions"),
            F.sum(greatest(shares, zero)).alias("long_shares"),
            F.sum(least(shares, zero)).alias("short_shares"),
        )
    )


def _get_positions_as_of_sessions(
    positions: DataFrame, sessions: Sessions
) -> DataFrame:
    """Aggregate the positions reported on or before each session date, by account and symbol."""
    report_date = col("reported_at").cast("date")
    session_date = explode(
        F.filter(date_array(sessions), lambda session: session >= report_date)
    )
    return (
        positions_with_valid_shares(positions)
        .withColumns({"sym": col("ticker"), "session_date": session_date})
        .groupBy("account_id", *SYMBOL_SESSION_KEYS)
        .agg(count("*").alias("n_positions"), F.sum("shares").alias("shares"))
    )


def _compute_account_values(positions: DataFrame, prices: DataFrame) -> DataFrame:
    price = col("price")
    return (
        lookup_join(positions, prices.drop("tick_id"), ["sym"], "left")
        .groupBy("account_id")
        .agg(
            *_position_counts("price"),
            zeroifnull(F.sum(col("long_shares") * price)).alias("long_value"),
            zeroifnull(F.sum(col("short_shares") * price)).alias("short_value"),
            F.max("tick_time").alias("last_tick_time"),
        )
    )


def _position_counts(price_col: str) -> list[Column]:
    n_unpriced = when(col(price_col).isNull(), col("n_positions")).otherwise(0)
    return [
        F.sum("n_positions").alias("n_positions"),
        F.sum(n_unpriced).alias("n_unpriced"),
    ]
