"""Join live trades with daily history to compute opening gaps, forecasts and price move alerts."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    date_add,
    explode,
    expr,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)

from marketframe import columns
from marketframe.columns import KEY_COLUMNS, PRICE_COLUMNS
from marketframe.functions.dates import date_array
from marketframe.functions.numeric import relative_change
from marketframe.functions.windows import sessions_ago
from marketframe.models import ridge
from marketframe.operators.bars import has_price
from marketframe.operators.joins import lookup_join
from marketframe.operators.ticks import SYMBOL_SESSION_KEYS, regular_ticks, valid_ticks
from marketframe.sources.changing import Changing, SessionLookupCache, Sessions
from marketframe.streaming.answers import (
    ResultTable,
    in_sessions,
    collect_session_dates,
)
from marketframe.streaming.archive import archive_new_ticks, archive_table
from marketframe.streaming.outputs import Destination, LiveResult

ALERT_KEYS = (*SYMBOL_SESSION_KEYS, "direction")
FIRST_BREACH_COLUMNS = ("tick_id", "time_ms", "price", "scaled_move")


def opening_gaps(
    ticks: DataFrame, technicals: Changing, destination: Destination
) -> LiveResult:
    """Maintain each ticker's raw and scaled overnight return at its first regular trade in `gaps`."""

    def compute_gaps(opens: DataFrame, baselines: DataFrame) -> DataFrame:
        gap = relative_change(col("price"), col("prev_close"))
        joined = opens.filter("is_new").join(baselines, list(SYMBOL_SESSION_KEYS))
        return joined.select(
            *_ticker_date_columns(),
            col("price").alias("open"),
            "prev_close",
            gap.alias(columns.OVERNIGHT_RETURN),
            try_divide(gap, "stdev_1d").alias(columns.scaled(columns.OVERNIGHT_RETURN)),
        )

    return _derive_from_opening_trades(
        "gaps", ticks, _load_baselines(technicals), compute_gaps, destination
    )


def opening_forecasts(
    ticks: DataFrame,
    evenings: Changing,
    model: DataFrame,
    index_ticker: str,
    destination: Destination,
) -> LiveResult:
    """Write each fund's prediction to `forecasts` once both the fund and the index have opened.

    `evenings` holds the funds' end-of-day features, plus a null-date fallback row per fund that is
    used when no earlier features exist. The forecast is null if any input is missing.
    """
    index_open_col = columns.of_index("open")

    def compute_forecasts(opens: DataFrame, eod_features: DataFrame) -> DataFrame:
        index_opens = opens.filter(col("sym") == index_ticker).select(
            "session_date", struct("time_ms", "price", "is_new").alias("index")
        )
        # One row per session, so it is safe to broadcast.
        to_score = opens.join(broadcast(index_opens), "session_date").filter(
            "is_new OR index.is_new"
        )
        inputs = to_score.join(eod_features, list(SYMBOL_SESSION_KEYS)).withColumns(
            {
                "open": col("price"),
                index_open_col: col("index.price") / 100,
                columns.OVERNIGHT_RETURN: relative_change(col("price"), col("px_last")),
            }
        )
        return inputs.select(
            *_ticker_date_columns(),
            greatest("time_ms", "index.time_ms").alias("ready_ms"),
            "open",
            index_open_col,
            ridge.prediction_expr(model, inputs.columns).alias("scaled_forecast"),
        )

    feature_cache = SessionLookupCache(evenings, _get_latest_before_session)
    return _derive_from_opening_trades(
        "forecasts", ticks, feature_cache, compute_forecasts, destination
    )


def move_alerts(
    ticks: DataFrame,
    technicals: Changing,
    destination: Destination,
    deviations: float = 3.0,
) -> LiveResult:
    """Maintain one row in `alerts` per symbol, session and direction that breaches `deviations`.

    Ticks are archived and compared with the baselines in the `bases` table. When bars arrive late,
    that table is refreshed first, and symbols and sessions with a revised baseline are
    re-evaluated. The result is therefore independent of whether bars or ticks arrive first.
    """
    baseline_cache = _load_baselines(technicals)
    archive = archive_table(destination)
    baselines = ResultTable(destination, "bases", SYMBOL_SESSION_KEYS, "session_date")
    alerts = ResultTable(destination, "alerts", ALERT_KEYS, "session_date")
    aggregations = _earliest_tick_aggregations(*FIRST_BREACH_COLUMNS) | {
        "n_breaches": "sum(n_breaches)"
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if alerts.table.holds(batch_id):
            return
        new_ticks = archive_new_ticks(archive, batch_df, batch_id)
        versions = baseline_cache.stamps(archive.partitions())
        if (
            sessions_to_refresh := baselines.outdated_sessions(versions)
        ) or not baselines.table.exists():
            baselines.commit(
                baseline_cache.covering(sessions_to_refresh), batch_id, versions
            )

        stale_sessions = alerts.outdated_sessions(baselines.stamps())
        sessions = collect_session_dates(new_ticks) | stale_sessions
        valid_baselines = baselines.table.read(sessions).filter(
            "prev_close > 0 AND stdev_1d > 0"
        )
        is_revised = col("revision") == batch_id
        breaches = _detect_breaches(
            archive.read(stale_sessions), valid_baselines.filter(is_revised), deviations
        )
        if alerts.table.exists():
            unchanged_baselines = valid_baselines.filter(~is_revised)
            existing_alerts = alerts.table.read(sessions).join(
                unchanged_baselines, list(SYMBOL_SESSION_KEYS), "left_semi"
            )
            breaches = breaches.union(
                _detect_breaches(new_ticks, unchanged_baselines, deviations)
            )
            breaches = breaches.unionByName(
                existing_alerts.drop("revision"), allowMissingColumns=True
            )
        aggregated = breaches.groupBy(*ALERT_KEYS).agg(
            *(expr(agg_sql).alias(name) for name, agg_sql in aggregations.items()),
            bool_or("is_new").alias("is_new"),
        )
        changed_alerts = aggregated.filter(
            col("is_new") | in_sessions(stale_sessions)
        ).drop("is_new")
        alerts.commit(changed_alerts, batch_id, baselines.stamps())

    return alerts.follow(valid_ticks(ticks), process_batch)


def bar_dependencies(bars: DataFrame) -> DataFrame:
    """Return the inputs that a session's technicals depend on, as `causes` for a `Changing` table.

    These are the typed bars dated before the session and the full set of tickers, because a date
    is stale only if prices were unchanged for every ticker.
    """
    valid_bars = bars.filter(col("date").isNotNull() & has_price())
    prices = array(*(coalesce(name, lit(math.nan)) for name in PRICE_COLUMNS)).alias(
        "prices"
    )
    dated_prices = valid_bars.select(
        date_add("date", 1).alias("since"), "ticker", prices
    )
    return dated_prices.unionByName(
        valid_bars.select("ticker").distinct(), allowMissingColumns=True
    )


def _detect_breaches(
    ticks: DataFrame, baselines: DataFrame, deviations: float
) -> DataFrame:
    """Return one alert row per tick whose scaled move from its baseline exceeds `deviations`."""
    scaled_move = try_divide(
        relative_change(col("price"), col("prev_close")), "stdev_1d"
    )
    moves = lookup_join(ticks, baselines, SYMBOL_SESSION_KEYS).withColumn(
        "scaled_move", scaled_move
    )
    return moves.filter(F.abs("scaled_move") > deviations).select(
        *SYMBOL_SESSION_KEYS,
        when(col("scaled_move") > 0, "up").otherwise("down").alias("direction"),
        *FIRST_BREACH_COLUMNS,
        lit(1).alias("n_breaches"),
        lit(True).alias("is_new"),
    )


def _derive_from_opening_trades(
    table_name: str,
    ticks: DataFrame,
    history: SessionLookupCache,
    transform: Callable[[DataFrame, DataFrame], DataFrame],
    destination: Destination,
) -> LiveResult:
    """Track each symbol's first regular trade per session and commit the output of `transform`.

    `transform` receives the opening trades and the history for a batch's sessions, and only needs
    to return rows for trades flagged `is_new`. If a session's history has changed, all of its
    opening trades are flagged.
    """
    # Taking a minimum is idempotent, so replayed ticks need no deduplication here.
    aggregations = _earliest_tick_aggregations("tick_id", "time_ms", "price")
    opens_table = destination.table("opens", col("session_date"), aggregations)
    result_table = ResultTable(destination, table_name, KEY_COLUMNS, "date")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        opens_table.append(batch_df, batch_id)
        versions = history.stamps(opens_table.partitions())
        batch_opens = opens_table.read_last_write()
        stale_sessions = result_table.outdated_sessions(versions)
        if (
            sessions := collect_session_dates(batch_opens) | stale_sessions
        ) or not result_table.table.exists():
            new_flags = batch_opens.select("tick_id", lit(True).alias("is_new"))
            flagged_opens = opens_table.read(sessions).join(
                new_flags, "tick_id", "left"
            )
            flagged_opens = flagged_opens.withColumn(
                "is_new", col("is_new") | in_sessions(stale_sessions)
            )
            result_table.commit(
                transform(flagged_opens, history.covering(sessions)), batch_id, versions
            )

    trades = valid_ticks(regular_ticks(ticks)).select(
        *SYMBOL_SESSION_KEYS, *aggregations
    )
    return result_table.follow(trades, process_batch)


def _load_baselines(technicals: Changing) -> SessionLookupCache:
    """Return a lookup of each symbol's `prev_close` and `stdev_1d` as of its last prior close."""

    def select_closes(df: DataFrame) -> DataFrame:
        with_close = df.filter(col("close").isNotNull())
        return with_close.select(
            *KEY_COLUMNS, col("close").alias("prev_close"), "stdev_1d"
        )

    return SessionLookupCache(
        technicals.then(select_closes), _get_latest_before_session
    )


def _get_latest_before_session(history: DataFrame, sessions: Sessions) -> DataFrame:
    """For each symbol and session, return the latest row dated before that session."""

    def is_effective_for(session: Column) -> Column:
        is_earlier = coalesce(col("date") < session, lit(True))
        return is_earlier & (session <= coalesce("next_date", session))

    return history.withColumn("next_date", sessions_ago("date", -1)).select(
        col("ticker").alias("sym"),
        explode(F.filter(date_array(sessions), is_effective_for)).alias("session_date"),
        *columns.non_key_columns(history.columns),
    )


def _earliest_tick_aggregations(*column_names: str) -> dict[str, str]:
    return {name: f"min_by({name}, (time_ms, tick_id))" for name in column_names}


def _ticker_date_columns() -> list[Column]:
    return [col(name).alias(key) for name, key in zip(SYMBOL_SESSION_KEYS, KEY_COLUMNS)]
