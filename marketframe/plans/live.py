"""Streaming jobs. Each job processes the available input and returns its result table.

Rerunning a job with the same `output_dir` resumes from its checkpoint. If the settings define a
`trigger`, the job runs continuously instead of returning. Changes to subscriptions, positions and
daily history, and new landing folders, are picked up from the next micro-batch without a restart.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, greatest

from marketframe.columns import CORE_FEATURES, DEFAULT_LABEL
from marketframe.config import DEFAULT_SETTINGS, Settings
from marketframe.operators.accounts import open_positions
from marketframe.operators.features import eod_features
from marketframe.operators.tickers import filter_tickers, ticker_table
from marketframe.plans.forecasts import load_or_fit_pooled_model
from marketframe.plans.matrix import Matrix
from marketframe.plans.refresh import get_technicals_table
from marketframe.plans.run import Run
from marketframe.sources.changing import Changing
from marketframe.streaming import archive, bars, messages, monitors, prices, pubsub
from marketframe.streaming.bursts import trading_bursts
from marketframe.streaming.outputs import Destination, LiveResult
from marketframe.streaming.reconcile import reconcile_feed
from marketframe.streaming.trade_log import TradeLog
from marketframe.streaming.traffic import track_busiest_symbols


def tick_publisher(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    echo: Sequence[int] = (),
) -> DataFrame:
    """Log every tick and deliver it to each subscriber with an active subscription to its symbol.

    Deliveries to the subscribers in `echo` are also printed for each micro-batch.
    """
    run = Run(spark, data_dir, settings)
    publish = partial(pubsub.publish, subscriptions=_subscriptions(run), echo=echo)
    return run.follow(publish, run.destination("publisher"), "trade_ticks").finish()


def tick_subscriber_table(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    symbols: Sequence[str] | None = ("ZQALU", "ZQDIM"),
    target: str = "subscriber",
    echo: bool = False,
) -> DataFrame:
    """Append ticks for the given symbols to the subscriber's table in the `target` folder."""
    run = Run(spark, data_dir, settings)

    def append_ticks(ticks: DataFrame, destination: Destination) -> LiveResult:
        return pubsub.append_trades(
            pubsub.filter_by_symbols(ticks, symbols), destination, echo
        )

    return run.follow(
        append_ticks, run.destination(target, symbols=symbols), "trade_ticks"
    ).finish()


def session_replay(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    subscribers: Sequence[int] | None = None,
    publisher: str | None = None,
) -> DataFrame:
    """Replay the run date's ticks so far for subscribers that joined late or lost their table.

    Ticks are read from that session's files in the trade log in the `publisher` folder. If
    `publisher` is None, the log written by `append_trades` is updated and used instead.
    """
    run = Run(spark, data_dir, settings)
    subscriptions = run.table("subscriptions")
    if subscribers is not None:
        subscriptions = subscriptions.filter(
            col("subscriber_id").isin(list(map(int, subscribers)))
        )
    return pubsub.replay(
        _trade_log(run, publisher).read([settings.run_date]), subscriptions
    )


def merged_trade_log(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    publisher: str | None = None,
) -> DataFrame:
    """Compact the small files of sessions before the run date and return a per-session inventory.

    Uses the trade log in the `publisher` folder, whose stream can keep running during compaction.
    If `publisher` is None, the log written by `append_trades` is updated and used instead.
    """
    trade_log = _trade_log(Run(spark, data_dir, settings), publisher)
    trade_log.merge(settings.run_date)
    return trade_log.inventory()


def tick_listener(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    symbols: Sequence[str] | None = ("ZQBEN", "ZQGÖM"),
    echo: bool = False,
) -> DataFrame:
    """Decode ticks for the given symbols from the raw feed and report anomalous messages."""
    run = Run(spark, data_dir, settings)
    destination = run.destination("listener", symbols=symbols)
    listen = partial(messages.listen, symbols=symbols, echo=echo)
    return run.follow(listen, destination, "feed_messages").finish()


def stream_decoded_ticks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decode the entire raw feed into a tick table and quarantine non-update messages."""
    run = Run(spark, data_dir, settings)
    decoded = run.follow(
        messages.decode_feed, run.destination("decoder"), "feed_messages"
    )
    return decoded.finish().drop("session_date")


def stream_message_relay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Relay raw feed messages to subscribers end to end and report the deliveries."""
    run = Run(spark, data_dir, settings)
    relay = partial(messages.relay, subscriptions=_subscriptions(run))
    return run.follow(relay, run.destination("relay"), "feed_messages").finish()


def stream_message_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain running counts of accepted, skipped, failed and unexpected messages per session."""
    run = Run(spark, data_dir, settings)
    return run.follow(
        messages.audit, run.destination("message_audit"), "feed_messages"
    ).finish()


def stream_feed_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find ticks that were lost, duplicated or corrupted between the publisher and the listener."""
    run = Run(spark, data_dir, settings)
    destination = run.destination("feed_reconciliation")
    return run.follow(
        reconcile_feed, destination, "trade_ticks", "feed_messages"
    ).finish()


def stream_unique_ticks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Archive ticks by session exactly once, deduplicating across replays and restarts."""
    run = Run(spark, data_dir, settings)
    destination = run.destination("unique_ticks")
    return run.follow(archive.archive_ticks, destination, "trade_ticks").finish()


def stream_last_price(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain the latest trade for each symbol."""
    run = Run(spark, data_dir, settings)
    return run.follow(
        prices.last_prices, run.destination("last_price"), "trade_ticks"
    ).finish()


def stream_minute_bars(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate ticks into one-minute bars per symbol, updating them when late ticks arrive."""
    run = Run(spark, data_dir, settings)
    return run.follow(
        bars.minute_bars, run.destination("minute_bars"), "trade_ticks"
    ).finish()


def stream_daily_bars(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate ticks into daily bars with the schema that the feature jobs expect."""
    run = Run(spark, data_dir, settings)
    return run.follow(
        bars.daily_bars, run.destination("tick_daily_bars"), "trade_ticks"
    ).finish()


def stream_moving_average(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain each symbol's 15-minute moving average and the last price's distance from it."""
    run = Run(spark, data_dir, settings)
    destination = run.destination("moving_average")
    return run.follow(bars.moving_average, destination, "trade_ticks").finish()


def stream_trading_bursts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sessionize each symbol's trades into bursts by inactivity gap to reveal halts and outages."""
    run = Run(spark, data_dir, settings)
    return run.follow(trading_bursts, run.destination("bursts"), "trade_ticks").finish()


def stream_bar_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert new, late, duplicate and corrected rows into the merged daily bars."""
    run = Run(spark, data_dir, settings)
    return run.follow(
        bars.upsert_bars, run.destination("merged_bars"), "daily_bars"
    ).finish()


def stream_bar_archive(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Archive incoming raw bars partitioned by month and return a per-month inventory.

    If the settings define a `bar_archive`, that archive is the one updated.
    """
    run = Run(spark, data_dir, settings)
    archive_bars = partial(bars.file_bars, path=settings.bar_archive)
    destination = run.destination("bar_filing", archive=settings.bar_archive)
    return run.follow(archive_bars, destination, "daily_bars").finish()


def stream_opening_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each ticker's overnight return on its first trade in regular hours."""
    run = Run(spark, data_dir, settings)
    compute_gaps = partial(monitors.opening_gaps, technicals=_technicals(run))
    return _run_stream_with_history(run, compute_gaps, run.destination("opening_gaps"))


def stream_forecasts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score each fund with the saved pooled model once both the fund and the index have traded."""
    run = Run(spark, data_dir, settings)
    training_matrix = Matrix(run, training=True)
    model = load_or_fit_pooled_model(training_matrix, CORE_FEATURES, DEFAULT_LABEL)
    destination = run.destination(
        "live_forecasts", model=training_matrix.dataset_snapshot("model").path
    )

    def build_eod_features(technicals: DataFrame) -> DataFrame:
        eod_df = eod_features(technicals, run.config)
        feature_cols = [
            name for name in eod_df.columns if name in (*CORE_FEATURES, "px_last")
        ]
        universe_df = ticker_table(spark, run.with_settings().universe)
        return eod_df.select("ticker", "date", *feature_cols).unionByName(
            universe_df, allowMissingColumns=True
        )

    score_funds = partial(
        monitors.opening_forecasts,
        evenings=_technicals(run, only_funds=True).then(build_eod_features),
        model=model,
        index_ticker=run.config.index_ticker,
    )
    return _run_stream_with_history(run, score_funds, destination)


def stream_move_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    deviations: float = 3.0,
) -> DataFrame:
    """Emit one alert per ticker, session and direction for an unusually large price move."""
    run = Run(spark, data_dir, settings)
    emit_alerts = partial(
        monitors.move_alerts, technicals=_technicals(run), deviations=deviations
    )
    return _run_stream_with_history(
        run, emit_alerts, run.destination("move_alerts", deviations=deviations)
    )


def stream_account_values(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Mark each account's positions in the traded funds to market as trades arrive."""
    run = Run(spark, data_dir, settings)
    compute_values = partial(prices.account_values, positions=_positions(run))
    destination = run.destination("account_values")
    watched_paths = [run.path("account_positions")]
    return run.follow(
        compute_values, destination, "trade_ticks", watching=watched_paths
    ).finish()


def stream_account_profits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Track each account's P&L per session, picking up new closing prices and position reports."""
    run = Run(spark, data_dir, settings)
    compute_profits = partial(
        prices.account_profits, positions=_positions(run), bars=_traded_bars(run)
    )
    watched_paths = [run.path("account_positions"), run.path("daily_bars")]
    destination = run.destination("account_profits")
    return run.follow(
        compute_profits, destination, "trade_ticks", watching=watched_paths
    ).finish()


def approx_busiest_symbols(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Track heavy hitters: symbols with at least one percent of a session's feed traffic."""
    run = Run(spark, data_dir, settings)
    return run.follow(
        track_busiest_symbols, run.destination("traffic"), "trade_ticks"
    ).finish()


def _trade_log(run: Run, publisher: str | None) -> TradeLog:
    if publisher is None:
        destination = replace(run.destination("trade_log"), trigger=None)
        run.follow(pubsub.append_trades, destination, "trade_ticks").wait()
        publisher = destination.folder
    return TradeLog(run.spark, publisher)


def _subscriptions(run: Run) -> Changing:
    return run.changing(
        lambda current_run: current_run.table("subscriptions"), "subscriptions"
    )


def _run_stream_with_history(
    run: Run, start_query: Callable[..., LiveResult], destination: Destination
) -> DataFrame:
    return run.follow(
        start_query, destination, "trade_ticks", watching=[_history_path(run)]
    ).finish()


def _history_path(run: Run) -> str:
    if run.settings.use_saved_technicals:
        return f"{get_technicals_table(run).path}/commits"
    return run.path("daily_bars")


def _technicals(run: Run, only_funds: bool = False) -> Changing:
    """Read the `technicals_refresh` table if `use_saved_technicals` is set, else recompute it."""

    def build(current_run: Run) -> DataFrame:
        tickers = current_run.universe if only_funds else None
        if not current_run.settings.use_saved_technicals:
            return current_run.technicals(tickers)
        saved_df = get_technicals_table(current_run).read()
        return saved_df if tickers is None else filter_tickers(saved_df, tickers)

    def build_dependencies(current_run: Run) -> DataFrame:
        if not current_run.settings.use_saved_technicals:
            return monitors.bar_dependencies(current_run.bars())
        return build(current_run).withColumn("since", date_add("date", 1))

    return run.changing_with(_history_path(run), build, build_dependencies)


def _traded_bars(run: Run) -> Changing:
    def build(current_run: Run) -> DataFrame:
        return filter_tickers(current_run.bars(), current_run.traded)

    def build_dependencies(current_run: Run) -> DataFrame:
        effective_date = date_add(greatest("received_on", "date"), 1).alias("since")
        return build(current_run).select(effective_date, "ticker", "date", "close")

    return run.changing(build, "daily_bars", build_dependencies)


def _positions(run: Run) -> Changing:
    def build(current_run: Run) -> DataFrame:
        return open_positions(
            current_run.table("account_positions"), current_run.traded
        )

    def build_dependencies(current_run: Run) -> DataFrame:
        return build(current_run).selectExpr(
            "date(reported_at) AS since", "account_id", "ticker", "shares"
        )

    return run.changing(build, "account_positions", build_dependencies)
