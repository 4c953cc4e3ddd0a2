"""Jobs that handle late-arriving data by refreshing, backfilling and auditing saved results."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, unix_millis

from marketframe import columns
from marketframe.columns import KEY_COLUMNS, PRICE_COLUMNS
from marketframe.config import DEFAULT_SETTINGS, Settings
from marketframe.functions.dates import as_date
from marketframe.operators import provisional, revisions
from marketframe.operators.bars import normalize_bars
from marketframe.operators.calendar import find_skewed_tickers, pack_histories
from marketframe.operators.joins import shuffle_partition_count
from marketframe.operators.technicals import sliding_statistics, unpack_sessions
from marketframe.operators.tick_quality import flag_bad_prints, aggregate_ticks
from marketframe.operators.tickers import filter_tickers
from marketframe.operators.versions import histories_as_of, pack_versions
from marketframe.plans.matrix import Matrix
from marketframe.plans.refresh import refresh, get_panel_table
from marketframe.plans.run import Run
from marketframe.scratch import estimate_partition_count
from marketframe.sources.snapshots import write_snapshot
from marketframe.sources.table import Table

MORNING_FIELDS = (
    "open",
    columns.OVERNIGHT_RETURN,
    columns.scaled(columns.OVERNIGHT_RETURN),
    columns.distance_to_average(30),
    "stdev_1d",
    columns.scaled(columns.trailing_return_name(5)),
    columns.of_index("open"),
)


def technicals_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    delivered_from: dt.date | str = "2018-10-25",
    shown: Sequence[str] = ("close", "chg_pct_1d", "mov_avg_100d", "stdev_1d"),
) -> DataFrame:
    """Merge newly received bars into the saved technicals and report the rows that changed.

    The table stores a high-water mark of delivery dates, so it catches up after a missed refresh.
    If it does not exist yet, it is bootstrapped from the bars received before `delivered_from`.
    """
    run = Run(spark, data_dir, settings)
    bars = run.bars()
    delivery = None
    if not get_panel_table(run).exists():
        initial, delivery = revisions.summarize_deliveries(
            bars, [dt.date.min, as_date(delivered_from)]
        )
        refresh(run, bars.filter(col("received_on") < as_date(delivered_from)), initial)
    return revisions.report_revisions(refresh(run, bars, delivery), shown)


def end_of_day_close(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    shown: Sequence[str] = (
        *PRICE_COLUMNS,
        "chg_pct_1d",
        "mov_avg_5d",
        "mov_avg_100d",
        "stdev_1d",
    ),
) -> DataFrame:
    """Save provisional technicals, filling missing broker bars with bars built from clean trades.

    The added bars are saved separately from the history, and a rerun overwrites both outputs. Only
    sessions with new ticks since the last close are screened.
    """
    run = Run(spark, data_dir, settings)
    sources = run.in_parallel(
        [
            lambda: _broker_histories(run),
            lambda: filter_tickers(_update_session_bars(run), run.loaded),
        ]
    )
    filled_histories, added_bars = provisional.fill_histories(*sources)
    added_bars = write_snapshot(run.snapshot("added_bars"), added_bars)
    technicals = sliding_statistics(
        unpack_sessions(filled_histories, run.config), run.config
    )
    columns.require_columns(shown, technicals.columns)
    snapshot = run.snapshot("provisional_technicals", **asdict(run.config))
    saved_df = write_snapshot(snapshot, provisional.with_source(technicals, added_bars))
    return saved_df.select(*KEY_COLUMNS, "source", *shown)


def rejected_ticks(run: Run) -> Table:
    """Return the `end_of_day_close` quarantine: rejected ticks and their `verdict`, by session."""
    return Table(run.spark, run.folder("rejected_ticks"), col("session_date"))


def inference_backfill(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    crowded: DataFrame | None = None,
    *,
    fields: Sequence[str] = MORNING_FIELDS,
    redo: Sequence[dt.date | str] = (),
) -> DataFrame:
    """Backfill point-in-time feature rows for every past morning.

    Mornings that are already saved are skipped unless listed in `redo`. The bars are read and
    merged once for all pending mornings. This takes a single shuffle if `crowded`, the result of
    `find_skewed_tickers`, is provided.
    """
    columns.require_columns(fields, columns.feature_matrix_columns(settings.features))
    run = Run(spark, data_dir, settings)
    run_dates = run.table("open_quotes").agg(collect_set("run_date")).first()[0]
    if not run_dates:
        fields_ddl = "".join(f", {name} double" for name in fields)
        return spark.createDataFrame([], f"as_of date, ticker string{fields_ddl}")
    matrices = [
        Matrix(run.with_settings(run_date=run_date, end=run_date), as_known_then=True)
        for run_date in sorted(run_dates)
    ]
    snapshots = run.in_parallel(
        partial(matrix.snapshot, "morning_features", fields=fields)
        for matrix in matrices
    )
    redo_dates = set(map(as_date, redo))
    pending = {
        snapshot.as_of: (matrix, snapshot)
        for matrix, snapshot in zip(matrices, snapshots)
        if snapshot.as_of in redo_dates or not snapshot.is_complete()
    }
    versions = _known_versions(run, list(pending), crowded) if pending else None

    def write_features(run_date: dt.date) -> None:
        matrix, snapshot = pending[run_date]
        features = matrix.build_from_packed(histories_as_of(versions, run_date))
        run_date_df = features.filter(col("date") == run_date)
        write_snapshot(
            snapshot, run_date_df.select(col("date").alias("as_of"), "ticker", *fields)
        )

    # Run sequentially: one run date saturates the cluster, and concurrent plans strain the driver.
    for run_date in pending:
        write_features(run_date)
    return reduce(DataFrame.unionByName, (snapshot.read() for snapshot in snapshots))


def morning_feature_audit(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    fields: Sequence[str] = MORNING_FIELDS,
) -> DataFrame:
    """Compare each morning's features with the run date's matrix to find look-ahead and restatements."""
    run = Run(spark, data_dir, settings)
    # Detect skew once from the ticker columns, which saves each side a full shuffle of its bars.
    ticker_dfs = (
        run.table(name).select("ticker") for name in ("daily_bars", "open_quotes")
    )
    skewed_tickers = find_skewed_tickers(reduce(DataFrame.unionByName, ticker_dfs))
    backfill = partial(
        inference_backfill, spark, data_dir, settings, skewed_tickers, fields=fields
    )
    current_matrix = Matrix(run, crowded=skewed_tickers)
    return revisions.audit_morning_features(
        *run.in_parallel([backfill, lambda: current_matrix.rows])
    )


def _broker_histories(run: Run) -> DataFrame:
    """Pack the bars into enough partitions for both tables, as they are never repartitioned."""
    bars = run.merged_bars()
    paths = map(run.path, ("daily_bars", "trade_ticks"))
    n_partitions = max(
        shuffle_partition_count(bars), estimate_partition_count(run.spark, paths)
    )
    # Spark collapses this repartition into the shuffle that packs the bars.
    return pack_histories(bars, lambda df: df.repartition(n_partitions, "ticker"))


def _update_session_bars(run: Run) -> DataFrame:
    """Incrementally update the clean-trade bars and quarantine from the trade log; return the bars.

    The bars table records each session's tick count and is committed last.
    """
    ticks = run.table("trade_ticks")
    path = run.folder("tick_bars")
    saved_table = Table(run.spark, path)
    saved_stats = saved_table.saved_parameters() if saved_table.exists() else {}
    landed_at = unix_millis(F.max("_metadata.file_modification_time")).alias(
        "landed_at"
    )
    if saved_stats:
        tick_counts = None
        stats_df = ticks.groupBy("session_date").agg(count("*"), landed_at)
    else:
        # Every session needs processing, so reuse the screening aggregate for the session counts.
        tick_counts = aggregate_ticks(ticks, landed_at)
        stats_df = tick_counts.groupBy("session_date").agg(
            F.sum("count"), F.max("landed_at")
        )
    stats = {str(session): values for session, *values in stats_df.collect()}
    bars_table = Table(run.spark, path, col("date"), stats)
    stale_dates = [
        as_date(day)
        for day in stats | saved_stats
        if stats.get(day) != saved_stats.get(day)
    ]
    if stale_dates or not bars_table.exists():
        screened = flag_bad_prints(
            ticks.filter(col("session_date").isin(stale_dates)), tally=tick_counts
        )
        new_bars, rejects = provisional.build_bars_and_rejects(screened)
        rejected_ticks(run).append(
            rejects.hint("rebalance", "session_date"), replacing=stale_dates
        )
        bars_table.append(new_bars.hint("rebalance", "date"), replacing=stale_dates)
    return bars_table.read()


def _known_versions(
    run: Run, run_dates: list[dt.date], crowded: DataFrame | None
) -> DataFrame:
    """Pack the loaded tickers' bar and quote versions that were available on any of `run_dates`."""

    def normalize(raw_df: DataFrame, arrival_col: str) -> DataFrame:
        return normalize_bars(filter_tickers(raw_df, run.loaded), keep=[arrival_col])

    bars = normalize(
        run.table("daily_bars").filter(col("received_on") < max(run_dates)),
        "received_on",
    )
    quotes = normalize(
        run.table("open_quotes").filter(col("run_date").isin(run_dates)), "run_date"
    )
    history = run.checked(bars).filter(col("date") >= run.settings.start)
    return pack_versions(history, run.checked(quotes), crowded)
