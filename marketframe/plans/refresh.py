"""Incremental refresh of the saved technicals table, recomputing only what a delivery affects.

The technicals are derived from a panel stored alongside them: one row per ticker and date,
including stale dates, with the filled close and daily change. The panel's commit metadata holds
per-date counts that determine the trading calendar. A refresh recomputes each ticker's panel from
its earliest delivered date, applies the deltas to the counts, and recomputes the statistics with
a warm-up period of one window length.
"""

import datetime as dt
from bisect import bisect_left
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc
from pyspark.sql.types import StructType

from marketframe.functions.dates import as_date
from marketframe.operators import revisions
from marketframe.operators.bars import has_price
from marketframe.operators.joins import materialize_lookup
from marketframe.plans.run import Run
from marketframe.scratch import materialize
from marketframe.sources.table import Table, empty_df

PANEL_SCHEMA = (
    "struct<ticker string, date date, open double, high double, low double, close double,"
    " filled_close double, chg_pct_1d double>"
)
# Columns of the existing panel rows needed to compute seed values and count deltas.
REPLACED_COLUMNS = (
    "ticker",
    "date",
    "close",
    "filled_close",
    "chg_pct_1d",
    "since",
    "seed",
)


class DayCounts(NamedTuple):
    """A date's earliest received date, close count and count of tickers with a nonzero change."""

    first_received: dt.date
    n_closes: int = 0
    n_restless: int = 0


def get_technicals_table(run: Run, **metadata: object) -> Table:
    """Return the incrementally updated technicals table. Only changed quarters are rewritten."""
    return _get_quarterly_table(run, "technicals", metadata)


def get_panel_table(run: Run, **metadata: object) -> Table:
    """Return the panel table from which the saved technicals are derived."""
    return _get_quarterly_table(run, "technicals_panel", metadata)


def refresh(
    run: Run, bars: DataFrame, delivery: revisions.Delivery | None = None
) -> DataFrame:
    """Create or update both tables from the typed `bars` and return the revised rows.

    The panel is committed last, so an interrupted refresh can safely be rerun. To avoid a scan,
    pass a precomputed summary of the unprocessed bars as `delivery`.
    """
    panel_table = get_panel_table(run)
    technicals_table = get_technicals_table(run)
    complete_before = as_date(
        _read_saved_parameters(panel_table).get("complete_before", dt.date.min)
    )
    date_stats = {
        as_date(date): DayCounts(as_date(first_received), *counts)
        for date, first_received, *counts in _read_saved_parameters(panel_table).get(
            "days", ()
        )
    }
    old_dates = sorted(date_stats)

    received_on = col("received_on")
    bars = bars.filter(col("date").isNotNull() & has_price())
    if delivery is None:
        (delivery,) = revisions.summarize_deliveries(bars, [complete_before])
    for date, first_received, _ in delivery.dates:
        date_stats.setdefault(date, DayCounts(first_received))

    known_tickers = _read_since(
        panel_table, max(old_dates, default=dt.date.max)
    ).select("ticker")
    start_dates = revisions.find_first_changed_dates(
        known_tickers, delivery.tickers, old_dates, sorted(date_stats)
    )
    start_dates = materialize_lookup(start_dates)
    earliest_start = (
        start_dates.filter("is_known").agg(F.min("since")).first()[0] or dt.date.max
    )
    received_dates = [
        stats.first_received
        for date, stats in date_stats.items()
        if date >= earliest_start
    ]
    required_bars = bars.filter(
        received_on >= revisions.day(min([complete_before, *received_dates]))
    )
    old_panel = _read_since(
        panel_table, _lookback_date(old_dates, earliest_start, 1)
    ).join(start_dates, "ticker")
    if old_dates:
        # One backdated correction scans its quarters for all tickers, but few rows are needed.
        old_panel = materialize(
            old_panel.filter("date = seed OR date >= since").select(*REPLACED_COLUMNS)
        )
    new_panel = revisions.recompute_panel(
        old_panel,
        required_bars,
        start_dates,
        sorted(date_stats),
        run.config.index_ticker,
    )
    for date, closes_delta, nonzero_delta in revisions.count_deltas_by_date(
        old_panel, new_panel
    ).collect():
        first_received, *counts = date_stats[date]
        date_stats[date] = DayCounts(
            first_received, counts[0] + closes_delta, counts[1] + nonzero_delta
        )

    sessions = [
        date
        for date, stats in sorted(date_stats.items())
        if stats.n_restless or (run.config.keep_open_only and not stats.n_closes)
    ]
    calendar_diff = set(sessions) ^ set(
        map(as_date, _read_saved_parameters(technicals_table).get("sessions", ()))
    )
    first_calendar_change = min(calendar_diff, default=dt.date.max)
    first_change = min(earliest_start, first_calendar_change)
    warm_up_df = _read_since(
        panel_table,
        _lookback_date(sessions, first_change, run.config.longest_window - 1),
    )
    recompute_ranges = revisions.with_recompute_ranges(
        start_dates, sessions, first_calendar_change, run.config.longest_window
    )
    recomputed_df = revisions.recompute_technicals(
        warm_up_df, new_panel, recompute_ranges, sessions, run.config
    )
    saved_df = revisions.filter_recompute_range(
        _read_since(technicals_table, first_change, recomputed_df.schema),
        recompute_ranges,
    )

    def merge_panel_rows(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return revisions.rows_before(existing_df, start_dates, "since").unionByName(
            updates_df
        )

    if technicals_table.exists():
        # Checkpoint `recomputed_df` so that each comparison term does not repeat its expressions.
        changes = materialize(revisions.diff_rows(saved_df, materialize(recomputed_df)))
        get_technicals_table(run, sessions=sessions).merge(
            changes, revisions.apply_revisions
        )
    else:
        get_technicals_table(run, sessions=sessions).overwrite(recomputed_df)
        changes = revisions.diff_rows(saved_df, technicals_table.read())
    # More bars may still arrive on the latest received date, so it is not marked complete.
    latest_received = max(
        (last_received for *_, last_received in delivery.dates), default=complete_before
    )
    counts = [(date, *stats) for date, stats in sorted(date_stats.items())]
    get_panel_table(run, complete_before=latest_received, days=counts).merge(
        new_panel, merge_panel_rows
    )
    return changes


def _get_quarterly_table(run: Run, name: str, metadata: dict[str, object]) -> Table:
    folder = run.folder(name, **asdict(run.config))
    return Table(run.spark, folder, trunc("date", "quarter"), metadata)


def _read_saved_parameters(table: Table) -> dict:
    return table.saved_parameters() if table.exists() else {}


def _read_since(
    table: Table, start_date: dt.date, schema: StructType | str = PANEL_SCHEMA
) -> DataFrame:
    """Read rows on or after `start_date`, pruning the partitions of earlier quarters."""
    if not table.exists():
        return empty_df(table.spark, schema)
    quarter_start = start_date.replace(
        month=start_date.month - (start_date.month - 1) % 3, day=1
    )
    df = table.read(
        partition
        for partition in table.partitions()
        if as_date(partition) >= quarter_start
    )
    return df.filter(col("date") >= revisions.day(start_date))


def _lookback_date(dates: list[dt.date], date: dt.date, periods: int) -> dt.date:
    return dates[max(bisect_left(dates, date) - periods, 0)] if dates else date
