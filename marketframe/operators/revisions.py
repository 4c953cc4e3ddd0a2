"""Incremental updates and diffs of saved results as late bars, corrections and closes arrive."""

import datetime as dt
import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    max_by,
    size,
    struct,
    unix_date,
    when,
)

from marketframe import columns
from marketframe.columns import KEY_COLUMNS, PRICE_COLUMNS
from marketframe.config import FeatureConfig
from marketframe.functions.dates import date_array
from marketframe.operators.bars import has_price, merge_duplicate_bars
from marketframe.operators.technicals import pct_change, sliding_statistics
from marketframe.scratch import materialize, materialize_by

Dates = Sequence[dt.date]
N_DATES = dt.date.max.toordinal()


class Delivery(NamedTuple):
    """The dates and tickers affected by the bars received from a given day onward.

    Attributes:
        dates: Each delivered bar date with the first and last day on which it was received.
        tickers: Rows of `ticker` and the `date` from which its bars must be merged again.
    """

    dates: list[tuple[dt.date, dt.date, dt.date]]
    tickers: DataFrame


def day(date: dt.date) -> Column:
    """Return a date literal that supports the full range from `date.min` to `date.max`."""
    return expr(f"DATE '{date.isoformat()}'")


def summarize_deliveries(bars: DataFrame, start_dates: Dates) -> list[Delivery]:
    """Split typed bars into deliveries beginning on the ascending `start_dates`, in one scan.

    A delivery's last day is always treated as incomplete, so its tickers are reprocessed with
    the next delivery.
    """
    received_on = col("received_on")
    delivery_number = sum(
        (received_on >= day(start_date)).cast("int") for start_date in start_dates
    )
    valid_bars = bars.filter(col("date").isNotNull() & has_price())
    numbered = valid_bars.filter(received_on >= day(start_dates[0])).withColumn(
        "number", delivery_number
    )
    # Highest for the earliest bar of the latest `received_on`. A struct key would force a sort.
    sort_key = unix_date(received_on).cast("long") * N_DATES - unix_date("date")
    grouped = numbered.groupingSets(
        [["number", "date"], ["number", "ticker"]], "number", *KEY_COLUMNS
    )
    summary = materialize(
        grouped.agg(
            F.min(received_on).alias("first_received"),
            F.max(received_on).alias("last_received"),
            F.min("date").alias("first_date"),
            max_by("date", sort_key).alias("first_date_of_last_receipt"),
        )
    )
    # Safe to collect: one row per delivery and calendar date, regardless of the ticker count.
    by_date = summary.filter("date IS NOT NULL").collect()
    by_ticker = summary.filter("date IS NULL")

    def build_delivery(number: int) -> Delivery:
        delivery_rows = (row for row in by_date if row.number == number)
        prior_received_dates = (
            row.last_received for row in by_date if row.number < number
        )
        needs_reprocessing = col("last_received") == day(
            max(prior_received_dates, default=dt.date.min)
        )
        merge_from = when(col("number") == number, col("first_date"))
        merge_from = merge_from.when(
            needs_reprocessing, col("first_date_of_last_receipt")
        )
        return Delivery(
            [
                (row.date, row.first_received, row.last_received)
                for row in delivery_rows
            ],
            by_ticker.select("ticker", merge_from.alias("date")).filter(
                "date IS NOT NULL"
            ),
        )

    return [build_delivery(i + 1) for i in range(len(start_dates))]


def find_first_changed_dates(
    known_tickers: DataFrame, delivery: DataFrame, old_dates: Dates, dates: Dates
) -> DataFrame:
    """Return each ticker's `is_known` flag and `since`, the first panel date the delivery changes.

    For a known ticker, `since` is the earlier of its first delivered date and the first new
    calendar date. For a new ticker it is the start of the calendar. `seed` is the preceding date,
    whose forward-filled close is the base for the recomputed percent changes.
    """
    first_new_date = min(set(dates).difference(old_dates), default=dt.date.max)
    delivered = delivery.groupBy("ticker").agg(F.min("date").alias("first_delivered"))
    tickers = known_tickers.withColumn("is_known", lit(True)).join(
        delivered, "ticker", "full"
    )
    since = when(col("is_known"), least("first_delivered", day(first_new_date)))
    since = since.otherwise(day(min(dates, default=dt.date.max)))
    seed = array_max(F.filter(date_array(old_dates), lambda date: date < col("since")))
    return tickers.select("ticker", "is_known", since.alias("since")).withColumn(
        "seed", seed
    )


def recompute_panel(
    old_rows: DataFrame,
    bars: DataFrame,
    start_dates: DataFrame,
    dates: Dates,
    index_ticker: str,
) -> DataFrame:
    """Recompute the panel and its percent changes from each ticker's `since` date onward.

    `old_rows` must already be joined with `start_dates`. The result is checkpointed and
    partitioned by ticker, so an initial build computes its statistics without another shuffle.
    """
    affected_bars = bars.join(start_dates, "ticker").filter("date >= since")
    affected_dates = F.filter(date_array(dates), lambda date: date >= col("since"))
    seed_rows = old_rows.filter("date = seed").selectExpr(
        *KEY_COLUMNS, "filled_close AS close"
    )
    rows = start_dates.select(
        "ticker", explode(affected_dates).alias("date"), lit(True).alias("is_due")
    )
    for source_df in (merge_duplicate_bars(affected_bars), seed_rows):
        rows = rows.unionByName(source_df, allowMissingColumns=True)

    def compute_changes(df: DataFrame) -> DataFrame:
        aggregates = (F.max(name).alias(name) for name in (*PRICE_COLUMNS, "is_due"))
        panel = df.groupBy(*KEY_COLUMNS).agg(*aggregates)
        return pct_change(panel, index_ticker).filter("is_due").drop("is_due")

    return materialize_by(rows, "ticker", compute_changes)


def count_deltas_by_date(old_rows: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return the per-date deltas in the counts of closes and of nonzero or null percent changes."""
    count_exprs = (
        "date",
        "int(close IS NOT NULL) AS closes",
        "int(NOT chg_pct_1d <=> 0) AS restless",
    )
    replaced = old_rows.filter("date >= since").selectExpr(*count_exprs, "-1 AS sign")
    signed = recomputed.selectExpr(*count_exprs, "1 AS sign").union(replaced)
    return signed.groupBy("date").agg(
        expr("sum(sign * closes)"), expr("sum(sign * restless)")
    )


def with_recompute_ranges(
    start_dates: DataFrame, sessions: Dates, first_changed_session: dt.date, length: int
) -> DataFrame:
    """Return the tickers whose technicals may change, with the date range to recompute.

    `due_from` is the first date to recompute and `warm_from` is the start of its lookback window.
    From `first_changed_session` onward the sessions differ from those of the saved table, which
    affects every ticker.
    """
    ranges = start_dates.withColumn(
        "due_from", least("since", day(first_changed_session))
    )
    n_preceding = size(
        F.filter(date_array(sessions), lambda date: date < col("due_from"))
    )
    warm_from = get(date_array(sessions), greatest(n_preceding - (length - 1), lit(0)))
    return ranges.filter(col("due_from") < day(dt.date.max)).withColumn(
        "warm_from", warm_from
    )


def recompute_technicals(
    panel: DataFrame,
    recomputed: DataFrame,
    ranges: DataFrame,
    sessions: Dates,
    config: FeatureConfig,
) -> DataFrame:
    """Recompute technicals within `ranges` from the recomputed rows and the old panel's warm-up."""
    warm_up = panel.join(ranges, "ticker").filter("warm_from <= date AND date < since")
    rows = warm_up.select(recomputed.columns).union(recomputed)
    is_session = "date IN (NULL{})".format(
        "".join(f", DATE '{date}'" for date in sessions)
    )
    return filter_recompute_range(
        sliding_statistics(rows.filter(is_session), config), ranges
    )


def filter_recompute_range(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Keep the rows on or after their ticker's `due_from` date."""
    return df.join(ranges, "ticker").filter("date >= due_from").select(df.columns)


def rows_before(df: DataFrame, start_dates: DataFrame, start: str) -> DataFrame:
    """Keep the rows before their ticker's date in column `start`, or all if it has no such date."""
    bounds = start_dates.select(col("ticker").alias("bound_ticker"), start)
    return df.join(
        bounds, expr(f"ticker = bound_ticker AND date >= {start}"), "left_anti"
    )


def diff_rows(saved: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return the rows that differ as `old` and `new` structs, with null for a missing side."""
    values = struct(*columns.non_key_columns(rebuilt.columns))
    old = saved.select(*KEY_COLUMNS, values.alias("old"))
    new = rebuilt.select(*KEY_COLUMNS, values.alias("new"))
    return old.join(new, list(KEY_COLUMNS), "full").filter(
        ~col("old").eqNullSafe(col("new"))
    )


def apply_revisions(saved: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply the inserts, updates and deletes from `diff_rows` to the saved rows."""
    upserts = revisions.filter(col("new").isNotNull()).select(*KEY_COLUMNS, "new.*")
    return saved.join(revisions, list(KEY_COLUMNS), "left_anti").unionByName(upserts)


def report_revisions(
    revisions: DataFrame, shown: Sequence[str], tolerance: float = 1e-9
) -> DataFrame:
    """Report each revision's `action` and new `shown` values, skipping updates within tolerance."""
    names = revisions.schema["new"].dataType.names
    columns.require_columns(shown, names)
    changed = [
        _differs(col(f"old.{name}"), col(f"new.{name}"), tolerance) for name in names
    ]
    action = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .when(reduce(operator.or_, changed), "update")
    )
    report = revisions.select(
        *KEY_COLUMNS, action.alias("action"), *(f"new.{name}" for name in shown)
    )
    return report.filter(col("action").isNotNull())


def audit_morning_features(
    snapshots: DataFrame, matrix: DataFrame, tolerance: float = 1e-8
) -> DataFrame:
    """Compare point-in-time morning features with a later matrix, per `as_of` date and field."""
    fields = [name for name in snapshots.columns if name not in ("as_of", "ticker")]
    revised = matrix.select(
        "ticker", col("date").alias("as_of"), struct(*fields).alias("later")
    )
    # One row per `as_of` date, so it is safe to broadcast; other dates are then never shuffled.
    revised = revised.join(
        broadcast(snapshots.select("as_of").distinct()), "as_of", "left_semi"
    )
    comparisons = [
        struct(
            lit(name).alias("field"),
            col(name).alias("then"),
            col("later")[name].alias("now"),
        )
        for name in fields
    ]
    pairs = snapshots.join(revised, ["ticker", "as_of"]).select(
        "as_of", inline(array(*comparisons))
    )
    old_value, new_value = col("then"), col("now")
    abs_diff = when(
        F.abs(new_value - old_value) > tolerance, F.abs(new_value - old_value)
    )
    return pairs.groupBy("as_of", "field").agg(
        count("*").alias("n_pairs"),
        count_if(old_value.isNull() != new_value.isNull()).alias("n_null_mismatch"),
        count(abs_diff).alias("n_changed"),
        F.max(abs_diff).alias("max_change"),
    )


def _differs(old: Column, new: Column, tolerance: float) -> Column:
    return coalesce(F.abs(new - old) > tolerance, ~old.eqNullSafe(new))
