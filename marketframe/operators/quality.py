"""Data quality checks for bars and quotes: invalid rows, gaps, outliers and reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    row_number,
    when,
)

from marketframe.columns import KEY_COLUMNS, PRICE_COLUMNS
from marketframe.functions.windows import ticker_window, sessions_ago
from marketframe.operators.bars import merge_duplicate_bars
from marketframe.operators.joins import lookup_join


def bar_quarantine_conditions() -> dict[str, Column]:
    """Return the conditions under which a typed bar is quarantined, keyed by reason."""
    return {
        "bad_date": col("date").isNull(),
        "nonpositive_price": least(*PRICE_COLUMNS) <= 0,
        "high_below_low": col("high") < col("low"),
    }


def faulty_bars(bars: DataFrame) -> DataFrame:
    """Return the typed bars that meet any quarantine condition, with an array of `reasons`."""
    reasons = [
        when(condition, reason)
        for reason, condition in bar_quarantine_conditions().items()
    ]
    return bars.withColumn("reasons", array_compact(array(*reasons))).filter(
        "size(reasons) > 0"
    )


def bar_quality_report(bars: DataFrame) -> DataFrame:
    """Count each kind of quality issue per ticker in typed bars that include `received_on`."""
    conditions = bar_quarantine_conditions()
    per_date = bars.groupBy(*KEY_COLUMNS).agg(
        count("*").alias("n_rows"),
        count_if(col("close").isNull()).alias("n_missing_closes"),
        count_if(conditions["nonpositive_price"]).alias("n_nonpositive"),
        count_if(conditions["high_below_low"]).alias("n_inverted"),
        count_if(col("received_on") > col("date")).alias("n_late"),
        (F.min("close") < F.max("close")).alias("has_conflict"),
    )
    has_date = col("date").isNotNull()

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(name)).otherwise(0))

    issue_columns = ("n_missing_closes", "n_nonpositive", "n_inverted", "n_late")
    return per_date.groupBy("ticker").agg(
        F.sum("n_rows").alias("n_rows"),
        sum_if("n_rows", ~has_date).alias("n_bad_dates"),
        *(sum_if(name, has_date).alias(name) for name in issue_columns),
        count_if(has_date & (col("n_rows") > 1)).alias("n_repeated_dates"),
        count_if(has_date & col("has_conflict")).alias("n_conflicting_dates"),
    )


def bar_gaps(panel: DataFrame) -> DataFrame:
    """Find each run of consecutive panel dates with a null close after a ticker's first close."""
    # Rows are streamed in date order; no state is kept for the many closes without a gap.
    numbered = panel.withColumns(
        {
            "place": row_number().over(ticker_window()).cast("long"),
            "date_before": sessions_ago("date", 1),
            "date_after": sessions_ago("date", -1),
        }
    )
    # A gap ends just before the next close, or on the panel's last date if there is none.
    is_missing = col("close").isNull()
    boundaries = numbered.filter(~is_missing | col("date_after").isNull()).withColumns(
        {
            "end": when(is_missing, col("date")).otherwise(col("date_before")),
            "end_place": col("place") - (~is_missing).cast("int"),
        }
    )
    return boundaries.select(
        "ticker",
        col("date_after").alias("gap_start"),
        sessions_ago("end", -1).alias("gap_end"),
        (sessions_ago("end_place", -1) - col("place")).alias("n_dates"),
        col("close").alias("close_before"),
        sessions_ago("close", -1).alias("close_after"),
    ).filter("n_dates > 0")


def price_spikes(merged_bars: DataFrame, factor: float = 5.0) -> DataFrame:
    """Find positive closes more than `factor` times above or below both adjacent positive ones."""
    with_neighbours = merged_bars.filter("close > 0").select(
        *KEY_COLUMNS,
        "close",
        sessions_ago("close", 1).alias("close_before"),
        sessions_ago("close", -1).alias("close_after"),
    )
    close = col("close")
    neighbours = ("close_before", "close_after")
    is_spike = (close > greatest(*neighbours) * factor) | (
        close < least(*neighbours) / factor
    )
    return with_neighbours.dropna().filter(is_spike)


def reconcile_open_quotes(
    quotes: DataFrame, bars: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Compare typed quotes with the opens of later bars and count the outcomes per `run_date`."""
    # One row per run date, so it is safe to broadcast.
    run_dates = broadcast(quotes.select(col("run_date").alias("date")).distinct())
    settled_opens = merge_duplicate_bars(
        bars.join(run_dates, "date", "left_semi")
    ).select("ticker", col("date").alias("run_date"), col("open").alias("settled_open"))
    joined = lookup_join(quotes, settled_opens, ["ticker", "run_date"], "left")
    conditions = {
        "n_bad_date": col("date").isNull(),
        "n_wrong_day": col("date") != col("run_date"),
        "n_no_price": col("open").isNull(),
        "n_no_bar": col("settled_open").isNull(),
        "n_matched": F.abs(col("open") - col("settled_open")) <= tolerance,
        "n_differing": lit(True),
    }
    first_match = coalesce(
        *(when(condition, name) for name, condition in conditions.items())
    )
    counts = [count_if(col("verdict") == name).alias(name) for name in conditions]
    return joined.withColumn("verdict", first_match).groupBy("run_date").agg(*counts)
