"""Approximate aggregates from mergeable, bounded-size sketches built map-side before a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from marketframe import columns
from marketframe.functions.dates import (
    DAY_MS,
    HOUR_MS,
    floor_to_interval,
    epoch_ms_to_timestamp,
)
from marketframe.functions.windows import up_to_now
from marketframe.operators.reshape import value_vectors
from marketframe.operators.ticks import clean_ticks, trade_epoch_ms


def feature_quantiles(
    dataset: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    accuracy: int = 4000,
) -> DataFrame:
    """Estimate percentiles of each value column, with relative rank error about 1 / `accuracy`."""
    names = columns.non_key_columns(dataset.columns)
    melted = value_vectors(dataset, names).select(
        posexplode("vector").alias("column", "value")
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = melted.groupBy("column").agg(
        count("value").alias("n_values"),
        percentile_approx("value", probabilities, accuracy).alias("values"),
    )
    exploded = quantiles.select(
        "*", posexplode(lit(list(percentiles))).alias("place", "percent")
    )
    feature = get(lit(names), "column")
    value = get("values", "place")
    return exploded.select(
        feature.alias("feature"), "percent", "n_values", value.alias("value")
    )


def price_bands(ticks: DataFrame, accuracy: int = 500) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of trade prices per symbol and session."""
    bands = percentile_approx("price", [0.05, 0.5, 0.95], accuracy)
    return (
        clean_ticks(ticks)
        .groupBy("sym", "session_date")
        .agg(
            count("*").alias("n_ticks"),
            *(bands[i].alias(name) for i, name in enumerate(("p05", "p50", "p95"))),
        )
    )


def active_symbols(ticks: DataFrame, precision_bits: int = 16) -> DataFrame:
    """Estimate distinct symbols per clock hour and since midnight using HyperLogLog.

    A precision of 16 bits gives a relative error of about 0.4%.
    """
    # Hash the symbols because the sketch skips empty strings, which count as a symbol here.
    sketch = hll_sketch_agg(xxhash64("sym"), precision_bits)
    hourly = (
        ticks.filter(col("sym").isNotNull())
        .groupBy(floor_to_interval(trade_epoch_ms(), HOUR_MS).alias("hour_ms"))
        .agg(count("*").alias("n_rows"), sketch.alias("sketch"))
    )
    day_window = up_to_now(
        Window.partitionBy(floor_to_interval(col("hour_ms"), DAY_MS)).orderBy("hour_ms")
    )
    return hourly.select(
        epoch_ms_to_timestamp(col("hour_ms")).alias("hour_start"),
        "n_rows",
        hll_sketch_estimate("sketch").alias("symbols_in_hour"),
        hll_sketch_estimate(hll_union_agg("sketch").over(day_window)).alias(
            "symbols_so_far"
        ),
    )


def count_session_ticks(ticks: DataFrame) -> DataFrame:
    """Count rows per session and symbol, adding each session's total as a null-symbol row."""
    counts = ticks.filter(col("sym").isNotNull()).groupBy("session_date", "sym").count()
    exploded = counts.withColumn("sym", explode(array("sym", lit(None))))
    return exploded.groupBy("session_date", "sym").agg(F.sum("count").alias("n_rows"))


def merge_frequency_summary(
    summary: DataFrame, counts: DataFrame, max_counters: int
) -> DataFrame:
    """Merge `count_session_ticks` rows into a summary of up to `max_counters` symbols per session.

    This is the mergeable Misra-Gries summary (Agarwal et al., 2012): all counts are decremented
    by the largest count that does not fit. A count is never overestimated, and is underestimated
    by at most the session's total / (max_counters + 1). The total stays exact.
    """
    merged = summary.unionByName(counts).groupBy("session_date", "sym")
    merged = merged.agg(F.sum("n_rows").alias("n_rows"))
    session_window = Window.partitionBy("session_date")
    # The total row ranks first. Spark applies the limit inside each task before the shuffle.
    rank = row_number().over(session_window.orderBy(desc("n_rows"), "sym"))
    top_counts = merged.withColumn("place", rank).filter(
        col("place") <= max_counters + 2
    )
    decrement = F.max(when(col("place") == max_counters + 2, col("n_rows"))).over(
        session_window
    )
    adjusted_count = col("n_rows") - zeroifnull(when(col("sym").isNotNull(), decrement))
    return top_counts.select(
        "session_date", "sym", adjusted_count.alias("n_rows")
    ).filter("n_rows > 0")


def find_heavy_hitters(
    summary: DataFrame, min_share: float, max_counters: int
) -> DataFrame:
    """Return the symbols in a frequency summary that may reach `min_share` of a session's rows."""
    session_total = F.max("n_rows").over(Window.partitionBy("session_date"))
    estimates = summary.withColumn("session_rows", session_total).withColumnRenamed(
        "n_rows", "estimated_rows"
    )
    threshold = col("session_rows") * (min_share - 1 / (max_counters + 1))
    return estimates.filter(
        col("sym").isNotNull() & (col("estimated_rows") >= threshold)
    )
