"""Provisional daily bars aggregated from trades, used until the broker's bars arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from marketframe.columns import KEY_COLUMNS, PRICE_COLUMNS
from marketframe.functions.dates import in_regular_hours
from marketframe.operators.bars import has_price
from marketframe.operators.joins import lookup_join
from marketframe.operators.tick_quality import CLEAN
from marketframe.operators.ticks import SYMBOL_SESSION_KEYS, trade_sort_key
from marketframe.scratch import materialize


def build_bars_and_rejects(validated_ticks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return typed bars per symbol and session from clean regular-hours ticks, and the rejects.

    Both come from a single aggregation in which each rejected tick forms its own group, so the
    clean ticks are neither validated twice nor materialized.
    """
    is_clean = col("verdict") == CLEAN
    reject = when(~is_clean, struct(*validated_ticks.columns)).alias("reject")
    open_price = min_by("price", trade_sort_key())
    close_price = max_by("price", trade_sort_key())
    prices = zip(
        (open_price, F.max("price"), F.min("price"), close_price), PRICE_COLUMNS
    )
    filtered = validated_ticks.filter(~is_clean | in_regular_hours(col("time_ms")))
    grouped = filtered.groupBy(*SYMBOL_SESSION_KEYS, reject)
    aggregated = materialize(
        grouped.agg(*(price.alias(name) for price, name in prices))
    )
    bars = (
        aggregated.filter("reject IS NULL")
        .drop("reject")
        .toDF(*KEY_COLUMNS, *PRICE_COLUMNS)
    )
    return bars, aggregated.filter("reject IS NOT NULL").select("reject.*")


def fill_histories(
    histories: DataFrame, provisional_bars: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the packed histories filled with provisional bars, and the bars that were added.

    A provisional bar is only added to a history that has an earlier close. It never overwrites an
    existing bar, even one with a null close. The few eligible bars are computed once and
    checkpointed.
    """
    bars_with_close = F.filter("bars", lambda bar: bar["close"].isNotNull())
    first_close = array_min(bars_with_close["date"]).alias("first_close")
    existing = histories.select("ticker", col("bars.date").alias("dates"), first_close)
    # Both joins hash the small provisional side, so the histories are not reshuffled or sorted.
    candidates = existing.join(provisional_bars.hint("shuffle_hash"), "ticker")
    missing = candidates.filter(
        "date > first_close AND NOT array_contains(dates, date)"
    )
    packed = collect_list(struct("date", *PRICE_COLUMNS)).alias("added")
    added = materialize(missing.groupBy("ticker").agg(packed))

    bars = coalesce(sort_array(concat("bars", "added")), "bars").alias("bars")
    filled = histories.join(added.hint("shuffle_hash"), "ticker", "left").select(
        "ticker", bars
    )
    return filled, added.select("ticker", inline("added"))


def with_source(df: DataFrame, added_bars: DataFrame) -> DataFrame:
    """Add `source`: "ticks" for added bars, "broker" for other rows with a price, else "none"."""
    source_lookup = added_bars.select(*KEY_COLUMNS, lit("ticks").alias("source"))
    default_source = when(has_price(), "broker").otherwise("none")
    joined = lookup_join(df, source_lookup, KEY_COLUMNS, "left")
    return joined.withColumn("source", coalesce("source", default_source))
