"""From raw daily bars to one clean bar per ticker and date, and on to longer periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    trunc,
    when,
)

from marketframe.columns import KEY_COLUMNS, PRICE_COLUMNS
from marketframe.functions.dates import parse_trade_date
from marketframe.functions.numeric import finite_or_null, relative_change


def normalize_bars(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type landed bars or quotes: `keep`, ticker, date, the prices they have, and `bad_date`.

    NaN and infinite prices become null. So does an unreadable date, whose text goes to
    `bad_date`. No row is dropped.
    """
    prices = [
        finite_or_null(f"px_{name}").alias(name)
        for name in PRICE_COLUMNS
        if f"px_{name}" in raw.columns
    ]
    # As a plain column, the parsing would be copied into every later filter on the date.
    dated = raw.withColumn("date", explode(array(parse_trade_date(col("bar_date")))))
    bad_date = when(col("date").isNull(), col("bar_date")).alias("bad_date")
    return dated.select(*keep, *KEY_COLUMNS, *prices, bad_date)


def append_snapshot(history: DataFrame, opens: DataFrame) -> DataFrame:
    """Stack a morning's quotes under the history, as bars that have only an open."""
    return history.select(*KEY_COLUMNS, *PRICE_COLUMNS).unionByName(
        opens.select(*KEY_COLUMNS, "open"), allowMissingColumns=True
    )


def has_price() -> Column:
    """Whether a typed row carries any price at all."""
    return coalesce(*PRICE_COLUMNS).isNotNull()


def mask_high_low(bars: DataFrame) -> DataFrame:
    """Blank the highs and lows, except where no other price shows that there was a bar."""
    has_no_other = coalesce("open", "close").isNull()
    return bars.withColumns(
        {name: when(has_no_other, col(name)) for name in ("high", "low")}
    )


def merge_duplicate_bars(bars: DataFrame) -> DataFrame:
    """One bar per ticker and date: each price is the mean of those delivered for it.

    Rows without a date or without any price are left out. Tasks average their own rows before
    the shuffle, so a ticker with very many repeats moves no more data than any other.
    """
    usable = bars.filter(col("date").isNotNull() & has_price())
    means = {name: avg(name) for name in PRICE_COLUMNS}
    # Summing copies changes a price's last bits, which shows once a return is taken or rounded.
    for name in ("open", "close"):
        means[name] = when(F.min(name) == F.max(name), F.max(name)).otherwise(
            means[name]
        )
    return usable.groupBy(*KEY_COLUMNS).agg(
        *(mean.alias(name) for name, mean in means.items())
    )


def latest_closes(merged: DataFrame) -> DataFrame:
    """Each ticker's most recent close."""
    closed = merged.filter(col("close").isNotNull())
    return closed.groupBy("ticker").agg(max_by("close", "date").alias("close"))


def period_bars(
    merged: DataFrame, periods: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Roll daily bars up to weeks, months, quarters or years, with close-to-close returns."""
    unknown = set(periods) - {"week", "month", "quarter", "year"}
    if unknown:
        raise ValueError(f"unknown periods: {', '.join(sorted(unknown))}")
    starts = [
        struct(lit(period).alias("period"), trunc("date", period).alias("period_start"))
        for period in periods
    ]

    def date_with(price: str) -> Column:
        return when(col(price).isNotNull(), col("date"))

    rolled = (
        merged.repartition("ticker")
        .select("*", inline(array(*starts)))
        .groupBy("ticker", "period", "period_start")
        .agg(
            min_by("open", date_with("open")).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", date_with("close")).alias("close"),
            count("*").alias("n_bars"),
        )
    )
    previous = lag("close").over(
        Window.partitionBy("ticker", "period").orderBy("period_start")
    )
    return rolled.withColumn("period_return", relative_change(col("close"), previous))
