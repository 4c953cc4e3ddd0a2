"""A durable archive of the broker's raw bars, partitioned by month for efficient range scans.

Landed files store dates as strings in several formats, and a late row may be months old, so any
query against them has to parse every file. The archive parses each delivery once, at ingestion.
"""

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    isnull,
    lit,
    size,
    trunc,
    xxhash64,
)

from marketframe.columns import KEY_COLUMNS, PRICE_COLUMNS
from marketframe.functions.dates import as_date
from marketframe.operators.bars import normalize_bars
from marketframe.operators.tickers import Tickers, filter_tickers
from marketframe.sources.snapshots import QUARANTINE
from marketframe.sources.table import Table

ARCHIVE_COLUMNS = (*KEY_COLUMNS, "bar_date", *PRICE_COLUMNS, "received_on")

DateBound = dt.date | str


class BarArchive:
    """All bars ever delivered, in a partition per month and one for the unreadable dates.

    Nothing is merged or dropped: repeats, corrections and rows without a price all stay, under
    their own date, and with NaN and infinite prices as null.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = Table(spark, path)

    def deliveries(self) -> dict[str, str]:
        """Return the content hash of each archived delivery, keyed by delivery name."""
        return (
            self._table.saved_parameters()["deliveries"] if self._table.exists() else {}
        )

    def file(self, delivery: str, daily_bars: DataFrame) -> bool:
        """Atomically append a delivery of landed bars without reading earlier deliveries.

        Returns whether the delivery was new. Archiving it again is a no-op, but reusing its name
        for different rows raises an error.
        """
        bars = normalize_bars(daily_bars, keep=["bar_date", "received_on"]).select(
            *ARCHIVE_COLUMNS
        )
        archived = self.deliveries()
        digest = _content_hash(bars)
        if delivery in archived:
            if archived[delivery] != digest:
                raise ValueError(
                    f"other rows have been filed as the delivery {delivery!r}"
                )
            return False
        self._writable(archived | {delivery: digest}).append(
            _cluster_by_date(bars), compact=False
        )
        return True

    def read(
        self, tickers: Tickers | None, start: DateBound, end: DateBound
    ) -> DataFrame:
        """Read the bars for `tickers` (all if None) from `start` to `end`, inclusive.

        Only the matching month partitions are read, and Parquet statistics skip their other dates.
        """
        start, end = as_date(start), as_date(end)
        months = [
            month for month in self._months() if start.replace(day=1) <= month <= end
        ]
        bars = self._table.read(months).filter(
            f"date BETWEEN DATE '{start}' AND DATE '{end}'"
        )
        return _select_ticker_bars(bars, tickers)

    def quarantine(self, tickers: Tickers | None = None) -> DataFrame:
        """Return the rows with unparseable dates, which could belong to any date range."""
        return _select_ticker_bars(self._table.read([QUARANTINE]), tickers)

    def serve(
        self, tickers: Tickers, requests: Mapping[str, tuple[DateBound, DateBound]]
    ) -> DataFrame:
        """Union the bars of each named date range and all quarantined rows, labelled by `request`."""
        bars_by_request = {
            name: self.read(tickers, *bounds) for name, bounds in requests.items()
        }
        labelled_dfs = (
            bars.select(lit(name).alias("request"), "*")
            for name, bars in [
                *bars_by_request.items(),
                (QUARANTINE, self.quarantine()),
            ]
        )
        return reduce(DataFrame.union, labelled_dfs)

    def inventory(self) -> DataFrame:
        """Return counts and the last delivery date per `month`, which is null for the quarantine."""
        by_month = self._table.read().groupBy(trunc("date", "month").alias("month"))
        return by_month.agg(
            count("*").alias("n_rows"),
            count_distinct("ticker").alias("n_tickers"),
            size(collect_set("date")).cast("long").alias("n_dates"),
            F.max("received_on").alias("last_received_on"),
        )

    def compact(self, start: DateBound, end: DateBound) -> None:
        """Rewrite the month partitions in a date range to compact small per-delivery files."""
        start_month = as_date(start).replace(day=1)
        end_date = as_date(end)
        months = [month for month in self._months() if start_month <= month <= end_date]
        bars = _cluster_by_date(self._table.read(months))
        self._writable(self.deliveries()).append(bars, replacing=months, compact=False)

    def _months(self) -> list[dt.date]:
        return [
            as_date(name) for name in self._table.partitions() if name != QUARANTINE
        ]

    def _writable(self, deliveries: Mapping[str, str]) -> Table:
        metadata = {"deliveries": deliveries}
        return Table(self._table.spark, self._table.path, col("month"), metadata)


def _cluster_by_date(bars: DataFrame) -> DataFrame:
    """Rebalance and sort the bars by date. Spark splits any date that is too large for one task."""
    month = coalesce(trunc("date", "month").cast("string"), lit(QUARANTINE))
    rebalanced = bars.withColumn("month", month).hint("rebalance", "date")
    return rebalanced.sortWithinPartitions("month", "date", "ticker")


def _select_ticker_bars(bars: DataFrame, tickers: Tickers | None) -> DataFrame:
    return (bars if tickers is None else filter_tickers(bars, tickers)).select(
        *ARCHIVE_COLUMNS
    )


def _content_hash(bars: DataFrame) -> str:
    """Hash the rows regardless of order. `xxhash64` skips nulls, so null flags are hashed too."""
    row_hash = xxhash64(*ARCHIVE_COLUMNS, *map(isnull, PRICE_COLUMNS)).cast(
        "decimal(20)"
    )
    return "{}:{}".format(*bars.agg(count("*"), F.sum(row_hash)).first())
