"""Jobs that take point-in-time snapshots of a run date's price history and opening quotes."""

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from marketframe.columns import KEY_COLUMNS, PRICE_COLUMNS
from marketframe.config import DEFAULT_SETTINGS, Settings
from marketframe.operators.quotes import first_index_quotes
from marketframe.operators.tickers import ticker_fingerprint
from marketframe.plans.run import Run
from marketframe.sources.bar_archive import BarArchive
from marketframe.sources.landing import scan_bars, scan_open_snapshot
from marketframe.sources.snapshots import load_or_validate


def history_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Create or reuse the run date's snapshot of the loaded tickers' bars in the date range."""
    history = InputLoader(Run(spark, data_dir, settings)).saved_history()
    return history.select(lit(settings.run_date).alias("as_of"), "*")


def open_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Create or reuse the run date's snapshot of the loaded tickers' opening quotes."""
    opens = InputLoader(Run(spark, data_dir, settings)).saved_opens()
    as_of = lit(settings.run_date).alias("as_of")
    return opens.select("quote_id", as_of, "ticker", "date", "open")


def index_open(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the volatility index's daily opening level, taken from the first quote received."""
    run = Run(spark, data_dir, settings)
    return first_index_quotes(run.table("open_quotes"), run.config.index_ticker)


def index_open_level(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> float | None:
    """Return the run date's index open as a scalar. Raise `LookupError` if there is no quote."""
    index_opens = index_open(spark, data_dir, settings)
    row = index_opens.filter(col("run_date") == settings.run_date).first()
    if row is None or row.quote_id is None:
        raise LookupError(
            f"no {settings.features.index_ticker} quote on {settings.run_date}"
        )
    return row.index_open


class InputLoader:
    """Loads a run date's history and opening quotes from the source or from snapshots.

    If `received_before` is set, the history includes only bars received before that date.
    """

    def __init__(self, run: Run, received_before: dt.date | None = None) -> None:
        self.run = run
        self.received_before = received_before

    @cached_property
    def parameters(self) -> dict[str, object]:
        """The parameters, besides the source and run date, that determine which rows are loaded."""
        archive_path = self.run.settings.bar_archive
        return {
            **({} if archive_path is None else {"archive": archive_path}),
            "loaded": ticker_fingerprint(self.run.spark, self.run.loaded),
            "start": self.run.settings.start,
            "end": self.run.settings.last_date,
            "received_before": self.received_before,
        }

    def history(self) -> DataFrame:
        """Read the typed bars in the date range, plus any whose date cannot be parsed."""
        settings = self.run.settings
        tickers = self.run.loaded
        date_range = settings.start, settings.last_date
        received_filter = lit(True)
        if self.received_before is not None:
            received_filter = col("received_on") < self.received_before
        if settings.bar_archive is None:
            return scan_bars(
                self.run.table("daily_bars").filter(received_filter),
                tickers,
                *date_range,
            )
        archive = BarArchive(self.run.spark, settings.bar_archive)
        bars = (
            archive.read(tickers, *date_range)
            .union(archive.quarantine(tickers))
            .filter(received_filter)
        )
        bad_date = when(isnull("date"), col("bar_date")).alias("bad_date")
        return bars.select(*KEY_COLUMNS, *PRICE_COLUMNS, bad_date)

    def opens(self) -> DataFrame:
        """Read the typed opening quotes for the run date."""
        raw_quotes = self.run.table("open_quotes")
        return scan_open_snapshot(
            raw_quotes, self.run.loaded, self.run.settings.run_date
        )

    def saved_history(self) -> DataFrame:
        """Load the history snapshot, writing it first if it is missing or incomplete."""
        snapshot = self.run.snapshot("history", **self.parameters)
        return load_or_validate(snapshot, self.history, self.run.settings.strict)

    def saved_opens(self) -> DataFrame:
        """Load the opening quotes snapshot, writing it first if it is missing or incomplete."""
        snapshot = self.run.snapshot("opens", loaded=self.parameters["loaded"])
        return load_or_validate(snapshot, self.opens, self.run.settings.strict)
