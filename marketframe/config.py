"""Configuration for feature computation and job runs."""

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field

from marketframe.functions.dates import as_date


@dataclass(frozen=True)
class FeatureConfig:
    """Feature parameters. All lengths are in sessions of the shared trading calendar.

    Attributes:
        index_ticker: Ticker of the volatility index, whose features are joined onto every fund.
        horizons: Horizons of the trailing and forward returns.
        periods: Number of consecutive, non-overlapping trailing returns per horizon.
        ma_windows: Window lengths of the moving averages.
        vol_window: Window length of the volatility estimate; 250 sessions are a trading year.
        decimals: Number of decimal places that moving averages are rounded to.
        index_decimals: Number of decimal places for the index's moving averages.
        keep_open_only: Whether a date with opens but no closes counts as a session. Required
            for morning inference, where the latest date has no closes yet.
    """

    index_ticker: str = "VIX"
    horizons: tuple[int, ...] = (1, 5, 20)
    periods: int = 4
    ma_windows: tuple[int, ...] = (5, 10, 30, 60, 100)
    vol_window: int = 250
    decimals: int = 4
    index_decimals: int = 2
    keep_open_only: bool = True

    def __post_init__(self) -> None:
        for name in ("horizons", "ma_windows"):
            lengths = tuple(sorted(set(getattr(self, name))))
            if not lengths or lengths[0] < 1:
                raise ValueError(
                    f"{name} needs at least one length, all positive: {lengths}"
                )
            object.__setattr__(self, name, lengths)
        if self.periods < 1:
            raise ValueError(f"periods must be positive: {self.periods}")
        if self.vol_window < 2:
            raise ValueError(f"vol_window must be at least 2: {self.vol_window}")
        if not (0 <= self.decimals <= 6 and 0 <= self.index_decimals <= 6):
            raise ValueError("moving averages can be quoted with 0 to 6 decimals")

    @property
    def longest_window(self) -> int:
        """The longest lookback window of any technical indicator, in sessions."""
        return max(*self.ma_windows, self.vol_window)


@dataclass(frozen=True)
class Settings:
    """Settings for a job run. Dates may be passed as strings, with or without separators.

    Attributes:
        run_date: Logical date of the morning run. The library never reads the system clock.
        start: First date of the history used to build the feature matrix, inclusive. Features
            need a year of warm-up, so use `dataset_start` instead to narrow the output range.
        end: Last date of the history, inclusive. Defaults to the run date.
        dataset_start: First date of the datasets and training examples, inclusive. This filter
            is applied to the finished matrix, so one saved matrix can serve any range.
        dataset_end: Last date of the datasets, inclusive. Both default to the history's bounds.
        training_date: Pinned run date of the feature matrix that models are trained on.
        output_dir: Root directory for reading and writing snapshots, tables, models and stream
            checkpoints. Defaults to a new directory under `spark.checkpoint.dir`.
        sources: Path overrides for tables outside the data directory, keyed by table name.
        source_format: File format, and file extension, of the landed tables.
        bar_archive: Path of a `BarArchive` from which snapshots and feature matrices read their
            date range, instead of parsing all landed bars.
        strict: Fail on rows with an unparseable date instead of only quarantining them.
        loaded: Tickers whose history is loaded. Defaults to `is_loaded` in `instruments`.
        universe: Funds to compute features for. Defaults to `in_universe` in `instruments`.
        traded: Funds whose positions are tracked. Defaults to `is_traded` in `instruments`.
        features: Feature parameters.
        files_per_batch: Maximum number of input files per streaming micro-batch.
        trigger: Trigger interval, such as "10 seconds", at which streams poll until stopped.
            If unset, streams process the available files and terminate.
        use_saved_technicals: Have streams read the technicals that `technicals_refresh` saves in
            the output directory, instead of recomputing them whenever new bars arrive.
    """

    run_date: dt.date = dt.date(2018, 10, 31)
    start: dt.date = dt.date(2017, 1, 1)
    end: dt.date | None = None
    dataset_start: dt.date | None = None
    dataset_end: dt.date | None = None
    training_date: dt.date = dt.date(2018, 10, 31)
    output_dir: str | None = None
    sources: Mapping[str, str] = field(default_factory=dict)
    source_format: str = "parquet"
    bar_archive: str | None = None
    strict: bool = False
    loaded: tuple[str, ...] | None = None
    universe: tuple[str, ...] | None = None
    traded: tuple[str, ...] | None = None
    features: FeatureConfig = FeatureConfig()
    files_per_batch: int = 2000
    trigger: str | None = None
    use_saved_technicals: bool = False

    def __post_init__(self) -> None:
        for name in ("run_date", "start", "training_date"):
            object.__setattr__(self, name, as_date(getattr(self, name)))
        for name in ("end", "dataset_start", "dataset_end"):
            if getattr(self, name) is not None:
                object.__setattr__(self, name, as_date(getattr(self, name)))
        if any(
            isinstance(tickers, str)
            for tickers in (self.loaded, self.universe, self.traded)
        ):
            raise ValueError(
                "tickers must be given as a list, even if there is only one"
            )

    @property
    def last_date(self) -> dt.date:
        """Last date of the history, inclusive."""
        return self.end or self.run_date

    @property
    def dataset_range(self) -> tuple[dt.date, dt.date]:
        """First and last date of the datasets, both inclusive."""
        return self.dataset_start or self.start, self.dataset_end or self.last_date


DEFAULT_SETTINGS = Settings()
