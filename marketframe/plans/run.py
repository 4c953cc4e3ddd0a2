"""Run context shared by all jobs: source tables, ticker lists and the output folder."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import cached_property, reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketframe.config import Settings
from marketframe.operators.bars import merge_duplicate_bars, normalize_bars
from marketframe.operators.calendar import align_calendar, pack_histories
from marketframe.operators.technicals import technicals
from marketframe.operators.tickers import Tickers, ticker_table
from marketframe.scratch import (
    SHUFFLE_PARTITIONS_KEY,
    new_scratch_path,
    estimate_partition_count,
)
from marketframe.session import apply_job_defaults
from marketframe.sources.changing import Changing, fingerprint_files
from marketframe.sources.files import FilePath
from marketframe.sources.landing import ROOT_FOLDER, read_stream, read_table, woken_by
from marketframe.sources.snapshots import Snapshot, fingerprint, reject_bad_dates
from marketframe.streaming.outputs import Destination, LiveResult
from marketframe.streaming.rollover import stream_with_rollover

Result = TypeVar("Result")
DataFrameBuilder = Callable[["Run"], DataFrame]

MAX_PARALLEL_STEPS = 4
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


class Run:
    """The inputs and outputs of one job run. Table `x` maps to the file or folder `x.<format>`."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings) -> None:
        apply_job_defaults(spark)
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.settings = settings
        self.config = settings.features

    @cached_property
    def output_dir(self) -> str:
        """The configured output folder, or a new scratch folder if none is set."""
        return self.settings.output_dir or new_scratch_path(self.spark)

    def with_settings(self, **overrides: object) -> "Run":
        """Return a new run with the given settings overridden and the same data and output folders."""
        new_run = Run(self.spark, self.data_dir, replace(self.settings, **overrides))
        new_run.output_dir = self.output_dir
        return new_run

    def table(self, name: str) -> DataFrame:
        """Read a source table."""
        self._make_room_for(name)
        return read_table(
            self.spark, self.path(name), name, self.settings.source_format
        )

    def stream(self, name: str, landing_folder: str = ROOT_FOLDER) -> DataFrame:
        """Read one landing folder of a source table as a stream."""
        options = (
            self.settings.source_format,
            self.settings.files_per_batch,
            landing_folder,
        )
        return read_stream(self.spark, self.path(name), name, *options)

    def follow(
        self,
        start_query: Callable[..., LiveResult],
        destination: Destination,
        *table_names: str,
        watching: Sequence[str] = (),
    ) -> LiveResult:
        """Run a streaming query over the named tables, across all their landing folders.

        `start_query` is called with the streams and a `destination` keyword argument. A new file
        under any path in `watching` also triggers a micro-batch.
        """
        # The first micro-batch may contain the entire backlog.
        for name in table_names:
            self._make_room_for(name)

        def start_for_folder(folder_destination: Destination) -> LiveResult:
            first_stream, *other_streams = (
                self.stream(name, folder_destination.leg) for name in table_names
            )
            return start_query(
                reduce(woken_by, watching, first_stream),
                *other_streams,
                destination=folder_destination,
            )

        return stream_with_rollover(
            start_for_folder, list(map(self.path, table_names)), destination
        )

    def changing(
        self,
        build: DataFrameBuilder,
        name: str,
        build_dependencies: DataFrameBuilder | None = None,
    ) -> Changing:
        """Wrap `build` as a stream side input that is rebuilt when the source table changes."""
        return self.changing_with(self.path(name), build, build_dependencies)

    def changing_with(
        self,
        path: str,
        build: DataFrameBuilder,
        build_dependencies: DataFrameBuilder | None = None,
    ) -> Changing:
        """Wrap `build` as a stream side input that is rebuilt when the files under `path` change.

        `build_dependencies` returns the rows that the result depends on. A change to the ticker
        lists or feature parameters also triggers a rebuild, and invalidates every session.
        """
        ticker_lists = (
            self.settings.loaded,
            self.settings.universe,
            self.settings.traded,
        )
        version_params = {"lists": ticker_lists, "features": self.config}
        has_instruments = FilePath(self.spark, self.path("instruments")).exists()
        instrument_paths = [self.path("instruments")] if has_instruments else []

        def compute_version(*paths: str) -> str:
            return fingerprint(
                version_params
                | {"files": paths and fingerprint_files(self.spark, paths)}
            )

        def build_all_dependencies() -> DataFrame:
            settings_df = self.spark.range(1).select(
                lit(compute_version(*instrument_paths)).alias("settings")
            )
            return build_dependencies(self.with_settings()).unionByName(
                settings_df, allowMissingColumns=True
            )

        return Changing(
            lambda: compute_version(path, *instrument_paths),
            lambda: build(self.with_settings()),
            build_dependencies and build_all_dependencies,
        )

    @cached_property
    def loaded(self) -> Tickers:
        """The tickers whose history and opening quotes are loaded."""
        return self._tickers(self.settings.loaded, "is_loaded")

    @cached_property
    def universe(self) -> Tickers:
        """The funds for which features and labels are computed."""
        return self._tickers(self.settings.universe, "in_universe")

    @cached_property
    def traded(self) -> Tickers:
        """The funds whose positions are tracked."""
        return self._tickers(self.settings.traded, "is_traded")

    def universe_size(self) -> int:
        """Count the funds in the universe, which is an upper bound on the funds per date."""
        return ticker_table(self.spark, self.universe).count()

    def bars(self) -> DataFrame:
        """Read all source bars as typed rows, including their received date."""
        return self.checked(
            normalize_bars(self.table("daily_bars"), keep=["received_on"])
        )

    def checked(self, bars: DataFrame) -> DataFrame:
        """Return typed bars or quotes unchanged. In strict mode, raise if any lacks a valid date."""
        if self.settings.strict:
            reject_bad_dates(bars, self.data_dir)
        return bars

    def merged_bars(self) -> DataFrame:
        """Return the bars deduplicated to one row per ticker and date."""
        return merge_duplicate_bars(self.bars())

    def panel(self) -> DataFrame:
        """Return the deduplicated bars aligned to the calendar shared by all tickers."""
        return align_calendar(pack_histories(self.merged_bars()))

    def technicals(self, tickers: Tickers | None = None) -> DataFrame:
        """Compute technicals from all source bars, optionally returning only the given tickers."""
        return technicals(self.bars(), self.config, tickers)

    def fund_technicals(self) -> DataFrame:
        """Compute technicals for the funds in the universe."""
        return self.technicals(self.universe)

    def snapshot(self, dataset: str, **parameters: object) -> Snapshot:
        """Return the snapshot for a result keyed by source, run date and parameters."""
        parameters |= self._origin()
        return Snapshot(
            self.spark, self.output_dir, dataset, self.settings.run_date, parameters
        )

    def folder(self, name: str, **parameters: object) -> str:
        """Return the path of an incremental result shared by runs with this source and parameters."""
        return f"{self.output_dir}/{name}/{fingerprint(parameters | self._origin())}"

    def destination(self, job_name: str, **parameters: object) -> Destination:
        """Return the destination for a stream's output tables and checkpoints."""
        return Destination(
            self.spark, self.folder(job_name, **parameters), self.settings.trigger
        )

    def in_parallel(self, steps: Iterable[Callable[[], Result]]) -> list[Result]:
        """Run independent steps concurrently so that a small one does not leave the cluster idle."""
        with ThreadPoolExecutor(MAX_PARALLEL_STEPS) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(step))
                for step in steps
            ]
        return [future.result() for future in futures]

    def path(self, name: str) -> str:
        """Return the landing path of a source table."""
        default_path = f"{self.data_dir}/{name}.{self.settings.source_format}"
        return self.settings.sources.get(name, default_path)

    def _make_room_for(self, name: str) -> None:
        """Raise the initial shuffle partition count to fit a table; AQE coalesces small partitions."""
        conf = self.spark.conf
        required_partitions = estimate_partition_count(self.spark, [self.path(name)])
        if required_partitions > int(
            conf.get(INITIAL_PARTITIONS_KEY, None) or conf.get(SHUFFLE_PARTITIONS_KEY)
        ):
            conf.set(INITIAL_PARTITIONS_KEY, required_partitions)

    def _origin(self) -> dict[str, object]:
        return {"source": self.path("*"), "other_sources": dict(self.settings.sources)}

    def _tickers(self, configured: tuple[str, ...] | None, flag_col: str) -> Tickers:
        return (
            self.table("instruments").filter(flag_col).select("ticker")
            if configured is None
            else configured
        )
