"""Output sinks for streaming jobs, and handles for managing their queries and reading results."""

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from marketframe.session import PARQUET_ENCODINGS, PARQUET_OPTIONS, passing_defaults
from marketframe.sources.files import FilePath
from marketframe.sources.landing import ROOT_FOLDER, list_landing_folders
from marketframe.sources.table import Table, empty_df

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], None]


class QueryHandle(Protocol):
    """A streaming query, or any object that can be awaited and stopped like one."""

    def awaitTermination(self, timeout: float) -> bool | None: ...

    def processAllAvailable(self) -> None: ...

    def stop(self) -> None: ...


class BackgroundTask:
    """On-demand maintenance that runs in a background thread so it never blocks a batch."""

    def __init__(self, task: Callable[[], None]) -> None:
        self._work = task
        self._thread = ThreadPoolExecutor(1)
        self._started: list[Future] = []

    def request(self) -> None:
        """Schedule a run unless one is already queued. Re-raise any error from an earlier run."""
        while self._started and self._started[0].done():
            self._started.pop(0).result()
        if len(self._started) < 2:
            self._started.append(self._thread.submit(self._work))

    def awaitTermination(self, timeout: float) -> bool:
        """Return True immediately, since a background task should not keep a job alive."""
        return True

    def processAllAvailable(self) -> None:
        """Do nothing, since results are complete without the background task."""

    def stop(self) -> None:
        """Wait for all scheduled runs to finish and shut down the executor."""
        self._thread.shutdown()
        while self._started:
            self._started.pop(0).result()


@dataclass(frozen=True)
class LiveResult:
    """Running queries, and a function that reads the output they have committed so far."""

    queries: Sequence[QueryHandle]
    read: Callable[[], DataFrame]

    def view(self, transform: Callable[[DataFrame], DataFrame]) -> "LiveResult":
        """Return a handle to the same queries that applies `transform` on every read."""
        return LiveResult(self.queries, lambda: transform(self.read()))

    def alongside(self, *others: "LiveResult") -> "LiveResult":
        """Return a handle that reads this result but also awaits and stops `others`."""
        return LiveResult(
            [query for result in (self, *others) for query in result.queries], self.read
        )

    def catch_up(self) -> None:
        """Block until the queries have committed all currently available input."""
        # Wait twice: the first wait may end on a source poll that began before the files arrived.
        for query in [*self.queries, *self.queries]:
            query.processAllAvailable()

    def has_ended(self, timeout_seconds: float) -> bool:
        """Return whether all queries terminate within a per-query timeout. Raise if any failed."""
        return all([query.awaitTermination(timeout_seconds) for query in self.queries])

    def wait(self) -> None:
        """Wait for the queries to terminate. If one fails, stop them all."""
        try:
            while not self.has_ended(1):
                pass
        finally:
            self.stop()

    def finish(self) -> DataFrame:
        """Wait for the queries to terminate and read the result."""
        self.wait()
        return self.read()

    def stop(self) -> None:
        """Stop the queries. Restarting the job on the same folder resumes from its checkpoints."""
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class Destination:
    """A job's output folder. It holds both tables and checkpoints because neither is valid alone.

    Attributes:
        trigger: Processing-time interval at which the queries poll until stopped. If None, they
            process all available input and terminate.
        leg: The landing folder that the stream reads. Each landing folder has its own checkpoints
            and append-only outputs in a subfolder of the same name; tables are shared.
        other_batches: Number of batches processed for the other landing folders, per query.
    """

    spark: SparkSession
    folder: str
    trigger: str | None = None
    leg: str = ROOT_FOLDER
    other_batches: Mapping[str, int] = field(default_factory=dict)

    def table(
        self,
        name: str,
        partition: Column | None = None,
        totals: Mapping[str, str] | None = None,
    ) -> Table:
        """Return the named table in the job's folder."""
        return Table(self.spark, f"{self.folder}/{name}", partition, totals=totals)

    def append(
        self, name: str, stream_df: DataFrame, partition_by: Sequence[str] = ()
    ) -> LiveResult:
        """Append a stream to Parquet exactly once. The output supports batch and streaming reads."""
        writer = (
            self._writer(name, stream_df).format("parquet").options(**PARQUET_OPTIONS)
        )
        path = self._of_leg(self.leg, name)
        # The file sink ignores encoding options and reads them from the session config at startup.
        with passing_defaults(stream_df.sparkSession, PARQUET_ENCODINGS):
            query = writer.start(path, partitionBy=list(partition_by) or None)
        return LiveResult([query], lambda: self.appended(name, stream_df.schema))

    def appended(self, name: str, schema: StructType) -> DataFrame:
        """Read the append-only output `name`, unioned across all landing folders."""
        landing_folders = [ROOT_FOLDER, *list_landing_folders(self.spark, self.folder)]
        paths = (
            FilePath(self.spark, self._of_leg(folder, name))
            for folder in landing_folders
        )
        # Read each path separately: Spark ignores the file sink's commit log in multi-path reads.
        dfs = [
            self.spark.read.schema(schema).parquet(str(path))
            for path in paths
            if path.exists()
        ]
        return reduce(DataFrame.unionByName, dfs, empty_df(self.spark, schema))

    def echo(self, stream_df: DataFrame) -> LiveResult:
        """Print the first rows of each batch. No rows are stored, so the result is empty."""
        writer = self._writer("echo", stream_df).foreachBatch(
            lambda df, _: df.show(truncate=False)
        )
        return LiveResult(
            [writer.start()], lambda: empty_df(self.spark, stream_df.schema)
        )

    def each_batch(
        self, name: str, stream_df: DataFrame, handler: BatchHandler
    ) -> LiveResult:
        """Update the table `name` via `handler`, which may see a batch again after a restart."""
        table = self.table(name)
        batch_offset = self.other_batches.get(name, 0)
        writer = self._writer(name, stream_df)
        query = writer.foreachBatch(
            lambda df, batch_id: handler(df, batch_offset + batch_id)
        ).start()

        def read_table() -> DataFrame:
            if not (query.isActive or table.exists()):
                # No input has arrived yet. Process an empty batch with ID -1 to create the tables.
                handler(empty_df(self.spark, stream_df.schema), -1)
            return table.read()

        return LiveResult([query], read_table)

    def accumulate(
        self,
        name: str,
        stream_df: DataFrame,
        transform: Callable[[DataFrame, int], DataFrame],
        totals: Mapping[str, str],
        partition: Column | None = None,
    ) -> LiveResult:
        """Apply `transform` to each batch and maintain `totals`, grouped by the other columns."""
        table = self.table(name, partition, totals)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.append(transform(batch_df, batch_id), batch_id)

        return self.each_batch(name, stream_df, process_batch)

    def committed_batches(self) -> dict[str, int]:
        """Return the number of committed batches per query for this landing folder."""
        checkpoint_root = self._of_leg(self.leg, "checkpoints")

        def count_commits(name: str) -> int:
            batch_ids = FilePath(
                self.spark, f"{checkpoint_root}/{name}/commits"
            ).children("[0-9]*")
            return 1 + max(map(int, batch_ids), default=-1)

        return {
            name: count_commits(name)
            for name in FilePath(self.spark, checkpoint_root).children()
        }

    def _writer(self, name: str, stream_df: DataFrame) -> DataStreamWriter:
        log.info("streaming into %s/%s", self.folder, name)
        checkpoint_path = self._of_leg(self.leg, f"checkpoints/{name}")
        writer = stream_df.writeStream.option("checkpointLocation", checkpoint_path)
        if self.trigger is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.trigger)

    def _of_leg(self, landing_folder: str, name: str) -> str:
        return "/".join(filter(None, (self.folder, landing_folder, name)))
