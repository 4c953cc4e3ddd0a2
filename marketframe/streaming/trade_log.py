"""The trade log, appended per micro-batch and compacted once its sessions have closed.

    <folder>/[<landing folder>/]trades/session_date=<date>/*.parquet
    <folder>/merged_trades

The stream writes one small file per batch, task and session, each of which may contain any symbol.
Merging compacts them into large files sorted by symbol and time, and records the replaced files in
the same commit. Readers union the merged rows with the files not yet replaced, so late trades are
visible immediately and no trade is read twice.
"""

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit
from pyspark.sql.types import DataType, StructType

from marketframe.functions.dates import as_date
from marketframe.sources.files import FilePath
from marketframe.sources.landing import list_landing_folders
from marketframe.sources.schemas import SCHEMAS
from marketframe.sources.table import Table, empty_df

APPEND_TABLE = "trades"
MERGE_SORT_KEYS = ("session", "sym", "time_ms", "tick_id")


class MergeProgress(NamedTuple):
    """Merge progress for one folder of appended files.

    Attributes:
        n_batches: Number of batches the stream had committed to the folder at merge time.
        merged: Sessions with at least one replaced file.
        unmerged: Sessions that still had unmerged files.
        replaced: Relative path of the manifest that lists the replaced files.
    """

    n_batches: int = 0
    merged: Sequence[str] = ()
    unmerged: Sequence[str] = ()
    replaced: str | None = None


class TradeLog:
    """All trades logged by the stream in a job's folder, including replayed and invalid ones.

    The stream can append concurrently with one merge job and any number of readers.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._schema = schema or DataType.fromDDL(SCHEMAS["trade_ticks"])
        self._merged = Table(spark, f"{folder}/merged_trades")

    def read(self, sessions: Iterable[dt.date | str] | None = None) -> DataFrame:
        """Return all trades, or those of the given sessions by scanning only their files."""
        return self._read(sessions).drop("is_merged")

    def inventory(self) -> DataFrame:
        """Return each session's trade, symbol and merged-row counts and its tick ID range."""
        by_session = self._read(None).groupBy("session_date")
        return by_session.agg(
            count("*").alias("n_trades"),
            count_distinct("sym").alias("n_symbols"),
            F.min("tick_id").alias("first_tick_id"),
            F.max("tick_id").alias("last_tick_id"),
            count_if("is_merged").alias("n_merged"),
        )

    def merge(self, before: dt.date | str) -> None:
        """Compact the appended files of all sessions before the given date in a single commit.

        Each file is merged only once, so the cost of late trades depends only on their own size.
        High-volume symbols are range-partitioned across tasks by time. Trades with a null session
        are left in place.
        """
        cutoff = str(as_date(before))
        progress = self._progress()
        dfs = []
        for name in self._appended_folders():
            previous = progress.get(name, MergeProgress())
            # Count before listing files, so a batch committed in between is not treated as merged.
            n_batches = self._n_batches(name)
            is_due = any(session < cutoff for session in previous.unmerged)
            if n_batches == previous.n_batches and not is_due:
                continue
            replaced = self._replaced(previous)
            pending = _relative_file_paths(self._scan(name)) - replaced
            to_merge = {file for file in pending if _parse_session(file) < cutoff}
            if to_merge:
                # Infer the schema to preserve columns that this reader does not know about.
                dfs.append(self._open(name, to_merge, schema=None))
                merged = _distinct_sessions(replaced | to_merge)
                unmerged = _distinct_sessions(pending - to_merge)
                progress[name] = MergeProgress(
                    n_batches, merged, unmerged, self._note(replaced | to_merge)
                )
        if dfs:
            table = Table(self.spark, self._merged.path, col("session"), progress)
            table.append(
                _repartition_and_sort(reduce(DataFrame.unionByName, dfs)), compact=False
            )

    def superseded_files(self) -> list[str]:
        """List the appended files that have been merged, for a retention job to delete later.

        Once they are deleted, the full log can only be read through this class, not as plain
        Parquet.
        """
        return sorted(
            f"{self.folder}/{name}/{file}"
            for name, progress in self._progress().items()
            for file in self._replaced(progress)
        )

    def _read(self, sessions: Iterable[dt.date | str] | None) -> DataFrame:
        requested = (
            None
            if sessions is None
            else {str(as_date(session)) for session in sessions}
        )
        merged_df, progress = self._merged_rows(requested)
        dfs = [merged_df.select(*self._schema.names, lit(True).alias("is_merged"))]
        for name in self._appended_folders():
            unmerged_dfs = self._unmerged_rows(name, progress.get(name), requested)
            dfs += [df.withColumn("is_merged", lit(False)) for df in unmerged_dfs]
        trades = reduce(DataFrame.unionByName, dfs)
        return (
            trades
            if requested is None
            else trades.filter(col("session_date").isin(_to_sorted_dates(requested)))
        )

    def _merged_rows(
        self, requested: set[str] | None
    ) -> tuple[DataFrame, dict[str, MergeProgress]]:
        """Return merged rows and progress from the same commit, retrying on a concurrent merge."""
        while progress := self._progress():
            merged_df = self._merged.read(requested)
            if progress == self._progress():
                return merged_df, progress
        return empty_df(self.spark, self._schema), {}

    def _unmerged_rows(
        self, name: str, progress: MergeProgress | None, requested: set[str] | None
    ) -> list[DataFrame]:
        """Read a folder's open sessions and late files. Skip the file listing if it has neither."""
        if progress is None:
            return [self._scan(name)]

        def any_requested(sessions: Sequence[str]) -> bool:
            return any(
                requested is None or session in requested for session in sessions
            )

        if self._n_batches(name) == progress.n_batches and not any_requested(
            progress.unmerged
        ):
            return []
        appended_df = self._scan(name)
        is_merged = (
            col("session_date").isin(_to_sorted_dates(progress.merged)).eqNullSafe(True)
        )
        dfs = [appended_df.filter(~is_merged)]
        if any_requested(progress.merged):
            pending = _relative_file_paths(appended_df) - self._replaced(progress)
            merged = set(progress.merged)
            if late_files := {
                file for file in pending if _parse_session(file) in merged
            }:
                dfs.append(self._open(name, late_files, self._schema))
        return dfs

    def _appended_folders(self) -> list[str]:
        leg_folders = (
            f"{leg}/{APPEND_TABLE}"
            for leg in list_landing_folders(self.spark, self.folder)
        )
        existing = [
            name for name in (APPEND_TABLE, *leg_folders) if self._path(name).exists()
        ]
        if not existing:
            raise FileNotFoundError(f"no stream has logged trades in {self.folder}")
        return existing

    def _n_batches(self, name: str) -> int:
        entries = self._path(f"{name}/_spark_metadata").children("[0-9]*")
        return 1 + max((int(entry.partition(".")[0]) for entry in entries), default=-1)

    def _scan(self, name: str) -> DataFrame:
        """Read the files the stream has committed to the folder, ignoring failed batches."""
        return self.spark.read.schema(self._schema).parquet(f"{self.folder}/{name}")

    def _open(self, name: str, files: set[str], schema: StructType | None) -> DataFrame:
        base_path = f"{self.folder}/{name}"
        paths = [f"{base_path}/{file}" for file in sorted(files)]
        return self.spark.read.load(paths, "parquet", schema, basePath=base_path)

    def _progress(self) -> dict[str, MergeProgress]:
        saved = self._merged.saved_parameters() if self._merged.exists() else {}
        return {name: MergeProgress(*fields) for name, fields in saved.items()}

    def _replaced(self, progress: MergeProgress) -> set[str]:
        return set(
            self._path(progress.replaced).read_text().split()
            if progress.replaced
            else ()
        )

    def _note(self, files: set[str]) -> str:
        manifest_path = f"replaced_trades/{uuid.uuid4().hex}.txt"
        self._path(manifest_path).publish_text("\n".join(sorted(files)))
        return manifest_path

    def _path(self, name: str) -> FilePath:
        return FilePath(self.spark, f"{self.folder}/{name}")


def _repartition_and_sort(trades: DataFrame) -> DataFrame:
    date = col("session_date").cast("date")
    with_session = trades.withColumns(
        {"session_date": date, "session": date.cast("string")}
    )
    return with_session.repartitionByRange(*MERGE_SORT_KEYS).sortWithinPartitions(
        *MERGE_SORT_KEYS
    )


def _relative_file_paths(df: DataFrame) -> set[str]:
    """Return the input files of `df` as `session_date=<date>/<name>` paths."""
    return {"/".join(file.split("/")[-2:]) for file in df.inputFiles()}


def _parse_session(file: str) -> str:
    """Return the partition date string. Spark's null partition starts with `_` and sorts last."""
    return file.partition("/")[0].removeprefix("session_date=")


def _distinct_sessions(files: Iterable[str]) -> list[str]:
    return sorted(set(map(_parse_session, files)))


def _to_sorted_dates(sessions: Iterable[str]) -> list[dt.date]:
    return sorted(map(as_date, sessions))
