"""Keyed result tables for streams, where each micro-batch appends only the rows it changed."""

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, collect_set, lit

from marketframe.functions.dates import as_date, date_array
from marketframe.scratch import materialize
from marketframe.sources.table import DEFAULT_PARTITION, Table
from marketframe.streaming.outputs import BatchHandler, Destination, LiveResult

DependencyVersions = Mapping[str, str]


class ResultTable:
    """A keyed table that stores batch IDs as `revision` and returns the latest row per key.

    A result may also depend on tables other than the stream. Each partition records the version
    of its dependencies, and when that changes a batch must supply all rows of the partition.
    Even then, only changed rows are written, unless a key was deleted from the partition.
    """

    def __init__(
        self,
        destination: Destination,
        name: str,
        keys: Sequence[str],
        session: str | None = None,
    ) -> None:
        self._destination = destination
        self._name = name
        self._keys = list(keys)
        self._partition = None if session is None else col(session)
        self.table = destination.table(name)

    def stamps(self) -> DependencyVersions:
        """Return the dependency version recorded for each stored partition."""
        return (
            self.table.saved_parameters().get("stamps", {})
            if self.table.exists()
            else {}
        )

    def outdated(self, versions: DependencyVersions) -> set[str]:
        """Return the partitions that are new or whose dependency version has changed."""
        return {name for name, _ in versions.items() - self.stamps().items()}

    def outdated_sessions(self, versions: DependencyVersions) -> set[dt.date]:
        """Return the outdated partitions as dates, for a table partitioned by session."""
        return set(map(as_date, self.outdated(versions)))

    def commit(
        self, df: DataFrame, batch_id: int, versions: DependencyVersions | None = None
    ) -> None:
        """Commit a batch. `df` must hold all rows of outdated partitions; others may be partial."""
        if self.table.holds(batch_id):
            return
        partitions_to_replace = []
        if stale_partitions := self.outdated(versions or {}) & self.stamps().keys():
            df = materialize(df)
            deleted_df = self.table.read(stale_partitions).join(
                df, self._keys, "left_anti"
            )
            name = (
                lit(DEFAULT_PARTITION)
                if self._partition is None
                else self._partition.cast("string")
            )
            partitions_to_replace = deleted_df.agg(collect_set(name)).first()[0]
            df = df.subtract(
                self.table.read(
                    stale_partitions.difference(partitions_to_replace)
                ).select(df.columns)
            )
        value_cols = (name for name in df.columns if name not in self._keys)
        latest_exprs = {name: f"max_by(`{name}`, revision)" for name in value_cols}
        aggregates = latest_exprs | {"revision": "max(revision)"}
        parameters = {"stamps": versions or {}}
        table = Table(
            self.table.spark, self.table.path, self._partition, parameters, aggregates
        )
        table.append(
            df.withColumn("revision", lit(batch_id).cast("long")),
            batch_id,
            partitions_to_replace,
        )

    def follow(self, stream_df: DataFrame, batch_handler: BatchHandler) -> LiveResult:
        """Start the stream with a `batch_handler` that commits to this table."""
        result = self._destination.each_batch(self._name, stream_df, batch_handler)
        return result.view(lambda df: df.drop("revision"))


def collect_session_dates(df: DataFrame) -> set[dt.date]:
    """Collect the distinct `session_date` values. There are only a few hundred per year."""
    return set(df.agg(collect_set("session_date")).first()[0])


def in_sessions(sessions: Iterable[dt.date]) -> Column:
    """Return a predicate matching rows whose `session_date` is in `sessions`."""
    return array_contains(date_array(sessions), col("session_date"))
