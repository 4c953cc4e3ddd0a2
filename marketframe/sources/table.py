"""Versioned Parquet tables with atomic commits.

Spark's overwrite modes delete before they write, so a failure in between corrupts the table.
Here every write goes to a new directory, and a small numbered commit file then lists the
directories in the table. Readers see either the old or the new version, and nothing is deleted.

    <path>/data/<write id>/part=<partition>/*.parquet
    <path>/commits/<version>.json
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from copy import copy
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, collect_set, expr, get, lit
from pyspark.sql.types import StructType

from marketframe.session import PARQUET_OPTIONS
from marketframe.sources.files import FilePath

log = logging.getLogger(__name__)

DEFAULT_PARTITION = "all"
MAX_WRITES_WHEN_QUIET = 16
MAX_WRITES_WHEN_BUSY = 256


def empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that Spark can optimise away."""
    return (
        spark.range(1)
        .limit(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
    )


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version, including the write IDs that make up each partition."""

    version: int = 0
    write_id: str | None = None
    batch_id: int | None = None
    schema: dict = field(default_factory=dict)
    writes: dict[str, list[str]] = field(default_factory=dict)
    parameters: dict[str, object] = field(default_factory=dict)
    totals: dict[str, str] = field(default_factory=dict)
    bundles: dict[str, Sequence[str]] = field(default_factory=dict)


EMPTY_COMMIT = Commit()


class Table:
    """A Parquet table that supports a single writer and concurrent readers.

    A write with a `batch_id` is skipped if that micro-batch is already committed, so replaying it
    after a stream restart is idempotent. Readers only need to specify the path.

    Args:
        partition: Low-cardinality partition expression that yields a non-null date, number or
            simple string. It must be derived from the table's key, if there is one.
        parameters: Metadata recorded in each commit to document how the rows were produced.
        totals: Commutative and associative SQL aggregates by column, such as
            `{"high": "max(high)"}`. The remaining columns form the key. Appended rows are merged
            with existing ones on read, so the cost of a write depends only on its own size.
        bundles: Named groups of columns with the same type and overlapping values, such as the
            lags of a series. Parquet compresses each column independently, so a group is stored
            as one array and unpacked into separate columns on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column | None = None,
        parameters: Mapping[str, object] | None = None,
        totals: Mapping[str, str] | None = None,
        bundles: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._parameters = dict(parameters or {})
        self._totals = dict(totals or {})
        self._bundles = dict(bundles or {})
        self._is_partitioned = partition is not None
        self._partition = (
            partition.cast("string") if self._is_partitioned else lit(DEFAULT_PARTITION)
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._commit_file(1).exists()

    def holds(self, batch_id: int | None) -> bool:
        """Return whether the micro-batch is committed. A stream only replays its last batch."""
        last_batch_id = self._current().batch_id
        if batch_id is None or last_batch_id is None:
            return False
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{self.path} is ahead of its stream; was the checkpoint lost?"
            )
        return batch_id == last_batch_id

    def saved_parameters(self) -> dict:
        """Return the parameters recorded in the latest commit."""
        return self._latest().parameters

    def partitions(self) -> list[str]:
        """Return the names of the non-empty partitions."""
        return sorted(self._latest().writes)

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, isolated from later writes."""
        commit = self._latest()
        selected = commit.writes if partitions is None else map(str, partitions)
        writes = {name: commit.writes.get(name, []) for name in selected}
        unmerged = {
            name: ids for name, ids in writes.items() if commit.totals and len(ids) > 1
        }
        df = self._scan(
            commit, {name: writes[name] for name in writes.keys() - unmerged}
        )
        if unmerged:
            df = df.unionByName(
                _merge_aggregates(self._scan(commit, unmerged), commit.totals)
            )
        return df

    def read_last_write(self) -> DataFrame:
        """Read only the rows stored by the latest write."""
        commit = self._latest()
        partitions = [
            name
            for name, write_ids in commit.writes.items()
            if commit.write_id in write_ids
        ]
        return self._scan(commit, dict.fromkeys(partitions, [commit.write_id]))

    def overwrite(self, df: DataFrame) -> None:
        """Replace the whole table."""
        self._write(_merge_aggregates(df, self._totals), self._current(), kept=())

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        replacing: Iterable[object] = (),
        compact: bool = True,
    ) -> None:
        """Append rows, overwriting the partitions listed in `replacing`.

        Existing rows are read only to `compact` partitions fragmented by many appends.
        """
        if not self.holds(batch_id):
            base = self._compact(self._current()) if compact else self._current()
            kept = base.writes.keys() - set(map(str, replacing))
            self._write(_merge_aggregates(df, self._totals), base, kept, batch_id)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Overwrite the affected partitions with `merge_fn(existing rows, changes_df)`.

        `changes_df` is evaluated twice: to find those partitions and to rewrite them.
        """
        base = self._current()
        if base is EMPTY_COMMIT:
            self._write(
                merge_fn(empty_df(self.spark, changes_df.schema), changes_df),
                base,
                (),
                batch_id,
            )
        elif not self.holds(batch_id):
            affected_partitions = changes_df.agg(collect_set(self._partition)).first()[
                0
            ]
            merged_df = merge_fn(self.read(affected_partitions), changes_df)
            self._write(
                merged_df, base, base.writes.keys() - affected_partitions, batch_id
            )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same key. This is idempotent."""
        self.merge(
            df, lambda old, new: old.join(new, list(keys), "left_anti").unionByName(new)
        )

    def superseded_folders(self) -> list[str]:
        """List unreferenced directories that a retention job can delete between writes."""
        active_ids = {
            write_id for ids in self._latest().writes.values() for write_id in ids
        }
        all_ids = FilePath(self.spark, f"{self.path}/data").children()
        return [
            f"{self.path}/data/{write_id}"
            for write_id in sorted(all_ids)
            if write_id not in active_ids
        ]

    def _compact(self, base: Commit) -> Commit:
        """Compact fragmented partitions, with a lower threshold for those not in the last write."""
        fragmented = [
            name
            for name, ids in base.writes.items()
            if len(ids)
            > (MAX_WRITES_WHEN_BUSY if base.write_id in ids else MAX_WRITES_WHEN_QUIET)
        ]
        if not fragmented:
            return base
        # Keep the previous parameters: new ones must not be committed before the rows they describe.
        writer = copy(self)
        writer._parameters = base.parameters
        return writer._write(
            self.read(fragmented), base, base.writes.keys() - fragmented, base.batch_id
        )

    def _write(
        self,
        df: DataFrame,
        base: Commit,
        kept: Iterable[str],
        batch_id: int | None = None,
    ) -> Commit:
        """Commit `df` plus the `kept` partitions of `base`; fail on a concurrent commit."""
        write_id = uuid.uuid4().hex
        write_path = f"{self.path}/data/{write_id}"
        writes = {name: base.writes[name] for name in kept}
        # New and retained files are read together, so they must share a physical schema.
        bundles = base.bundles if writes else self._bundles
        self._write_files(_repartition_for_write(df, bundles), write_path)
        for child in FilePath(self.spark, write_path).children():
            if child.startswith("part="):
                name = child.removeprefix("part=")
                writes[name] = [*writes.get(name, []), write_id]
        commit = Commit(
            version=base.version + 1,
            write_id=write_id,
            batch_id=batch_id,
            schema=df.schema.jsonValue(),
            writes=writes,
            parameters=self._parameters,
            totals=self._totals,
            bundles=bundles,
        )
        self._commit_file(commit.version).publish_text(
            json.dumps(asdict(commit), default=str)
        )
        log.info("saved version %d of %s", commit.version, self.path)
        return commit

    def _write_files(self, df: DataFrame, write_path: str) -> None:
        # Computed doubles rarely repeat, so Parquet would build dictionaries only to discard them.
        double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
        options = PARQUET_OPTIONS | {
            f"parquet.enable.dictionary#{name}": False for name in double_cols
        }
        if self._is_partitioned:
            writer = df.withColumn("part", self._partition).write.partitionBy("part")
            writer.options(**options).parquet(write_path)
        else:
            df.write.options(**options).parquet(
                f"{write_path}/part={DEFAULT_PARTITION}"
            )

    def _scan(self, commit: Commit, writes: Mapping[str, Sequence[str]]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        paths = [
            f"{self.path}/data/{w}/part={name}" for name in writes for w in writes[name]
        ]
        if not paths:
            return empty_df(self.spark, schema)
        if not commit.bundles:
            return self.spark.read.schema(schema).parquet(*paths)
        physical_schema = _repartition_for_write(
            empty_df(self.spark, schema), commit.bundles
        ).schema
        unpacked_cols = {
            name: get(array_col, index).alias(name)
            for array_col, names in commit.bundles.items()
            for index, name in enumerate(names)
        }
        df = self.spark.read.schema(physical_schema).parquet(*paths)
        return df.select(*(unpacked_cols.get(name, name) for name in schema.names))

    def _latest(self) -> Commit:
        commit = self._current()
        if commit is EMPTY_COMMIT:
            raise FileNotFoundError(f"no complete table at {self.path}")
        return commit

    def _current(self) -> Commit:
        version = self._version()
        if version == 0:
            return EMPTY_COMMIT
        return Commit(**json.loads(self._commit_file(version).read_text()))

    def _version(self) -> int:
        """Return the latest version, or 0. Versions are contiguous, so binary search avoids a listing."""
        low, high = 0, 1
        while self._commit_file(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self._commit_file(mid).exists():
                low = mid
            else:
                high = mid
        return low

    def _commit_file(self, version: int) -> FilePath:
        return FilePath(self.spark, f"{self.path}/commits/{version:012d}.json")


def _repartition_for_write(
    df: DataFrame, bundles: Mapping[str, Sequence[str]]
) -> DataFrame:
    for array_col, names in bundles.items():
        df = df.withColumn(array_col, array(*names)).drop(*names)
    return df


def _merge_aggregates(df: DataFrame, totals: Mapping[str, str]) -> DataFrame:
    if not totals:
        return df
    keys = [name for name in df.columns if name not in totals]
    return df.groupBy(keys).agg(
        *(expr(agg_sql).alias(name) for name, agg_sql in totals.items())
    )
