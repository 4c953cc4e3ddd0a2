"""Append-only delivery log from which each subscriber can read its rows, starting at any batch.

    <path>/<number of batches>/<first batch>/mailbox=<number>/*.parquet

Subscribers are hashed into shared buckets (mailboxes) to avoid one file per subscriber in every
micro-batch. Each batch is published as its own range, and completed batches are compacted into
ranges of 8, 64 and so on. Range paths are derived from batch numbers, so a reader never lists the
history and opens only a few directories per range size, regardless of the number of batches.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod
from pyspark.sql.types import StructType

from marketframe.session import PARQUET_OPTIONS
from marketframe.sources.files import FilePath
from marketframe.sources.table import empty_df

# A batch range uses the largest mailbox count that it has enough rows to fill.
MAILBOX_COUNTS = tuple(2**power for power in range(11))
# Every task of a single batch writes one file per mailbox, so cap the mailbox count.
MAILBOXES_PER_BATCH = 16
# A delivery takes about five bytes on disk, so a full mailbox is a file of roughly 10 MB.
DELIVERIES_PER_MAILBOX = 2_000_000
DELIVERIES_PER_WRITER = 200_000
DELIVERIES_PER_MERGER = 2_000_000
# A row is rewritten once per size. At a batch every ten seconds, the largest covers four days.
SPAN_SIZES = tuple(8**power for power in range(6))


class BatchRange(NamedTuple):
    """Consecutive batches stored in one directory. `first` is a multiple of `size`."""

    first: int
    size: int = 1

    @property
    def end(self) -> int:
        """The exclusive upper bound of the range."""
        return self.first + self.size


class DeliveryLog:
    """A log of numbered batches of rows with a `subscriber_id`. A `batch` column is added on write.

    One appender, one compactor and any number of readers can run concurrently. Batch ranges are
    published atomically and are immutable.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def create(self, schema: StructType) -> None:
        """Write the log's schema, unless the log already exists."""
        if not self._schema_file.exists():
            self._schema_file.publish_text(schema.json())

    @cached_property
    def layout(self) -> StructType:
        """The row schema, excluding the `batch` column."""
        if not self._schema_file.exists():
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return StructType.fromJson(json.loads(self._schema_file.read_text()))

    def holds(self, batch: int) -> bool:
        """Return whether the batch has been published."""
        return any(
            self._exists(batch_range) for batch_range in _candidate_ranges(batch)
        )

    def end(self) -> int:
        """Return the number of published batches."""
        return max((batch_range.end for batch_range in self.spans()), default=0)

    def spans(self, start_batch: int = 0) -> list[BatchRange]:
        """Return the fewest ranges that cover all batches from `start_batch` on.

        The first range starts earlier only if a retention job has deleted the smaller ones.
        """
        batch_ranges = []
        while True:
            candidates = _candidate_ranges(start_batch)
            aligned = [
                batch_range
                for batch_range in reversed(candidates)
                if batch_range.first == start_batch
            ]
            batch_range = next(
                filter(self._exists, [*aligned, *candidates[len(aligned) :]]), None
            )
            if batch_range is None:
                return batch_ranges
            # A larger range from a concurrent compaction replaces the ranges it contains.
            batch_ranges = [
                *(prev for prev in batch_ranges if prev.end <= batch_range.first),
                batch_range,
            ]
            start_batch = batch_range.end

    def scan(
        self,
        batch_ranges: Sequence[BatchRange],
        slot_offsets: Mapping[int, int] | None = None,
    ) -> DataFrame:
        """Read the ranges, optionally pruned to mailboxes that may hold some subscribers' unread rows.

        `slot_offsets` maps the `subscriber_hash_slot` of each subscriber to the first batch needed.
        """
        return self._open(
            [
                path
                for batch_range in batch_ranges
                for path in self._wanted(batch_range, slot_offsets)
            ]
        )

    def read(self, subscriber_id: int | None = None, start_batch: int = 0) -> DataFrame:
        """Read rows from `start_batch` on. Filtering by `subscriber_id` skips the other mailboxes."""
        predicate = col("batch") >= start_batch
        slot_offsets = None
        if subscriber_id is not None:
            predicate &= col("subscriber_id") == subscriber_id
            slot_offsets = {
                self.spark.range(1)
                .select(subscriber_hash_slot(lit(subscriber_id)))
                .first()[0]: start_batch
            }
        return self.scan(self.spans(start_batch), slot_offsets).filter(predicate)

    def append(
        self, batch: int, df: DataFrame, n_rows: int, **attachments: DataFrame
    ) -> None:
        """Atomically publish the next batch together with any `attachments`."""
        if batch and not self.holds(batch - 1):
            raise RuntimeError(f"{self.path} lacks the batch before {batch}")
        batch_df = df.withColumn("batch", expr(f"{batch}L"))
        staging_path = self._draft(assign_mailboxes_without_shuffle(batch_df, n_rows))
        for name, attachment_df in attachments.items():
            attachment_df.write.parquet(f"{staging_path}/_attached/{name}")
        self._publish(BatchRange(batch), staging_path)

    def attached(self, batch: int, name: str) -> DataFrame:
        """Read a table attached to the latest batch. Compaction does not copy attachments."""
        return self.spark.read.parquet(
            f"{self._folder(BatchRange(batch))}/_attached/{name}"
        )

    def merge_closed(self) -> None:
        """Compact batches into the largest complete ranges, sorted by subscriber.

        An interrupted compaction is invisible to readers and is redone by the next run.
        """
        existing, first = self.spans(), 0
        end = max((r.end for r in existing), default=0)
        while first < end:
            target = max(
                r for r in _candidate_ranges(first) if r.first == first and r.end <= end
            )
            if target not in existing:
                bucketed_df = self._gather(
                    [r for r in existing if first <= r.first < target.end]
                )
                sorted_df = bucketed_df.sortWithinPartitions(
                    "mailbox", "subscriber_id", "batch"
                )
                self._publish(target, self._draft(sorted_df))
            first = target.end

    def superseded_folders(self) -> list[str]:
        """List directories replaced by compaction, for a retention job to delete after a grace period.

        No data is lost: a reader whose offset is inside a larger range resumes within that range.
        """
        active_ranges = self.spans()
        end = max((r.end for r in active_ranges), default=0)
        all_ranges = (
            BatchRange(int(first), size)
            for size in SPAN_SIZES
            for first in FilePath(self.spark, f"{self.path}/{size}").children()
        )
        superseded = {r for r in all_ranges if r.end <= end} - {
            *active_ranges,
            BatchRange(end - 1),
        }
        return list(map(self._folder, sorted(superseded)))

    def _gather(self, batch_ranges: Sequence[BatchRange]) -> DataFrame:
        """Read the ranges and assign each row its `mailbox` in the compacted range.

        Mailboxes only ever split. A task that reads one of the few source mailboxes therefore
        writes only to the mailboxes it splits into, which avoids a shuffle.
        """
        paths_by_mailbox: dict[int, list[str]] = {}
        for range_path in map(self._folder, batch_ranges):
            for name in FilePath(self.spark, range_path).children("mailbox=*"):
                paths_by_mailbox.setdefault(int(name.partition("=")[2]), []).append(
                    f"{range_path}/{name}"
                )
        df = self.scan(batch_ranges)
        n_rows = df.count()
        n_mailboxes = _choose_mailbox_count(n_rows)
        if n_mailboxes == 1 or max(paths_by_mailbox) >= 2 * MAILBOXES_PER_BATCH:
            return repartition_by_mailbox(df, n_rows)
        source_dfs = map(self._open, paths_by_mailbox.values())
        coalesced_dfs = (
            source.coalesce(1 + source.count() // DELIVERIES_PER_MERGER)
            for source in source_dfs
        )
        return reduce(DataFrame.unionByName, coalesced_dfs).withColumn(
            "mailbox", _mailbox_id(n_mailboxes)
        )

    def _open(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType([*self.layout]).add("batch", "long")
        if not paths:
            return empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _wanted(
        self, batch_range: BatchRange, slot_offsets: Mapping[int, int] | None
    ) -> list[str]:
        range_path = self._folder(batch_range)
        if slot_offsets is None:
            return [range_path]
        slots = [
            slot for slot, offset in slot_offsets.items() if offset < batch_range.end
        ]
        candidate_dirs = {
            f"mailbox={count + slot % count}"
            for slot in slots
            for count in MAILBOX_COUNTS
        }
        existing_dirs = candidate_dirs.intersection(
            FilePath(self.spark, range_path).children()
        )
        return [f"{range_path}/{name}" for name in sorted(existing_dirs)]

    def _draft(self, bucketed_df: DataFrame) -> str:
        staging_path = f"{self.path}/drafts/{uuid.uuid4().hex}"
        bucketed_df.write.options(**PARQUET_OPTIONS).partitionBy("mailbox").parquet(
            staging_path
        )
        return staging_path

    def _publish(self, batch_range: BatchRange, staging_path: str) -> None:
        FilePath(self.spark, self._folder(batch_range)).publish(
            FilePath(self.spark, staging_path)
        )

    def _exists(self, batch_range: BatchRange) -> bool:
        return FilePath(self.spark, self._folder(batch_range)).exists()

    def _folder(self, batch_range: BatchRange) -> str:
        return f"{self.path}/{batch_range.size}/{batch_range.first}"

    @property
    def _schema_file(self) -> FilePath:
        return FilePath(self.spark, f"{self.path}.schema.json")


def is_last_batch_in_range(batch: int) -> bool:
    """Return whether publishing this batch completes a range that can be compacted."""
    return (batch + 1) % SPAN_SIZES[1] == 0


def subscriber_hash_slot(subscriber_id: Column) -> Column:
    """Hash a subscriber to one of 1,024 slots, which determines its mailbox in any batch range."""
    return pmod(F.hash(subscriber_id.cast("long")), lit(MAILBOX_COUNTS[-1]))


def assign_mailboxes_without_shuffle(df: DataFrame, n_rows: int) -> DataFrame:
    """Add the `mailbox` column without a shuffle.

    Deliveries outnumber ticks, which makes them expensive to shuffle. Each file is sorted by
    subscriber instead, so readers can skip the Parquet pages of other subscribers.
    """
    n_mailboxes = min(_choose_mailbox_count(n_rows), MAILBOXES_PER_BATCH)
    coalesced_df = df.coalesce(1 + n_rows // DELIVERIES_PER_WRITER)
    sorted_df = coalesced_df.sortWithinPartitions("subscriber_id")
    return sorted_df.withColumn("mailbox", _mailbox_id(n_mailboxes))


def repartition_by_mailbox(df: DataFrame, n_rows: int) -> DataFrame:
    """Add the `mailbox` column and repartition to minimise the number of output files.

    Mailbox IDs start at the mailbox count, so an ID also encodes that count. With several
    mailboxes, each is written by one task unless wildcard subscribers make it too large. A single
    mailbox needs no shuffle and is written by a few tasks in parallel.
    """
    n_mailboxes = _choose_mailbox_count(n_rows)
    if n_mailboxes == 1:
        return df.withColumn("mailbox", lit(1)).coalesce(
            1 + n_rows // DELIVERIES_PER_WRITER
        )
    return df.withColumn("mailbox", _mailbox_id(n_mailboxes)).hint(
        "rebalance", "mailbox"
    )


def _choose_mailbox_count(n_rows: int) -> int:
    n_full_mailboxes = n_rows // DELIVERIES_PER_MAILBOX
    return max(
        (count for count in MAILBOX_COUNTS if count <= n_full_mailboxes), default=1
    )


def _mailbox_id(n_mailboxes: int) -> Column:
    return n_mailboxes + subscriber_hash_slot(col("subscriber_id")) % n_mailboxes


def _candidate_ranges(batch: int) -> list[BatchRange]:
    """Return the ranges that could contain the batch, smallest first."""
    return [BatchRange(batch - batch % size, size) for size in SPAN_SIZES]
