"""Consumer side of the feed: subscribers read new deliveries incrementally, at their own pace."""

import time
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketframe.operators.joins import lookup_join
from marketframe.scratch import materialize, create_literal_df
from marketframe.streaming.mailboxes import (
    DeliveryLog,
    BatchRange,
    subscriber_hash_slot,
)

OFFSETS_SCHEMA = "subscriber_id long, next_batch long"

Subscribers = DataFrame | Sequence[int]


class Inbox:
    """Stores the consumed rows and offsets of one subscriber, or of a group that reads together.

    Inboxes are independent of the publisher and of each other, so an offline subscriber blocks
    nobody. A read commits its rows and new offsets atomically, so an interrupted read is never
    partially applied. An inbox supports one read at a time.
    """

    def __init__(self, deliveries: DeliveryLog, path: str) -> None:
        self._spark = deliveries.spark
        self._deliveries = deliveries
        self._received = DeliveryLog(self._spark, f"{path}/received")
        self._received.create(deliveries.layout)

    def take(self, subscribers: Subscribers) -> DataFrame:
        """Append the subscribers' unconsumed deliveries to their tables and return those rows.

        `subscribers` is a sequence of IDs or a DataFrame of any size with a `subscriber_id` column.
        Only their mailboxes are scanned, from their offsets on, using compacted ranges if available.
        """
        n_reads = self._received.end()
        offsets_df = self._places_after(n_reads)
        consumers_df = materialize(
            self._listed(subscribers).join(offsets_df, "subscriber_id", "left")
        )
        consumers_df = consumers_df.fillna(0, "next_batch")
        agg_exprs = F.min("next_batch"), F.min("subscriber_id"), F.max("subscriber_id")
        slot_stats = (
            consumers_df.groupBy(subscriber_hash_slot(col("subscriber_id")))
            .agg(*agg_exprs)
            .collect()
        )
        slot_offsets = {slot: offset for slot, offset, *_ in slot_stats}
        batch_ranges = (
            self._deliveries.spans(min(slot_offsets.values())) if slot_offsets else []
        )
        if not batch_ranges:
            return self._received.scan([]).drop("batch")

        # Compacted mailboxes are sorted, so this range filter lets Parquet skip other subscribers.
        ids = [
            subscriber_id
            for _, _, *id_bounds in slot_stats
            for subscriber_id in id_bounds
        ]
        in_range = col("subscriber_id").between(min(ids), max(ids))
        candidates_df = self._deliveries.scan(batch_ranges, slot_offsets).filter(
            in_range
        )
        unread_df = lookup_join(candidates_df, consumers_df, ["subscriber_id"]).filter(
            "batch >= next_batch"
        )
        new_offsets_df = consumers_df.selectExpr(
            "subscriber_id", f"{batch_ranges[-1].end}L AS next_batch"
        )
        offsets_df = (
            offsets_df.union(new_offsets_df).groupBy("subscriber_id").max("next_batch")
        )
        self._received.append(
            n_reads,
            unread_df.drop("next_batch"),
            unread_df.count(),
            places=offsets_df.toDF(*new_offsets_df.columns),
        )
        return self._received.scan([BatchRange(n_reads)]).drop("batch")

    def follow(
        self, subscribers: Subscribers, poll_seconds: float = 1.0
    ) -> Iterator[DataFrame]:
        """Yield the pending deliveries, then poll indefinitely and yield newly published ones."""
        while True:
            next_batch = self._deliveries.end()
            yield self.take(subscribers)
            self.tidy()
            while not self._deliveries.holds(next_batch):
                time.sleep(poll_seconds)

    def table(self, subscriber_id: int | None = None) -> DataFrame:
        """Return the rows consumed by one or all subscribers, with the read number in `read`."""
        return self._received.read(subscriber_id).withColumnRenamed("batch", "read")

    def places(self) -> DataFrame:
        """Return the offset (`next_batch`) and lag (`behind`) of each subscriber that has read."""
        offsets_df = self._places_after(self._received.end())
        return offsets_df.withColumn(
            "behind", self._deliveries.end() - col("next_batch")
        )

    def tidy(self) -> None:
        """Compact earlier reads to keep each subscriber's file count low."""
        self._received.merge_closed()

    def superseded_folders(self) -> list[str]:
        """List the directories replaced by compaction, for a retention job to delete."""
        return self._received.superseded_folders()

    def _places_after(self, n_reads: int) -> DataFrame:
        if not n_reads:
            return create_literal_df(self._spark, [], OFFSETS_SCHEMA)
        return self._received.attached(n_reads - 1, "places")

    def _listed(self, subscribers: Subscribers) -> DataFrame:
        if not isinstance(subscribers, DataFrame):
            subscribers = create_literal_df(
                self._spark, zip(subscribers), "subscriber_id long"
            )
        return subscribers.select(col("subscriber_id").cast("long")).dropna().distinct()
