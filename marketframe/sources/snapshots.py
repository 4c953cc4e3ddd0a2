"""Result snapshots, keyed by run date and parameters and reused when both match."""

import datetime as dt
import hashlib
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from marketframe.sources.table import Table

ACCEPTED = "accepted"
QUARANTINE = "quarantine"


class BadDateError(ValueError):
    """Raised in strict mode when a row has an unparseable date."""


def fingerprint(parameters: Mapping[str, object]) -> str:
    """Return a short, stable hash of `parameters` for use as a folder name."""
    serialized = json.dumps(parameters, sort_keys=True, default=str)
    return hashlib.sha256(serialized.encode()).hexdigest()[:16]


@dataclass(frozen=True)
class Snapshot:
    """The storage location of a dataset for one run date and one set of parameters."""

    spark: SparkSession
    root: str
    dataset: str
    as_of: dt.date
    parameters: Mapping[str, object] = field(default_factory=dict)
    bundles: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @property
    def path(self) -> str:
        """The snapshot folder, keyed by parameter hash so other parameters never reuse this result."""
        return f"{self.root}/{self.dataset}/{self.as_of}/{fingerprint(self.parameters)}"

    def table(self, partition: Column | None = None) -> Table:
        """Return the table stored at the snapshot path."""
        return Table(
            self.spark, self.path, partition, self.parameters, bundles=self.bundles
        )

    def is_complete(self) -> bool:
        """Return whether a write has been committed. Files from interrupted writes are ignored."""
        return self.table().exists()

    def read(self) -> DataFrame:
        """Read the rows of the latest committed write."""
        return self.table().read()


def write_snapshot(snapshot: Snapshot, df: DataFrame) -> DataFrame:
    """Overwrite only this snapshot with `df` and return the saved rows."""
    snapshot.table().overwrite(df)
    return snapshot.read()


def load_or_build(snapshot: Snapshot, build: Callable[[], DataFrame]) -> DataFrame:
    """Read the snapshot, calling `build` and saving its result only if none exists yet."""
    return (
        snapshot.read() if snapshot.is_complete() else write_snapshot(snapshot, build())
    )


def load_or_validate(
    snapshot: Snapshot, scan: Callable[[], DataFrame], strict: bool
) -> DataFrame:
    """Like `load_or_build`, but for normalized bars; rows with a null date are quarantined.

    The accepted and quarantined rows are written in one pass and published in a single commit.
    """
    validation_status = when(col("date").isNull(), QUARANTINE).otherwise(ACCEPTED)
    table = snapshot.table(validation_status)
    if not table.exists():
        table.overwrite(scan())
    if strict:
        reject_bad_dates(table.read([QUARANTINE]), table.path)
    return table.read([ACCEPTED]).drop("bad_date")


def reject_bad_dates(bars: DataFrame, path: str) -> None:
    """Raise `BadDateError` with an example if any normalized bar from `path` has a null date."""
    example = bars.filter(col("date").isNull()).first()
    if example is not None:
        raise BadDateError(
            f"unreadable date {example.bad_date!r} for {example.ticker} in {path}"
        )
