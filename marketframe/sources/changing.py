"""Tables that may change while a stream runs, such as subscriptions, positions and daily bars."""

import datetime as dt
from bisect import bisect_right
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, bit_xor, col, xxhash64, zeroifnull

from marketframe.functions.dates import as_date, date_array
from marketframe.scratch import materialize

Sessions = Collection[dt.date]


@dataclass(frozen=True)
class Changing:
    """A mutable source table with change detection.

    Attributes:
        version: Returns a cheap version token that changes whenever the table does. Call it
            before `read`, so that a change between the two calls is not missed.
        read: Returns the current contents of the table.
        causes: Returns the upstream rows, each with the first session it can affect in `since`
            (null means all sessions). If omitted, any change invalidates every session.
    """

    version: Callable[[], str]
    read: Callable[[], DataFrame]
    causes: Callable[[], DataFrame] | None = None

    def then(self, transform: Callable[[DataFrame], DataFrame]) -> "Changing":
        """Return a derived table that applies `transform` and shares this table's version."""
        return replace(self, read=lambda: transform(self.read()))


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the path, size and modification time of all files under `paths` without opening them."""
    reader = spark.read.options(recursiveFileLookup=True, ignoreMissingFiles=True)
    files = reader.load(list(paths), "binaryFile")
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files.agg(F.hex(zeroifnull(digest))).first()[0]


class CachedTable:
    """A stream's cached copy of a mutable table, reloaded lazily after a version change."""

    def __init__(self, source: Changing) -> None:
        self._source = source
        self.version: str | None = None
        self._rows: DataFrame | None = None

    def refresh(self) -> str:
        """Invalidate the cache if the source has changed, and return the current version."""
        version = self._source.version()
        if version != self.version:
            self._rows, self.version = None, version
        return version

    @property
    def rows(self) -> DataFrame:
        """The cached table, which is at least as recent as the last `refresh`."""
        if self._rows is None:
            self._rows = self._source.read()
        return self._rows


class SessionLookupCache(CachedTable):
    """Per-session lookup rows derived from a mutable table, computed only for requested sessions.

    `derive` takes the table and a collection of sessions and returns rows with a `session_date`.
    """

    def __init__(
        self, source: Changing, derive: Callable[[DataFrame, Sessions], DataFrame]
    ) -> None:
        super().__init__(source)
        self._derive = derive
        self._derived: tuple[str | None, set[dt.date], DataFrame | None] = (
            None,
            set(),
            None,
        )
        self._digests: tuple[str | None, list[dt.date], list[int]] = None, [], []

    def stamps(self, sessions: Iterable[dt.date | str]) -> dict[str, str]:
        """Refresh, then return a version token per session that changes whenever its inputs do."""
        version = self.refresh()
        if self._source.causes is None:
            return {str(session): version for session in sessions}
        if self._digests[0] != version:
            self._digests = version, *_cumulative_digests(self._source.causes())
        _, dates, digests = self._digests
        return {
            str(day): f"{digests[bisect_right(dates, as_date(day))]:x}"
            for day in sessions
        }

    def covering(self, sessions: Sessions) -> DataFrame:
        """Return the lookup rows for `sessions` as of the last `refresh`."""
        version, cached_sessions, lookup_df = self._derived
        if version != self.version or not cached_sessions.issuperset(sessions):
            lookup_df = materialize(self._derive(self.rows, sessions))
            self._derived = self.version, set(sessions), lookup_df
        return lookup_df.filter(
            array_contains(date_array(sessions), col("session_date"))
        )


def _cumulative_digests(upstream_df: DataFrame) -> tuple[list[dt.date], list[int]]:
    """Return the sorted effective dates and the running digest through each, preceded by 0."""
    digest = F.sum(xxhash64(*upstream_df.columns).cast("decimal(20)"))
    digest_df = (
        upstream_df.filter("since IS NULL OR year(since) <= 9999")
        .groupBy("since")
        .agg(digest)
    )
    digests = sorted(
        (since or dt.date.min, int(total)) for since, total in digest_df.collect()
    )
    return [day for day, _ in digests], list(
        accumulate((total for _, total in digests), initial=0)
    )
