"""Roll a stream over from one landing folder to the next while writing to the same tables.

A file stream lists its entire source folder on every batch and tracks every file name in it. A feed
that runs for months therefore lands in `landing-<anything>` subfolders with ascending names, for
example one per day. The table's root folder and each subfolder after it form one "leg" of the
stream, with its own checkpoint. Only one leg runs at a time, so only one folder's file names are
listed or tracked.

A leg is closed by draining it. Its batch counts are then recorded in a journal, and the next leg's
batch IDs are offset by the total of all other legs. The journal also stores a fingerprint of each
closed folder's file names. If a late file changes the fingerprint, the leg is reopened and its
checkpoint determines which files are new.
"""

import json
import logging
import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace

from marketframe.sources.files import FilePath
from marketframe.sources.landing import (
    ROOT_FOLDER,
    list_landed_files,
    list_landing_folders,
)
from marketframe.sources.snapshots import fingerprint
from marketframe.streaming.outputs import Destination, LiveResult

log = logging.getLogger(__name__)

SECONDS_BETWEEN_LOOKS = 10


@dataclass(frozen=True)
class RolloverState:
    """The `open` leg, plus each leg's file fingerprint and batch counts as of its last close."""

    number: int = 0
    open: str = ROOT_FOLDER
    files: dict[str, str] = field(default_factory=dict)
    batches: dict[str, dict[str, int]] = field(default_factory=dict)


def stream_with_rollover(
    start: Callable[[Destination], LiveResult],
    sources: Sequence[str],
    destination: Destination,
) -> LiveResult:
    """Run a stream over all landing folders of the table paths in `sources`.

    `start` starts the stream on the folders named by a destination's `leg`. Earlier legs with
    unprocessed files are drained before this returns. With a trigger, the stream rolls over to new
    folders and picks up late files while the caller awaits its result.
    """
    rollover = _RolloverQuery(start, sources, destination)
    return LiveResult([rollover], lambda: rollover.running.read())


class _RolloverQuery:
    """Wraps all legs of a stream behind the three control methods of a `StreamingQuery`."""

    def __init__(
        self,
        start: Callable[[Destination], LiveResult],
        sources: Sequence[str],
        destination: Destination,
    ) -> None:
        self._start = start
        self._sources = sources
        self._destination = destination
        self._spark = destination.spark
        self._journal = f"{destination.folder}/turns"
        self._turn = self._last_turn()
        self._n_looks = 0
        self._next_look = time.monotonic() + SECONDS_BETWEEN_LOOKS
        legs = self._legs()
        self._pass_through([*self._unread(legs), legs[-1]])

    def awaitTermination(self, timeout: float) -> bool:
        if self.running.has_ended(timeout):
            return True
        if (
            self._destination.trigger is not None
            and time.monotonic() >= self._next_look
        ):
            # Late files usually land in the previous folder. Older ones are polled round-robin.
            legs, self._n_looks = self._legs(), self._n_looks + 1
            new_legs = [leg for leg in legs if leg not in self._turn.files]
            self._look_at(
                sorted({legs[self._n_looks % len(legs)], *legs[-2:], *new_legs})
            )
            self._next_look = time.monotonic() + SECONDS_BETWEEN_LOOKS
        return False

    def processAllAvailable(self) -> None:
        self._look_at(self._legs())
        for query in self.running.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        self.running.stop()

    def _look_at(self, legs: Sequence[str]) -> None:
        """Process new files in the given legs, then resume on the last (newest) one."""
        if pending_legs := self._unread(legs):
            self.running.stop()
            self._pass_through([*pending_legs, legs[-1]])

    def _pass_through(self, legs: Sequence[str]) -> None:
        for leg in legs:
            if leg != self._turn.open:
                self._switch_to(leg)
        self.running = self._start(self._open_leg())

    def _switch_to(self, leg: str) -> None:
        """Drain the open leg, completing any batch interrupted by a stop, and switch to `leg`."""
        state = self._turn
        closing_leg = replace(self._open_leg(), trigger=None)
        files_fingerprint = self._files(state.open)
        self._start(closing_leg).wait()
        self._turn = RolloverState(
            state.number + 1,
            leg,
            state.files | {state.open: files_fingerprint},
            state.batches | {state.open: closing_leg.committed_batches()},
        )
        self._entry(self._turn.number).publish_text(json.dumps(asdict(self._turn)))
        log.info("%s turns from %r to %r", self._destination.folder, state.open, leg)

    def _open_leg(self) -> Destination:
        state = self._turn
        other_counts = (
            Counter(counts)
            for leg, counts in state.batches.items()
            if leg != state.open
        )
        return replace(
            self._destination,
            leg=state.open,
            other_batches=sum(other_counts, Counter()),
        )

    def _legs(self) -> list[str]:
        subfolders = (
            leg
            for path in self._sources
            for leg in list_landing_folders(self._spark, path)
        )
        return sorted({ROOT_FOLDER, *subfolders})

    def _unread(self, legs: Sequence[str]) -> list[str]:
        closed_legs = (leg for leg in legs if leg != self._turn.open)
        return [
            leg for leg in closed_legs if self._files(leg) != self._turn.files.get(leg)
        ]

    def _files(self, leg: str) -> str:
        folders = {path: f"{path}/{leg}" for path in self._sources}
        return fingerprint(
            {
                path: list_landed_files(self._spark, folder)
                for path, folder in folders.items()
            }
        )

    def _last_turn(self) -> RolloverState:
        number = len(FilePath(self._spark, self._journal).children("*.json"))
        return (
            RolloverState(**json.loads(self._entry(number).read_text()))
            if number
            else RolloverState()
        )

    def _entry(self, number: int) -> FilePath:
        return FilePath(self._spark, f"{self._journal}/{number}.json")
