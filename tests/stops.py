"""Fault injection helpers that crash a job just before or after a table commit."""

import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch
from urllib.parse import unquote

from marketframe import Settings
from marketframe.sources.files import FilePath


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""


@contextmanager
def stopping_before_commit(table: str, published: bool = False) -> Iterator[None]:
    """Crash between the data write and the commit of a table with `table` as a path segment."""
    original_publish = FilePath.publish_text

    def failing_publish(file: FilePath, text: str) -> None:
        is_target = f"/{table}/" in str(file)
        if published or not is_target:
            original_publish(file, text)
        if is_target:
            raise SimulatedCrash("made-up stop")

    with patch.object(FilePath, "publish_text", failing_publish):
        yield


def crash_after_commit(table: str):
    """Crash after the table commit but before the stream checkpoints the batch as complete."""
    return stopping_before_commit(table, published=True)


def count_commits(settings: Settings) -> Counter:
    """Count the commits for each dataset in the output directory."""
    root = Path(settings.output_dir)
    return Counter(
        file.relative_to(root).parts[0] for file in root.rglob("commits/*.json")
    )


@contextmanager
def unreadable(files: Iterable[Path | str]) -> Iterator[None]:
    """Temporarily corrupt the files to verify that the enclosed code does not read them."""
    paths = (Path(unquote(str(file)).removeprefix("file://")) for file in files)
    originals = {path: (path.read_bytes(), path.stat().st_mtime_ns) for path in paths}
    assert originals

    def overwrite_file(path: Path, data: bytes, mtime_ns: int) -> None:
        path.write_bytes(data)
        os.utime(path, ns=(mtime_ns, mtime_ns))

    for path, (data, mtime_ns) in originals.items():
        overwrite_file(path, b"?" * len(data), mtime_ns)
    try:
        yield
    finally:
        for path, state in originals.items():
            overwrite_file(path, *state)
