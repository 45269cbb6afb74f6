"""A commit log for atomic updates to a Parquet table.

Each commit writes a new folder, then a numbered marker that points to it. Readers only follow markers, so a failed
write leaves the table unchanged. Data is never renamed, overwritten or deleted. If two writers claim the same commit
number, one is rejected, provided the filesystem has atomic renames. On an object store, use one writer at a time.
"""

import json
import logging
from contextlib import suppress
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from blotter.sources import storage

logger = logging.getLogger(__name__)

_COMMIT_FILE_NAME = "commit.json"


class ConcurrentWriteError(RuntimeError):
    """Raised when a concurrent writer commits to the table first. The rejected write can be retried."""


class Commit(NamedTuple):
    number: int
    label: str
    folder: str
    state: Any


class CommitLog:
    """An ordered log of the committed folders under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.data_path = f"{path}/data"
        self._known = 0
        self._last_read: Commit | None = None

    def count(self) -> int:
        """Count commits by exponential search from the last known marker, avoiding a directory listing."""
        step = 1
        while step:
            if storage.exists(
                self.spark,
                f"{self._marker(self._known + step - 1)}/{_COMMIT_FILE_NAME}",
            ):
                self._known += step
                step *= 2
            else:
                step //= 2
        return self._known

    def commits(self, start: int = 0) -> list[Commit]:
        return [self._read(number) for number in range(start, self.count())]

    def last(self) -> Commit | None:
        count = self.count()
        return self._read(count - 1) if count else None

    def new_folder(self) -> str:
        """Return a unique folder path for the next commit. Readers ignore it until it is committed."""
        return f"{self.data_path}/attempt={self.count():010d}_{uuid4().hex}"

    def commit(self, folder: str, label: str, state: Any = None) -> None:
        """Commit a written folder, failing if the table has changed since the folder was allocated."""
        name = folder.rpartition("/")[2]
        number = parse_commit_number(folder)
        entry = {"folder": name, "label": label, "state": state}
        storage.write_text(
            self.spark, f"{folder}/_marker/{_COMMIT_FILE_NAME}", json.dumps(entry)
        )
        # Markers are folders because a rename never overwrites a non-empty folder. It may nest the source
        # inside the target instead, so read the marker back to verify the commit.
        with suppress(FileExistsError):
            storage.publish(self.spark, f"{folder}/_marker", self._marker(number))
        if self._read(number).folder != folder:
            raise ConcurrentWriteError(
                f"Another writer changed {self.path} while {folder} was being written."
            )
        logger.info("Committed %s as %s", folder, label)

    def _marker(self, number: int) -> str:
        return f"{self.path}/commits/{number:010d}"

    def _read(self, number: int) -> Commit:
        if self._last_read is None or self._last_read.number != number:
            entry = json.loads(
                storage.read_text(
                    self.spark, f"{self._marker(number)}/{_COMMIT_FILE_NAME}"
                )
            )
            self._last_read = Commit(
                number,
                entry["label"],
                f"{self.data_path}/{entry['folder']}",
                entry["state"],
            )
        return self._last_read


def parse_commit_number(folder: str) -> int:
    """Extract the commit number from a data folder path."""
    return int(folder.rpartition("=")[2].partition("_")[0])
