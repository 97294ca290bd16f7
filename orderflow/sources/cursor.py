"""High-water mark cursors for incremental reads, and their checkpoint store."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from orderflow.functions.times import EPOCH, utc
from orderflow.sources.files import StagingPath, Location, PathLike

# Optional file holding the UTC timestamp to start from when a job has no saved cursor.
SEED_FILE = "last_timestamp.txt"


@dataclass(frozen=True)
class Cursor:
    """A high-water mark: all rows created up to and including ``time`` have been read.

    If ``order_id`` is set, rows created exactly at ``time`` have only been read up to that ID.
    """

    time: datetime = EPOCH
    order_id: int | None = None

    def is_before_row(self) -> Column:
        """Return a predicate for unread rows. Rows with a null ``created_at`` never match."""
        created_at = col("created_at")
        if self.order_id is None:
            return created_at > self.time
        has_higher_id = col("order_id") > self.order_id
        return (created_at >= self.time) & ((created_at > self.time) | has_higher_id)


class CursorStore:
    """Persists a cursor in numbered checkpoint files, where the highest number is current.

    Files are immutable and committed by atomic rename, so a crash cannot leave a partial write.
    """

    def __init__(self, spark: SparkSession, path: PathLike):
        self._root = Location(spark, path)
        self._saved = self._root / "cursor"
        self._own_files: list[StagingPath] = []

    def saves(self) -> int:
        """Return the number of times a cursor has been saved to this store."""
        file_names = self._saved.names()
        return int(file_names[-1].removesuffix(".json")) if file_names else 0

    def load(self) -> Cursor:
        """Load the latest saved cursor, falling back to the seed file and then the epoch."""
        file_names = self._saved.names()
        if file_names:
            checkpoint = json.loads((self._saved / file_names[-1]).read_text())
            return Cursor(utc(checkpoint["time"]), checkpoint["order_id"])
        seed_file = self._root / SEED_FILE
        return (
            Cursor(utc(seed_file.read_text().strip()))
            if seed_file.exists()
            else Cursor()
        )

    def save(self, cursor: Cursor) -> None:
        staging = StagingPath(self._saved)
        checkpoint = {"time": cursor.time.isoformat(), "order_id": cursor.order_id}
        staging.location.write_text(json.dumps(checkpoint))
        staging.publish_as(self._saved / f"{self.saves() + 1:012d}.json")
        self._own_files.append(staging)
        # Retain the previous file for concurrent readers that have just listed the directory.
        if len(self._own_files) > 2:
            self._own_files.pop(0).discard()
