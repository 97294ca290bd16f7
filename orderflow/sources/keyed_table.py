"""A merge-on-read table with one row per key, maintained by upserts.

Each upsert writes only its own rows to a versioned directory, so its cost scales with the batch
rather than the table. Reads merge these directories, and recent ones are compacted when there are
too many. Each version is committed atomically and at most once, which makes batch retries
idempotent. Superseded directories written by earlier runs are moved to ``_retired``, where they
can safely be deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64
from pyspark.sql.types import StructType

from orderflow.operators.id_sets import (
    covering_ranges,
    id_shard,
    in_ranges,
    shards_for_ranges,
)
from orderflow.operators.joins import can_broadcast
from orderflow.operators.layout import rebalance_by_partition
from orderflow.session import create_literal_df, use_microsecond_timestamps
from orderflow.sources.files import StagingPath, Location, PathLike

MergeFunction = Callable[[DataFrame], DataFrame]

_NUM_SHARDS = 64
_NOTE, _RETIRED = "_note", "_retired"


class _VersionRange(NamedTuple):
    """A directory holding the merged rows of versions ``first`` through ``last``."""

    first: int
    last: int

    @classmethod
    def named(cls, name: str) -> _VersionRange:
        return cls(*map(int, name.split("_to_")))

    @property
    def name(self) -> str:
        return f"{self.first}_to_{self.last}"


class KeyedTable:
    """A versioned table whose rows are reduced by key with ``merge``, which must be associative.

    A table keyed by ``order_id`` can be ``sharded``: partitioned into shards and sorted by ID,
    so that ``lookup`` scans only the shards and ID ranges covering the requested keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        schema: StructType | str,
        keys: Sequence[str],
        merge: MergeFunction,
        sharded: bool = False,
        fold_after: int = 32,
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.merge = merge
        self.sharded = sharded
        self.fold_after = fold_after
        self._own_spans: dict[_VersionRange, StagingPath] = {}

    def latest_version(self) -> int | None:
        version_ranges = self._live_spans()
        return version_ranges[-1].last if version_ranges else None

    def latest_note(self) -> str | None:
        """Return the note stored with the latest version, such as the writer's progress, if any."""
        note_paths = [
            self.root / version_range.name / _NOTE
            for version_range in self._live_spans()[-1:]
        ]
        return (
            note_paths[0].read_text() if note_paths and note_paths[0].exists() else None
        )

    def upsert(
        self, df: DataFrame, version: int, note: str | None = None, merged: bool = False
    ) -> None:
        """Upsert ``df`` into the table. This is a no-op if the table has reached ``version``.

        Set ``merged`` if ``df`` already has one row per key, to skip the merge unless compacting.
        """
        to_compact = self._spans_to_fold()
        df = df.select(*self.schema.fieldNames()).unionByName(self._scan(to_compact))
        self._store(
            df if merged and not to_compact else self.merge(df),
            version,
            to_compact,
            note,
        )

    def replace(self, df: DataFrame, version: int, note: str | None = None) -> None:
        """Overwrite the table with pre-merged ``df``, unless the table has reached ``version``."""
        self._store(df, version, self._live_spans(), note)

    def read(self) -> DataFrame:
        version_ranges = self._live_spans()
        base = self._scan(version_ranges[:1])
        if len(version_ranges) < 2:
            return base
        upserts = self._scan(version_ranges[1:])
        if not can_broadcast(upserts):
            return self.merge(base.unionByName(upserts))
        # Few keys changed, so broadcast them to avoid shuffling the rest of the table.
        changed_keys = broadcast(upserts.select(xxhash64(*self.keys).alias("_key")))
        key_matches = xxhash64(*self.keys) == col("_key")
        merged = self.merge(
            base.join(changed_keys, key_matches, "left_semi").unionByName(upserts)
        )
        return base.join(changed_keys, key_matches, "left_anti").unionByName(merged)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows for the given keys, which must be distinct and non-null."""
        version_ranges = self._live_spans()
        if version_ranges and self.sharded:
            id_ranges = covering_ranges(keys)
            shards = {
                f"shard={shard_id}"
                for shard_id in shards_for_ranges(id_ranges, _NUM_SHARDS)
            }
            candidates = self._scan(version_ranges, shards).where(in_ranges(id_ranges))
        else:
            candidates = self._scan(version_ranges)
        return self.merge(
            candidates.join(keys.select(*self.keys), self.keys, "left_semi")
        )

    def _live_spans(self) -> list[_VersionRange]:
        """Return the version ranges that have not been superseded, oldest first."""
        live_ranges: list[_VersionRange] = []
        for version_range in sorted(
            map(_VersionRange.named, self.root.names()), key=lambda r: -r.last
        ):
            if not live_ranges or version_range.last < live_ranges[-1].first:
                live_ranges.append(version_range)
        return live_ranges[::-1]

    def _spans_to_fold(self) -> list[_VersionRange]:
        """Select the version ranges to compact once there are at least ``fold_after``.

        Take the newer half, then add older ranges while each is no larger than the selection so
        far. A large table is therefore rewritten only after as much data again has been added.
        """
        version_ranges = self._live_spans()
        if len(version_ranges) < self.fold_after:
            return []
        sizes = [
            (self.root / version_range.name).extent()[1]
            for version_range in version_ranges
        ]
        start = len(version_ranges) // 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return version_ranges[start:]

    def _scan(
        self, version_ranges: Sequence[_VersionRange], shards: set[str] | None = None
    ) -> DataFrame:
        paths = [self.root / version_range.name for version_range in version_ranges]
        if shards is not None:
            paths = [
                path / name for path in paths for name in shards & set(path.names())
            ]
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*(path.uri for path in paths))

    def _store(
        self,
        df: DataFrame,
        version: int,
        replaced_ranges: Sequence[_VersionRange],
        note: str | None,
    ) -> None:
        live_ranges = self._live_spans()
        if live_ranges and version <= live_ranges[-1].last:
            return
        df = df.select(*self.schema.fieldNames())
        writer = df.write
        if self.sharded:
            sharded_df = rebalance_by_partition(
                df.withColumn("shard", id_shard(_NUM_SHARDS)), "shard"
            )
            writer = sharded_df.sortWithinPartitions(
                "shard", "order_id"
            ).write.partitionBy("shard")
        staging = StagingPath(self.root)
        with use_microsecond_timestamps(df.sparkSession):
            writer.parquet(staging.location.uri)
        if note is not None:
            (staging.location / _NOTE).write_text(note)
        new_range = _VersionRange(
            replaced_ranges[0].first if replaced_ranges else version, version
        )
        staging.publish_as(self.root / new_range.name)

        if replaced_ranges:
            # Retain the ranges just replaced until the next cleanup, for in-flight readers.
            for stale_range in set(map(_VersionRange.named, self.root.names())) - {
                new_range,
                *live_ranges,
            }:
                if stale_range in self._own_spans:
                    self._own_spans.pop(stale_range).discard()
                else:
                    (self.root / stale_range.name).move_to(
                        self.root / _RETIRED / stale_range.name
                    )
        self._own_spans[new_range] = staging
