"""Daily totals per restaurant, refreshed incrementally from newly landed rows."""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from orderflow.functions.columns import first_match
from orderflow.functions.money import total
from orderflow.functions.times import from_micros
from orderflow.operators.messages import is_valid
from orderflow.sources.files import PathLike
from orderflow.sources.keyed_table import KeyedTable
from orderflow.sources.lake import Lake, partition_name_column

_GROUP_KEYS = ("date", "restaurant_name")


def _to_partial_totals(df: DataFrame) -> DataFrame:
    return df.select(
        *_GROUP_KEYS,
        lit(1).alias("row_count"),
        col("amount").alias("total_amount"),
        col("landed_at").alias("first_landed_at"),
        col("landed_at").alias("last_landed_at"),
    )


def _merge_partial_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*_GROUP_KEYS).agg(
        F.sum("row_count").alias("row_count"),
        total("total_amount").alias("total_amount"),
        F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"),
    )


class DailyTotals:
    """Incremental totals, watermarked by landing time so late orders count toward their order date.

    Each table version records its watermark and the number of lake rewrites it includes. Totals
    and progress are therefore committed atomically, so an interrupted run cannot double-count rows.
    """

    def __init__(self, spark: SparkSession, path: PathLike):
        self._table = KeyedTable(
            spark,
            path,
            "date date, restaurant_name string, row_count bigint, total_amount decimal(20,2),"
            " first_landed_at timestamp, last_landed_at timestamp",
            _GROUP_KEYS,
            _merge_partial_totals,
        )

    def applied_through(self) -> datetime | None:
        """Return the watermark: the latest landing time included in the totals."""
        watermark, _ = self._progress()
        return None if watermark is None else from_micros(watermark)

    def follow(self, lake: Lake, landed_before: datetime | None = None) -> None:
        """Refresh from a lake that records landing times, including any repaired partitions."""
        _, rewrite_count = self._progress()
        self.refresh(
            lake.read(), landed_before, lake.rewritten_folders(skip=rewrite_count)
        )

    def refresh(
        self,
        lake_df: DataFrame,
        landed_before: datetime | None = None,
        new_rewrites: Sequence[Collection[str]] = (),
    ) -> None:
        """Merge in valid rows that landed since the last refresh. The scan skips earlier rows.

        Partitions in ``new_rewrites`` are recomputed from scratch. While a consumer is running,
        use ``landed_before`` to exclude a batch that may be only partially written.
        """
        (watermark, rewrite_count), landed_at = self._progress(), col("landed_at")
        is_applied = (
            lit(False) if watermark is None else landed_at <= from_micros(watermark)
        )
        is_new = ~is_applied
        if landed_before is not None:
            is_new &= landed_at < landed_before
        valid_df = lake_df.where(is_valid())
        new_df = valid_df.where(is_new)
        latest = new_df.agg(F.max(unix_micros(landed_at))).first()[0]

        version = (self._table.latest_version() or 0) + 1
        note = json.dumps(
            [watermark if latest is None else latest, rewrite_count + len(new_rewrites)]
        )
        if new_rewrites:
            is_stale = partition_name_column().isin(sorted(set().union(*new_rewrites)))
            # The two scans read disjoint partitions, and the second still skips applied rows.
            stale_df = valid_df.where(is_stale & (is_applied | is_new))
            partials = _to_partial_totals(stale_df.union(new_df.where(~is_stale)))
            totals = _merge_partial_totals(
                self._table.read().where(~is_stale).unionByName(partials)
            )
            self._table.replace(totals, version, note)
        elif latest is not None:
            self._table.upsert(_to_partial_totals(new_df), version, note)

    def read(self, changed_since: datetime | None = None) -> DataFrame:
        """Return the totals with each row's change status since a prior ``applied_through()``."""
        actions = {
            "kept": col("last_landed_at") <= lit(changed_since),
            "updated": col("first_landed_at") <= lit(changed_since),
        }
        action = first_match(actions, otherwise="added").alias("action")
        return self._table.read().select(
            *_GROUP_KEYS, "row_count", "total_amount", action
        )

    def _progress(self) -> tuple[int | None, int]:
        """Return the watermark in microseconds and the number of rewrites applied.

        A table without version notes uses the watermark as its version number.
        """
        note = self._table.latest_note()
        return (
            (self._table.latest_version(), 0)
            if note is None
            else tuple(json.loads(note))
        )
