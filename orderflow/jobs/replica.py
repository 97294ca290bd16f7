"""A replica of the source table, maintained from its change log, including updates and deletes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType

from orderflow.operators.changes import is_delete, latest_changes
from orderflow.schema import ORDER_COLUMNS, ORDER_SCHEMA, build_schema
from orderflow.sources.files import PathLike
from orderflow.sources.keyed_table import KeyedTable
from orderflow.streaming.runner import start_stream


class OrderReplica:
    """Stores the latest change for each order, retaining deletes as tombstones.

    A late or duplicate change therefore cannot overwrite a newer one or restore a deleted order,
    and the log can be applied in arbitrary batches and in any order.
    """

    def __init__(self, spark: SparkSession, path: PathLike):
        schema = build_schema(
            ORDER_SCHEMA, log_position=LongType(), change_type=StringType()
        )
        self._table = KeyedTable(spark, path, schema, ["order_id"], latest_changes)

    def has_started(self) -> bool:
        return self._table.latest_version() is not None

    def start_from(self, snapshot: DataFrame) -> None:
        """Overwrite the replica with a snapshot of the source table."""
        cdc_cols = {
            "log_position": lit(None).cast("bigint"),
            "change_type": lit("snapshot"),
        }
        self._table.replace(snapshot.withColumns(cdc_cols), self._next_version())

    def apply(self, changes: DataFrame) -> None:
        self._table.upsert(changes, self._next_version())

    def follow(
        self, changes: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Apply a change stream, checkpointing under the table root so no change is read twice."""
        writer = changes.writeStream.foreachBatch(
            lambda batch_df, _: self.apply(batch_df)
        )
        return start_stream(writer, self._table.root / "_checkpoint", interval)

    def read(self) -> DataFrame:
        """Return the current orders. ``last_position`` is null for those with no logged changes."""
        active_df = self._table.read().where(~is_delete())
        return active_df.select(
            *ORDER_COLUMNS, col("log_position").alias("last_position")
        )

    def _next_version(self) -> int:
        return (self._table.latest_version() or 0) + 1
