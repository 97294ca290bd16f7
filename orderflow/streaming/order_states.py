"""Materialized views of the source table, maintained incrementally from its change log.

Duplicate and out-of-order changes do not affect the results.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros, when

from orderflow.functions.money import total
from orderflow.functions.times import HOUR, from_micros, shift_time
from orderflow.operators.changes import is_delete, is_insert, latest_changes
from orderflow.operators.ranking import last_per_key
from orderflow.sources.cursor import Cursor, CursorStore
from orderflow.sources.files import PathLike
from orderflow.sources.keyed_table import KeyedTable
from orderflow.streaming.runner import MicroBatchJob, computed_once

_STATUS_COUNT_KEYS = ("restaurant_name", "order_status")
_FINAL_STATUSES = ("DELIVERED", "CANCELLED")


def _sum_status_deltas(moves: DataFrame) -> DataFrame:
    totals_df = moves.groupBy(*_STATUS_COUNT_KEYS).agg(
        F.sum("order_count").alias("order_count"),
        total("total_amount").alias("total_amount"),
    )
    return totals_df.where((col("order_count") != 0) | (col("total_amount") != 0))


def _to_status_deltas(states_df: DataFrame, sign: int) -> DataFrame:
    return states_df.where(~is_delete()).select(
        *_STATUS_COUNT_KEYS,
        lit(sign).alias("order_count"),
        (col("amount") * sign).alias("total_amount"),
    )


class StatusBoard(MicroBatchJob):
    """Maintains the order count and total amount per restaurant and status.

    Each batch subtracts changed orders from their old groups and adds them to their new ones.
    """

    def __init__(self, spark: SparkSession, path: PathLike):
        super().__init__(spark, path)
        self.states = KeyedTable(
            spark,
            self.root / "states",
            "order_id bigint, log_position bigint, change_type string, restaurant_name string,"
            " order_status string, amount decimal(10,2)",
            ["order_id"],
            latest_changes,
            sharded=True,
        )
        self.board = KeyedTable(
            spark,
            self.root / "board",
            "restaurant_name string, order_status string, order_count bigint,"
            " total_amount decimal(20,2)",
            _STATUS_COUNT_KEYS,
            _sum_status_deltas,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*self.states.schema.fieldNames())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(latest_changes(batch_df)) as changes_df:
            before_df = self.states.lookup(changes_df)
            after_df = latest_changes(changes_df.unionByName(before_df))
            # Write the states last, so a retry before that write computes the same deltas.
            self.board.upsert(
                _to_status_deltas(after_df, 1).union(_to_status_deltas(before_df, -1)),
                batch_id,
            )
            self.states.upsert(changes_df, batch_id)

    def result(self) -> DataFrame:
        return self.board.read()


def _keep_latest_per_order(reviews: DataFrame) -> DataFrame:
    return last_per_key(reviews, ["order_id"], "batch_id")


class OverdueOrders(MicroBatchJob):
    """Tracks orders that were not closed within ``allowance`` of being inserted.

    Uses event time: the clock is the latest commit timestamp seen in the log. Spark's state store
    holds each order's open and close times. Unfinished orders that are not yet due are kept in a
    small waiting table, and each batch re-evaluates them along with the orders it updated.
    """

    output_mode = "update"

    _TIMES = (
        "order_id bigint, opened_at timestamp, due_at timestamp, closed_at timestamp"
    )

    def __init__(
        self, spark: SparkSession, path: PathLike, allowance: timedelta = HOUR
    ):
        super().__init__(spark, path)
        self.allowance = allowance
        self._clock = CursorStore(spark, self.root / "clock")
        self._waiting = KeyedTable(
            spark, self.root / "waiting", self._TIMES, ["order_id"], merge=lambda df: df
        )
        self._reviews = KeyedTable(
            spark,
            self.root / "overdue",
            f"{self._TIMES}, is_overdue boolean, batch_id bigint",
            ["order_id"],
            _keep_latest_per_order,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        committed_at = col("committed_at")
        closes_order = is_delete() | col("order_status").isin(*_FINAL_STATUSES)
        orders_df = stream_df.groupBy("order_id").agg(
            F.min(when(is_insert(), committed_at)).alias("opened_at"),
            F.min(when(closes_order, committed_at)).alias("closed_at"),
            F.max(unix_micros(committed_at)).alias("last_change"),
        )
        return orders_df.withColumn("due_at", shift_time("opened_at", self.allowance))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(batch_df):
            max_commit_micros = batch_df.agg(F.max("last_change")).first()[0]
            if max_commit_micros is None:
                return
            is_due = col("due_at") < self._advance_clock(from_micros(max_commit_micros))
            is_unfinished = ~coalesce(col("closed_at") <= col("due_at"), lit(False))

            updated_df = batch_df.where(col("opened_at").isNotNull()).drop(
                "last_change"
            )
            unchanged_df = self._waiting.read().join(
                updated_df, "order_id", "left_anti"
            )
            evaluated_df = updated_df.unionByName(unchanged_df).withColumns(
                {"is_overdue": is_unfinished, "batch_id": lit(batch_id).cast("bigint")}
            )
            # Replace the waiting table last, so a retry before then evaluates the same orders.
            self._reviews.upsert(evaluated_df.where(is_due), batch_id)
            self._waiting.replace(evaluated_df.where(~is_due & is_unfinished), batch_id)

    def result(self) -> DataFrame:
        return (
            self._reviews.read()
            .where("is_overdue")
            .select(*self._waiting.schema.fieldNames())
        )

    def _advance_clock(self, event_time: datetime) -> datetime:
        if not self._clock.saves() or event_time > self._clock.load().time:
            self._clock.save(Cursor(event_time))
        return self._clock.load().time
