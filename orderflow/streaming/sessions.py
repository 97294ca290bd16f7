"""Sessionize each customer's orders by inactivity gap."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from orderflow.functions.money import total
from orderflow.functions.times import floor_time, to_micros, micros_between
from orderflow.operators.messages import is_valid, parse_messages
from orderflow.schema import select_order_fields
from orderflow.sources.files import PathLike
from orderflow.sources.keyed_table import KeyedTable
from orderflow.streaming.runner import MicroBatchJob

SESSION_GAP = timedelta(minutes=30)


def join_sessions(pieces: DataFrame, max_gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each customer's sessions that overlap or are at most ``max_gap`` apart.

    Partial sessions that start in the same ``max_gap``-wide time bucket always merge, so they are
    pre-aggregated before the shuffle. With a 30-minute gap, the window functions then see at most
    48 rows per customer per day, regardless of order volume.
    """
    aggregations = (
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("order_count").alias("order_count"),
        total("total_amount").alias("total_amount"),
    )
    time_bucket = floor_time("session_start", max_gap).alias("cell")
    bucketed = pieces.groupBy("customer_name", time_bucket).agg(*aggregations)

    window = Window.partitionBy("customer_name").orderBy("cell")
    max_prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = bucketed.withColumn(
        "pause", micros_between(max_prev_end, "session_start") > to_micros(max_gap)
    )
    sessionized = flagged.withColumn("session", count_if("pause").over(window))
    return (
        sessionized.groupBy("customer_name", "session")
        .agg(*aggregations)
        .drop("session")
    )


class CustomerSessions(MicroBatchJob):
    """Maintains customer sessions, which are never finalized because a late order may merge two."""

    def __init__(
        self, spark: SparkSession, path: PathLike, max_gap: timedelta = SESSION_GAP
    ):
        super().__init__(spark, path)
        self.sessions = KeyedTable(
            spark,
            self.root / "sessions",
            "customer_name string, session_start timestamp, session_end timestamp,"
            " order_count bigint, total_amount decimal(20,2)",
            ["customer_name"],
            partial(join_sessions, max_gap=max_gap),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        fields = select_order_fields(
            "order_id", "customer_name", "amount", "created_at"
        )
        orders = parse_messages(stream, fields).where(is_valid())
        return orders.dropna(subset=["customer_name", "created_at"]).select(
            "customer_name",
            col("created_at").alias("session_start"),
            col("created_at").alias("session_end"),
            lit(1).alias("order_count"),
            col("amount").alias("total_amount"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.sessions.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read()
