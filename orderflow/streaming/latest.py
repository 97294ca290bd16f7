"""Maintain a table of the latest published version of each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import LongType

from orderflow.operators.messages import parse_valid_orders
from orderflow.schema import (
    DETAIL_COLUMNS,
    ORDER_COLUMNS,
    ORDER_SCHEMA,
    PUBLISH_SORT_COLUMNS,
    select_message_fields,
    build_schema,
)
from orderflow.sources.files import PathLike
from orderflow.sources.keyed_table import KeyedTable
from orderflow.streaming.runner import MicroBatchJob


def keep_latest_version(versions: DataFrame) -> DataFrame:
    """Return each order's latest published version and its delivery count across all versions."""
    latest = max_by(
        struct(*DETAIL_COLUMNS, *PUBLISH_SORT_COLUMNS), struct(*PUBLISH_SORT_COLUMNS)
    )
    merged_df = versions.groupBy("order_id").agg(
        latest.alias("latest"), F.sum("deliveries").alias("deliveries")
    )
    return merged_df.select("order_id", "latest.*", "deliveries")


class LatestOrders(MicroBatchJob):
    """Upserts valid messages by order id. An older message never overwrites a newer one."""

    def __init__(self, spark: SparkSession, path: PathLike):
        super().__init__(spark, path)
        schema = build_schema(
            ORDER_SCHEMA,
            select_message_fields(*PUBLISH_SORT_COLUMNS),
            deliveries=LongType(),
        )
        self.table = KeyedTable(
            spark, self.root / "orders", schema, ["order_id"], keep_latest_version
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        deliveries = lit(1).cast("bigint").alias("deliveries")
        return parse_valid_orders(stream_df).select(
            *ORDER_COLUMNS, *PUBLISH_SORT_COLUMNS, deliveries
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().select(*ORDER_COLUMNS, "published_at", "deliveries")
