"""Queries that run the capture job from the source table to the topic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderflow.config import Settings
from orderflow.jobs.capture import CaptureJob, Extractor, LookbackExtractor
from orderflow.operators.messages import decode_payloads, encode_orders, parse_messages
from orderflow.plans.common import (
    COLUMNS_SQL,
    CURSOR_SQL,
    EPOCH_SQL,
    MESSAGE_TEXT_SQL,
    MESSAGES_SQL,
    SAVED_CURSOR,
    create_capture_state,
)
from orderflow.schema import select_order_fields
from orderflow.sources.cursor import Cursor
from orderflow.sources.orders import DataFrameSource
from orderflow.sources.scratch import create_scratch_dir
from orderflow.sources.tables import source_orders, get_table_path, topic_messages
from orderflow.sources.topic import FolderTopic


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full source table, including undated orders, and read the messages back."""
    topic = FolderTopic(spark, create_scratch_dir(spark, "topic"))
    topic.publish(encode_orders(source_orders(spark, data_dir)), "snapshot")
    return decode_payloads(topic.replay()).select("value")


TOPIC_PUBLISH_SQL = f"SELECT {MESSAGE_TEXT_SQL} AS value FROM food_orders"


def incremental_extract(
    spark: SparkSession, data_dir: str, cursor: Cursor = SAVED_CURSOR
) -> DataFrame:
    """Extract orders after the saved cursor and return them with the updated cursor."""
    source = DataFrameSource(source_orders(spark, data_dir))
    extractor = Extractor(spark, source, create_capture_state(spark, cursor))
    increment = extractor.next_increment()
    extractor.advance(increment)
    return increment.rows.withColumn("new_cursor", lit(extractor.cursors.load().time))


INCREMENTAL_EXTRACT_SQL = f"""
SELECT {COLUMNS_SQL}, max(created_at) OVER () AS new_cursor
FROM food_orders WHERE created_at > {CURSOR_SQL}"""


def cdc_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first capture cycle and return the published messages, one per dated order."""
    settings = Settings.below(
        create_scratch_dir(spark, "capture"), get_table_path(data_dir, "food_orders")
    )
    CaptureJob.from_settings(spark, settings).run_cycle()
    messages = parse_messages(
        settings.topic(spark).replay(), select_order_fields("order_id")
    )
    return messages.select("order_id", "value")


CDC_PUBLISH_SQL = f"""
SELECT order_id, {MESSAGE_TEXT_SQL} AS value FROM food_orders WHERE created_at > {EPOCH_SQL}"""


def lookback_extract(
    spark: SparkSession,
    data_dir: str,
    cursor: Cursor = SAVED_CURSOR,
    lookback: timedelta = timedelta(days=7),
) -> DataFrame:
    """Return the orders a capture cycle publishes, including missed ones in the lookback window."""
    topic = FolderTopic(spark, create_scratch_dir(spark, "topic"))
    topic.restore(topic_messages(spark, data_dir), "export")
    source = DataFrameSource(source_orders(spark, data_dir))
    extractor = LookbackExtractor(
        spark, source, create_capture_state(spark, cursor), topic, lookback
    )
    increment = CaptureJob(extractor, topic).run_cycle(keep_rows=True)
    return increment.rows.withColumn("recovered", ~increment.before.is_before_row())


LOOKBACK_EXTRACT_SQL = f"""
WITH {MESSAGES_SQL}
SELECT {COLUMNS_SQL}, created_at <= {CURSOR_SQL} AS recovered
FROM food_orders ANTI JOIN parsed USING (order_id)
WHERE created_at > {CURSOR_SQL} - INTERVAL 168 HOURS"""
