"""Streaming queries that process all exported data and return the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.plans.common import (
    COLUMNS_SQL,
    MESSAGES_SQL,
    load_exported_topic,
    floor_sql,
    total_sql,
)
from orderflow.sources.orders import DataFrameSource
from orderflow.sources.scratch import create_scratch_dir
from orderflow.sources.tables import source_orders, stream_table
from orderflow.streaming.latest import LatestOrders
from orderflow.streaming.order_states import OverdueOrders, StatusBoard
from orderflow.streaming.routing import SourceChecker
from orderflow.streaming.sessions import CustomerSessions
from orderflow.streaming.windows import HourlyRevenue, TopicAlerts


def stream_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published version of each order and its message delivery count."""
    job = LatestOrders(spark, create_scratch_dir(spark, "latest"))
    return job.drain(load_exported_topic(spark, data_dir).subscribe())


STREAM_LATEST_UPSERT_SQL = f"""
WITH {MESSAGES_SQL}
SELECT {COLUMNS_SQL}, published_at, count(*) OVER (PARTITION BY order_id) AS deliveries FROM valid
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY published_at, topic_partition, message_offset) = deliveries"""


def stream_window_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count and revenue by restaurant and event-time hour, excluding late data."""
    job = HourlyRevenue(spark, create_scratch_dir(spark, "revenue"))
    return job.drain(load_exported_topic(spark, data_dir).subscribe())


STREAM_WINDOW_REVENUE_SQL = f"""
WITH {MESSAGES_SQL}
SELECT {floor_sql("created_at", 3600)} AS window_start, restaurant_name, count(*) AS order_count,
    {total_sql()} AS revenue, max(amount) AS max_amount
FROM valid WHERE abs(epoch_us(created_at) - epoch_us(published_at)) <= 3600000000 GROUP BY ALL"""


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected and lagging messages in one-hour sliding windows and flag alerts."""
    job = TopicAlerts(spark, create_scratch_dir(spark, "alerts"))
    return job.drain(load_exported_topic(spark, data_dir).subscribe())


STREAM_ERROR_ALERTS_SQL = f"""
WITH {MESSAGES_SQL}
SELECT {floor_sql("published_at", 900)} - to_minutes(back) AS window_start, count(*) AS messages,
    count(*) - count(order_id) FILTER (amount > 0) AS rejected,
    count(*) FILTER (published_at > created_at + INTERVAL 20 SECONDS) AS lagging,
    messages >= 10 AND 5 * greatest(rejected, lagging) > messages AS alert
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM parsed) GROUP BY window_start"""


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's orders, splitting on inactivity gaps over 30 minutes."""
    job = CustomerSessions(spark, create_scratch_dir(spark, "sessions"))
    return job.drain(load_exported_topic(spark, data_dir).subscribe())


STREAM_CUSTOMER_SESSIONS_SQL = f"""
WITH {MESSAGES_SQL},
marked AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY customer_name ORDER BY created_at)
        + INTERVAL 30 MINUTES AS follows_pause
    FROM valid WHERE customer_name IS NOT NULL AND created_at IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (
        PARTITION BY customer_name ORDER BY created_at) AS session
    FROM marked)
SELECT customer_name, min(created_at) AS session_start, max(created_at) AS session_end,
    count(*) AS order_count, {total_sql()} AS total_amount
FROM numbered GROUP BY customer_name, session"""


def stream_source_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid messages to the current source rows and flag unknown or changed orders."""
    source = DataFrameSource(source_orders(spark, data_dir))
    job = SourceChecker(spark, create_scratch_dir(spark, "checked"), source)
    return job.drain(load_exported_topic(spark, data_dir).subscribe())


STREAM_SOURCE_CHECK_SQL = f"""
WITH {MESSAGES_SQL}
SELECT topic_partition, message_offset, order_id, valid.amount, valid.order_status,
    source.amount AS source_amount, source.order_status AS source_status,
    CASE WHEN source.order_id IS NULL THEN 'unknown_order'
        WHEN valid.amount <> source.amount THEN 'amount_changed'
        WHEN valid.order_status IS DISTINCT FROM source.order_status THEN 'status_changed'
        ELSE 'same' END AS verdict
FROM valid LEFT JOIN food_orders AS source USING (order_id)"""


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by restaurant and current status from the change log stream."""
    job = StatusBoard(spark, create_scratch_dir(spark, "board"))
    return job.drain(stream_table(spark, data_dir, "order_changes"))


STREAM_STATUS_COUNTS_SQL = f"""
SELECT restaurant_name, order_status, count(*) AS order_count, {total_sql()} AS total_amount
FROM (SELECT DISTINCT ON (order_id) * FROM order_changes ORDER BY order_id, log_position DESC)
WHERE change_type <> 'delete' GROUP BY ALL"""


def stream_overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders in the change log that were not closed within one hour of insertion."""
    job = OverdueOrders(spark, create_scratch_dir(spark, "overdue"))
    return job.drain(stream_table(spark, data_dir, "order_changes"))


STREAM_OVERDUE_ORDERS_SQL = """
SELECT order_id, min(committed_at) FILTER (change_type = 'insert') AS opened_at,
    opened_at + INTERVAL 60 MINUTES AS due_at,
    min(committed_at) FILTER (change_type = 'delete' OR order_status IN ('DELIVERED', 'CANCELLED'))
        AS closed_at
FROM order_changes GROUP BY order_id
HAVING due_at < (SELECT max(committed_at) FROM order_changes)
    AND (closed_at <= due_at) IS NOT TRUE"""
