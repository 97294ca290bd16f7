"""Shared helpers for the predefined queries: export metadata, storage setup and SQL fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderflow.functions.times import utc
from orderflow.schema import ORDER_COLUMNS, ORDER_SCHEMA
from orderflow.sources.cursor import Cursor, CursorStore
from orderflow.sources.files import Location
from orderflow.sources.lake import Lake
from orderflow.sources.scratch import create_scratch_dir
from orderflow.sources.tables import lake_rows, get_table_path
from orderflow.sources.topic import FolderTopic

# The capture job's cursor at the time the tables were exported.
SAVED_CURSOR = Cursor(utc("2025-04-12 12:30:00"))

# The start of the last day in the exported lake. All earlier orders should have been ingested.
LAKE_COMPLETE_BEFORE = utc("2025-03-31")

# The default customer for lookup and erasure queries.
EXAMPLE_CUSTOMER = "Velmira Oskarnth"


def load_exported_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    topic = FolderTopic(spark, get_table_path(data_dir, "order_messages"))
    if not topic.root.exists():
        raise FileNotFoundError(f"there is no exported topic at {topic.root}")
    return topic


def lake_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported lake with the same columns as a stored lake."""
    return lake_rows(spark, data_dir).select(*ORDER_COLUMNS, "date")


def create_lake_from_export(
    spark: SparkSession, data_dir: str, schema: StructType = ORDER_SCHEMA
) -> Lake:
    """Create a lake from the exported rows, preserving their original partitions."""
    lake = Lake(spark, create_scratch_dir(spark, "lake") / "orders", schema=schema)
    return lake.create(lake_rows(spark, data_dir))


def create_capture_state(spark: SparkSession, cursor: Cursor) -> Location:
    """Create a state directory for the capture job, initialized with ``cursor``."""
    state_dir = create_scratch_dir(spark, "capture")
    CursorStore(spark, state_dir).save(cursor)
    return state_dir


COLUMNS_SQL = ", ".join(ORDER_COLUMNS)
EPOCH_SQL = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"
CURSOR_SQL = "TIMESTAMPTZ '2025-04-12 12:30:00+00'"


def date_sql(time: str) -> str:
    return f"CAST({time} AT TIME ZONE 'UTC' AS DATE)"


def floor_sql(time: str, seconds: float) -> str:
    step = int(seconds * 1_000_000)
    return f"make_timestamptz(epoch_us({time}) - (epoch_us({time}) % {step} + {step}) % {step})"


def total_sql(amount: str = "amount") -> str:
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(20,2))"


def json_amount_sql(field: str) -> str:
    return f"TRY_CAST(json_extract_string(doc, '$.{field}') AS DECIMAL(10,2))"


# Source orders as read from the topic: timestamps truncated to milliseconds, plus a date column.
AS_PUBLISHED_SQL = f"""
as_published AS (
    SELECT * REPLACE ({floor_sql("created_at", 0.001)} AS created_at),
        {date_sql("created_at")} AS date, created_at AS source_time
    FROM food_orders)"""

# Matches a complete or truncated UTF-8 sequence in hex-encoded data, or else any single byte.
_UTF8_SEQUENCE_PATTERN = (
    "(?:C[2-9A-F]|D.)(?:[89AB].)?"
    "|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)(?:[89AB].)?"
    "|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}"
    "|.."
)

# CTEs for the topic's decoded payloads (texts), parsed fields (parsed) and cleaned rows (valid).
MESSAGES_SQL = rf"""
texts AS (
    SELECT *, coalesce(try(decode(payload)), array_to_string(list_transform(
        regexp_extract_all(hex(payload), '{_UTF8_SEQUENCE_PATTERN}'),
        lambda digits: coalesce(try(decode(unhex(digits))), chr(65533))), '')) AS value
    FROM order_messages),
documents AS (
    SELECT *, if(json_valid(value) AND regexp_matches(value, '^\s*[{{]'), value, NULL) AS doc,
        json_extract_string(doc, '$.created_at') AS time_text
    FROM texts),
parsed AS (
    SELECT topic_partition, message_offset, published_at, doc,
        CASE WHEN json_type(doc, '$.order_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(doc, '$.order_id') AS BIGINT) END AS order_id,
        json_extract_string(doc, '$.customer_name') AS customer_name,
        json_extract_string(doc, '$.restaurant_name') AS restaurant_name,
        json_extract_string(doc, '$.item') AS item,
        {json_amount_sql("amount")} AS amount,
        json_extract_string(doc, '$.order_status') AS order_status,
        CASE WHEN regexp_matches(time_text, 'T[\d:.]+(Z|[+-][\d:]+)$')
                THEN TRY_CAST(time_text AS TIMESTAMPTZ)
            WHEN regexp_matches(time_text, 'T[\d:.]+$')
                THEN TRY_CAST(time_text || 'Z' AS TIMESTAMPTZ) END AS created_at
    FROM documents),
valid AS (
    SELECT *, {date_sql("created_at")} AS date FROM parsed
    WHERE order_id IS NOT NULL AND amount > 0)"""

# Serializes a source table row as a JSON message.
MESSAGE_TEXT_SQL = """concat(
    '{"order_id":', order_id,
    ',"customer_name":', to_json(customer_name),
    ',"restaurant_name":', to_json(restaurant_name),
    ',"item":', to_json(item),
    ',"amount":', amount,
    ',"order_status":', to_json(order_status),
    strftime(created_at AT TIME ZONE 'UTC', ',"created_at":"%Y-%m-%dT%H:%M:%S.%gZ"'), '}')"""
