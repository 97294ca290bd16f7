"""Serialization, parsing and validation of order messages before lake ingestion.

All steps are row-level transformations that support both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, octet_length
from pyspark.sql.types import StructType

from orderflow.functions.columns import first_match
from orderflow.functions.payloads import (
    MILLISECOND_FORMAT,
    encode_record,
    decode_payload,
    parse_raw_record,
    to_typed_record,
)
from orderflow.functions.times import utc_date
from orderflow.schema import (
    MESSAGE_POSITION_COLUMNS,
    ORDER_COLUMNS,
    ORDER_SCHEMA,
    PUBLISH_SORT_COLUMNS,
)


def encode_orders(
    orders: DataFrame, time_format: str = MILLISECOND_FORMAT
) -> DataFrame:
    """Serialize each order into a ``value`` column."""
    return orders.withColumn("value", encode_record(ORDER_COLUMNS, time_format))


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Decode each payload into a string ``value`` column."""
    return messages.withColumn("value", decode_payload("payload"))


def parse_values(decoded: DataFrame, schema: StructType = ORDER_SCHEMA) -> DataFrame:
    """Parse ``value`` into a ``data`` struct, which is null if ``value`` is not a JSON object."""
    raw = decoded.withColumn("_raw", parse_raw_record("value", schema))
    typed = raw.withColumn("_record", to_typed_record(col("_raw"), "value", schema))
    # The explode blocks predicate pushdown, which would re-parse the message for each condition.
    return typed.select(*decoded.columns, explode(array("_record")).alias("data"))


def flatten_records(parsed: DataFrame) -> DataFrame:
    """Flatten ``data``, adding ``is_object`` to distinguish ``{}`` from a malformed message."""
    return parsed.select(
        "*", "data.*", col("data").isNotNull().alias("is_object")
    ).drop("data")


def parse_messages(messages: DataFrame, schema: StructType = ORDER_SCHEMA) -> DataFrame:
    """Add the decoded text and parsed fields to each message, without dropping any rows."""
    return flatten_records(parse_values(decode_payloads(messages), schema))


def has_id() -> Column:
    return col("order_id").isNotNull()


def is_paid() -> Column:
    """Return whether the amount is positive, or null if the amount is null."""
    return col("amount") > 0


def is_valid() -> Column:
    """Return whether a row is valid for lake ingestion. Never null."""
    return has_id() & col("amount").isNotNull() & is_paid()


def get_rejection_reason() -> Column:
    """Return the reason a parsed message fails validation, or null if it is valid."""
    return first_match(
        {
            "no_object": ~col("is_object"),
            "no_id": ~has_id(),
            "no_amount": col("amount").isNull(),
            "not_positive": ~is_paid(),
        }
    )


def with_order_date(orders: DataFrame) -> DataFrame:
    """Add ``date``, the UTC order date, which is null if ``created_at`` is null."""
    return orders.withColumn("date", utc_date("created_at"))


def parse_valid_orders(
    messages: DataFrame, schema: StructType = ORDER_SCHEMA
) -> DataFrame:
    """Parse messages, keep the valid orders and add their date. Does not deduplicate."""
    return with_order_date(parse_messages(messages, schema).where(is_valid()))


def preview_messages(messages: DataFrame, first: int | None = None) -> DataFrame:
    """Return human-readable messages, optionally limited to the ``first`` N in publish order."""
    if first is not None:
        messages = messages.orderBy(*PUBLISH_SORT_COLUMNS).limit(first)
    size_bytes = octet_length("payload").alias("size_bytes")
    return decode_payloads(messages).select(
        *MESSAGE_POSITION_COLUMNS, "published_at", "value", size_bytes
    )
