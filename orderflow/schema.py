"""Order and message schemas shared by the source table, the topic and the lake."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# The seven order columns, listed as they appear in message payloads.
ORDER_SCHEMA = build_schema(
    order_id=LongType(),
    customer_name=StringType(),
    restaurant_name=StringType(),
    item=StringType(),
    amount=MONEY,
    order_status=StringType(),
    created_at=TimestampType(),
)
ORDER_COLUMNS = tuple(ORDER_SCHEMA.fieldNames())
DETAIL_COLUMNS = ORDER_COLUMNS[1:]

# Maximum length of each text column in the source table, in code points.
MAX_TEXT_LENGTHS = {
    "customer_name": 255,
    "restaurant_name": 255,
    "item": 255,
    "order_status": 50,
}
TEXT_COLUMNS = tuple(MAX_TEXT_LENGTHS)

# Columns declared NOT NULL in the source table, excluding the primary key.
REQUIRED_COLUMNS = (
    "customer_name",
    "restaurant_name",
    "item",
    "amount",
    "order_status",
)

# Expected order statuses. These are not enforced.
STATUSES = ("PLACED", "PREPARING", "DELIVERED", "CANCELLED")

# Optional lake column that records when a row was written.
LANDED_AT = "landed_at"

MESSAGE_SCHEMA = build_schema(
    topic_partition=LongType(),
    message_offset=LongType(),
    published_at=TimestampType(),
    payload=BinaryType(),
)
MESSAGE_POSITION_COLUMNS = ("topic_partition", "message_offset")
PUBLISH_SORT_COLUMNS = ("published_at", *MESSAGE_POSITION_COLUMNS)


def select_order_fields(*names: str) -> StructType:
    """Return a subset of the order schema, for jobs that only parse some fields."""
    return StructType([ORDER_SCHEMA[name] for name in names])


def select_message_fields(*names: str) -> StructType:
    """Return a subset of the message schema, for tables that track row lineage."""
    return StructType([MESSAGE_SCHEMA[name] for name in names])
