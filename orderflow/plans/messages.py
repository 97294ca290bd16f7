"""Message-level queries for each decoding and cleaning step, plus topic audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderflow.operators.messages import (
    decode_payloads,
    encode_orders,
    has_id,
    is_paid,
    preview_messages,
    parse_messages,
    with_order_date,
)
from orderflow.operators.topic_audit import (
    find_orders_with_only_invalid_messages,
    profile_payload_fields,
    audit_schema_conformance,
    summarize_partition_health,
    find_duplicate_deliveries,
)
from orderflow.plans.common import (
    COLUMNS_SQL,
    MESSAGE_TEXT_SQL,
    MESSAGES_SQL,
    date_sql,
    load_exported_topic,
)
from orderflow.schema import MESSAGE_POSITION_COLUMNS, ORDER_COLUMNS
from orderflow.sources.tables import source_orders, topic_messages

_POSITION_SQL = ", ".join(MESSAGE_POSITION_COLUMNS)


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each source order as a JSON message, omitting null timestamps."""
    return encode_orders(source_orders(spark, data_dir)).select("order_id", "value")


ENCODE_JSON_SQL = f"SELECT order_id, {MESSAGE_TEXT_SQL} AS value FROM food_orders"


def topic_replay(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Replay the topic from the beginning as text, optionally up to ``limit`` messages."""
    return preview_messages(load_exported_topic(spark, data_dir).replay(), limit)


TOPIC_REPLAY_SQL = f"""
WITH {MESSAGES_SQL}
SELECT {_POSITION_SQL}, published_at, value, CAST(octet_length(payload) AS INT) AS size_bytes
FROM texts"""


def decode_payload_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each payload as text and flag whether its bytes are valid UTF-8."""
    is_valid_utf8 = F.is_valid_utf8(col("payload").cast("string")).alias(
        "is_valid_utf8"
    )
    decoded_df = decode_payloads(topic_messages(spark, data_dir))
    return decoded_df.select(*MESSAGE_POSITION_COLUMNS, "value", is_valid_utf8)


DECODE_PAYLOAD_TEXT_SQL = f"""
WITH {MESSAGES_SQL}
SELECT {_POSITION_SQL}, value, encode(value) = payload AS is_valid_utf8 FROM texts"""


def parse_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's fields and flag whether the payload is a JSON object."""
    parsed_df = parse_messages(topic_messages(spark, data_dir))
    return parsed_df.select(*MESSAGE_POSITION_COLUMNS, "is_object", *ORDER_COLUMNS)


PARSE_JSON_SQL = f"""
WITH {MESSAGES_SQL}
SELECT {_POSITION_SQL}, doc IS NOT NULL AS is_object, {COLUMNS_SQL} FROM parsed"""


def parse_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's seven order fields before cleaning. Unparseable values become null."""
    return parse_messages(topic_messages(spark, data_dir)).select(
        *MESSAGE_POSITION_COLUMNS, *ORDER_COLUMNS
    )


PARSE_ORDER_MESSAGES_SQL = (
    f"WITH {MESSAGES_SQL} SELECT {_POSITION_SQL}, {COLUMNS_SQL} FROM parsed"
)


def flatten_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten payloads into order columns, dropping message metadata."""
    return parse_messages(topic_messages(spark, data_dir)).select(*ORDER_COLUMNS)


FLATTEN_PAYLOAD_SQL = f"WITH {MESSAGES_SQL} SELECT {COLUMNS_SQL} FROM parsed"


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep parsed messages with a non-null order ID (the first cleaning rule)."""
    return parse_order_messages(spark, data_dir).where(has_id())


DROP_NULL_KEYS_SQL = f"{PARSE_ORDER_MESSAGES_SQL} WHERE order_id IS NOT NULL"


def keep_positive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep parsed messages with a positive amount (the second cleaning rule)."""
    return parse_order_messages(spark, data_dir).where(is_paid())


KEEP_POSITIVE_AMOUNTS_SQL = f"{PARSE_ORDER_MESSAGES_SQL} WHERE amount > 0"


def derive_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each message's partition date from its order timestamp."""
    dated_df = with_order_date(parse_order_messages(spark, data_dir))
    return dated_df.select(*MESSAGE_POSITION_COLUMNS, "order_id", "created_at", "date")


DERIVE_EVENT_DATE_SQL = f"""
WITH {MESSAGES_SQL}
SELECT {_POSITION_SQL}, order_id, created_at, {date_sql("created_at")} AS date FROM parsed"""


def payload_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by publish date, order field and schema validation outcome."""
    return audit_schema_conformance(topic_messages(spark, data_dir))


PAYLOAD_SCHEMA_AUDIT_SQL = f"""
WITH {MESSAGES_SQL},
fields AS (
    SELECT published_at, doc, unnest({list(ORDER_COLUMNS)}) AS field,
        unnest([{" IS NULL, ".join(ORDER_COLUMNS)} IS NULL]) AS is_null
    FROM parsed)
SELECT {date_sql("published_at")} AS publish_date, field,
    CASE WHEN doc IS NULL THEN 'no_object'
        WHEN NOT list_contains(json_keys(doc), field) THEN 'missing'
        WHEN json_type(doc, '$.' || field) = 'NULL' THEN 'null'
        WHEN is_null THEN 'unusable' ELSE 'ok' END AS outcome,
    count(*) AS messages
FROM fields GROUP BY ALL"""


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all field names and JSON types in the topic to detect schema drift."""
    return profile_payload_fields(topic_messages(spark, data_dir))


PAYLOAD_FIELD_CENSUS_SQL = f"""
WITH {MESSAGES_SQL},
members AS (
    SELECT published_at, unnest(json_keys(doc)) AS field, unnest(json_type(doc, '$.*')) AS kind
    FROM documents)
SELECT field,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS messages, min(published_at) AS first_seen, max(published_at) AS last_seen,
    field IN {ORDER_COLUMNS} AS declared
FROM members GROUP BY ALL"""


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders published more than once and count their distinct versions."""
    return find_duplicate_deliveries(topic_messages(spark, data_dir))


DUPLICATE_DELIVERIES_SQL = f"""
WITH {MESSAGES_SQL}
SELECT order_id, count(*) AS deliveries, count(DISTINCT ({COLUMNS_SQL})) AS versions,
    min(published_at) AS first_published, max(published_at) AS last_published
FROM parsed WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1"""


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize offsets, volume and rejected messages per topic partition.

    Use this to detect hot partitions, stale partitions and offset gaps.
    """
    return summarize_partition_health(topic_messages(spark, data_dir))


TOPIC_PARTITION_HEALTH_SQL = f"""
WITH {MESSAGES_SQL}
SELECT topic_partition, min(message_offset) AS first_offset, max(message_offset) AS last_offset,
    count(*) AS messages, last_offset - first_offset + 1 - messages AS missing_offsets,
    messages - count(order_id) AS rejected,
    CAST(coalesce(sum(octet_length(payload)), 0) AS BIGINT) AS size_bytes,
    max(published_at) AS last_published
FROM order_messages LEFT JOIN valid USING ({_POSITION_SQL}, published_at) GROUP BY 1"""


def orders_to_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows for paid orders whose messages were all invalid."""
    return find_orders_with_only_invalid_messages(
        topic_messages(spark, data_dir), source_orders(spark, data_dir)
    )


ORDERS_TO_REPUBLISH_SQL = rf"""
WITH {MESSAGES_SQL},
mentions AS (
    SELECT coalesce(order_id, TRY_CAST(if(doc IS NULL,
        regexp_extract(regexp_replace(value, ':[\s\[]*[{{][^}}]*[}}]?', '', 'g'),
            '(?i)"order_?id"\s*:\s*"?(-?\d+)\D', 1),
        list_filter(
            [regexp_extract(json_extract_string(doc, '/' || name), '^-?\d+')
                FOR name IN json_keys(doc) IF lower(name) IN ('order_id', 'orderid')],
            lambda digits: digits <> '')[1]) AS BIGINT)) AS order_id
    FROM parsed JOIN texts USING ({_POSITION_SQL}))
SELECT {COLUMNS_SQL}, count(*) AS rejected_messages
FROM food_orders JOIN mentions USING (order_id) ANTI JOIN valid USING (order_id)
WHERE amount > 0 GROUP BY ALL"""
