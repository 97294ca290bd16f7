"""Data quality audits for the topic: malformed fields, undeclared fields and duplicate orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    get,
    isnull,
    lit,
    map_contains_key,
    map_entries,
    octet_length,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from orderflow.functions.columns import first_match
from orderflow.functions.payloads import json_type, parse_string_map, parse_variant_map
from orderflow.functions.times import utc_date
from orderflow.operators.messages import (
    decode_payloads,
    has_id,
    is_paid,
    is_valid,
    parse_messages,
)
from orderflow.operators.ranking import first_per_key
from orderflow.schema import (
    ORDER_COLUMNS,
    ORDER_SCHEMA,
    PUBLISH_SORT_COLUMNS,
    select_order_fields,
)

_ID_FIELD_PATTERN = "(?i)order_?id"
_NESTED_OBJECT_PATTERN = r":[\s\[]*\{[^}]*\}?"

# Require a trailing non-digit, as the payload may otherwise have been truncated mid-ID.
_MALFORMED_JSON_ID_PATTERN = rf'"{_ID_FIELD_PATTERN}"\s*:\s*"?(-?\d+)\D'


def audit_schema_conformance(
    messages: DataFrame, schema: StructType = ORDER_SCHEMA
) -> DataFrame:
    """Count messages by publish date, field and schema validation outcome."""
    field_names = schema.fieldNames()
    # Only messages with a null field need to be reparsed to determine the cause.
    has_null = array_contains(array(*map(isnull, field_names)), True)
    parsed = parse_messages(messages, schema).withColumn(
        "members", when(has_null, parse_string_map("value"))
    )

    def classify_field(name: str) -> Column:
        cases = {
            "ok": col(name).isNotNull(),
            "no_object": ~col("is_object"),
            "missing": ~map_contains_key("members", name),
            "null": col("members")[name].isNull(),
        }
        return first_match(cases, otherwise="unusable").alias(name)

    date = utc_date("published_at").alias("publish_date")
    outcome_counts = parsed.groupBy(date, *map(classify_field, field_names)).count()
    fields = outcome_counts.unpivot(
        ["publish_date", "count"], field_names, "field", "outcome"
    )
    return fields.groupBy("publish_date", "field", "outcome").agg(
        F.sum("count").alias("messages")
    )


def profile_payload_fields(
    messages: DataFrame, schema: StructType = ORDER_SCHEMA
) -> DataFrame:
    """Count messages per top-level field and JSON type, with first and last seen timestamps."""
    fields = decode_payloads(messages).select(
        "published_at", explode(parse_variant_map("value")).alias("field", "member")
    )
    field_stats = fields.groupBy("field", json_type("member").alias("json_type")).agg(
        F.count("*").alias("messages"),
        F.min("published_at").alias("first_seen"),
        F.max("published_at").alias("last_seen"),
    )
    return field_stats.withColumn("declared", col("field").isin(schema.fieldNames()))


def find_duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Find orders published more than once. ``versions`` is 1 for identical retries."""
    orders = parse_messages(messages).where(has_id())
    versions = orders.groupBy(*ORDER_COLUMNS).agg(
        F.count("*").alias("deliveries"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
    )
    per_order = versions.groupBy("order_id").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("versions"),
        F.min("first_published").alias("first_published"),
        F.max("last_published").alias("last_published"),
    )
    return per_order.where(col("deliveries") > 1)


def get_first_deliveries(orders: DataFrame) -> DataFrame:
    """Deduplicate parsed messages by order ID, keeping the earliest published."""
    return first_per_key(orders, ["order_id"], struct(*PUBLISH_SORT_COLUMNS))


def summarize_partition_health(messages: DataFrame) -> DataFrame:
    """Summarize offsets, volume and rejected messages for each topic partition.

    ``missing_offsets`` counts the offsets between the first and the last that have no message.
    """
    parsed = parse_messages(messages, select_order_fields("order_id", "amount"))
    min_offset = F.min("message_offset")
    max_offset = F.max("message_offset")
    count = F.count("*")
    return parsed.groupBy("topic_partition").agg(
        min_offset.alias("first_offset"),
        max_offset.alias("last_offset"),
        count.alias("messages"),
        (max_offset - min_offset + 1 - count).alias("missing_offsets"),
        count_if(~is_valid()).alias("rejected"),
        coalesce(F.sum(octet_length("payload")), lit(0)).alias("size_bytes"),
        F.max("published_at").alias("last_published"),
    )


def find_orders_with_only_invalid_messages(
    messages: DataFrame, source: DataFrame
) -> DataFrame:
    """Find paid source orders that were published but have no valid message.

    An ID that fails to parse can often be recovered from a quoted value, a renamed field or a
    truncated payload. The recovered ID is used only as a join key. All order values come from the
    source, so the rows can be republished as is.
    """
    parsed = parse_messages(messages, select_order_fields("order_id", "amount"))
    orders = parsed.groupBy(
        coalesce("order_id", _extract_top_level_id()).alias("order_id")
    ).agg(
        F.count("*").alias("rejected_messages"), bool_or(is_valid()).alias("has_valid")
    )
    rejected_orders = orders.where(~col("has_valid")).drop("has_valid")
    return source.where(is_paid()).join(rejected_orders, "order_id")


def _extract_top_level_id() -> Column:
    """Extract the top-level order ID, ignoring nested IDs because they refer to other orders."""
    entries = map_entries(parse_string_map("value"))
    id_entries = F.filter(
        entries, lambda entry: entry["key"].rlike(f"^{_ID_FIELD_PATTERN}$")
    )
    ids = transform(
        id_entries, lambda entry: regexp_substr(entry["value"], lit(r"^-?\d+"))
    )
    top_level = regexp_replace("value", _NESTED_OBJECT_PATTERN, "")
    digits = when(col("is_object"), get(array_compact(ids), 0))
    return digits.otherwise(
        regexp_extract(top_level, _MALFORMED_JSON_ID_PATTERN, 1)
    ).try_cast("bigint")
