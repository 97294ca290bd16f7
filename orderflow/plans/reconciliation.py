"""Queries that reconcile the source, topic and lake."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderflow.config import DEFAULT_INTERVAL
from orderflow.functions.times import DAY, HOUR, MINUTE
from orderflow.operators.id_sets import IdBitmap, find_id_gaps
from orderflow.operators.inspection import count_amounts_by_sign, union_with_labels
from orderflow.operators.messages import is_paid
from orderflow.operators.reconciliation import (
    compute_field_drift,
    find_inserts_missed_by_polling,
    reconcile_by_date,
    count_recoverable_by_lookback,
    sample_for_audit,
    summarize_stages,
    trace_orders,
)
from orderflow.plans.common import (
    COLUMNS_SQL,
    CURSOR_SQL,
    EPOCH_SQL,
    LAKE_COMPLETE_BEFORE,
    MESSAGES_SQL,
    SAVED_CURSOR,
    date_sql,
    load_exported_topic,
    floor_sql,
    lake_orders,
    create_capture_state,
    total_sql,
)
from orderflow.sources.cursor import Cursor, CursorStore
from orderflow.sources.tables import change_log, source_orders, topic_messages


def reconcile_stages(
    spark: SparkSession, data_dir: str, cursor: Cursor = SAVED_CURSOR
) -> DataFrame:
    """Return counts and latest order timestamps for each pipeline stage, plus the saved cursor."""
    return summarize_stages(
        source_orders(spark, data_dir),
        load_exported_topic(spark, data_dir).replay(),
        lake_orders(spark, data_dir),
        CursorStore(spark, create_capture_state(spark, cursor)).load(),
    )


_STAGE_SUMMARY_SQL = f"""
    count(*) AS row_count, count(order_id) FILTER (amount > 0) AS valid_rows,
    count(DISTINCT order_id) AS distinct_ids,
    count(*) FILTER (created_at > {CURSOR_SQL}) AS rows_after_cursor, max(created_at) AS max_ts"""

RECONCILE_STAGES_SQL = f"""
WITH {MESSAGES_SQL}
SELECT 'source' AS stage, {_STAGE_SUMMARY_SQL} FROM food_orders
UNION ALL SELECT 'topic', {_STAGE_SUMMARY_SQL} FROM parsed
UNION ALL SELECT 'lake', {_STAGE_SUMMARY_SQL} FROM lake_orders
UNION ALL SELECT 'cursor', NULL, NULL, NULL, NULL, {CURSOR_SQL}"""


def negative_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative, zero, null and positive amounts before and after cleaning."""
    stages = {
        "source": source_orders(spark, data_dir),
        "lake": lake_orders(spark, data_dir),
    }
    return union_with_labels(
        {name: count_amounts_by_sign(df) for name, df in stages.items()}, "stage"
    )


_AMOUNT_SIGNS_SQL = """
    count(*) FILTER (amount < 0) AS negative_rows, count(*) FILTER (amount = 0) AS zero_rows,
    count(*) FILTER (amount IS NULL) AS null_rows, count(*) FILTER (amount > 0) AS positive_rows"""

NEGATIVE_AMOUNT_AUDIT_SQL = f"""
SELECT 'source' AS stage, {_AMOUNT_SIGNS_SQL} FROM food_orders
UNION ALL SELECT 'lake', {_AMOUNT_SIGNS_SQL} FROM lake_orders"""


def order_trace(
    spark: SparkSession, data_dir: str, cursor: Cursor = SAVED_CURSOR
) -> DataFrame:
    """Report whether each order ID reached the lake, with a reason if it did not."""
    source_df = source_orders(spark, data_dir)
    lake_df = lake_orders(spark, data_dir)
    return trace_orders(source_df, topic_messages(spark, data_dir), lake_df, cursor)


ORDER_TRACE_SQL = f"""
WITH {MESSAGES_SQL},
topic AS (
    SELECT order_id, count(*) AS messages, bool_or(amount > 0) AS has_valid FROM parsed GROUP BY 1),
lake AS (SELECT order_id, count(*) AS copies FROM lake_orders GROUP BY 1)
SELECT order_id, amount IS NOT NULL AS in_source, coalesce(messages, 0) AS topic_messages,
    coalesce(copies, 0) AS lake_rows,
    CASE WHEN NOT in_source THEN 'not_in_source' WHEN copies > 1 THEN 'duplicated'
        WHEN copies = 1 THEN 'landed' WHEN has_valid THEN 'awaiting_ingest'
        WHEN amount <= 0 THEN 'filtered' WHEN messages > 0 THEN 'bad_message'
        WHEN created_at IS NULL THEN 'no_time'
        WHEN created_at > {CURSOR_SQL} THEN 'awaiting_capture' ELSE 'missed' END AS verdict
FROM food_orders FULL JOIN topic USING (order_id) FULL JOIN lake USING (order_id)
WHERE order_id IS NOT NULL"""


def daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily order counts and amounts between the source and the lake."""
    return reconcile_by_date(
        source_orders(spark, data_dir), lake_orders(spark, data_dir)
    )


DAILY_RECONCILIATION_SQL = f"""
WITH source AS (SELECT *, {date_sql("created_at")} AS date FROM food_orders WHERE amount > 0),
lake AS (
    SELECT *, {date_sql("created_at")} AS date,
        row_number() OVER (PARTITION BY order_id, date) AS copy
    FROM lake_orders)
SELECT coalesce(source.date, lake.date) AS date,
    count(source.order_id) AS source_rows, {total_sql("source.amount")} AS source_amount,
    count(copy) AS lake_rows, {total_sql("lake.amount")} AS lake_amount,
    count(*) FILTER (copy IS NULL) AS missing_orders,
    count(*) FILTER (source.order_id IS NULL) AS surplus_rows,
    missing_orders = 0 AND surplus_rows = 0 AND source_amount = lake_amount AS balanced
FROM source FULL JOIN lake
    ON source.order_id = if(copy = 1, lake.order_id, NULL)
    AND source.date IS NOT DISTINCT FROM lake.date
GROUP BY 1"""


def lake_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lake rows that differ from the source, by partition and field."""
    return compute_field_drift(
        source_orders(spark, data_dir), lake_orders(spark, data_dir)
    )


LAKE_FIELD_DRIFT_SQL = f"""
WITH fields AS (
    UNPIVOT (
        SELECT folder_date AS date, order_id,
            lake.customer_name IS DISTINCT FROM source.customer_name AS customer_name,
            lake.restaurant_name IS DISTINCT FROM source.restaurant_name AS restaurant_name,
            lake.item IS DISTINCT FROM source.item AS item,
            lake.amount IS DISTINCT FROM source.amount AS amount,
            lake.order_status IS DISTINCT FROM source.order_status AS order_status,
            {floor_sql("lake.created_at", 0.001)}
                IS DISTINCT FROM {floor_sql("source.created_at", 0.001)} AS created_at
        FROM lake_orders AS lake JOIN food_orders AS source USING (order_id))
    ON COLUMNS(* EXCLUDE (date, order_id)) INTO NAME field VALUE differs)
SELECT date, field, count(*) AS compared_rows, count(*) FILTER (differs) AS differing_rows,
    count(DISTINCT order_id) FILTER (differs) AS differing_orders
FROM fields GROUP BY date, field"""


def order_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the lake's order ID sequence and count the source orders in each gap."""
    return find_id_gaps(lake_orders(spark, data_dir), source_orders(spark, data_dir))


ORDER_ID_GAPS_SQL = """
WITH gaps AS (
    SELECT lag(order_id) OVER (ORDER BY order_id) + 1 AS gap_start, try(order_id - 1) AS gap_end
    FROM (SELECT DISTINCT order_id FROM lake_orders WHERE order_id IS NOT NULL)
    QUALIFY gap_start <= gap_end)
SELECT gap_start, gap_end, gap_end - gap_start + 1 AS missing_ids,
    count(order_id) AS source_orders, count(*) FILTER (amount > 0) AS valid_orders
FROM gaps LEFT JOIN food_orders ON order_id BETWEEN gap_start AND gap_end GROUP BY ALL"""


def approx_missing_orders(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAKE_COMPLETE_BEFORE
) -> DataFrame:
    """Find paid orders created before ``cutoff`` that are missing from the lake.

    The lookup uses an exact bitmap of lake IDs, so there are no false positives or false negatives.
    """
    lake_ids = IdBitmap.of(lake_orders(spark, data_dir))
    expected_df = source_orders(spark, data_dir).where(
        is_paid() & (col("created_at") < cutoff)
    )
    return lake_ids.absent(expected_df.select("order_id", "amount", "created_at"))


APPROX_MISSING_ORDERS_SQL = """
SELECT order_id, amount, created_at FROM food_orders ANTI JOIN lake_orders USING (order_id)
WHERE amount > 0 AND created_at < TIMESTAMPTZ '2025-03-31 00:00:00+00'"""


def cursor_missed_orders(
    spark: SparkSession, data_dir: str, poll_interval: timedelta = DEFAULT_INTERVAL
) -> DataFrame:
    """Find change log inserts that timestamp-based polling permanently misses, with the reason."""
    return find_inserts_missed_by_polling(change_log(spark, data_dir), poll_interval)


CURSOR_MISSED_ORDERS_SQL = f"""
WITH inserts AS (
    SELECT DISTINCT log_position, order_id, created_at,
        {floor_sql("committed_at + INTERVAL 4999999 MICROSECONDS", 5)} AS poll_at
    FROM order_changes WHERE change_type = 'insert'),
polled AS (
    SELECT *, greatest({EPOCH_SQL}, max(created_at) OVER (
        ORDER BY poll_at GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS cursor_before
    FROM inserts)
SELECT *, CASE WHEN created_at IS NULL THEN 'null_time'
    WHEN created_at = cursor_before THEN 'tie' ELSE 'behind' END AS reason
FROM polled WHERE (created_at > cursor_before) IS NOT TRUE"""


def lookback_sizing(
    spark: SparkSession,
    data_dir: str,
    lookbacks: Sequence[timedelta] = (DEFAULT_INTERVAL, MINUTE, HOUR, DAY, 7 * DAY),
) -> DataFrame:
    """Count the missed inserts each lookback window would recover, to help size the window."""
    return count_recoverable_by_lookback(
        cursor_missed_orders(spark, data_dir), lookbacks
    )


LOOKBACK_SIZING_SQL = f"""
SELECT CAST(seconds AS DOUBLE) AS lookback_seconds,
    count(*) FILTER (created_at > cursor_before - to_seconds(seconds)) AS recovered,
    count(log_position) - recovered AS still_missed
FROM (VALUES (5), (60), (3600), (86400), (604800)) AS lookbacks(seconds)
LEFT JOIN ({CURSOR_MISSED_ORDERS_SQL}) ON true GROUP BY seconds"""


def audit_sample(
    spark: SparkSession, data_dir: str, samples_per_day: int = 20
) -> DataFrame:
    """Return a deterministic sample of each day's orders, with each order's lake row count."""
    return sample_for_audit(
        source_orders(spark, data_dir), lake_orders(spark, data_dir), samples_per_day
    )


AUDIT_SAMPLE_SQL = f"""
SELECT {COLUMNS_SQL}, {date_sql("created_at")} AS date,
    (SELECT count(*) FROM lake_orders WHERE order_id = source.order_id) AS lake_rows,
    count(*) OVER same_day / least(count(*) OVER same_day, 20) AS weight
FROM food_orders AS source
WINDOW same_day AS (PARTITION BY {date_sql("created_at")})
QUALIFY row_number() OVER (same_day ORDER BY sha256(CAST(order_id AS VARCHAR))) <= 20"""
