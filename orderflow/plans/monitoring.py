"""Monitoring queries for pipeline throughput, latency and anomalous orders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from orderflow.config import DEFAULT_INTERVAL
from orderflow.operators.consumers import hourly_lag, find_lag_incidents
from orderflow.operators.monitoring import (
    LATENCY_TARGET,
    compute_partition_growth,
    compute_hourly_burst_stats,
    compute_landing_latency,
    count_orders_in_gaps,
    find_message_gaps,
    detect_hourly_volume_anomalies,
)
from orderflow.operators.suspects import find_price_outliers, find_duplicate_submissions
from orderflow.plans.common import date_sql, floor_sql
from orderflow.sources.tables import (
    lake_rows,
    read_offset_commits,
    source_orders,
    topic_messages,
)


def insert_rate(
    spark: SparkSession, data_dir: str, poll_interval: timedelta = DEFAULT_INTERVAL
) -> DataFrame:
    """Compute hourly order counts and peak bursts for sizing polls and workers."""
    return compute_hourly_burst_stats(source_orders(spark, data_dir), poll_interval)


INSERT_RATE_SQL = f"""
WITH sized AS (
    SELECT {floor_sql("created_at", 3600)} AS hour_start, {floor_sql("created_at", 5)} AS poll,
        count(*) OVER (PARTITION BY {floor_sql("created_at", 60)}) AS in_minute,
        count(*) OVER (PARTITION BY poll) AS in_poll
    FROM food_orders WHERE created_at IS NOT NULL)
SELECT hour_start, count(*) AS order_count, max(in_minute) AS peak_minute_orders,
    max(in_poll) AS peak_poll_orders, CAST(720 - count(DISTINCT poll) AS INT) AS empty_polls
FROM sized GROUP BY hour_start"""


def end_to_end_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily latency percentiles from order creation to lake ingestion."""
    return compute_landing_latency(lake_rows(spark, data_dir))


END_TO_END_LATENCY_SQL = f"""
WITH landings AS (
    SELECT {date_sql("min(landed_at)")} AS landed_date,
        epoch_us(min(landed_at)) - epoch_us(min(created_at)) AS latency
    FROM lake_orders WHERE order_id IS NOT NULL AND created_at IS NOT NULL GROUP BY order_id),
days AS (
    SELECT landed_date, count(*) AS order_count,
        count(*) FILTER (latency <= 20000000) AS on_time_orders,
        list(latency ORDER BY latency) AS ascending
    FROM landings GROUP BY landed_date)
SELECT * EXCLUDE ascending, ascending[(50 * order_count + 99) // 100] AS p50_us,
    ascending[(95 * order_count + 99) // 100] AS p95_us,
    ascending[(99 * order_count + 99) // 100] AS p99_us, ascending[-1] AS max_us
FROM days"""


def topic_silences(
    spark: SparkSession, data_dir: str, gap_threshold: timedelta = timedelta(minutes=20)
) -> DataFrame:
    """Find gaps between messages and count the orders created during each gap.

    The order count distinguishes an outage from a period of low traffic.
    """
    gaps_df = find_message_gaps(topic_messages(spark, data_dir), gap_threshold)
    return count_orders_in_gaps(gaps_df, source_orders(spark, data_dir))


TOPIC_SILENCES_SQL = """
WITH silences AS (
    SELECT lag(published_at) OVER (ORDER BY published_at) AS silence_start,
        published_at AS silence_end
    FROM order_messages QUALIFY silence_end > silence_start + INTERVAL 20 MINUTES)
SELECT silence_start, silence_end, count(order_id) AS orders_created,
    count(*) FILTER (created_at < silence_end - INTERVAL 20 SECONDS) AS orders_delayed
FROM silences LEFT JOIN food_orders ON created_at > silence_start AND created_at < silence_end
GROUP BY ALL"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure late-arriving data per date partition to determine when a day is complete."""
    return compute_partition_growth(lake_rows(spark, data_dir))


LATE_ARRIVALS_SQL = f"""
SELECT folder_date AS date, CAST({date_sql("landed_at")} - folder_date AS INT) AS days_late,
    count(*) AS row_count, max(landed_at) AS last_landed_at,
    sum(count(*)) OVER (PARTITION BY date ORDER BY days_late)
        / sum(count(*)) OVER (PARTITION BY date) AS complete_share
FROM lake_orders WHERE folder_date IS NOT NULL GROUP BY date, days_late"""


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes and drops in hourly order volume against the same hour over the past 7 days."""
    return detect_hourly_volume_anomalies(source_orders(spark, data_dir))


VOLUME_ANOMALIES_SQL = f"""
WITH counts AS (
    SELECT {floor_sql("created_at", 3600)} AS hour_start, count(*) AS orders
    FROM food_orders WHERE created_at IS NOT NULL GROUP BY 1),
hours AS (
    SELECT DISTINCT hour, {floor_sql("hour_start", 86400)} + to_hours(hour) AS hour_start
    FROM (SELECT hour_start, unnest(range(24)) AS hour FROM counts)),
compared AS (
    SELECT hour_start, coalesce(orders, 0) AS order_count,
        if(count(*) OVER week = 7, quantile_disc(order_count, 0.5) OVER week, NULL) AS baseline
    FROM hours LEFT JOIN counts USING (hour_start)
    WINDOW week AS (
        PARTITION BY hour ORDER BY epoch(hour_start)
        RANGE BETWEEN 7 * 86400 PRECEDING AND 1 PRECEDING))
SELECT *, CASE WHEN baseline IS NULL THEN 'unknown' WHEN order_count > 2 * baseline + 5 THEN 'spike'
    WHEN baseline > 2 * order_count + 5 THEN 'drop' ELSE 'normal' END AS verdict
FROM compared"""


def double_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate submissions with different order IDs."""
    return find_duplicate_submissions(source_orders(spark, data_dir))


DOUBLE_SUBMISSIONS_SQL = """
WITH submissions AS (
    SELECT customer_name, restaurant_name, item, amount, created_at,
        lag(min(order_id)) OVER alike AS previous_order_id,
        epoch_us(created_at) - epoch_us(lag(created_at) OVER alike) AS gap_us
    FROM food_orders WHERE created_at IS NOT NULL GROUP BY 1, 2, 3, 4, 5
    WINDOW alike AS (PARTITION BY customer_name, restaurant_name, item, amount ORDER BY created_at))
SELECT order_id, previous_order_id, customer_name, restaurant_name, amount, gap_us
FROM food_orders JOIN submissions USING (customer_name, restaurant_name, item, amount, created_at)
WHERE gap_us <= 60000000"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paid orders whose amount is far from the median for that restaurant and item."""
    return find_price_outliers(source_orders(spark, data_dir))


AMOUNT_OUTLIERS_SQL = """
WITH dishes AS (
    SELECT restaurant_name, item, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS usual_amount,
        count(*) AS group_orders
    FROM food_orders WHERE amount > 0 GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT order_id, restaurant_name, item, amount, usual_amount, group_orders
FROM food_orders JOIN dishes USING (restaurant_name, item)
WHERE amount > 0 AND (amount > 5 * usual_amount OR 5 * amount < usual_amount)"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly lag, in messages and seconds, per consumer group and topic partition."""
    return hourly_lag(
        topic_messages(spark, data_dir), read_offset_commits(spark, data_dir)
    )


CONSUMER_LAG_SQL = f"""
WITH checks AS (
    SELECT DISTINCT {floor_sql("published_at", 3600)} + INTERVAL 1 HOUR AS checked_at
    FROM order_messages),
ends AS (
    SELECT checked_at, topic_partition, max(message_offset) + 1 AS end_offset
    FROM checks JOIN order_messages ON published_at < checked_at GROUP BY ALL),
committed AS (
    SELECT checked_at, consumer_group, topic_partition,
        arg_max(committed_offset, (committed_at, commit_id)) AS committed_offset
    FROM checks JOIN consumer_offsets ON committed_at < checked_at GROUP BY ALL),
placed AS (
    SELECT *, greatest(committed_offset, least_offset) AS place
    FROM ends CROSS JOIN (SELECT DISTINCT consumer_group FROM consumer_offsets)
    JOIN (SELECT topic_partition, min(message_offset) AS least_offset
        FROM order_messages GROUP BY ALL) USING (topic_partition)
    LEFT JOIN committed USING (checked_at, consumer_group, topic_partition))
SELECT checked_at, consumer_group, topic_partition, committed_offset, end_offset,
    greatest(end_offset - place, 0) AS lag_messages,
    coalesce((epoch_us(checked_at) - (
        SELECT min(epoch_us(published_at)) FROM order_messages AS waiting
        WHERE waiting.topic_partition = placed.topic_partition AND message_offset >= place
            AND published_at < checked_at)) / 1e6, 0) AS lag_seconds,
    coalesce(place - committed_offset, 0) AS expired_messages
FROM placed"""


def consumer_incidents(
    spark: SparkSession, data_dir: str, max_lag: timedelta = LATENCY_TARGET
) -> DataFrame:
    """Find periods when a consumer group was down, stalled or too slow, for alerting."""
    return find_lag_incidents(
        topic_messages(spark, data_dir), read_offset_commits(spark, data_dir), max_lag
    )


CONSUMER_INCIDENTS_SQL = """
WITH owed AS (
    SELECT *, published_at + INTERVAL 20 SECONDS AS due, (
        SELECT min(committed_at) FROM consumer_offsets AS later
        WHERE later.consumer_group = readers.consumer_group
            AND later.topic_partition = order_messages.topic_partition
            AND committed_offset > message_offset) AS read_at
    FROM order_messages, (SELECT DISTINCT consumer_group FROM consumer_offsets) AS readers),
overdue AS (
    SELECT *, max(coalesce(read_at, 'infinity')) OVER (
        PARTITION BY consumer_group ORDER BY due
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS open_until
    FROM owed WHERE due < coalesce(read_at, greatest(
        (SELECT max(published_at) FROM order_messages),
        (SELECT max(committed_at) FROM consumer_offsets)))),
joined AS (
    SELECT *, max(due) FILTER (open_until IS NULL OR due > open_until) OVER (
        PARTITION BY consumer_group ORDER BY due) AS started_at
    FROM overdue)
SELECT consumer_group, started_at, if(count(read_at) = count(*), max(read_at), NULL) AS ended_at,
    count(*) AS overdue_messages, count(*) - count(read_at) AS unread_messages,
    count(DISTINCT topic_partition) AS partitions
FROM joined GROUP BY ALL"""
