"""Derived tables that batch jobs maintain from the lake and the change log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderflow.functions.times import utc
from orderflow.jobs.daily_totals import DailyTotals
from orderflow.jobs.replica import OrderReplica
from orderflow.operators.changes import status_periods
from orderflow.plans.common import COLUMNS_SQL, total_sql
from orderflow.sources.scratch import materialize, create_scratch_dir
from orderflow.sources.tables import change_log, lake_rows, source_orders, stream_table


def daily_totals_refresh(
    spark: SparkSession, data_dir: str, first_load_before: datetime = utc("2025-03-24")
) -> DataFrame:
    """Load daily restaurant totals, refresh once, and return each row with its refresh action."""
    lake = lake_rows(spark, data_dir)
    totals = DailyTotals(spark, create_scratch_dir(spark, "totals"))
    totals.refresh(lake, landed_before=first_load_before)
    initial_watermark = totals.applied_through()
    totals.refresh(lake)
    return totals.read(changed_since=initial_watermark)


DAILY_TOTALS_REFRESH_SQL = f"""
SELECT folder_date AS date, restaurant_name, count(*) AS row_count, {total_sql()} AS total_amount,
    CASE count(*) FILTER (landed_at < TIMESTAMPTZ '2025-03-24 00:00:00+00')
        WHEN count(*) THEN 'kept' WHEN 0 THEN 'added' ELSE 'updated' END AS action
FROM lake_orders WHERE order_id IS NOT NULL AND amount > 0 GROUP BY 1, 2"""


def change_log_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the source snapshot and return the table's current state."""
    replica = OrderReplica(spark, create_scratch_dir(spark, "replica"))
    replica.start_from(source_orders(spark, data_dir))
    replica.follow(stream_table(spark, data_dir, "order_changes")).awaitTermination()
    return replica.read()


CHANGE_LOG_MERGE_SQL = f"""
WITH latest AS (
    SELECT DISTINCT ON (order_id) * FROM order_changes ORDER BY order_id, log_position DESC)
SELECT {COLUMNS_SQL}, log_position AS last_position FROM latest WHERE change_type <> 'delete'
UNION ALL SELECT {COLUMNS_SQL}, NULL FROM food_orders ANTI JOIN latest USING (order_id)"""


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return each order's status history as an SCD Type 2 table."""
    return materialize(status_periods(change_log(spark, data_dir)))


ORDER_STATUS_HISTORY_SQL = """
WITH boundaries AS (
    SELECT * FROM (SELECT DISTINCT * FROM order_changes)
    WINDOW log AS (PARTITION BY order_id ORDER BY log_position)
    QUALIFY change_type = 'delete' OR lag(change_type, 1, 'delete') OVER log = 'delete'
        OR lag(order_status) OVER log IS DISTINCT FROM order_status),
periods AS (
    SELECT *, lead(committed_at) OVER (PARTITION BY order_id ORDER BY log_position) AS valid_to
    FROM boundaries)
SELECT order_id,
    CAST(row_number() OVER (PARTITION BY order_id ORDER BY log_position) AS INT) AS version,
    order_status, committed_at AS valid_from, valid_to,
    epoch_us(valid_to) - epoch_us(committed_at) AS duration_us, valid_to IS NULL AS is_current
FROM periods WHERE change_type <> 'delete'"""
