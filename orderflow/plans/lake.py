"""Inspection and data quality queries for the data lake."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderflow.jobs.lake_reader import PREVIEW_ROWS, report_lake, take_inventory
from orderflow.operators.inspection import (
    count_rows_and_distinct_keys,
    filter_orders_by_customer,
    find_duplicate_keys,
    count_rows_by_date,
)
from orderflow.operators.quality import profile_columns, build_quality_report
from orderflow.plans.common import (
    COLUMNS_SQL,
    EXAMPLE_CUSTOMER,
    date_sql,
    lake_orders,
    create_lake_from_export,
)
from orderflow.schema import ORDER_COLUMNS, STATUSES, TEXT_COLUMNS
from orderflow.sources.tables import read_table

_LAKE_SQL = f"SELECT {COLUMNS_SQL}, folder_date AS date FROM lake_orders"


def lake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the lake, print a preview, and return total and per-partition row counts."""
    return report_lake(create_lake_from_export(spark, data_dir))


LAKE_REPORT_SQL = """
SELECT 'date' AS section, folder_date AS date, count(*) AS row_count FROM lake_orders GROUP BY ALL
UNION ALL SELECT 'total', NULL, count(*) FROM lake_orders"""


def lake_scan(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 3, 17),
    end_date: date = date(2025, 3, 23),
) -> DataFrame:
    """Create the lake and read an inclusive date range, pruning all other partitions."""
    return create_lake_from_export(spark, data_dir).read_between(start_date, end_date)


LAKE_SCAN_SQL = (
    f"{_LAKE_SQL} WHERE folder_date BETWEEN DATE '2025-03-17' AND DATE '2025-03-23'"
)


def partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the lake and return each partition's row count, file count and size in bytes."""
    return take_inventory(create_lake_from_export(spark, data_dir))


def preview_rows(
    spark: SparkSession, data_dir: str, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return up to ``limit`` arbitrary lake rows with all columns."""
    return lake_orders(spark, data_dir).limit(limit)


def count_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each date partition of the lake."""
    return count_rows_by_date(lake_orders(spark, data_dir))


COUNT_BY_DATE_SQL = (
    "SELECT folder_date AS date, count(*) AS row_count FROM lake_orders GROUP BY 1"
)


def lookup_by_customer(
    spark: SparkSession, data_dir: str, customer_name: str = EXAMPLE_CUSTOMER
) -> DataFrame:
    """Return all lake rows that exactly match ``customer_name``."""
    return filter_orders_by_customer(lake_orders(spark, data_dir), customer_name)


LOOKUP_BY_CUSTOMER_SQL = f"{_LAKE_SQL} WHERE customer_name = '{EXAMPLE_CUSTOMER}'"


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order IDs that appear more than once in the lake."""
    return find_duplicate_keys(lake_orders(spark, data_dir))


DUPLICATE_KEYS_SQL = """
SELECT order_id, count(*) AS row_count FROM lake_orders GROUP BY order_id HAVING count(*) > 1"""


def distinct_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lake's row count with its number of distinct order IDs."""
    return count_rows_and_distinct_keys(lake_orders(spark, data_dir))


DISTINCT_KEY_COUNT_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT [order_id]) AS distinct_ids,
    total_rows - distinct_ids AS surplus_rows
FROM lake_orders"""


def lake_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each lake column's null count, cardinality, skew and maximum length."""
    return profile_columns(read_table(spark, data_dir, "lake_orders"))


LAKE_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, coalesce(max(copies) FILTER (value IS NULL), 0) AS null_rows,
        count(value) AS distinct_values,
        coalesce(max(copies) FILTER (value IS NOT NULL), 0) AS top_value_rows,
        CAST({"max(length(value))" if name in TEXT_COLUMNS else "NULL"} AS INT) AS max_length
    FROM (SELECT {name} AS value, count(*) AS copies FROM lake_orders GROUP BY 1)"""
    for name in (*ORDER_COLUMNS, "folder_date", "landed_at")
)


def lake_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the data quality rules for each lake partition."""
    return build_quality_report(lake_orders(spark, data_dir))


LAKE_QUALITY_SUITE_SQL = f"""
WITH checks AS (
    UNPIVOT (
        SELECT folder_date AS date,
            order_id IS NULL AS id_present,
            count(order_id) OVER (PARTITION BY order_id) > 1 AS id_unique,
            (amount > 0) IS NOT TRUE AS amount_positive,
            customer_name || restaurant_name || item || order_status IS NULL
                OR created_at IS NULL AS fields_present,
            (order_status NOT IN {STATUSES}) IS TRUE AS status_known,
            folder_date IS DISTINCT FROM {date_sql("created_at")} AS date_matches
        FROM lake_orders)
    ON COLUMNS(* EXCLUDE date) INTO NAME rule VALUE offends)
SELECT date, rule, count(*) AS row_count, count(*) FILTER (offends) AS violations,
    violations = 0 AS passed
FROM checks GROUP BY date, rule"""
