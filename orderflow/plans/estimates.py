"""Approximate queries that trade a small error for bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators.sketches import (
    build_daily_customer_sketches,
    estimate_distinct_by_date,
    find_heavy_hitters,
    estimate_publish_lag,
    estimate_rolling_customers,
)
from orderflow.plans.common import lake_orders
from orderflow.sources.scratch import materialize
from orderflow.sources.tables import topic_messages


def approx_distinct_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers per partition as a cheap check for bulk duplicates."""
    return estimate_distinct_by_date(lake_orders(spark, data_dir))


def approx_rolling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 7-day distinct customers per restaurant from stored sketches."""
    return estimate_rolling_customers(
        materialize(build_daily_customer_sketches(lake_orders(spark, data_dir)))
    )


def approx_publish_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the lag between order creation and publication."""
    return estimate_publish_lag(topic_messages(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, restaurants and items that occur in at least 1% of non-null lake rows."""
    return find_heavy_hitters(
        lake_orders(spark, data_dir), ["customer_name", "restaurant_name", "item"]
    )


APPROX_HEAVY_HITTERS_SQL = """
SELECT column_name, value, count(*) AS approx_rows,
    CAST(sum(count(*)) OVER (PARTITION BY column_name) AS BIGINT) AS column_rows
FROM (UNPIVOT lake_orders ON customer_name, restaurant_name, item INTO NAME column_name VALUE value)
GROUP BY column_name, value QUALIFY approx_rows * 100 >= column_rows"""
