"""Analytics queries for restaurant sales and customer ordering patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators.baskets import find_frequent_itemsets
from orderflow.operators.customers import cohort_retention, compute_rfm_scores
from orderflow.operators.restaurants import (
    compute_restaurant_pagerank,
    cluster_name_variants,
)
from orderflow.operators.sales import (
    compute_daily_revenue,
    build_revenue_cube,
    count_orders_by_status,
    get_top_items,
)
from orderflow.plans.common import date_sql, lake_orders, total_sql
from orderflow.sources.tables import source_orders


def restaurant_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per restaurant from the lake, with 7-day rolling and running totals."""
    return compute_daily_revenue(lake_orders(spark, data_dir))


RESTAURANT_DAILY_REVENUE_SQL = f"""
WITH days AS (
    SELECT restaurant_name, date, count(*) AS order_count, {total_sql()} AS revenue
    FROM (SELECT DISTINCT order_id, restaurant_name, amount, {date_sql("created_at")} AS date
          FROM lake_orders WHERE order_id IS NOT NULL AND created_at IS NOT NULL AND amount > 0)
    GROUP BY ALL)
SELECT *,
    CAST(sum(revenue) OVER (calendar RANGE INTERVAL 6 DAYS PRECEDING) AS DECIMAL(20,2))
        AS revenue_7d,
    CAST(sum(revenue) OVER calendar AS DECIMAL(20,2)) AS revenue_to_date
FROM days WINDOW calendar AS (PARTITION BY restaurant_name ORDER BY date)"""


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers and revenue by date and restaurant, with sub- and grand totals."""
    return build_revenue_cube(source_orders(spark, data_dir))


REVENUE_ROLLUP_SQL = f"""
SELECT ['date_restaurant', 'date', 'restaurant', 'total'][grouping(date, restaurant_name) + 1]
        AS level,
    date, restaurant_name, count(*) AS order_count, count(DISTINCT customer_name) AS customers,
    {total_sql()} AS revenue
FROM (SELECT *, {date_sql("created_at")} AS date FROM food_orders WHERE amount > 0)
GROUP BY CUBE (date, restaurant_name)"""


def top_items_per_restaurant(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return each restaurant's most ordered items in the lake."""
    return get_top_items(lake_orders(spark, data_dir), count)


TOP_ITEMS_PER_RESTAURANT_SQL = f"""
SELECT restaurant_name,
    CAST(row_number() OVER (menu ORDER BY count(*) DESC, sum(amount) DESC, item) AS INT)
        AS position,
    item, count(*) AS order_count, {total_sql()} AS revenue,
    count(*) / sum(count(*)) OVER menu AS order_share
FROM (SELECT DISTINCT order_id, restaurant_name, item, amount FROM lake_orders
      WHERE order_id IS NOT NULL AND restaurant_name || item IS NOT NULL AND amount > 0)
GROUP BY restaurant_name, item
WINDOW menu AS (PARTITION BY restaurant_name) QUALIFY position <= 5"""


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each restaurant's orders by current status and compute its cancellation rate."""
    return count_orders_by_status(source_orders(spark, data_dir))


STATUS_BREAKDOWN_SQL = """
SELECT restaurant_name, count(*) AS order_count,
    count(*) FILTER (status = 'PLACED') AS placed,
    count(*) FILTER (status = 'PREPARING') AS preparing,
    count(*) FILTER (status = 'DELIVERED') AS delivered,
    count(*) FILTER (status = 'CANCELLED') AS cancelled,
    order_count - placed - preparing - delivered - cancelled AS other_status,
    cancelled / nullif(cancelled + delivered, 0) AS cancel_rate
FROM (SELECT *, upper(trim(order_status, ' ')) AS status FROM food_orders) GROUP BY 1"""


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's recency, frequency and spend (RFM) relative to all customers."""
    return compute_rfm_scores(source_orders(spark, data_dir))


CUSTOMER_VALUE_SCORES_SQL = f"""
SELECT *,
    CAST(1 + 5 * (rank() OVER (ORDER BY last_order_at) - 1) // count(*) OVER () AS INT)
        AS recency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INT)
        AS frequency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER () AS INT)
        AS spend_score
FROM (SELECT customer_name, max(created_at) AS last_order_at, count(*) AS order_count,
          {total_sql()} AS total_amount
      FROM food_orders WHERE amount > 0 AND created_at IS NOT NULL GROUP BY 1)"""


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly customer retention, with cohorts defined by first-order week."""
    return cohort_retention(lake_orders(spark, data_dir))


WEEKLY_COHORT_RETENTION_SQL = f"""
WITH weeks AS (
    SELECT DISTINCT customer_name,
        CAST(date_trunc('week', {date_sql("created_at")}) AS DATE) AS week
    FROM lake_orders
    WHERE order_id IS NOT NULL AND customer_name IS NOT NULL AND created_at IS NOT NULL
        AND amount > 0),
members AS (
    SELECT customer_name, min(week) AS cohort_week,
        count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INT) AS weeks_later,
    count(*) AS active_customers, cohort_size, count(*) / cohort_size AS retention
FROM weeks JOIN members USING (customer_name) GROUP BY cohort_week, weeks_later, cohort_size"""


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sets of items frequently ordered together at each restaurant."""
    return find_frequent_itemsets(source_orders(spark, data_dir))


def restaurant_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each restaurant name variant to its canonical spelling."""
    return cluster_name_variants(source_orders(spark, data_dir))


def restaurant_switch_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each restaurant's PageRank from customers switching between restaurants."""
    return compute_restaurant_pagerank(source_orders(spark, data_dir))
