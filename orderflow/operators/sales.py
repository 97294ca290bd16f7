"""Restaurant sales reports.

Each report aggregates orders before ranking or computing running totals, so window partitions
contain one row per day or item rather than every order of a high-volume restaurant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    get,
    grouping_id,
    lit,
    try_divide,
    unix_date,
    when,
)

from orderflow.functions.money import total
from orderflow.functions.text import normalize_status
from orderflow.operators.messages import is_paid, is_valid, with_order_date
from orderflow.operators.ranking import top_per_key
from orderflow.schema import MONEY_TOTAL, STATUSES
from orderflow.session import create_literal_df


def compute_daily_revenue(lake: DataFrame) -> DataFrame:
    """Compute daily, rolling 7-day and cumulative revenue for each restaurant.

    Duplicate rows of an order with the same values are counted once.
    """
    dated = with_order_date(lake.where(is_valid() & col("created_at").isNotNull()))
    orders = dated.select("order_id", "restaurant_name", "amount", "date").distinct()
    daily_totals = orders.groupBy("restaurant_name", "date").agg(
        F.count("*").alias("order_count"), total().alias("revenue")
    )
    date_window = Window.partitionBy("restaurant_name").orderBy(unix_date("date"))
    frame_starts = {"revenue_7d": -6, "revenue_to_date": Window.unboundedPreceding}
    return daily_totals.withColumns(
        {
            name: F.sum("revenue")
            .over(date_window.rangeBetween(start, 0))
            .cast(MONEY_TOTAL)
            for name, start in frame_starts.items()
        }
    )


def build_revenue_cube(orders: DataFrame) -> DataFrame:
    """Build a cube of paid orders, distinct customers and revenue by date and restaurant."""
    levels = lit(["date_restaurant", "date", "restaurant", "total"])
    paid_orders = with_order_date(orders.where(is_paid()))
    # Pre-aggregate before the grouping sets multiply the row count by four.
    pre_aggregated = paid_orders.groupBy(
        "date", "restaurant_name", "customer_name"
    ).agg(F.count("*").alias("order_count"), F.sum("amount").alias("revenue"))
    groups = [["date", "restaurant_name"], ["date"], ["restaurant_name"], []]
    customers = pre_aggregated.groupingSets(
        [["customer_name", *group] for group in groups],
        "customer_name",
        "date",
        "restaurant_name",
    ).agg(
        get(levels, grouping_id().cast("int")).alias("level"),
        F.sum("order_count").alias("order_count"),
        total("revenue").alias("revenue"),
    )
    zero_total = [{"level": "total", "order_count": 0}]
    with_total = customers.union(
        create_literal_df(orders.sparkSession, zero_total, customers.schema)
    )
    return with_total.groupBy("level", "date", "restaurant_name").agg(
        F.sum("order_count").alias("order_count"),
        F.count("customer_name").alias("customers"),
        total("revenue").alias("revenue"),
    )


def get_top_items(lake: DataFrame, count: int) -> DataFrame:
    """Return each restaurant's most ordered items, breaking ties by higher revenue, then name."""
    valid_rows = lake.where(is_valid()).dropna(subset=["restaurant_name", "item"])
    orders = valid_rows.select(
        "order_id", "restaurant_name", "item", "amount"
    ).distinct()
    item_totals = orders.groupBy("restaurant_name", "item").agg(
        F.count("*").alias("order_count"), total().alias("revenue")
    )
    sort_keys = [desc("order_count"), desc("revenue"), "item"]
    top_items = top_per_key(item_totals, ["restaurant_name"], sort_keys, count)
    restaurant_totals = orders.groupBy("restaurant_name").agg(
        F.count("*").alias("all_orders")
    )
    share = (col("order_count") / col("all_orders")).alias("order_share")
    return top_items.join(restaurant_totals, "restaurant_name").select(
        "restaurant_name", "position", "item", "order_count", "revenue", share
    )


def count_orders_by_status(orders: DataFrame) -> DataFrame:
    """Count each restaurant's orders by status, with the cancellation rate of finished orders."""
    raw_counts = orders.groupBy("restaurant_name", "order_status").count()
    status = normalize_status("order_status")
    filters = {name.lower(): status == name for name in STATUSES}
    counts = raw_counts.groupBy("restaurant_name").agg(
        F.sum("count").alias("order_count"),
        *(
            F.sum(when(cond, col("count")).otherwise(0)).alias(n)
            for n, cond in filters.items()
        ),
    )
    return counts.withColumns(
        {
            "other_status": col("order_count") - sum(map(col, filters)),
            "cancel_rate": try_divide("cancelled", col("cancelled") + col("delivered")),
        }
    )
