"""Customer behaviour metrics over time. Customers are identified only by exact name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    datediff,
    explode,
    lit,
    unix_micros,
)

from orderflow.functions.money import to_cents, total
from orderflow.functions.times import utc_date, week_start
from orderflow.operators.messages import is_paid, is_valid
from orderflow.operators.ranking import exact_percentiles, value_counts
from orderflow.sources.scratch import materialize

_QUINTILES = {f"p{percent}": percent for percent in (20, 40, 60, 80)}


def filter_purchases(orders: DataFrame) -> DataFrame:
    """Return paid orders with a non-null ``created_at``."""
    return orders.where(is_paid() & col("created_at").isNotNull())


def compute_rfm_scores(orders: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and spend.

    A score is 1 plus the number of quintile thresholds the value exceeds, so ties get the same
    score, and twelve exact thresholds replace three global rankings of customers.
    """
    by_customer = filter_purchases(orders).groupBy("customer_name")
    customers = materialize(
        by_customer.agg(
            F.max("created_at").alias("last_order_at"),
            count("*").alias("order_count"),
            total().alias("total_amount"),
        )
    )
    metrics = {
        "recency_score": unix_micros("last_order_at"),
        "frequency_score": col("order_count"),
        "spend_score": to_cents("total_amount"),
    }
    unpivoted = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "value"
    )
    quintiles = exact_percentiles(
        value_counts(unpivoted, ["score"], "value"), _QUINTILES
    ).collect()
    thresholds = {row.score: [row[name] for name in _QUINTILES] for row in quintiles}
    return customers.withColumns(
        {
            name: sum(
                ((value > cutoff).cast("int") for cutoff in thresholds.get(name, [])),
                lit(1),
            )
            for name, value in metrics.items()
        }
    )


def cohort_retention(lake: DataFrame) -> DataFrame:
    """Compute weekly active customers and retention for cohorts defined by first-order week."""
    valid_orders = lake.where(is_valid()).dropna(subset=["customer_name", "created_at"])
    # The set's size is bounded by the number of calendar weeks, even for high-volume customers.
    weeks = collect_set(week_start(utc_date("created_at"))).alias("weeks")
    customers = valid_orders.groupBy("customer_name").agg(weeks)
    active_weeks = customers.select(
        array_min("weeks").alias("cohort_week"), explode("weeks").alias("week")
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    counts = active_weeks.groupBy("cohort_week", weeks_later).agg(
        count("*").alias("active_customers")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return counts.withColumns(
        {"cohort_size": cohort_size, "retention": col("active_customers") / cohort_size}
    )
