"""Anomaly detection for orders that pass all key checks and cleaning rules."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col, unix_micros, when

from orderflow.functions.money import from_cents, to_cents
from orderflow.functions.times import MINUTE, to_micros, micros_between
from orderflow.operators.joins import join_lookup
from orderflow.operators.messages import is_paid
from orderflow.operators.ordered import OrderedGroups, previous_row, running_max
from orderflow.operators.ranking import exact_percentiles, value_counts
from orderflow.sources.scratch import materialize

DISH_KEYS = ("restaurant_name", "item")


def find_duplicate_submissions(
    orders: DataFrame, max_gap: timedelta = MINUTE
) -> DataFrame:
    """Find orders placed at most ``max_gap`` after one with the same customer, dish and amount.

    Orders with the same timestamp count as one submission. The previous order is the one with the
    lowest ID in the preceding submission.
    """
    timestamped = orders.where(col("created_at").isNotNull())
    # Sort IDs descending so a submission's first row follows the previous submission's lowest ID.
    groups = OrderedGroups.of(
        timestamped,
        ["customer_name", *DISH_KEYS, "amount"],
        [unix_micros("created_at"), bitwise_not("order_id")],
    )
    previous_at_boundary = when(
        col("before.created_at") < col("created_at"), col("before")
    )
    with_previous = groups.scan(before=previous_row("created_at", "order_id")).scan(
        previous=running_max(previous_at_boundary)
    )
    gap = micros_between("previous.created_at", "created_at")
    duplicates = with_previous.rows().where(gap <= to_micros(max_gap))
    return duplicates.select(
        "order_id",
        col("previous.order_id").alias("previous_order_id"),
        "customer_name",
        "restaurant_name",
        "amount",
        gap.alias("gap_us"),
    )


def compute_median_prices(orders: DataFrame) -> DataFrame:
    """Compute the lower median amount and count of paid orders per restaurant and dish."""
    prices = orders.where(is_paid()).select(
        *DISH_KEYS, to_cents("amount").alias("cents")
    )
    return exact_percentiles(
        value_counts(prices, DISH_KEYS, "cents"), {"median": 50}
    ).select(
        *DISH_KEYS,
        from_cents("median").alias("usual_amount"),
        col("row_count").alias("group_orders"),
    )


def find_price_outliers(
    orders: DataFrame, factor: int = 5, min_orders: int = 5
) -> DataFrame:
    """Find paid orders more than ``factor`` times above or below the dish's median price."""
    medians = materialize(
        compute_median_prices(orders).where(col("group_orders") >= min_orders)
    )
    amount = col("amount")
    median = col("usual_amount")
    with_median = join_lookup(orders.where(is_paid()), medians, DISH_KEYS)
    outliers = with_median.where(
        (amount > median * factor) | (amount * factor < median)
    )
    return outliers.select(
        "order_id", *DISH_KEYS, "amount", "usual_amount", "group_orders"
    )
