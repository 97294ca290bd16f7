"""Forecast each restaurant's daily order count for the coming week.

The forecast is the restaurant's market share times the typical market volume for that weekday.
The share is computed over all history, with exponential decay favouring recent days. The volume is
a median over recent weeks, so a single promotion or outage does not distort the forecast.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    get,
    lit,
)

from orderflow.functions.times import utc_date
from orderflow.sources.scratch import materialize

WEEK = 7


def count_daily_orders(orders: DataFrame) -> DataFrame:
    timestamped = orders.where(col("created_at").isNotNull())
    grouped = timestamped.groupBy(
        "restaurant_name", utc_date("created_at").alias("date")
    )
    return grouped.agg(count("*").alias("orders"))


def forecast_week(
    daily_orders: DataFrame,
    start_date: date,
    half_life_days: float = 28,
    lookback_weeks: int = 8,
) -> DataFrame:
    """Return ``forecast_orders`` for the week from ``start_date``, using only earlier data.

    The forecast targets the median, which is below the mean for small counts, so a restaurant name
    seen only once or twice gets a forecast of zero. If the lookback window is empty, weekday
    volumes fall back to the full history.
    """
    age_days = datediff(lit(start_date), "date")
    history = daily_orders.where(age_days > 0).withColumn(
        "weight", col("orders") * F.pow(lit(0.5), age_days / half_life_days)
    )
    total_weight = history.agg(F.sum("weight")).first()[0] or 1.0
    shares = history.groupBy("restaurant_name").agg(
        (F.sum("weight") / total_weight).alias("share")
    )
    recent = history.where(age_days <= lookback_weeks * WEEK)
    volumes = _weekday_volumes(history if recent.isEmpty() else recent)

    forecast_dates = [start_date + timedelta(days=offset) for offset in range(WEEK)]
    mean = col("share") * get(lit(volumes), F.weekday("date"))
    # Approximate the median of a Poisson distribution with this mean.
    median = floor(mean + 1 / 3).cast("double")
    daily_shares = shares.withColumn("date", explode(lit(forecast_dates)))
    return daily_shares.select(
        "restaurant_name", "date", median.alias("forecast_orders")
    )


def _weekday_volumes(daily_orders: DataFrame) -> list[float]:
    """Return median total orders for Monday to Sunday, filling missing weekdays with the mean."""
    totals = daily_orders.groupBy("date").agg(F.sum("orders").alias("orders"))
    medians = dict(
        map(tuple, totals.groupBy(F.weekday("date")).agg(F.median("orders")).collect())
    )
    fallback = sum(medians.values()) / max(1, len(medians))
    return [medians.get(weekday, fallback) for weekday in range(WEEK)]


def backtest_week(orders: DataFrame, start_date: date) -> DataFrame:
    """Compare a past week's forecast with actual orders and a naive previous-week baseline."""
    daily_orders = materialize(count_daily_orders(orders))
    join_keys = ["restaurant_name", "date"]
    actual = daily_orders.withColumnRenamed("orders", "actual_orders")
    naive = daily_orders.withColumn("date", date_add("date", WEEK))
    in_week = col("date").between(start_date, start_date + timedelta(days=WEEK - 1))
    return (
        forecast_week(daily_orders, start_date)
        .join(actual.where(in_week), join_keys, "left")
        .join(
            naive.where(in_week).withColumnRenamed("orders", "naive_orders"),
            join_keys,
            "left",
        )
        .fillna(0, ["actual_orders", "naive_orders"])
        .select(*join_keys, "actual_orders", "naive_orders", "forecast_orders")
    )
