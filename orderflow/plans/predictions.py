"""Model training and scoring queries, with a time-based train/test split where applicable."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderflow.functions.times import utc
from orderflow.models.anomalies import score_anomalies
from orderflow.models.cancellation import CancellationModel, cancellation_label
from orderflow.models.delivery_time import DeliveryTimeModel, deliveries
from orderflow.models.demand import backtest_week
from orderflow.models.recommendations import recommend_restaurants
from orderflow.models.segments import segment_customers
from orderflow.sources.tables import change_log, source_orders

# The start of the last week in the exported source table, which is held out from training.
HELD_OUT_FROM = utc("2025-04-07")


def cancellation_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Return cancellation probabilities and actual labels for orders from ``cutoff`` onward."""
    orders_df = source_orders(spark, data_dir)
    created_at = col("created_at")
    model = CancellationModel.fit(orders_df.where(created_at < cutoff))
    scored_df = model.predict(orders_df.where(created_at >= cutoff))
    return scored_df.select(
        "order_id", cancellation_label().alias("label"), "cancel_probability"
    )


def delivery_time_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = utc("2025-04-19")
) -> DataFrame:
    """Return predicted and actual delivery minutes for orders opened from ``cutoff`` onward."""
    changes_df = change_log(spark, data_dir)
    model = DeliveryTimeModel.fit(changes_df.where(col("committed_at") < cutoff))
    scored_df = model.predict(deliveries(changes_df).where(col("opened_at") >= cutoff))
    return scored_df.select("order_id", "actual_minutes", "predicted_minutes")


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Return forecast and actual orders per restaurant for the week starting at ``cutoff``."""
    return backtest_week(source_orders(spark, data_dir), cutoff.date())


def customer_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 5
) -> DataFrame:
    """Segment customers by order frequency, order value and time of day."""
    return segment_customers(source_orders(spark, data_dir), num_segments)


def restaurant_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Recommend five restaurants per customer based on orders before ``cutoff``."""
    return recommend_restaurants(
        source_orders(spark, data_dir).where(col("created_at") < cutoff)
    )


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's anomaly score, anomaly reason and manual review flag."""
    return score_anomalies(source_orders(spark, data_dir))
