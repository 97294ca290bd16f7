"""Predict the delivery time of a new order, in minutes."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    min_by,
    struct,
    when,
)

from orderflow.functions.columns import is_distinct_from
from orderflow.functions.text import normalize_name
from orderflow.functions.times import MINUTE, to_micros, micros_between, utc_hour
from orderflow.models.effects import AdditiveModel, Factor, fit_additive
from orderflow.operators.changes import is_insert, is_update
from orderflow.sources.files import Location, PathLike

# Fallback prediction when the training data contains no deliveries.
DEFAULT_MINUTES = 30.0


def deliveries(changes: DataFrame) -> DataFrame:
    """Return each order as of its first insert, with the time to delivery as ``actual_minutes``.

    Orders with no insert event, or inserted as already delivered, are excluded.
    """
    committed_at = col("committed_at")
    initial_state = struct(
        committed_at.alias("opened_at"), "restaurant_name", "order_status"
    )
    is_delivery = is_update() & (col("order_status") == "DELIVERED")
    per_order = changes.where(is_insert() | is_delivery).groupBy("order_id")
    orders = per_order.agg(
        min_by(initial_state, when(is_insert(), col("log_position"))).alias("opening"),
        F.min(when(is_delivery, committed_at)).alias("delivered_at"),
    )
    minutes = micros_between("opening.opened_at", "delivered_at") / to_micros(MINUTE)
    is_eligible = col("opening").isNotNull() & is_distinct_from(
        "opening.order_status", lit("DELIVERED")
    )
    return orders.where(is_eligible).select(
        "order_id", "opening.*", minutes.alias("actual_minutes")
    )


def _mean_residual(intercept: float, prior_weight: float) -> Column:
    return F.sum(col("target") - col("score")) / (count("*") + prior_weight)


def _factors() -> list[Factor]:
    return [
        Factor(normalize_name("restaurant_name"), prior_weight=3),
        Factor(utc_hour("opened_at"), prior_weight=10),
        Factor("order_status", prior_weight=10),
    ]


@dataclass(frozen=True)
class DeliveryTimeModel:
    """Baseline delivery time scaled by restaurant, hour and initial status factors.

    The target is log-transformed so that a few very slow deliveries do not inflate all predictions.
    """

    log_minutes: AdditiveModel

    @classmethod
    def fit(cls, changes: DataFrame) -> DeliveryTimeModel:
        """Fit the model on orders that are both inserted and delivered within ``changes``."""
        target = log("actual_minutes")
        intercept = coalesce(avg("target"), lit(math.log(DEFAULT_MINUTES)))
        return cls(
            fit_additive(
                deliveries(changes), target, _factors(), intercept, _mean_residual
            )
        )

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``predicted_minutes`` to orders in the format returned by ``deliveries``."""
        scored = self.log_minutes.score(orders)
        return scored.withColumn("predicted_minutes", exp("score")).drop("score")

    def save(self, spark: SparkSession, path: PathLike) -> None:
        self.log_minutes.save(Location(spark, path))

    @classmethod
    def load(cls, spark: SparkSession, path: PathLike) -> DeliveryTimeModel:
        return cls(AdditiveModel.load(Location(spark, path), _factors()))
