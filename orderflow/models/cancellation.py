"""Predict the probability that a new order will be cancelled."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, floor, log, log2, when

from orderflow.functions.text import normalize_name
from orderflow.functions.times import utc_hour
from orderflow.models.effects import AdditiveModel, Factor, fit_additive
from orderflow.sources.files import Location, PathLike


def cancellation_label() -> Column:
    """Return 1 for a cancelled order, 0 for a delivered order, and null otherwise."""
    status = col("order_status")
    return when(status == "CANCELLED", 1).when(status == "DELIVERED", 0)


def _probability() -> Column:
    return 1 / (1 + exp(-col("score")))


def _log_odds(
    cancelled_count: Column, prior_rate: float, prior_weight: float
) -> Column:
    """Return a group's cancellation log-odds, smoothed towards ``prior_rate``."""
    smoothed_delivered = count("*") - cancelled_count + prior_weight * (1 - prior_rate)
    return log((cancelled_count + prior_weight * prior_rate) / smoothed_delivered)


def _log_odds_ratio(intercept: float, prior_weight: float) -> Column:
    """Return the smoothed log odds ratio of a group's observed to predicted cancellations."""
    prior = 1 / (1 + math.exp(-intercept)), prior_weight
    return _log_odds(F.sum("target"), *prior) - _log_odds(F.sum(_probability()), *prior)


def _factors() -> list[Factor]:
    return [
        Factor(normalize_name("restaurant_name"), prior_weight=30),
        Factor(utc_hour("created_at"), prior_weight=100),
        Factor(floor(log2("amount") * 4), prior_weight=100),
        # Dishes in a basket share an outcome, so each of a customer's rows adds little evidence.
        Factor("customer_name", prior_weight=100),
    ]


@dataclass(frozen=True)
class CancellationModel:
    """Additive log-odds model with restaurant, hour, amount and customer effects."""

    log_odds: AdditiveModel

    @classmethod
    def fit(cls, orders: DataFrame) -> CancellationModel:
        """Fit the model on the cancelled and delivered rows of ``orders``."""
        intercept = _log_odds(
            count_if(col("target") == 1), prior_rate=0.5, prior_weight=2
        )
        return cls(
            fit_additive(
                orders, cancellation_label(), _factors(), intercept, _log_odds_ratio
            )
        )

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``cancel_probability``. Order status is not used as a feature."""
        scored = self.log_odds.score(orders)
        return scored.withColumn("cancel_probability", _probability()).drop("score")

    def save(self, spark: SparkSession, path: PathLike) -> None:
        self.log_odds.save(Location(spark, path))

    @classmethod
    def load(cls, spark: SparkSession, path: PathLike) -> CancellationModel:
        return cls(AdditiveModel.load(Location(spark, path), _factors()))
