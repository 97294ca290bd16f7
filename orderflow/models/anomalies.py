"""Histogram-based outlier scores (HBOS) for orders (Goldstein and Dengel, 2012).

Each order is described by a few binned features. A feature's score is the log of the ratio between
the count of its most frequent bin and that of the order's bin. The anomaly score is the sum of the
feature scores, and the highest-scoring feature is reported to guide manual review.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    element_at,
    get,
    greatest,
    length,
    lit,
    log,
    log10,
    log2,
    posexplode,
    rint,
    signum,
    xxhash64,
)

from orderflow.functions.times import utc_date, utc_hour
from orderflow.operators.joins import join_lookup
from orderflow.operators.messages import is_paid
from orderflow.operators.ranking import exact_percentiles, value_counts
from orderflow.operators.suspects import DISH_KEYS, compute_median_prices
from orderflow.sources.scratch import materialize


def _hash_features() -> dict[str, Column]:
    """Return a hash of each feature's binned value, treating null as its own category."""
    amount = col("amount")

    def log2_bin(value: Column) -> Column:
        return rint(log2(value))

    return {
        "price": xxhash64(signum(amount), log2_bin(amount / col("usual_amount"))),
        "amount": xxhash64(signum(amount), rint(log10(F.abs(amount)))),
        "dish_popularity": xxhash64(log2_bin(col("group_orders"))),
        "name_length": xxhash64(log2_bin(length("customer_name") + 1)),
        "status": xxhash64("order_status"),
        "date": xxhash64(utc_date("created_at")),
        "hour": xxhash64(utc_hour("created_at")),
    }


def score_anomalies(orders: DataFrame, review_percent: int = 1) -> DataFrame:
    """Add ``anomaly_score``, ``odd_trait`` (the highest-scoring feature) and a ``for_review`` flag.

    The highest-scoring paid orders are flagged, up to ``review_percent`` percent of all paid orders.
    Unpaid orders are never flagged, since cleaning drops them anyway.
    """
    features = _hash_features()
    with_prices = join_lookup(
        orders, materialize(compute_median_prices(orders)), DISH_KEYS, "left"
    )
    featurized = with_prices.select(
        *orders.columns, array(*features.values()).alias("values")
    )

    feature_values = featurized.select(posexplode("values").alias("trait", "value"))
    histograms = materialize(feature_values.groupBy("trait", "value").count())
    max_counts = dict(map(tuple, histograms.groupBy("trait").max("count").collect()))

    for index in range(len(features)):
        feature_score = log(max_counts.get(index, 1) / col("count")).alias(
            f"surprise_{index}"
        )
        histogram = histograms.where(col("trait") == index).select(
            "value", feature_score
        )
        featurized = join_lookup(
            featurized.withColumn("value", get("values", index)), histogram, ["value"]
        )

    feature_scores = [col(f"surprise_{index}") for index in range(len(features))]
    argmax = array_position(array(*feature_scores), greatest(*feature_scores)).cast(
        "int"
    )
    scored = materialize(
        featurized.select(
            *orders.columns,
            sum(feature_scores).alias("anomaly_score"),
            element_at(lit(list(features)), argmax).alias("odd_trait"),
        )
    )
    scaled_score = (col("anomaly_score") * 1000).cast("bigint")
    paid = scored.where(is_paid()).select(scaled_score.alias("points"))
    percentiles = exact_percentiles(
        value_counts(paid, [], "points"), {"limit": 100 - review_percent}
    )
    threshold = percentiles.agg(coalesce(F.max("limit"), lit(0))).first()[0]
    return scored.withColumn("for_review", is_paid() & (scaled_score > threshold))
