"""Segment customers by order frequency, average order value and share of daytime orders."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
)

from orderflow.functions.times import utc_hour
from orderflow.operators.customers import filter_purchases
from orderflow.sources.scratch import materialize

FEATURES = ("log_orders", "log_mean_amount", "daytime_share")
DAYTIME_ENDS_AT_HOUR = 16

_SEEDS = range(1, 6)


def customer_features(orders: DataFrame) -> DataFrame:
    order_count = count("*")
    by_customer = filter_purchases(orders).groupBy("customer_name")
    return by_customer.agg(
        log(order_count).alias("log_orders"),
        log(F.sum("amount") / order_count).alias("log_mean_amount"),
        (count_if(utc_hour("created_at") < DAYTIME_ENDS_AT_HOUR) / order_count).alias(
            "daytime_share"
        ),
    )


def segment_customers(orders: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each customer's features and ``segment``, using k-means on standardised features."""
    customers = materialize(customer_features(orders))
    if customers.isEmpty():
        return customers.withColumn("segment", lit(0))
    standardised = customers.withColumn("point", _standardise_features(customers))
    # Many low-volume customers have identical features, so deduplicate points and weight by count.
    points = materialize(standardised.groupBy("point").count())
    vector = array_to_vector(col("point"))
    model = _fit_kmeans(points.withColumn("point", vector), num_segments)
    return model.transform(standardised.withColumn("point", vector)).drop("point")


def _standardise_features(customers: DataFrame) -> Column:
    """Return the features scaled to zero mean and unit variance. Constant features become 0."""
    stats = customers.agg(*(struct(avg(name), stddev_pop(name)) for name in FEATURES))
    return array(
        *(
            (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(FEATURES, stats.first())
        )
    )


def _fit_kmeans(points: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    expected_clusters = min(num_segments, points.count())
    kmeans = KMeans(
        featuresCol="point",
        weightCol="count",
        predictionCol="segment",
        k=num_segments,
        initSteps=num_segments,
        maxIter=300,
        tol=0.005,
        # The default solver fails when there are fewer points than clusters.
        solver="row",
    )
    for seed in _SEEDS:
        model = kmeans.setSeed(seed).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == expected_clusters:
            return model
    raise RuntimeError(
        f"k-means left a segment empty from each of {len(_SEEDS)} starts"
    )
