"""Approximate aggregations that use bounded-size sketches to avoid shuffling every value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    sequence,
    struct,
    when,
    xxhash64,
)

from orderflow.functions.times import micros_between, utc_date
from orderflow.operators.inspection import union_with_labels
from orderflow.operators.messages import parse_messages
from orderflow.schema import select_order_fields

# A HyperLogLog sketch with 2^14 registers uses at most 16 KB, with a relative error of about 0.8%.
_REGISTER_BITS = 14

# A KLL sketch of this size uses about 100 KB, with a rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4096


def build_distinct_sketch(name: str) -> Column:
    """Build a mergeable HyperLogLog sketch of a group's distinct non-null values.

    The values are hashed first, because the sketch would skip the empty string.
    """
    return hll_sketch_agg(when(col(name).isNotNull(), xxhash64(name)), _REGISTER_BITS)


def estimate_distinct_by_date(lake: DataFrame) -> DataFrame:
    """Count rows and estimate distinct orders and customers, per date partition and overall."""
    sketch_columns = {"approx_orders": "order_id", "approx_customers": "customer_name"}
    by_date = lake.groupBy("date").agg(
        count("*").alias("row_count"),
        *(
            build_distinct_sketch(column).alias(name)
            for name, column in sketch_columns.items()
        ),
    )
    overall = by_date.agg(
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        *(hll_union_agg(name).alias(name) for name in sketch_columns),
    )
    levels = union_with_labels({"date": by_date, "total": overall}, "level")
    return levels.withColumns(
        {name: hll_sketch_estimate(name) for name in sketch_columns}
    )


def build_daily_customer_sketches(lake: DataFrame) -> DataFrame:
    """Build one distinct-customer ``sketch`` per restaurant and non-null date partition."""
    non_null_rows = lake.dropna(subset=["date", "restaurant_name", "customer_name"])
    grouped = non_null_rows.groupBy("restaurant_name", "date")
    return grouped.agg(build_distinct_sketch("customer_name").alias("sketch"))


def estimate_rolling_customers(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate daily and rolling ``days``-day distinct customers for each date with a sketch."""
    exploded = sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
    daily_estimate = when(col("age") == 0, hll_sketch_estimate("sketch"))
    merged = exploded.groupBy(
        "restaurant_name", date_add("date", "age").alias("date")
    ).agg(
        F.max(daily_estimate).alias("customers_1d"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias(f"customers_{days}d"),
    )
    return merged.where(col("customers_1d").isNotNull())


def estimate_publish_lag(
    messages: DataFrame, percents: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate daily percentiles of the lag between order creation and publication."""
    parsed = parse_messages(messages, select_order_fields("created_at"))
    lag = micros_between("created_at", "published_at")
    sketch = kll_sketch_agg_bigint(lag, _QUANTILE_SKETCH_SIZE)
    lags = kll_sketch_get_quantile_bigint(
        sketch, lit([percent / 100 for percent in percents])
    )
    daily_lags = (
        parsed.where(col("created_at").isNotNull())
        .groupBy(utc_date("published_at").alias("publish_date"))
        .agg(count("*").alias("messages"), lags.alias("lags"))
    )
    lag_by_percentile = map_from_arrays(lit(list(percents)), "lags")
    exploded = daily_lags.select(
        "*", explode(lag_by_percentile).alias("percentile", "lag_us")
    )
    return exploded.select("publish_date", "percentile", "messages", "lag_us")


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_percent: int = 1
) -> DataFrame:
    """Find values that occur in at least ``min_percent`` of each string column's non-null rows.

    The first pass finds candidates using a fixed number of counters, with no false negatives. The
    second pass counts the candidates and groups all other values into a single bucket.
    """
    candidates = df.freqItems(list(columns), min_percent / 200).first()

    def mask_non_candidates(name: str, values: list[str | None]) -> Column:
        value = col(name)
        masked = when(value.isin([item for item in values if item is not None]), value)
        return when(value.isNotNull(), struct(masked.alias("value"))).alias(name)

    bucketed = df.select(*map(mask_non_candidates, columns, candidates))
    unpivoted = bucketed.unpivot([], list(columns), "column_name", "cell").dropna()
    counts = unpivoted.groupBy("column_name", "cell.value").agg(
        count("*").alias("approx_rows")
    )
    with_totals = counts.withColumn(
        "column_rows", F.sum("approx_rows").over(Window.partitionBy("column_name"))
    )
    is_heavy_hitter = col("approx_rows") * 100 >= col("column_rows") * min_percent
    return with_totals.where(col("value").isNotNull() & is_heavy_hitter)
