"""Order throughput and landing latency metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    get,
    lit,
    map_from_entries,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    unix_date,
    unix_micros,
    when,
)

from orderflow.functions.columns import first_match
from orderflow.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    timestamp_from_date_hour,
    to_micros,
    micros_between,
    utc_date,
    utc_hour,
)
from orderflow.operators.joins import join_lookup
from orderflow.operators.ordered import OrderedGroups, previous_row
from orderflow.operators.ranking import exact_percentiles, value_counts
from orderflow.sources.scratch import materialize

# Target latency from order creation to availability in the lake.
LATENCY_TARGET = timedelta(seconds=20)


def _filter_timestamped_orders(orders: DataFrame) -> DataFrame:
    return orders.where(col("created_at").isNotNull())


def compute_hourly_burst_stats(
    orders: DataFrame, poll_interval: timedelta
) -> DataFrame:
    """Compute each hour's order count, per-minute and per-poll peaks, and empty poll count."""
    if MINUTE % poll_interval:
        raise ValueError("the poll interval must divide a minute")
    poll_start = floor_time("created_at", poll_interval).alias("poll")
    poll_counts = _filter_timestamped_orders(orders).groupBy(poll_start).count()
    minute_stats = poll_counts.groupBy(floor_time("poll", MINUTE).alias("minute")).agg(
        F.sum("count").alias("orders"),
        F.max("count").alias("peak"),
        count("*").alias("polls"),
    )
    return minute_stats.groupBy(floor_time("minute", HOUR).alias("hour_start")).agg(
        F.sum("orders").alias("order_count"),
        F.max("orders").alias("peak_minute_orders"),
        F.max("peak").alias("peak_poll_orders"),
        (HOUR // poll_interval - F.sum("polls")).cast("int").alias("empty_polls"),
    )


def compute_landing_latency(
    lake: DataFrame, target: timedelta = LATENCY_TARGET
) -> DataFrame:
    """Compute exact percentiles of latency from creation to first landing, per landing date."""
    timestamped = lake.dropna(subset=["order_id", "created_at"])
    order_latencies = timestamped.groupBy("order_id").agg(
        utc_date(F.min("landed_at")).alias("landed_date"),
        micros_between(F.min("created_at"), F.min("landed_at")).alias("latency"),
    )
    latency_counts = value_counts(order_latencies, ["landed_date"], "latency")
    on_time_count = when(col("latency") <= to_micros(target), col("count")).otherwise(0)
    daily_counts = latency_counts.groupBy("landed_date").agg(
        F.sum("count").alias("order_count"),
        F.sum(on_time_count).alias("on_time_orders"),
    )
    percentiles = {"p50_us": 50, "p95_us": 95, "p99_us": 99, "max_us": 100}
    return daily_counts.join(
        exact_percentiles(latency_counts, percentiles), "landed_date"
    ).drop("row_count")


def find_message_gaps(messages: DataFrame, threshold: timedelta) -> DataFrame:
    """Find gaps between consecutive messages that exceed ``threshold``.

    Such a gap cannot fit inside a time bucket of that length, so only the first and last message
    of each bucket are needed.
    """
    buckets = messages.groupBy(floor_time("published_at", threshold).alias("span")).agg(
        F.min("published_at").alias("first"), F.max("published_at").alias("last")
    )
    ordered = OrderedGroups.of(materialize(buckets), [], [unix_micros("span")])
    gaps = ordered.scan(before=previous_row("last")).rows()
    return gaps.where(
        micros_between("before.last", "first") > to_micros(threshold)
    ).select(
        col("before.last").alias("silence_start"), col("first").alias("silence_end")
    )


def count_orders_in_gaps(
    gaps: DataFrame, orders: DataFrame, target: timedelta = LATENCY_TARGET
) -> DataFrame:
    """Count the orders created during each message gap, and those it delayed beyond ``target``."""
    bounds = ["silence_start", "silence_end"]
    # Use the day as a join key so each order is compared only with the few gaps overlapping it.
    days = sequence(*(unix_date(utc_date(bound)) for bound in bounds))
    gaps_by_day = materialize(gaps.withColumn("day", explode(days)))
    order_times = _filter_timestamped_orders(orders).select(
        "created_at", unix_date(utc_date("created_at")).alias("day")
    )

    created_at = col("created_at")
    is_in_gap = (created_at > col("silence_start")) & (created_at < col("silence_end"))
    orders_in_gaps = join_lookup(order_times, gaps_by_day, ["day"]).where(is_in_gap)
    is_delayed = micros_between(created_at, "silence_end") > to_micros(target)
    all_gaps = orders_in_gaps.unionByName(gaps_by_day, allowMissingColumns=True)
    return all_gaps.groupBy(*bounds).agg(
        count(created_at).alias("orders_created"),
        count_if(is_delayed).alias("orders_delayed"),
    )


def compute_partition_growth(lake: DataFrame) -> DataFrame:
    """Compute row counts and cumulative completeness by days late for each date partition."""
    days_late = datediff(utc_date("landed_at"), "date").alias("days_late")
    arrivals = (
        lake.where(col("date").isNotNull())
        .groupBy("date", days_late)
        .agg(count("*").alias("row_count"), F.max("landed_at").alias("last_landed_at"))
    )
    date_window = Window.partitionBy("date")
    row_sum = F.sum("row_count")
    completeness = row_sum.over(date_window.orderBy("days_late")) / row_sum.over(
        date_window
    )
    return arrivals.withColumn("complete_share", completeness)


def detect_hourly_volume_anomalies(
    orders: DataFrame, history_days: int = 7, factor: int = 2, margin: int = 5
) -> DataFrame:
    """Compare each hour's volume with the median for that hour over the previous ``history_days``.

    An hour is a spike or a drop if either value exceeds ``factor`` times the other plus
    ``margin``. The verdict is unknown unless each of those days had at least one order.
    """
    hourly_groups = _filter_timestamped_orders(orders).groupBy(
        utc_date("created_at").alias("date"), utc_hour("created_at").alias("hour")
    )
    counts_by_hour = map_from_entries(collect_list(struct("hour", "count"))).alias(
        "by_hour"
    )
    daily_counts = hourly_groups.count().groupBy("date").agg(counts_by_hour)
    hour_grid = daily_counts.withColumn("hour", explode(sequence(lit(0), lit(23))))

    # Replicate each hour to its own day and to the later days whose baseline includes it.
    exploded = hour_grid.withColumn("age", explode(sequence(lit(0), lit(history_days))))
    volume = coalesce(try_element_at("by_hour", "hour"), lit(0))
    hour_start = timestamp_from_date_hour(date_add("date", "age"), col("hour")).alias(
        "hour_start"
    )
    hourly_history = exploded.groupBy(hour_start).agg(
        F.max(when(col("age") == 0, volume)).alias("order_count"),
        sort_array(collect_list(when(col("age") > 0, volume))).alias("history"),
    )

    order_count = col("order_count")
    baseline = when(
        size("history") == history_days, get("history", (history_days - 1) // 2)
    )
    verdicts = {
        "unknown": baseline.isNull(),
        "spike": order_count > factor * baseline + margin,
        "drop": baseline > factor * order_count + margin,
    }
    verdict = first_match(verdicts, otherwise="normal").alias("verdict")
    return hourly_history.where(order_count.isNotNull()).select(
        "hour_start", order_count, baseline.alias("baseline"), verdict
    )
