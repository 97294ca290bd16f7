"""Time-windowed aggregations: hourly revenue and topic health alerts."""

from __future__ import annotations

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit, window
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.money import total
from orderflow.functions.times import (
    HOUR,
    floor_time,
    to_micros,
    micros_between,
    utc_date,
)
from orderflow.operators.messages import is_valid, parse_messages
from orderflow.operators.monitoring import LATENCY_TARGET
from orderflow.operators.ranking import last_per_key
from orderflow.schema import (
    ORDER_COLUMNS,
    ORDER_SCHEMA,
    PUBLISH_SORT_COLUMNS,
    select_message_fields,
    select_order_fields,
    build_schema,
)
from orderflow.session import session_setting
from orderflow.sources.files import PathLike
from orderflow.sources.keyed_table import KeyedTable
from orderflow.sources.lake import Lake, collect_partition_names
from orderflow.streaming.runner import (
    MicroBatchJob,
    get_stable_batch_name,
    computed_once,
)

_REVENUE_KEYS = ("window_start", "restaurant_name")


def add_up_windows(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*_REVENUE_KEYS).agg(
        F.sum("order_count").alias("order_count"),
        total("revenue").alias("revenue"),
        F.max("max_amount").alias("max_amount"),
    )


class HourlyRevenue(MicroBatchJob):
    """Maintains order counts and revenue per restaurant and event-time hour.

    Orders whose event time is null, or differs from the publish time by more than ``tolerance``,
    are written to ``stragglers`` instead. This check depends only on the message. A watermark
    would make it depend on batch boundaries and would drop the excluded rows.
    """

    def __init__(
        self, spark: SparkSession, path: PathLike, tolerance: timedelta = HOUR
    ):
        super().__init__(spark, path)
        self.tolerance = tolerance
        self.windows = KeyedTable(
            spark,
            self.root / "windows",
            "window_start timestamp, restaurant_name string, order_count bigint,"
            " revenue decimal(20,2), max_amount decimal(10,2)",
            _REVENUE_KEYS,
            add_up_windows,
        )
        excluded_schema = build_schema(
            ORDER_SCHEMA, select_message_fields(*PUBLISH_SORT_COLUMNS)
        )
        self.stragglers = Lake(spark, self.root / "stragglers", schema=excluded_schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        abs_lag = F.abs(micros_between("created_at", "published_at"))
        on_time = coalesce(abs_lag <= to_micros(self.tolerance), lit(False))
        valid = parse_messages(stream).where(is_valid())
        return valid.select(
            *ORDER_COLUMNS, *PUBLISH_SORT_COLUMNS, on_time.alias("on_time")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch):
            updates = batch.where("on_time").select(
                floor_time("created_at", HOUR).alias("window_start"),
                "restaurant_name",
                lit(1).alias("order_count"),
                col("amount").alias("revenue"),
                col("amount").alias("max_amount"),
            )
            self.windows.upsert(updates, batch_id)
            excluded = batch.where(~col("on_time")).withColumn(
                "date", utc_date("published_at")
            )
            self.stragglers.append(
                excluded, get_stable_batch_name(self.checkpoint, batch_id)
            )

    def result(self) -> DataFrame:
        return self.windows.read()


def _keep_latest_per_window(windows: DataFrame) -> DataFrame:
    """Return the latest row per window, ranking by message count since it never decreases."""
    return last_per_key(windows, ["window_start"], "messages")


class TopicAlerts(MicroBatchJob):
    """Counts rejected and lagging messages in one-hour windows that slide every 15 minutes.

    A window with at least ``min_messages`` alerts when either count exceeds ``max_share`` of its
    total. It is appended to ``alerts`` once, with its counts when the alert first fired. State
    grows by only 96 small rows a day, so no watermark is set and late messages always count.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        max_lag: timedelta = LATENCY_TARGET,
        max_share: Fraction = Fraction(1, 5),
        min_messages: int = 10,
    ):
        super().__init__(spark, path)
        self.max_lag = max_lag
        self.max_share = max_share
        self.min_messages = min_messages
        self.windows = KeyedTable(
            spark,
            self.root / "windows",
            "window_start timestamp, messages bigint, rejected bigint, lagging bigint,"
            " alert boolean",
            ["window_start"],
            _keep_latest_per_window,
        )
        self.alerts = Lake(spark, self.root / "alerts", schema=self.windows.schema)

    def start(
        self, stream: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        # Counts are pre-aggregated before the shuffle, so more state store partitions would idle.
        with session_setting(self.spark, "spark.sql.shuffle.partitions", 4):
            return super().start(stream, interval)

    def prepare(self, stream: DataFrame) -> DataFrame:
        parsed = parse_messages(
            stream, select_order_fields("order_id", "amount", "created_at")
        )
        lag = micros_between("created_at", "published_at")
        counts = parsed.groupBy(window("published_at", "60 minutes", "15 minutes")).agg(
            count("*").alias("messages"),
            count_if(~is_valid()).alias("rejected"),
            count_if(lag > to_micros(self.max_lag)).alias("lagging"),
        )
        start = col("window.start").alias("window_start")
        return counts.select(
            start, "messages", "rejected", "lagging", self._alert().alias("alert")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch):
            self.windows.upsert(batch, batch_id)
            active_alerts = batch.where("alert").withColumn(
                "date", utc_date("window_start")
            )
            existing_alerts = self.alerts.read(collect_partition_names(active_alerts))
            new_alerts = active_alerts.join(
                existing_alerts, "window_start", "left_anti"
            )
            self.alerts.append(
                new_alerts, get_stable_batch_name(self.checkpoint, batch_id)
            )

    def result(self) -> DataFrame:
        return self.windows.read()

    def _alert(self) -> Column:
        max_count = greatest("rejected", "lagging")
        messages = col("messages")
        exceeds_limit = (
            max_count * self.max_share.denominator > messages * self.max_share.numerator
        )
        return (messages >= self.min_messages) & exceeds_limit
