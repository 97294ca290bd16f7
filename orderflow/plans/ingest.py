"""Queries that run the consumer to ingest the topic into the lake."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, length, lit

from orderflow.config import Settings
from orderflow.functions.money import total
from orderflow.functions.times import DAY
from orderflow.jobs.capture import CaptureJob
from orderflow.operators.inspection import union_with_labels, count_rows_by_date
from orderflow.operators.messages import parse_valid_orders, preview_messages
from orderflow.plans.common import (
    AS_PUBLISHED_SQL,
    COLUMNS_SQL,
    EPOCH_SQL,
    MESSAGES_SQL,
    date_sql,
    load_exported_topic,
    total_sql,
)
from orderflow.plans.messages import TOPIC_REPLAY_SQL
from orderflow.schema import MESSAGE_SCHEMA, TEXT_COLUMNS, select_order_fields
from orderflow.sources.lake import Lake
from orderflow.sources.scratch import create_scratch_dir
from orderflow.sources.tables import get_table_path, topic_messages
from orderflow.sources.topic import FolderTopic
from orderflow.streaming.deduplication import DeduplicatingConsumer
from orderflow.streaming.ingest import Consumer
from orderflow.streaming.playback import ZERO_INTERVAL, TopicPlayback
from orderflow.streaming.progress import ProgressLog
from orderflow.streaming.routing import QuarantiningConsumer
from orderflow.streaming.runner import start_stream

_COMPARED_FORMATS = ("parquet", "orc", "json")


def _create_consumer(
    topic: FolderTopic, file_format: str = "parquet", **options
) -> Consumer:
    """Create a consumer with a new lake and checkpoint."""
    scratch_dir = create_scratch_dir(topic.spark, "consumer")
    lake = Lake(topic.spark, scratch_dir / "lake", file_format)
    return Consumer(topic, lake, scratch_dir / "checkpoint", **options)


def valid_orders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows the topic would add to each date partition, without writing them."""
    fields = select_order_fields("order_id", "amount", "created_at")
    return count_rows_by_date(
        parse_valid_orders(topic_messages(spark, data_dir), fields)
    )


VALID_ORDERS_PER_DAY_SQL = f"""
WITH {MESSAGES_SQL} SELECT date, count(*) AS row_count FROM valid GROUP BY date"""


def topic_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw messages to an archive that outlasts topic retention, and read them back."""
    base_dir = create_scratch_dir(spark, "archive")
    archive = (base_dir / "messages").uri
    writer = (
        load_exported_topic(spark, data_dir).subscribe().writeStream.format("parquet")
    )
    start_stream(
        writer.option("path", archive), base_dir / "checkpoint", None
    ).awaitTermination()
    return preview_messages(spark.read.schema(MESSAGE_SCHEMA).parquet(archive))


TOPIC_SUBSCRIBE_SQL = TOPIC_REPLAY_SQL


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the topic into the lake without deduplication and return the lake's rows."""
    consumer = _create_consumer(load_exported_topic(spark, data_dir))
    consumer.drain()
    return consumer.lake.read()


STREAM_INGEST_SQL = f"WITH {MESSAGES_SQL} SELECT {COLUMNS_SQL}, date FROM valid"


def source_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture and ingest the full source table using shared settings, and return the lake."""
    settings = Settings.below(
        create_scratch_dir(spark, "flow"), get_table_path(data_dir, "food_orders")
    )
    CaptureJob.from_settings(spark, settings).run_cycle()
    Consumer.from_settings(spark, settings).drain()
    return settings.lake(spark).read()


SOURCE_TO_LAKE_SQL = f"""
WITH {AS_PUBLISHED_SQL}
SELECT {COLUMNS_SQL}, date FROM as_published WHERE source_time > {EPOCH_SQL} AND amount > 0"""


def lake_partitioned_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into one lake per file format and compute partition statistics for each."""
    topic = load_exported_topic(spark, data_dir)
    consumers = {name: _create_consumer(topic, name) for name in _COMPARED_FORMATS}
    for query in [consumer.start() for consumer in consumers.values()]:
        query.awaitTermination()
    lakes = {name: consumer.lake.read() for name, consumer in consumers.items()}
    text_length = sum(coalesce(length(name), lit(0)) for name in TEXT_COLUMNS)
    by_partition = union_with_labels(lakes, "file_format").groupBy(
        "file_format", "date"
    )
    return by_partition.agg(
        count("*").alias("row_count"),
        total().alias("total_amount"),
        F.max("created_at").alias("max_created_at"),
        F.sum(text_length).alias("text_length"),
    )


LAKE_PARTITIONED_SINK_SQL = f"""
WITH {MESSAGES_SQL}
SELECT unnest(['parquet', 'orc', 'json']) AS file_format, date, count(*) AS row_count,
    {total_sql()} AS total_amount, max(created_at) AS max_created_at,
    CAST(sum(length(concat({", ".join(TEXT_COLUMNS)}))) AS BIGINT) AS text_length
FROM valid GROUP BY date"""


def stream_dedup_ingest(
    spark: SparkSession, data_dir: str, min_batches: int = 3
) -> DataFrame:
    """Ingest only the first valid message for each order and return the lake's rows."""
    playback = TopicPlayback.in_batches(topic_messages(spark, data_dir), min_batches)
    job = DeduplicatingConsumer(spark, create_scratch_dir(spark, "consumer"))
    playback.play_to(job.start(playback.topic.subscribe(), ZERO_INTERVAL))
    return job.result()


STREAM_DEDUP_INGEST_SQL = f"""
{STREAM_INGEST_SQL}
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY published_at, topic_partition, message_offset) = 1"""


def stream_watermark_dedup(
    spark: SparkSession, data_dir: str, horizon: timedelta = DAY, min_batches: int = 3
) -> DataFrame:
    """Ingest with deduplication within the ``horizon`` watermark, evicting state for older IDs."""
    playback = TopicPlayback.in_batches(topic_messages(spark, data_dir), min_batches)
    consumer = _create_consumer(playback.topic, repeat_horizon=horizon)
    playback.play_to(consumer.start(ZERO_INTERVAL))
    return consumer.lake.read()


def consumer_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic day by day and return logged counts of rows read, dropped and written."""
    playback = TopicPlayback.by_date(topic_messages(spark, data_dir))
    progress = ProgressLog(spark, create_scratch_dir(spark, "progress"))
    playback.play_to(
        _create_consumer(playback.topic, progress=progress).start(ZERO_INTERVAL)
    )
    return progress.by_date().withColumnRenamed("rows_valid", "rows_landed")


CONSUMER_PROGRESS_LOG_SQL = f"""
WITH {MESSAGES_SQL}
SELECT {date_sql("published_at")} AS publish_date, CAST(1 AS BIGINT) AS batches,
    count(*) AS rows_read, count(*) FILTER (order_id IS NULL) AS dropped_no_id,
    count(order_id) FILTER (coalesce(amount, 0) <= 0) AS dropped_amount,
    count(order_id) FILTER (amount > 0) AS rows_landed, max(published_at) AS newest_published_at
FROM parsed GROUP BY 1"""


def stream_multi_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each message to the lake or quarantine, and return its sink and rejection reason."""
    job = QuarantiningConsumer(spark, create_scratch_dir(spark, "consumer"))
    return job.drain(load_exported_topic(spark, data_dir).subscribe())


STREAM_MULTI_SINK_SQL = f"""
WITH {MESSAGES_SQL},
judged AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'no_object' WHEN order_id IS NULL THEN 'no_id'
        WHEN amount IS NULL THEN 'no_amount' WHEN amount <= 0 THEN 'not_positive' END AS reason
    FROM parsed)
SELECT topic_partition, message_offset, if(reason IS NULL, 'lake', 'quarantine') AS sink, reason,
    order_id, amount
FROM judged"""
