"""Topics of unkeyed messages, backed by Kafka or by a shared directory when there is no broker.

Both return rows with ``MESSAGE_SCHEMA``. Neither guarantees ordering across topic partitions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
)

from orderflow.schema import MESSAGE_SCHEMA
from orderflow.session import create_literal_df, use_microsecond_timestamps
from orderflow.sources.cursor import Cursor, CursorStore
from orderflow.sources.files import StagingPath, Location, PathLike
from orderflow.sources.tables import MAX_FILES_PER_BATCH, stream_files


class Topic(Protocol):
    def publish(self, values_df: DataFrame, batch_name: str) -> None:
        """Publish each row's ``value`` as one message. Retries must reuse ``batch_name``."""

    def subscribe(self) -> DataFrame:
        """Stream messages from the earliest offset, or from a checkpoint if one exists."""

    def replay(self) -> DataFrame:
        """Read all messages so far as a batch DataFrame, without advancing consumer offsets."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath.

    Spark's Kafka writer is not transactional, so a retried batch is delivered again. Consume with
    ``streaming.deduplication`` when each order must land exactly once.
    """

    spark: SparkSession
    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def publish(self, values_df: DataFrame, batch_name: str) -> None:
        writer = values_df.select("value").write.format(self.connector)
        writer.options(**self.write_options()).mode("append").save()

    def subscribe(self) -> DataFrame:
        reader = self.spark.readStream.format(self.connector).options(
            **self.read_options()
        )
        return from_kafka_records(reader.load())

    def replay(self) -> DataFrame:
        reader = self.spark.read.format(self.connector).options(**self.read_options())
        return from_kafka_records(reader.load())

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **self.options,
        }

    def read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Split a topic partition with a large backlog across several tasks.
            "maxRecordsPerPartition": "1000000",
            **self.options,
        }


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Rename and cast Kafka's columns to match ``MESSAGE_SCHEMA``."""
    return records_df.select(
        col("partition").cast("bigint").alias("topic_partition"),
        col("offset").alias("message_offset"),
        col("timestamp").alias("published_at"),
        col("value").alias("payload"),
    )


class FolderTopic:
    """A topic stored as Parquet files, with one subdirectory per published batch.

    Publishing is atomic and idempotent per batch name. Only one publisher may run at a time.
    Subscribers list all batches, so old ones should be deleted, as under a broker's retention
    policy; offsets keep increasing regardless. This class can also read a topic export.
    """

    # Each batch reserves an offset range large enough for the maximum output of one task.
    _OFFSETS_PER_BATCH = 2**33

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        max_files_per_batch: int | None = MAX_FILES_PER_BATCH,
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.max_files_per_batch = max_files_per_batch
        self._publications = CursorStore(spark, self.root / "_publications")

    def publish(self, values_df: DataFrame, batch_name: str) -> None:
        now = datetime.now(timezone.utc)
        self._publications.save(Cursor(now))
        base_offset = self._publications.saves() * self._OFFSETS_PER_BATCH
        relative_offset = pmod(monotonically_increasing_id(), self._OFFSETS_PER_BATCH)
        messages_df = values_df.select(
            spark_partition_id().cast("bigint").alias("topic_partition"),
            (relative_offset + base_offset).alias("message_offset"),
            lit(now).alias("published_at"),
            col("value").cast("binary").alias("payload"),
        )
        self.restore(messages_df, batch_name)

    def restore(self, messages_df: DataFrame, batch_name: str) -> None:
        """Import messages from a topic or export, preserving partitions, offsets and timestamps."""
        batch_dir = self.root / batch_name
        if batch_dir.exists():
            return
        staging = StagingPath(self.root)
        with use_microsecond_timestamps(messages_df.sparkSession):
            messages_df.select(*MESSAGE_SCHEMA.fieldNames()).write.parquet(
                staging.location.uri
            )
        staging.publish_as(batch_dir)

    def subscribe(self) -> DataFrame:
        if not self.root.exists():
            self.root.make_folder()
        return stream_files(
            self.spark, self.root.uri, "order_messages", self.max_files_per_batch
        )

    def replay(self) -> DataFrame:
        if not self.root.exists():
            return create_literal_df(self.spark, [], MESSAGE_SCHEMA)
        reader = self.spark.read.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.root.uri)
