"""Replay stored messages to a stream in publish order.

Exported files are unordered, so the messages are sorted once into partitions. Each partition is
moved into the topic with a single rename after the stream has processed the previous one.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id, unix_date
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.times import utc_date
from orderflow.operators.layout import rebalance_by_partition
from orderflow.schema import PUBLISH_SORT_COLUMNS
from orderflow.session import use_microsecond_timestamps
from orderflow.sources.scratch import create_scratch_dir
from orderflow.sources.topic import FolderTopic

# Trigger interval for processing each partition as soon as it is available.
ZERO_INTERVAL = timedelta(0)

MESSAGES_PER_BATCH = 100_000_000
_MESSAGES_PER_FILE = 250_000


class TopicPlayback:
    """Stages messages, partitioned by ``part``, for replay into an initially empty ``topic``."""

    def __init__(self, messages: DataFrame):
        spark = messages.sparkSession
        scratch_dir = create_scratch_dir(spark, "playback")
        self.topic = FolderTopic(spark, scratch_dir / "topic")
        self._waiting = scratch_dir / "waiting"
        with use_microsecond_timestamps(spark):
            messages.write.partitionBy("part").parquet(self._waiting.uri)

    @classmethod
    def in_batches(
        cls, messages: DataFrame, min_batches: int, batch_size: int = MESSAGES_PER_BATCH
    ) -> TopicPlayback:
        """Stage consecutive, similarly sized batches of up to roughly ``batch_size`` messages.

        Each batch has a file per core so that parsing uses all cores.
        """
        count = messages.count()
        cores = messages.sparkSession.sparkContext.defaultParallelism
        num_batches = max(min_batches, math.ceil(count / batch_size))
        batch_rows = max(1, count // num_batches)
        files_per_batch = max(
            min(cores, batch_rows), math.ceil(batch_rows / _MESSAGES_PER_FILE)
        )
        ranges = messages.repartitionByRange(
            num_batches * files_per_batch, *PUBLISH_SORT_COLUMNS
        )
        return cls(
            ranges.withColumn("part", floor(spark_partition_id() / files_per_batch))
        )

    @classmethod
    def by_date(cls, messages: DataFrame) -> TopicPlayback:
        """Stage one partition per UTC publish date."""
        dated_df = messages.withColumn("part", unix_date(utc_date("published_at")))
        return cls(rebalance_by_partition(dated_df, "part"))

    def play_to(self, query: StreamingQuery) -> None:
        """Replay partitions one at a time to a running query on the topic, then stop the query."""
        try:
            for part in sorted(
                int(name.removeprefix("part=")) for name in self._waiting.names()
            ):
                (self._waiting / f"part={part}").move_to(
                    self.topic.root / f"part{part}"
                )
                # The first call may return based on a file listing taken before the rename.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
