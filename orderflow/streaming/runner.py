"""Helpers for starting streaming queries, and the base class for micro-batch jobs."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderflow.session import use_microsecond_timestamps, session_setting
from orderflow.sources.files import Location, PathLike
from orderflow.sources.lake import format_micro_batch_name

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_stream(
    writer: DataStreamWriter, checkpoint: Location, interval: timedelta | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``; if None, process available data and stop.

    State is stored off-heap in RocksDB unless the session configures a state store provider.
    """
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{interval.total_seconds():f} seconds")
    spark = checkpoint.spark
    provider = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) or _ROCKSDB_PROVIDER
    with use_microsecond_timestamps(spark), session_setting(
        spark, _STATE_STORE_PROVIDER_KEY, provider
    ):
        return writer.option("checkpointLocation", checkpoint.uri).start()


def get_stable_batch_name(checkpoint: Location, batch_id: int) -> str:
    """Return a micro-batch name that is stable across retries and unique across streams."""
    stream_id = json.loads((checkpoint / "metadata").read_text())["id"]
    return format_micro_batch_name(stream_id, batch_id)


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch for reuse by several steps, and unpersist it on exit.

    The count materializes the cache, which gives joins accurate size statistics. It also lets a
    stateful query commit its state even if every step is skipped as already complete.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


class MicroBatchJob(ABC):
    """Base class for ``foreachBatch`` streaming jobs.

    The outputs and checkpoint share one directory because neither is valid without the other.
    ``apply`` must be idempotent, since a batch may be retried.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: PathLike):
        self.spark = spark
        self.root = Location(spark, path)
        self.checkpoint = self.root / "checkpoint"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before its micro-batches reach ``apply``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the outputs with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current main output from storage. The job need not be running."""

    def start(
        self, stream: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        self.root.require_atomic_renames()
        if self.root.names() and not self.checkpoint.exists():
            raise FileNotFoundError(
                f"{self.root} is in use but has no checkpoint; take a new one"
            )
        writer = self.prepare(stream).writeStream.outputMode(self.output_mode)
        return start_stream(writer.foreachBatch(self.apply), self.checkpoint, interval)

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all currently available data, then stop and return the result."""
        self.start(stream).awaitTermination()
        return self.result()
