"""SparkSession setup for the CLI, and helpers that work with any session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

# Applied unless already set by the cluster configuration or spark-submit.
SESSION_DEFAULTS = {"spark.sql.session.timeZone": "UTC"}


def get_or_create_session(job_name: str) -> SparkSession:
    """Return the active session, or create one named after the job."""
    spark = SparkSession.getActiveSession()
    if spark is None:
        builder = SparkSession.builder.appName(f"orderflow {job_name}")
        spark = builder.config("spark.ui.enabled", "false").getOrCreate()
        for key, value in SESSION_DEFAULTS.items():
            if not spark.sparkContext.getConf().contains(key):
                spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config. Streams started in the block keep the override."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def use_microsecond_timestamps(spark: SparkSession) -> AbstractContextManager[None]:
    """Write Parquet timestamps as microseconds within the block.

    Spark's default INT96 encoding has no statistics, so timestamp filters would need a full scan.
    """
    return session_setting(
        spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small or empty DataFrame from literals, so reading it needs no Python worker."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_structs = [
        struct(*(lit(row.get(f.name)).cast(f.dataType).alias(f.name) for f in fields))
        for row in rows or [{}]
    ]
    df = spark.range(1, numPartitions=1).select(inline(array(*row_structs)))
    return df if rows else df.where(lit(False))
