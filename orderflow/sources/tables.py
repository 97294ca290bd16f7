"""Read and write exported tables, each stored as ``NAME.parquet`` (a file or a directory).

* ``food_orders``: the source table. ``order_id`` is its key, and only ``created_at`` is nullable.
* ``order_inserts``: unvalidated rows from insert statements waiting to be loaded.
* ``order_messages``: the topic, one row per message.
* ``lake_orders``: the lake's rows, each with its partition date and landing time.
* ``order_changes``: the source table's change log. Rows with the same log position are duplicates.
* ``consumer_offsets``: consumer group offset commits, each with the next offset to read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, TimestampType

from orderflow.schema import MESSAGE_SCHEMA, ORDER_SCHEMA, build_schema
from orderflow.session import use_microsecond_timestamps

# Limit the files per micro-batch so that a stream checkpoints progress while processing a backlog.
MAX_FILES_PER_BATCH = 10_000

_RAW_ORDER_TYPES = {f.name: f.dataType for f in ORDER_SCHEMA} | {
    "amount": DecimalType(18, 4)
}

TABLE_SCHEMAS = {
    "food_orders": ORDER_SCHEMA,
    "order_inserts": build_schema(
        line_id=LongType(),
        statement_id=LongType(),
        submitted_at=TimestampType(),
        **_RAW_ORDER_TYPES,
    ),
    "order_messages": MESSAGE_SCHEMA,
    "lake_orders": build_schema(
        ORDER_SCHEMA, folder_date=DateType(), landed_at=TimestampType()
    ),
    "order_changes": build_schema(
        ORDER_SCHEMA,
        log_position=LongType(),
        change_type=StringType(),
        committed_at=TimestampType(),
    ),
    "consumer_offsets": build_schema(
        commit_id=LongType(),
        consumer_group=StringType(),
        topic_partition=LongType(),
        committed_offset=LongType(),
        committed_at=TimestampType(),
    ),
}


def get_table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def write_table(df: DataFrame, data_dir: str, table_name: str) -> None:
    with use_microsecond_timestamps(df.sparkSession):
        df.select(*TABLE_SCHEMAS[table_name].fieldNames()).write.parquet(
            get_table_path(data_dir, table_name)
        )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return stream_files(spark, get_table_path(data_dir, table_name), table_name)


def stream_files(
    spark: SparkSession,
    path: str,
    table_name: str,
    max_files_per_batch: int | None = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files as they arrive under ``path``, using the named table's schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)


def source_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "food_orders")


def read_pending_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_inserts")


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_messages")


def lake_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported lake as a stored lake reads: ``date`` is the folder that holds the row."""
    return read_table(spark, data_dir, "lake_orders").withColumnRenamed(
        "folder_date", "date"
    )


def change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_changes")


def read_offset_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "consumer_offsets")
