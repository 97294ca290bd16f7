"""Repartitioning before writes to control the number of output files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from orderflow.sources.scratch import materialize

_SALT_BUCKETS_PER_PARTITION = 8

# Ids that differ only in these low bits share a file, because adjacent ids compress well together.
_ID_LOCALITY_BITS = 10


def rebalance_by_partition(df: DataFrame, partition_column: str) -> DataFrame:
    """Cluster rows by ``partition_column`` without forcing each value into a single task.

    Each partition is salted into a few buckets. Spark coalesces the small buckets and splits the
    large ones.
    """
    salted = df.withColumn(
        "_share", pmod(spark_partition_id(), _SALT_BUCKETS_PER_PARTITION)
    )
    return salted.hint("rebalance", partition_column, "_share").drop("_share")


def repartition_into_files(
    df: DataFrame, date_counts: DataFrame, rows_per_file: int
) -> DataFrame:
    """Assign each row a ``file`` within its date and repartition to one task per file.

    Rows with the same id and date share a file. ``date_counts`` must list every date in ``df``
    with the expected ``row_count`` of its partition.
    """
    num_files = ceil(col("row_count") / rows_per_file)
    # An unpartitioned window is safe here because there is only one row per date.
    range_end = F.sum(num_files).over(Window.orderBy("date"))
    file_range = struct("date", num_files.alias("files"), range_end.alias("end"))
    file_ranges = materialize(date_counts.select(file_range.alias("_span")))
    num_partitions = file_ranges.agg(F.max("_span.end")).first()[0] or 1
    bucket = pmod(xxhash64(shiftright("order_id", _ID_LOCALITY_BITS)), "_span.files")
    joined = df.join(
        broadcast(file_ranges), col("date").eqNullSafe(col("_span.date")), "left"
    )
    file_id = coalesce(col("_span.end") - 1 - bucket, lit(0)).cast("int")
    return (
        joined.withColumn("file", file_id)
        .drop("_span")
        .repartitionById(num_partitions, "file")
    )
