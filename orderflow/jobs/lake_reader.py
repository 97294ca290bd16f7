"""Row count and storage reports for a lake."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from orderflow.operators.inspection import count_total_and_by_date
from orderflow.sources.lake import Lake

PREVIEW_ROWS = 20


def report_lake(lake: Lake, preview_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Print an untruncated preview and return the total and per-partition row counts."""
    df = lake.read()
    df.show(preview_rows, truncate=False)
    return count_total_and_by_date(df)


def folder_sizes(lake: Lake, partitions: Collection[str] | None = None) -> DataFrame:
    """Return each partition's row count, non-empty file count, bytes and maximum rows per file."""
    df = lake.read(partitions, ["file_name", "file_size"])
    file_stats = df.groupBy("date", "file_name", "file_size").count()
    return file_stats.groupBy("date").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("files"),
        F.sum("file_size").alias("size_bytes"),
        F.max("count").alias("fullest_file_rows"),
    )


def take_inventory(lake: Lake) -> DataFrame:
    """Return each partition's row count, share of total rows, file count and size in bytes."""
    row_share = col("row_count") / lake.read().count()
    return folder_sizes(lake).select(
        "date", "row_count", row_share.alias("row_share"), "files", "size_bytes"
    )
