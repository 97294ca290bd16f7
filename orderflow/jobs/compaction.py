"""Compact the small files written by streaming jobs into fewer, larger files."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    col,
    desc,
    lit,
    row_number,
    xxhash64,
)

from orderflow.jobs.lake_reader import folder_sizes
from orderflow.operators.inspection import count_rows_by_date
from orderflow.operators.joins import join_lookup
from orderflow.schema import LANDED_AT
from orderflow.session import create_literal_df, session_setting
from orderflow.sources.lake import Lake, LakeError, partition_name_column
from orderflow.sources.scratch import materialize

ROWS_PER_FILE = 1_000_000

# Within these file counts, scanning a partition once per output file is cheaper than a shuffle.
_FEW_OLD_FILES, _FEW_NEW_FILES = 128, 8

# Each of those scans adds a branch to the query plan, which must stay small.
_MAX_COPIED_FOLDERS = 64


def compact(
    lake: Lake,
    partitions: Collection[str] | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Compact partitions (all by default) into the fewest files of at most ``rows_per_file`` rows.

    Already compacted partitions are skipped, and row counts are validated before any partition is
    replaced. Each output file gets its own task, so large partitions are written in parallel.
    Returns the partition sizes from before compaction.
    """
    lake.finish_pending()
    sizes_df = materialize(folder_sizes(lake, partitions))
    target_file_count = ceil(col("row_count") / rows_per_file)
    is_compact = (col("files") == target_file_count) & (
        col("fullest_file_rows") <= rows_per_file
    )
    expected_counts = _collect_folder_counts(sizes_df.where(~is_compact))
    file_counts = {
        name: math.ceil(row_count / rows_per_file)
        for name, row_count in expected_counts.items()
    }
    partitions_to_copy = _folders_to_copy(
        lake, sizes_df.where(~is_compact), rows_per_file
    )
    shuffle_file_counts = {
        name: count
        for name, count in file_counts.items()
        if name not in partitions_to_copy
    }

    def build_compacted_df() -> DataFrame:
        if max(file_counts.values()) == 1:
            df = lake.read_with_landing_time(expected_counts).withColumn(
                "place", lit(0)
            )
        else:
            df = _numbered_rows(lake, expected_counts)
        file_index = call_function("div", col("place"), lit(rows_per_file))
        output_dfs = [
            df.where(
                (partition_name_column() == name) & (file_index == index)
            ).coalesce(1)
            for name in partitions_to_copy
            for index in range(file_counts[name])
        ]
        if shuffle_file_counts:
            output_dfs.append(_repartition_by_file(df, file_index, shuffle_file_counts))
        return reduce(lambda left, right: left.union(right), output_dfs)

    def validate_row_counts(written_df: DataFrame) -> None:
        if _collect_folder_counts(count_rows_by_date(written_df)) != expected_counts:
            raise LakeError(
                "the compacted files do not hold as many rows as the folders did"
            )

    # Spark would otherwise run a union of single-partition DataFrames as one task.
    with session_setting(lake.spark, "spark.sql.unionOutputPartitioning", "false"):
        lake.rewrite(
            expected_counts, build_compacted_df, validate_row_counts, rows_per_file
        )
    return sizes_df


def _folders_to_copy(lake: Lake, sizes_df: DataFrame, rows_per_file: int) -> list[str]:
    """Return the largest partitions that can be compacted without a shuffle.

    Only Parquet qualifies, because other formats cannot filter by row index.
    """
    if lake.file_format != "parquet":
        return []
    eligible_df = sizes_df.where(col("files") <= _FEW_OLD_FILES)
    eligible_df = eligible_df.where(col("row_count") <= _FEW_NEW_FILES * rows_per_file)
    return list(
        _collect_folder_counts(
            eligible_df.orderBy(desc("row_count")).limit(_MAX_COPIED_FOLDERS)
        )
    )


def _repartition_by_file(
    df: DataFrame, file: Column, file_counts: Mapping[str, int]
) -> DataFrame:
    """Filter to the lake partitions in ``file_counts`` and repartition to one task per output file.

    ``file`` is the index of each row's output file within its lake partition.
    """
    *file_offsets, num_tasks = accumulate(file_counts.values(), initial=0)
    offset_rows = [
        {"folder": name, "first_file": offset}
        for name, offset in zip(file_counts, file_offsets)
    ]
    offsets_df = create_literal_df(
        df.sparkSession, offset_rows, "folder string, first_file int"
    )
    filtered_df = df.where(partition_name_column().isin(list(file_counts)))
    joined_df = filtered_df.join(
        broadcast(offsets_df), partition_name_column() == col("folder")
    )
    task_id = (col("first_file") + file).cast("int")
    return joined_df.repartitionById(num_tasks, task_id).select(*df.columns)


def _collect_folder_counts(counts_df: DataFrame) -> dict[str, int]:
    return dict(
        map(tuple, counts_df.select(partition_name_column(), "row_count").collect())
    )


def _numbered_rows(lake: Lake, partitions: Collection[str]) -> DataFrame:
    """Read rows with a zero-based index per partition (``place``), ordered by file and position."""
    if lake.file_format == "parquet":
        df = lake.read_with_landing_time(partitions, ["file_path", "row_index"])
        df = df.withColumn("piece", xxhash64("file_path"))
    else:
        # Here "piece" identifies a file split read by one task, which bounds the window size.
        df = lake.read_with_landing_time(partitions, ["file_path", "file_block_start"])
        df = materialize(
            df.withColumn("piece", xxhash64("file_path", "file_block_start"))
        )
        split_window = Window.partitionBy("piece").orderBy(
            *lake.message_schema.names, LANDED_AT
        )
        df = df.withColumn("row_index", row_number().over(split_window) - 1)

    split_counts_df = df.groupBy("date", "piece").count()
    cumulative_count = F.sum("count").over(Window.partitionBy("date").orderBy("piece"))
    offsets_df = materialize(
        split_counts_df.select(
            "piece", (cumulative_count - col("count")).alias("start")
        )
    )
    joined_df = join_lookup(df, offsets_df, ["piece"])
    return joined_df.withColumn("place", col("start") + col("row_index"))
