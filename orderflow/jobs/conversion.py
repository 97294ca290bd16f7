"""Copy a lake to another file format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from orderflow.functions.columns import nulls_last_sort_key
from orderflow.sources.lake import Lake, LakeError, partition_name_column


def convert_lake(source: Lake, target: Lake) -> None:
    """Copy every row of ``source`` to the same partition of the new lake ``target``.

    The new files are read back before any are published, and each partition's row count and
    checksum must match the source. Landing times are preserved and the source is not modified.
    """
    target.finish_pending()
    if target.folders():
        raise LakeError(f"{target.root} holds a lake already")
    if target.message_schema != source.message_schema:
        raise LakeError("both lakes must have the same columns")
    source_df = source.read_with_landing_time()

    def validate_checksums(written_df: DataFrame) -> None:
        if mismatches := _collect_folder_checksums(
            written_df.select(*source_df.columns)
        ) ^ _collect_folder_checksums(source_df):
            partitions = sorted({partition for partition, *_ in mismatches})
            raise LakeError(
                f"{target.file_format} does not give back the rows of {partitions}"
            )

    target.rewrite(source.folders(), lambda: source_df, validate_checksums)


def _collect_folder_checksums(df: DataFrame) -> set[tuple]:
    """Return the name, row count and sum of row hashes for each partition."""
    row_hash = xxhash64(nulls_last_sort_key(*df.columns)).cast("decimal(28,0)")
    return set(
        map(
            tuple,
            df.groupBy(partition_name_column())
            .agg(count("*"), F.sum(row_hash))
            .collect(),
        )
    )
