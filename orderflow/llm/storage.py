"""Intermediate tables written to shared storage to truncate lineage and survive executor loss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orderflow.session import session_setting
from orderflow.sources.files import StagingPath, PathLike
from orderflow.sources.scratch import create_scratch_staging_path, create_scratch_dir

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A single row can be several megabytes, so the writer must check the page size from the first row.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.page.size.row.check.min": "1"}


def write_table(
    df: DataFrame, path: PathLike, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet to a new directory, clean up its shuffle files, and read it back."""
    spark = df.sparkSession
    with session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.options(**_PARQUET_OPTIONS).partitionBy(*partition_by).parquet(
            str(path)
        )
    return spark.read.schema(df.schema).parquet(str(path))


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table that persists until the scratch space is deleted."""
    return write_table(df, create_scratch_dir(df.sparkSession, "result"))


class Workspace:
    """Context manager for temporary tables that are deleted on exit."""

    def __init__(self) -> None:
        self._drafts: list[StagingPath] = []

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self._drafts:
            self._drafts.pop().discard()

    def store(self, df: DataFrame) -> DataFrame:
        self._drafts.append(create_scratch_staging_path(df.sparkSession, "step"))
        return write_table(df, self._drafts[-1].location)
