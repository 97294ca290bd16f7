"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

from orderflow.sources.files import StagingPath, Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# This process's scratch subdirectories, keyed by shared directory URI.
_process_scratch_dirs: dict[str, StagingPath] = {}


def get_shared_dir(spark: SparkSession) -> Location:
    """Return the configured checkpoint directory.

    If it is unset, local mode falls back to a temporary directory that is deleted on exit. On a
    cluster this raises instead, because executors cannot share a local directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="orderflow-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)


def get_run_dir(spark: SparkSession) -> Location:
    """Return this process's subdirectory of the shared directory."""
    shared_dir = get_shared_dir(spark)
    if shared_dir.uri not in _process_scratch_dirs:
        _process_scratch_dirs[shared_dir.uri] = StagingPath(
            shared_dir, "orderflow", temporary=True
        )
    return Location(spark, _process_scratch_dirs[shared_dir.uri].location)


def create_scratch_staging_path(spark: SparkSession, label: str) -> StagingPath:
    """Return a new scratch path that the caller is responsible for discarding."""
    return StagingPath(get_run_dir(spark), label, temporary=True)


def create_scratch_dir(spark: SparkSession, label: str) -> Location:
    """Return a new scratch path for results that are read later."""
    return create_scratch_staging_path(spark, label).location


def materialize(df: DataFrame, staging: StagingPath | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so that it is computed only once.

    This truncates the lineage, survives executor loss, and gives later joins real size statistics.
    """
    spark = df.sparkSession
    path = (staging or create_scratch_staging_path(spark, "table")).location.uri
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def discard_scratch() -> None:
    """Delete this process's scratch data, invalidating any DataFrames that read from it."""
    while _process_scratch_dirs:
        _process_scratch_dirs.popitem()[1].discard()


class IterationCheckpoint:
    """A checkpoint of the current iteration. Storing a new result deletes the previous one."""

    def __init__(self, label: str):
        self.label = label
        self._draft: StagingPath | None = None

    def store(self, df: DataFrame) -> DataFrame:
        previous_staging, self._draft = self._draft, create_scratch_staging_path(
            df.sparkSession, self.label
        )
        materialized_df = materialize(df, self._draft)
        if previous_staging:
            previous_staging.discard()
        return materialized_df
