"""Order sources that the capture job can poll. See ``sources.jdbc`` for the database source."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, split_part

from orderflow.functions.payloads import MICROSECOND_FORMAT
from orderflow.operators.id_sets import IdRange, in_ranges
from orderflow.schema import ORDER_COLUMNS, ORDER_SCHEMA
from orderflow.session import use_microsecond_timestamps
from orderflow.sources.cursor import Cursor
from orderflow.sources.files import StagingPath, Location, PathLike


class OrderSource(Protocol):
    def read(self, after: Cursor | None = None) -> DataFrame:
        """Read the seven order columns, optionally filtering to rows after a cursor."""

    def read_ids(self, ranges: Sequence[IdRange]) -> DataFrame:
        """Read rows in the given ascending id ranges. Cost scales with the ranges."""
        return self.read().where(in_ranges(ranges))


def select_orders(df: DataFrame, after: Cursor | None = None) -> DataFrame:
    """Select the seven order columns, optionally filtering to rows after a cursor."""
    orders_df = df.select(*ORDER_COLUMNS)
    return orders_df if after is None else orders_df.where(after.is_before_row())


@dataclass(frozen=True)
class DataFrameSource(OrderSource):
    """An order source backed by any DataFrame, such as a catalog table or a view."""

    rows: DataFrame

    def read(self, after: Cursor | None = None) -> DataFrame:
        return select_orders(self.rows, after)


class FileSource(OrderSource):
    """A file-based order source. Every read lists the directory again to pick up new files."""

    def __init__(
        self, spark: SparkSession, path: PathLike, file_format: str = "parquet"
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.file_format = file_format

    def read(self, after: Cursor | None = None) -> DataFrame:
        return select_orders(self._scan(), after)

    def read_with_batch(self) -> DataFrame:
        """Read all orders with a ``batch`` column naming the batch that appended each one."""
        batch_name = split_part("_metadata.file_path", lit("/"), lit(-2))
        return self._scan().select(*ORDER_COLUMNS, batch_name.alias("batch"))

    def has_batch(self, batch_name: str) -> bool:
        return (self.root / batch_name).exists()

    def append(self, orders_df: DataFrame, batch_name: str) -> None:
        """Append orders atomically as a new subdirectory."""
        staging = StagingPath(self.root)
        writer = select_orders(orders_df).write.option(
            "timestampFormat", MICROSECOND_FORMAT
        )
        with use_microsecond_timestamps(self.spark):
            writer.save(staging.location.uri, self.file_format)
        staging.publish_as(self.root / batch_name)

    def _scan(self) -> DataFrame:
        reader = self.spark.read.schema(ORDER_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.option("timeZone", "UTC").load(self.root.uri, self.file_format)
