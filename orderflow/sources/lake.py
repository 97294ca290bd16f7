"""Data lake partitioned by ``date=YYYY-MM-DD``, with a default partition for null dates.

A lake is in one of two states. A lake created by Spark's streaming file sink is *logged*: readers
use the sink's metadata log, and only that stream may write. Any other lake is *plain*: readers list
the partition directories, and batch jobs can append to it and rewrite it. ``Lake.release`` converts
a logged lake to a plain one.

A change to a plain lake is fully staged, committed by an atomic rename into ``_changes/pending``,
and only then moved into the date partitions. If the job fails before that rename, the lake is
unchanged; if it fails after, the next writer completes the move. Only one writer may run at a time.
Replaced files are archived in the ``retired`` directory outside the lake rather than deleted.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timestamp,
    lit,
    substring_index,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType, LongType, StringType, StructType, TimestampType

from orderflow.functions.columns import ColumnOrName, as_column
from orderflow.functions.payloads import MICROSECOND_FORMAT
from orderflow.operators.layout import rebalance_by_partition
from orderflow.schema import LANDED_AT, ORDER_SCHEMA, build_schema
from orderflow.session import (
    create_literal_df,
    use_microsecond_timestamps,
    session_setting,
)
from orderflow.sources.files import StagingPath, Location, PathLike

log = logging.getLogger(__name__)

_TEXT_TIMESTAMP_OPTIONS = {"timestampFormat": MICROSECOND_FORMAT, "timeZone": "UTC"}

# Options that give each format a lossless write/read round trip.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": _TEXT_TIMESTAMP_OPTIONS,
    "csv": {
        **_TEXT_TIMESTAMP_OPTIONS,
        "header": True,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}

# CSV stores null as an empty field and the empty string as "". Spark only distinguishes them on
# read if nullValue is some other string, so use a random sentinel that never occurs in the data.
_READ_OPTIONS = FORMAT_OPTIONS | {
    "csv": FORMAT_OPTIONS["csv"] | {"nullValue": uuid.uuid4().hex}
}

# File metadata columns available from ``Lake.read``. Only Parquet supports ``row_index``.
FILE_METADATA_SCHEMA = build_schema(
    file_path=StringType(),
    file_name=StringType(),
    file_size=LongType(),
    file_modification_time=TimestampType(),
    file_block_start=LongType(),
    row_index=LongType(),
)

NULL_DATE_PARTITION = "date=__HIVE_DEFAULT_PARTITION__"
_SINK_METADATA_DIR = "_spark_metadata"
_REWRITE_PREFIX = "rewrite-"
_REWRITE_MANIFEST = "_folders"
_STREAM_BATCH_SEPARATOR = "@"
_MAX_PARALLEL_MOVES = 8

# A task writes to this many partitions concurrently before falling back to a sort, which may spill.
_CONCURRENT_WRITERS_CONF = ("spark.sql.maxConcurrentOutputFileWriters", 8)


class LakeError(RuntimeError):
    """Raised for an invalid lake operation, usually one that would lose, duplicate or hide rows."""


def format_partition_name(day: date) -> str:
    return f"date={day.isoformat()}"


def partition_name_column(date_col: ColumnOrName = "date") -> Column:
    """Return the partition directory name for each row's date.

    Partitions are identified by name because a message's year can be outside Python's date range.
    """
    partition_name = concat(lit("date="), as_column(date_col).cast("string"))
    return coalesce(partition_name, lit(NULL_DATE_PARTITION))


def collect_partition_names(df: DataFrame) -> list[str]:
    """Return the distinct partition names. Dates have low cardinality, so collecting is safe."""
    return [
        name
        for (name,) in df.select("date")
        .distinct()
        .select(partition_name_column())
        .collect()
    ]


def format_micro_batch_name(stream_name: str, batch_id: int) -> str:
    """Return the batch name for a streaming append. Batch ids must increase monotonically."""
    return f"{stream_name}{_STREAM_BATCH_SEPARATOR}{batch_id:012d}"


def is_from_batch(batch_name: str) -> Column:
    """Match rows appended by the named batch. Requires the ``file_name`` metadata column."""
    return col("file_name").startswith(f"{batch_name}-")


class Lake:
    """A lake whose rows have the columns of ``schema`` plus the ``date`` partition column.

    If the schema includes ``landed_at``, input without that column gets the batch timestamp.
    Otherwise a row's landing time is its file's modification time, until a rewrite persists it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        file_format: str = "parquet",
        schema: StructType = ORDER_SCHEMA,
        retired_path: PathLike | None = None,
    ):
        if file_format not in FORMAT_OPTIONS:
            raise LakeError(
                f"the format of a lake must be one of {', '.join(FORMAT_OPTIONS)}"
            )
        self.spark = spark
        self.root = Location(spark, path)
        self.file_format = file_format
        self.schema = schema
        self.retired = Location(spark, retired_path or f"{self.root}-retired")
        self._pending = self.root / "_changes" / "pending"
        self._done = self.root / "_changes" / "done"
        self._own_marks: dict[str, StagingPath] = {}

    @property
    def message_schema(self) -> StructType:
        """The columns that come from a message."""
        return StructType([field for field in self.schema if field.name != LANDED_AT])

    def folders(self) -> list[str]:
        return [name for name in self.root.names() if name.startswith("date=")]

    def folder_extents(self) -> dict[str, tuple[int, int]]:
        """Return each partition's file count and byte size, to detect new data without a scan."""
        return self._extents(self.folders())

    def is_logged(self) -> bool:
        return (self.root / _SINK_METADATA_DIR).exists()

    def read(
        self, partitions: Collection[str] | None = None, file_facts: Sequence[str] = ()
    ) -> DataFrame:
        """Read the given partitions (all by default), pruning the rest.

        Columns missing from older files are null. ``file_facts`` adds columns from
        ``FILE_METADATA_SCHEMA``.
        """
        return self._read(partitions, file_facts).select(
            *self.schema.names, "date", *file_facts
        )

    def read_between(self, start_date: date, end_date: date) -> DataFrame:
        """Read the partitions in an inclusive date range, excluding the null-date partition."""
        min_partition = format_partition_name(start_date)
        max_partition = format_partition_name(end_date)
        return self.read(
            [
                name
                for name in self._folder_roots()
                if min_partition <= name <= max_partition
            ]
        )

    def read_with_landing_time(
        self, partitions: Collection[str] | None = None, file_facts: Sequence[str] = ()
    ) -> DataFrame:
        """Read rows with ``landed_at``, falling back to the file modification time."""
        df = self._read(partitions, sorted({*file_facts, "file_modification_time"}))
        landed_at = coalesce(LANDED_AT, "file_modification_time").alias(LANDED_AT)
        return df.select(*self.message_schema.names, landed_at, "date", *file_facts)

    def read_landed_since(self, start_time: datetime) -> DataFrame:
        """Read rows that landed at or after ``start_time``.

        Files whose stored landing times are all earlier are skipped.
        """
        df = self._read(None, ["file_modification_time"])
        landed_at = col(LANDED_AT)
        # Predicate pushdown to file statistics requires a filter on the stored column alone.
        df = df.where((landed_at >= start_time) | landed_at.isNull())
        df = df.where(coalesce(landed_at, "file_modification_time") >= start_time)
        return df.select(*self.schema.names, "date")

    def rewritten_folders(self, skip: int = 0) -> list[list[str]]:
        """Return the partitions replaced by each rewrite after the first ``skip``, in order."""
        manifests = (
            change_dir / _REWRITE_MANIFEST for change_dir in self._rewrites()[skip:]
        )
        return [
            file.read_text().split() if file.exists() else self.folders()
            for file in manifests
        ]

    def create(self, df: DataFrame, gather: bool = True) -> Lake:
        """Write the initial data for a lake that does not exist yet.

        If ``gather`` is false, the input partitioning is kept instead of rebalancing by date.
        """
        self._write(rebalance_by_partition(df, "date") if gather else df, self.root)
        return self

    def append(self, df: DataFrame, batch_name: str, gather: bool = True) -> None:
        """Append rows to their date partitions. Idempotent for a given ``batch_name``.

        If ``gather`` is false, the input partitioning is kept instead of rebalancing by date.
        """
        self.finish_pending()
        if self._has_appended(batch_name):
            return
        staging = StagingPath(self.root)
        options = {"mapreduce.output.basename": f"{batch_name}-part"}
        self._write(
            rebalance_by_partition(df, "date") if gather else df,
            staging.location,
            **options,
        )
        self._commit(staging, batch_name)
        log.info("appended %s to %s", batch_name, self.root)

    def rewrite(
        self,
        partitions: Collection[str],
        build_df: Callable[[], DataFrame],
        validate: Callable[[DataFrame], None] | None = None,
        rows_per_file: int | None = None,
    ) -> None:
        """Overwrite only the given partitions with the result of ``build_df()``.

        ``validate`` receives the staged data before anything is replaced, and may raise to abort.
        The rewrite also aborts if a file lands in the partitions after ``build_df`` is called. The
        input partitioning is kept, so row-level changes need no shuffle. Rows from
        ``read_with_landing_time`` keep their landing time.
        """
        self.finish_pending()
        if not partitions:
            return
        partition_stats = self._extents(partitions)
        non_empty_dirs = [
            self.root / name
            for name, (file_count, _) in partition_stats.items()
            if file_count
        ]
        if undeclared_columns := self._columns_in(non_empty_dirs) - {
            *self.schema.names,
            LANDED_AT,
            "date",
        }:
            raise LakeError(
                f"a rewrite would lose the undeclared columns {sorted(undeclared_columns)}"
            )
        df = build_df()
        staging = StagingPath(self.root)
        try:
            self._write(
                df, staging.location, moved=True, maxRecordsPerFile=rows_per_file or 0
            )
            written_partitions = set(staging.location.names())
            if unexpected_partitions := written_partitions.difference(partitions):
                raise LakeError(
                    f"the rewrite put rows in {sorted(unexpected_partitions)} as well"
                )
            if validate:
                validate(self._scan(staging.location))
            if self._extents(partitions) != partition_stats:
                raise LakeError("files landed in a folder while it was being rewritten")
        except BaseException:
            staging.discard()
            raise
        for empty_partition in set(partitions) - written_partitions:
            (staging.location / empty_partition).make_folder()
        (staging.location / _REWRITE_MANIFEST).write_text("\n".join(partitions))
        self._commit(
            staging, f"{_REWRITE_PREFIX}{len(self._rewrites()):09d}-{uuid.uuid4().hex}"
        )
        log.info(
            "rewrote %d folders; their old files are in %s",
            len(partitions),
            self.retired,
        )

    def finish_pending(self) -> None:
        """Complete changes that were committed but not yet moved into the date partitions."""
        self.root.require_atomic_renames()
        if self.is_logged():
            raise LakeError(
                f"{self.root} belongs to a stream whose log would hide this change;"
                " stop the consumer and release the lake first"
            )
        for name in self._pending.names():
            log.warning("finishing the interrupted change %s of %s", name, self.root)
            self._move_in(self._pending / name)
            (self._pending / name).move_to(self._mark(name))

    def logged_sink(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer for Spark's built-in file sink. Using it makes this a logged lake."""
        writer = self._stored_columns(stream_df).writeStream
        options = {"path": self.root.uri, **FORMAT_OPTIONS[self.file_format]}
        return writer.format(self.file_format).options(**options).partitionBy("date")

    def last_logged_batch(self) -> int | None:
        """Return the id of the last micro-batch in the sink's metadata log."""
        entries = (self.root / _SINK_METADATA_DIR).names()
        return max(
            (int(name.removesuffix(".compact")) for name in entries), default=None
        )

    def release(self) -> None:
        """Convert a logged lake to a plain one. Its stream must be stopped first.

        Orphan files from failed writes are archived along with the metadata log that hid them.
        """
        self.root.require_atomic_renames()
        if not self.is_logged():
            return
        archive_dir = self.retired / f"release-{uuid.uuid4().hex}"
        if partition_uris := [
            (self.root / partition).uri for partition in self.folders()
        ]:
            # Spark lists the root from the metadata log, but partitions from the file system.
            logged_files_df, all_files_df = (
                self._file_names(paths) for paths in (self.root.uri, partition_uris)
            )
            for (orphan,) in all_files_df.join(
                logged_files_df, "file", "left_anti"
            ).toLocalIterator():
                (self.root / orphan).move_to(archive_dir / orphan)
        (self.root / _SINK_METADATA_DIR).move_to(archive_dir / _SINK_METADATA_DIR)

    def retire_drafts(self) -> None:
        """Archive uncommitted staging directories left by interrupted writers."""
        for staging_dir in StagingPath.all_below(self.root):
            staging_dir.move_to(self.retired / staging_dir.name)

    def _read(
        self, partitions: Collection[str] | None, file_facts: Sequence[str]
    ) -> DataFrame:
        if self.is_logged():
            df = self._scan(self.root, None, file_facts)
            return (
                df
                if partitions is None
                else df.where(partition_name_column().isin(list(partitions)))
            )
        partitions_by_root: dict[Location, list[str]] = {}
        for partition, root in self._folder_roots().items():
            if partitions is None or partition in partitions:
                partitions_by_root.setdefault(root, []).append(partition)
        if not partitions_by_root:
            metadata_types = {
                name: FILE_METADATA_SCHEMA[name].dataType for name in file_facts
            }
            return create_literal_df(
                self.spark, [], build_schema(self._file_schema, **metadata_types)
            )
        scans = (
            self._scan(root, names, file_facts)
            for root, names in partitions_by_root.items()
        )
        return reduce(DataFrame.unionByName, scans)

    @property
    def _file_schema(self) -> StructType:
        """The full storage schema. CSV is positional, so added fields follow ``landed_at``."""
        fields = self.message_schema.fields
        base_field_count = len(ORDER_SCHEMA)
        base_schema = build_schema(fields[:base_field_count], landed_at=TimestampType())
        return build_schema(base_schema, fields[base_field_count:], date=DateType())

    def _file_names(self, paths: str | list[str]) -> DataFrame:
        files_df = self.spark.read.load(paths, "binaryFile", basePath=self.root.uri)
        return files_df.select(substring_index("path", "/", -2).alias("file"))

    def _rewrites(self) -> list[Location]:
        change_dirs = [
            parent / name
            for parent in (self._done, self._pending)
            for name in parent.names()
        ]
        return [
            change_dir
            for change_dir in change_dirs
            if change_dir.name.startswith(_REWRITE_PREFIX)
        ]

    def _mark(self, change_name: str) -> Location:
        """Return the path of a change's completion marker, which is its emptied directory.

        Markers from the same stream share a parent directory.
        """
        return self._done / change_name.replace(
            _STREAM_BATCH_SEPARATOR, f"{_STREAM_BATCH_SEPARATOR}/"
        )

    def _has_appended(self, batch_name: str) -> bool:
        stream_name, separator, batch_id = batch_name.partition(_STREAM_BATCH_SEPARATOR)
        if not separator:
            return self._mark(batch_name).exists()
        return any(
            done_id >= batch_id
            for done_id in self._mark(stream_name + _STREAM_BATCH_SEPARATOR).names()
        )

    def _folder_roots(self) -> dict[str, Location]:
        """Map each partition to its current parent: the lake root or an interrupted rewrite."""
        roots = dict.fromkeys(self.folders(), self.root)
        for name in self._pending.names():
            if name.startswith(_REWRITE_PREFIX):
                change_dir = self._pending / name
                roots.update(dict.fromkeys(change_dir.names(), change_dir))
        return roots

    def _extents(self, partitions: Collection[str]) -> dict[str, tuple[int, int]]:
        return {partition: (self.root / partition).extent() for partition in partitions}

    def _columns_in(self, paths: Sequence[Location]) -> set[str]:
        """Return the union of column names across the given files or directories."""
        if not paths:
            return set()
        reader = self.spark.read.options(basePath=self.root.uri, mergeSchema=True)
        if self.file_format == "csv":
            return self._csv_columns(reader.text([path.uri for path in paths]))
        try:
            return set(
                reader.load([path.uri for path in paths], self.file_format).columns
            )
        except Py4JJavaError as error:
            if "CANNOT_MERGE" not in str(error):
                raise
        # Spark can read 32-bit and 64-bit ids together, but cannot merge their schemas.
        parts = (
            paths if len(paths) > 1 else [paths[0] / name for name in paths[0].names()]
        )
        midpoint = len(parts) // 2
        return self._columns_in(parts[:midpoint]) | self._columns_in(parts[midpoint:])

    def _scan(
        self,
        root: Location,
        partitions: Sequence[str] | None = None,
        file_facts: Sequence[str] = (),
    ) -> DataFrame:
        reader = self.spark.read.schema(self._file_schema)
        reader = reader.options(basePath=root.uri, **_READ_OPTIONS[self.file_format])
        paths = (
            root.uri
            if partitions is None
            else [f"{root}/{name}" for name in partitions]
        )
        df = reader.load(paths, self.file_format)
        return df.select("*", *(col(f"_metadata.{field}") for field in file_facts))

    def _csv_columns(self, lines_df: DataFrame) -> set[str]:
        """Collect column names from all CSV headers, since Spark only inspects one file's."""
        header_prefix = ",".join(self.message_schema.names[: len(ORDER_SCHEMA)])
        headers_df = (
            lines_df.where(col("value").startswith(header_prefix))
            .select("value")
            .distinct()
        )
        return {
            name for (header,) in headers_df.collect() for name in header.split(",")
        }

    def _stored_columns(self, df: DataFrame, moved: bool = False) -> DataFrame:
        if LANDED_AT not in df.columns:
            df = df.withColumn(LANDED_AT, current_timestamp())
        output_df = df.select(*self._file_schema.names)
        keep_landed_at = (
            moved or LANDED_AT in self.schema.names or self.file_format == "csv"
        )
        return output_df if keep_landed_at else output_df.drop(LANDED_AT)

    def _write(
        self, df: DataFrame, target: Location, moved: bool = False, **options
    ) -> None:
        writer = self._stored_columns(df, moved).write.partitionBy("date")
        spark = df.sparkSession
        with use_microsecond_timestamps(spark), session_setting(
            spark, *_CONCURRENT_WRITERS_CONF
        ):
            writer.save(
                target.uri,
                self.file_format,
                **FORMAT_OPTIONS[self.file_format],
                **options,
            )

    def _commit(self, staging: StagingPath, change_name: str) -> None:
        """Commit and apply a staged change. A stream only needs its latest completion marker."""
        staging.publish_as(self._pending / change_name)
        self._move_in(staging.location)
        staging.publish_as(self._mark(change_name))
        stream_name, separator, _ = change_name.partition(_STREAM_BATCH_SEPARATOR)
        if separator:
            if stream_name in self._own_marks:
                self._own_marks[stream_name].discard()
            self._own_marks[stream_name] = staging

    def _move_in(self, change_dir: Location) -> None:
        move_partition = (
            self._swap_folder
            if change_dir.name.startswith(_REWRITE_PREFIX)
            else self._add_files
        )
        with ThreadPoolExecutor(_MAX_PARALLEL_MOVES) as pool:
            futures = [
                pool.submit(move_partition, change_dir, partition)
                for partition in change_dir.names()
            ]
        for future in futures:
            future.result()

    def _add_files(self, change_dir: Location, partition: str) -> None:
        (change_dir / partition).merge_into(self.root / partition)

    def _swap_folder(self, change_dir: Location, partition: str) -> None:
        live_dir = self.root / partition
        if live_dir.exists():
            live_dir.move_to(self.retired / change_dir.name / partition)
        (change_dir / partition).move_to(live_dir)
