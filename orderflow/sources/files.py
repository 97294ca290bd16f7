"""Path utilities for any Hadoop-compatible file system.

Output is written to a ``StagingPath`` and then renamed into place, so a job that fails midway
never exposes partial writes to readers. All deletes also go through ``StagingPath``, so the
library can only remove data that it has just written.
"""

from __future__ import annotations

import os
import uuid
from functools import cached_property
from urllib.parse import urlparse

from pyspark.sql import SparkSession

PathLike = str | os.PathLike

_STAGING_DIR = "_drafts"

# URI schemes of object stores, where a directory rename is a non-atomic copy of each object.
_OBJECT_STORE_SCHEMES = {
    "cos",
    "cosn",
    "gs",
    "obs",
    "oss",
    "s3",
    "s3a",
    "s3n",
    "swift",
    "wasb",
    "wasbs",
}


class StorageError(RuntimeError):
    """Raised when a storage location cannot provide the guarantees that a job requires."""


class Location:
    """A path to a file or directory, which may not exist yet."""

    def __init__(
        self, spark: SparkSession, path: PathLike, parent: Location | None = None
    ):
        self.spark = spark
        self.uri = os.fspath(path).rstrip("/")
        self._parent = parent

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}", self)

    def __fspath__(self) -> str:
        return self.uri

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @cached_property
    def _path_class(self):
        if self._parent:
            return self._parent._path_class
        return self._java_class("org.apache.hadoop.fs.Path")

    @cached_property
    def _path(self):
        return self._path_class(self.uri)

    @cached_property
    def _store(self):
        if self._parent:
            return self._parent._store
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java_class(self, name: str):
        return getattr(self.spark._jvm, name)

    def require_atomic_renames(self) -> None:
        """Reject object stores, where an interrupted rename could lose or duplicate rows."""
        if urlparse(self.uri).scheme in _OBJECT_STORE_SCHEMES:
            raise StorageError(
                f"{self} is in an object store, which cannot rename a folder in one step;"
                " this job needs a file system that can, such as HDFS"
            )

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def names(self) -> list[str]:
        """List sorted entry names, skipping those that start with ``_`` or ``.`` as Spark does."""
        if not self.exists():
            return []
        # Fetch all paths as one string, since making several JVM calls per entry is slow.
        statuses = self._store.listStatus(self._path)
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            self._java_class("scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        names = [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def extent(self) -> tuple[int, int]:
        """Return this directory's recursive file count and total size in bytes."""
        if not self.exists():
            return 0, 0
        summary = self._store.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def make_folder(self) -> None:
        self._store.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(target.uri)
        parent = target._path.getParent()
        if not self._store.exists(parent):
            self._store.mkdirs(parent)
        if not self._store.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def merge_into(self, target_dir: Location) -> None:
        """Move all entries into ``target_dir``, using a single rename if it does not exist."""
        if not target_dir.exists():
            self.move_to(target_dir)
            return
        for name in self.names():
            (self / name).move_to(target_dir / name)

    def read_text(self) -> str:
        stream = self._store.open(self._path)
        try:
            return self._java_class("org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._store.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class StagingPath:
    """A unique staging path under ``parent``, hidden from readers of ``parent``.

    A ``temporary`` path is never published, so it does not require atomic renames.
    """

    def __init__(self, parent: Location, label: str = "draft", temporary: bool = False):
        if not temporary:
            parent.require_atomic_renames()
        self.location = parent / _STAGING_DIR / f"{label}-{uuid.uuid4().hex}"

    @staticmethod
    def all_below(parent: Location) -> list[Location]:
        """List the unpublished staging paths under ``parent``, from any run."""
        return [
            parent / _STAGING_DIR / name for name in (parent / _STAGING_DIR).names()
        ]

    def publish_as(self, target: Location) -> None:
        """Publish the staged data by atomically renaming it to ``target``."""
        self.location.move_to(target)
        self.location = target

    def discard(self) -> None:
        """Delete the written data, even if it has been published."""
        self.location._store.delete(self.location._path, True)
