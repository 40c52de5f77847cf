"""Directory listings and marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from fnmatch import fnmatchcase
from functools import partial

from pyspark.sql import SparkSession

_FILE_SIZE_PATTERN = re.compile(r"; isDirectory=false; length=(\d+);")


class Folder:
    """A directory on local disk, HDFS or an object store. The path does not have to exist."""

    def __init__(self, spark: SparkSession, location: str):
        self._class = partial(getattr, spark._jvm)
        self._path = self._class("org.apache.hadoop.fs.Path")(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, without a trailing slash."""
        return self._fs.makeQualified(self._path).toString().rstrip("/")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self.exists() and self._fs.getFileStatus(self._path).isDirectory()

    def holds(self, other: Folder) -> bool:
        """Return whether `other` is this directory or one of its descendants."""
        return f"{other.uri}/".startswith(f"{self.uri}/")

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of direct children that match a glob pattern."""
        if not self.exists():
            return []
        names = self._names(self._fs.listStatus(self._path))
        return sorted(name for name in names if fnmatchcase(name, pattern))

    def file_sizes(self) -> dict[str, int]:
        """Return a mapping of file name to size in bytes, skipping subdirectories."""
        statuses = self._fs.listStatus(self._path)
        size_matches = map(_FILE_SIZE_PATTERN.search, self._texts(statuses))
        return {
            name: int(match[1])
            for name, match in zip(self._names(statuses), size_matches)
            if match
        }

    def _names(self, statuses: object) -> list[str]:
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return [path.rpartition("/")[2] for path in self._texts(paths)]

    def _texts(self, java_array: object) -> list[str]:
        # Concatenate in the JVM to avoid several Py4J round trips per element.
        joined = self._class("scala.Predef").genericWrapArray(java_array).mkString("\0")
        return joined.split("\0") if joined else []

    def create_marker(self, name: str) -> None:
        """Create an empty marker file and any missing parent directories. Fail if the file exists."""
        self._fs.create(self._path.suffix(f"/{name}"), False).close()


class TemporaryFolder(Folder):
    """A new, randomly named subdirectory that is deleted on application exit unless removed earlier.

    This is the only kind of directory that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent_dir: str):
        self.location = f"{parent_dir.rstrip('/')}/varloom-{uuid.uuid4().hex}"
        super().__init__(spark, self.location)
        if self.exists():
            raise FileExistsError(self.location)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def validate_target_outside_source(
    spark: SparkSession, source: str, target: str
) -> None:
    """Raise `ValueError` if `target` is the same path as `source` or is nested under it."""
    if Folder(spark, source).holds(Folder(spark, target)):
        raise ValueError(f"the target {target} must lie outside the input {source}")
