"""Folder listings, renames and marker files on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        child = Location(self.spark, f"{self.path}/{name}")
        child._file_system, child._path_class = self._file_system, self._path_class
        return child

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def _hadoop_path(self):
        return self._path_class(self.path)

    @cached_property
    def _path_class(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the normalized, fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )

    def data_files(self) -> dict[str, int]:
        """Return file sizes by name, excluding the hidden files that Spark readers ignore."""
        statuses = self._file_system.listStatus(self._hadoop_path)
        sizes = {status.getPath().getName(): status.getLen() for status in statuses}
        return {
            name: size
            for name, size in sorted(sizes.items())
            if not name.startswith((".", "_"))
        }

    def size(self) -> int:
        """Return the total size in bytes, computed recursively, of everything matching this path as a glob."""
        matches = self._file_system.globStatus(self._hadoop_path) or ()
        return sum(
            self._file_system.getContentSummary(status.getPath()).getLength()
            for status in matches
        )

    def matching_folders(self) -> list[Location]:
        """Return the folders matching this path as a glob."""
        matches = self._file_system.globStatus(self._hadoop_path) or ()
        return [
            Location(self.spark, status.getPath().toString())
            for status in matches
            if status.isDirectory()
        ]

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.draft")
        stream = self._file_system.create(temp_file._hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @contextmanager
    def temporary(self, keep_on_error: bool = False) -> Iterator[Location]:
        """Create this folder and delete it on exit. It must not already exist, so existing data is never deleted."""
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()
        skip_cleanup = keep_on_error
        try:
            yield self
            skip_cleanup = False
        finally:
            if not skip_cleanup:
                self._file_system.delete(self._hadoop_path, True)
