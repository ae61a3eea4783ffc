"""File system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

from contextlib import closing
from functools import cached_property
from os import PathLike
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return (
            self.exists()
            and self._file_system.getFileStatus(self._hadoop_path).isFile()
        )

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        """Create the directory and its parents if they don't exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def rename(self, target: Location) -> None:
        """Rename this file or directory to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_file(self, name: str, content: str | bytes) -> None:
        """Atomically create a small file in this directory, failing if it already exists."""
        temp_file = self / f"_unfinished-{uuid4().hex}"
        with closing(self._file_system.create(temp_file._hadoop_path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        temp_file.rename(self / name)


class TemporaryFolder(Location):
    """A new, uniquely named subdirectory of `parent`, deleted on application exit unless removed earlier."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")
        self.make_folder()
        self._file_system.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)
