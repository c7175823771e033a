"""File system operations that the DataFrame reader and writer APIs do not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system (local, HDFS or an object store)."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path().getFileSystem(spark._jsc.hadoopConfiguration())
        self._temporary = False

    @classmethod
    def scratch(cls, spark: SparkSession) -> Folder:
        """Return Hadoop's temporary directory on the session's default file system."""
        return cls(spark, spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir"))

    def _path(self, name: str = ""):
        return self._hadoop_path(f"{self.location}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, using the session's default scheme if the location has none."""
        return self._fs.makeQualified(self._path()).toUri().toASCIIString()

    def absolute(self) -> str:
        """Return the fully qualified path, which does not depend on the working directory."""
        return self._fs.makeQualified(self._path()).toString()

    def names(self, descending: bool = False) -> Iterator[str]:
        """Return a lazy iterator over the sorted names of non-hidden entries, empty if the directory is missing."""
        statuses = self._fs.globStatus(self._path("[^._]*")) or []
        return (
            status.getPath().getName()
            for status in (reversed(statuses) if descending else statuses)
        )

    def is_empty(self) -> bool:
        return next(self.names(), None) is None

    def total_bytes(self) -> int:
        return self._fs.getContentSummary(self._path()).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_name = f".{name}.{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, f"{self.location}/{name}")

    def move(self, name: str, destination: str) -> None:
        """Move a file or directory within the same file system. The destination must not exist."""
        target_path = self._hadoop_path(destination)
        self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path) or not self._fs.rename(
            self._path(name), target_path
        ):
            raise FileExistsError(
                f"cannot create {destination}: it exists or another writer was first"
            )

    def create_temporary(self) -> None:
        """Create the directory, which must not already exist, and mark it for deletion on application exit."""
        path = self._path()
        if self._fs.exists(path) or not self._fs.mkdirs(path):
            raise FileExistsError(f"cannot create {self.location}")
        self._fs.deleteOnExit(path)
        self._temporary = True

    def remove_temporary(self) -> None:
        """Delete the temporary directory immediately. It must have been created by this instance."""
        if not self._temporary:
            raise PermissionError(
                f"{self.location} is not a temporary folder of this run"
            )
        self._fs.delete(self._path(), True)
        self._fs.cancelDeleteOnExit(self._path())
