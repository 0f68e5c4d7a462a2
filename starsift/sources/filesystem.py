"""Basic file operations on any file system that Spark can access."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system: a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, for non-Spark readers and writers."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def matches(self, pattern: str = "") -> list[str]:
        """Glob this path, or ``pattern`` relative to it, and return the sorted matches."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def last_match(self, pattern: str = "") -> str | None:
        """Return the last path from :meth:`matches`, or None if nothing matches."""
        statuses = self._glob(pattern)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def sizes(self, pattern: str) -> dict[str, int]:
        """Map the name of each file matching ``pattern`` in this directory to its size in bytes."""
        return {
            status.getPath().getName(): status.getLen()
            for status in self._glob(pattern)
        }

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> bool:
        """Create the file atomically. Return False if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        return not self._files.exists(self._path) and self._files.rename(
            temp_path, self._path
        )

    def rewrite_text(self, text: str) -> None:
        """Overwrite a small file in place. Concurrent readers may see a partial write."""
        with closing(self._files.create(self._path, True)) as stream:
            stream.write(text.encode())

    def child_until_exit(self, prefix: str) -> str:
        """Create a subdirectory that is deleted when the application exits."""
        child = self._create_child(prefix)
        self._files.deleteOnExit(child)
        return child.toString()

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a subdirectory that is deleted when the context exits."""
        child = self._create_child(prefix)
        try:
            yield child.toString()
        finally:
            self._files.delete(child, True)

    def _glob(self, pattern: str) -> Sequence[JavaObject]:
        if pattern and self.is_file():
            return []
        glob_path = self._path.suffix(f"/{pattern}") if pattern else self._path
        return self._files.globStatus(glob_path) or []

    def _create_child(self, prefix: str) -> JavaObject:
        child = self._path.suffix(f"/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(child)
        return child
