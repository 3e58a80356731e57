"""Directory listings and small marker files on any file system accessible to Spark."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._child(".").getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self.has("."):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._child("."))
        )

    def files_below(self, suffix: str) -> list[str]:
        """Recursively list the relative paths of files whose names end with ``suffix``."""
        paths = []
        for entry in self._fs.listStatus(self._child(".")):
            name = entry.getPath().getName()
            if entry.isDirectory():
                nested_paths = Folder(self._spark, f"{self.path}/{name}").files_below(
                    suffix
                )
                paths += [f"{name}/{path}" for path in nested_paths]
            elif name.endswith(suffix):
                paths.append(name)
        return paths

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._fs.getContentSummary(self._child(".")).getLength()

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return (
            self._fs.makeQualified(self._child(".")).toUri().toASCIIString().rstrip("/")
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Fails if the file already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename an entry. Fails if the target already exists."""
        self._fs.mkdirs(self._child(target).getParent())
        if self.has(target) or not self._fs.rename(
            self._child(source), self._child(target)
        ):
            raise FileExistsError(f"{self.path}/{target} was created by another writer")

    def child_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted on JVM shutdown."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Yield a unique subdirectory path and delete it recursively when the context exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        try:
            yield f"{self.path}/{name}"
        finally:
            self._fs.delete(self._child(name), True)

    def _child(self, name: str):
        return self._hadoop_path(self.path, name)
