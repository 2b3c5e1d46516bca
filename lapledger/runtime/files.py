"""Small-file operations on any file system that Spark can reach (local, HDFS, object stores)."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedFolder:
    """A directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own: set[str] = set()

    def _at(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._at(name))
        )

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._at(name))

    def new_subfolder(self, prefix: str, remove_on_exit: bool = False) -> str:
        """Create a uniquely named subdirectory and return its path."""
        name = f"{prefix}-{uuid4().hex}"
        self.create(name)
        if remove_on_exit:
            self._fs.deleteOnExit(self._at(name))
        self._own.add(f"{self.path}/{name}")
        return f"{self.path}/{name}"

    def remove_own(self, path: str) -> None:
        """Delete a directory created by this instance's ``new_subfolder``, else raise ``KeyError``."""
        self._own.remove(path)
        self._fs.delete(self._to_path(path), True)

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Yield a new subdirectory and delete it when the ``with`` block exits."""
        path = self.new_subfolder(prefix)
        try:
            yield path
        finally:
            self.remove_own(path)

    def move(self, source: str, target: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the target exists."""
        if self.exists(target):
            raise FileExistsError(f"{self.path}/{target}")
        if not self._fs.rename(self._at(source), self._at(target)):
            raise OSError(f"could not rename {source} to {target} in {self.path}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid4().hex}.tmp"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)
