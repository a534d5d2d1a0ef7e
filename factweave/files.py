"""Read and write small metadata files through Spark's Hadoop file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Files:
    """Provides access to the files under a root directory by relative path."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _path(self, rel_path: str) -> JavaObject:
        return self._hadoop_path(f"{self.root}/{rel_path}")

    def exists(self, rel_path: str) -> bool:
        return self._system.exists(self._path(rel_path))

    def read_text(self, rel_path: str) -> str:
        stream = self._system.open(self._path(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, rel_path: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{rel_path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(rel_path) or not self._system.rename(
            temp_path, self._path(rel_path)
        ):
            raise FileExistsError(f"{self.root}/{rel_path}")

    def folder_until_exit(self) -> str:
        """Create a temporary subdirectory that is deleted when the application exits."""
        name = self._make_unique_folder()
        self._system.deleteOnExit(self._path(name))
        return f"{self.root}/{name}"

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Create a temporary subdirectory that is deleted when the context exits."""
        name = self._make_unique_folder()
        try:
            yield f"{self.root}/{name}"
        finally:
            self._system.delete(self._path(name), True)

    def _make_unique_folder(self) -> str:
        name = f"factweave-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(name))
        return name
