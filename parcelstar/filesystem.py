"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def remove_folder(self, path: str) -> None:
        """Delete a directory recursively. Use only on directories created by the current run."""
        self._hadoop.delete(self._path(path), True)

    def names(self, path: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
        if not self.exists(path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(path))
        )

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically. Raises ``FileExistsError`` if the path already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or directory. Raises ``FileExistsError`` if ``new_path`` already exists."""
        if self.exists(new_path) or not self._hadoop.rename(
            self._path(path), self._path(new_path)
        ):
            raise FileExistsError(new_path)
