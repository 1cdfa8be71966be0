"""Basic file operations on any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the file system for ``path``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def glob(self, directory: str, pattern: str) -> list[str]:
        """Return the paths under ``directory`` that match ``pattern``, sorted by name."""
        escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", directory)
        statuses = self._fs.globStatus(self._path(f"{escaped_dir}/{pattern}")) or []
        return sorted(status.getPath().toString() for status in statuses)

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path(path))

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory."""
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def set_modified(self, path: str, epoch_millis: int) -> None:
        """Set a file's modification time, which streaming file sources use to order their input."""
        self._fs.setTimes(self._path(path), epoch_millis, -1)

    def remove(self, path: str) -> None:
        """Recursively delete a directory created by the caller."""
        self._fs.delete(self._path(path), True)

    def remove_on_exit(self, path: str) -> None:
        """Mark a directory created by the caller for deletion when the application exits."""
        self._fs.deleteOnExit(self._path(path))
