"""Directory listing and marker file utilities for any file system Spark is configured to use."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

from covermill.errors import ConfigurationError

# Spark ignores names that start with an underscore or a dot.
VISIBLE_FILES_GLOB = "[^_.]*"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def build_stream_glob(folder: str, name: str) -> str:
    """Build a glob pattern for streaming from a file or folder that may not exist yet.

    `folder` must not contain glob metacharacters, or Spark would read each file in a micro-batch
    multiple times.
    """
    if escape_glob(folder) != folder:
        raise ConfigurationError(
            f"A stream can't follow {folder}, as it has one of *?[]{{}}\\"
        )
    return f"{folder}/{{{name}}}"


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Deletion is not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._system.exists(self._root)

    def has_data(self) -> bool:
        """Return whether the path is a file, or a folder with entries visible to Spark."""
        return (
            self._system.isFile(self._root)
            or self.last_name(VISIBLE_FILES_GLOB) is not None
        )

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, if any, without fetching the others."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def qualified(self, name: str) -> str:
        """Return the fully qualified path of an entry, including its scheme."""
        return self._system.makeQualified(self._child(name)).toString()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_folder(self, name: str) -> None:
        """Create a folder if it does not already exist."""
        self._system.mkdirs(self._child(name))

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        target = self._child(name)
        temp_path = self._hadoop_path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target) or not self._system.rename(temp_path, target):
            raise FileExistsError(f"Could not create {self.path}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        glob = self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        return self._system.globStatus(glob) or []
