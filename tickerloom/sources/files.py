"""File utilities for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._file_system.makeQualified(hadoop_path)
        self.uri: str = self._root.toString()

    def _path(self, name: str):
        return self._new_path(self._root, name)

    def exists(self, name: str) -> bool:
        return self._file_system.exists(self._path(name))

    def children(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory."""
        entries = self._file_system.listStatus(self._path(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files in a subdirectory."""
        return self._file_system.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._file_system.rename(
            temp_path, self._path(name)
        ):
            raise FileExistsError(f"{self.uri}/{name}")


def reserve_export_path(spark: SparkSession, folder: str, name: str) -> str:
    """Mark `<folder>/<name>` as an export that can be overwritten and return its path.

    Reject an existing path without an export marker, so a mistyped path cannot overwrite a table.
    """
    parent = Folder(spark, folder)
    marker = f"_{name}.export"
    if not parent.exists(marker):
        if parent.exists(name):
            raise FileExistsError(
                f"{parent.uri}/{name} exists and is not an earlier export"
            )
        parent.create_text(marker, f"Each export replaces the folder {name}.\n")
    return f"{parent.uri}/{name}"
