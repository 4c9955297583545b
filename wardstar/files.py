"""Hadoop file system operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on the file system resolved from its path (local, HDFS or an object store)."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.path = self._to_path(path)
        self.file_system = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.file_system.exists(self.path):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self.file_system.listStatus(self.path)
        )

    def has(self, name: str) -> bool:
        return self.file_system.exists(self._to_path(self.path, name))

    def make(self) -> None:
        self.file_system.mkdirs(self.path)

    def hand_over(self, name: str, target_dir: Folder) -> None:
        """Move an entry to another directory on the same file system."""
        source_path = self._to_path(self.path, name)
        target_path = self._to_path(target_dir.path, name)
        if not self.file_system.rename(source_path, target_path):
            raise OSError(f"could not move {source_path} to {target_path}")

    def read_text(self, name: str) -> str:
        stream = self.file_system.open(self._to_path(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._to_path(self.path, f".{name}.{uuid4().hex}")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self.file_system.rename(
            temp_path, self._to_path(self.path, name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
