"""Folder operations on any file system accessible to the Spark session."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path on HDFS, an object store or a local disk, accessed through the Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self.path.rstrip("/").rpartition("/")[0])

    def qualified(self) -> Folder:
        """Return this folder with a fully qualified path, including the scheme."""
        return Folder(
            self.spark, self._file_system.makeQualified(self._handle).toString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._handle)

    def is_file(self) -> bool:
        return self.exists() and self._file_system.getFileStatus(self._handle).isFile()

    def glob(self, pattern: str) -> list[Folder]:
        """Return the entries matching ``pattern``, sorted by path, or an empty list if the folder does not exist."""
        matches = self._file_system.globStatus((self / pattern)._handle) or []
        return [
            Folder(self.spark, path)
            for path in sorted(match.getPath().toString() for match in matches)
        ]

    def count(self, pattern: str) -> int:
        """Count the entries that :meth:`glob` would return."""
        return len(self._file_system.globStatus((self / pattern)._handle) or [])

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        if not self.exists() and not self._file_system.mkdirs(self._handle):
            raise OSError(f"cannot create {self.path}")

    def move_to(self, target: Folder) -> None:
        if not self._file_system.rename(self._handle, target._handle):
            raise OSError(f"cannot move {self.path} to {target.path}")

    @cached_property
    def _handle(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedFolder(Folder):
    """A uniquely named folder created by this process. Only these folders support deletion."""

    @classmethod
    def create_in(cls, parent: Folder, prefix: str) -> OwnedFolder:
        folder = cls(parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").path)
        folder.create()
        return folder

    def remove(self) -> None:
        self._file_system.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._handle)
