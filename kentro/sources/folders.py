"""Folder operations on any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Written last, by both Spark and this library, to mark a folder as complete.
SUCCESS_MARKER = "_SUCCESS"

_CALLS_AT_ONCE, _NAMES_AT_ONCE = 16, 1024


def for_each_name(operation: Callable[[str], None], names: Iterable[str]) -> None:
    """Apply a metadata operation to each file name in batches, propagating the first error.

    These operations are I/O-bound, so they run concurrently in a thread pool.
    """
    names = iter(names)
    with ThreadPoolExecutor(_CALLS_AT_ONCE) as pool:
        while batch := list(itertools.islice(names, _NAMES_AT_ONCE)):
            list(pool.map(operation, batch))


@dataclass(frozen=True)
class Folder:
    """A path wrapper with file system operations that the DataFrame API does not provide."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_finished(self) -> bool:
        return (self / SUCCESS_MARKER).exists()

    def create(self) -> Folder:
        """Create the folder, raising `FileExistsError` if it already exists."""
        self.refuse_existing()
        file_system, path = self._resolve()
        if not file_system.mkdirs(path):
            raise OSError(f"could not create {self.path}")
        return self

    def refuse_existing(self) -> None:
        if self.exists():
            raise FileExistsError(f"output folder already exists: {self.path}")

    def children(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        file_system, path = self._resolve()
        statuses = file_system.listStatus(path) if file_system.exists(path) else []
        return sorted(status.getPath().getName() for status in statuses)

    def matches(self) -> list[str]:
        """Return the URIs that match this path as a glob pattern."""
        file_system, path = self._resolve()
        statuses = file_system.globStatus(path) or []
        return [status.getPath().toUri().toString() for status in statuses]

    def matches_any(self) -> bool:
        """Return whether anything matches this path as a glob pattern."""
        file_system, path = self._resolve()
        return bool(file_system.globStatus(path))

    def write_file(self, name: str, text: str = "") -> None:
        """Write a small text file, which must not already exist."""
        file_system, path = (self / name)._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_file(self, name: str, text: str) -> None:
        """Write a small file atomically, via a temporary file that Spark's readers ignore."""
        temp_name = f"_{name.lstrip('_')}-{uuid.uuid4().hex}"
        self.write_file(temp_name, text)
        (self / temp_name).move_to(self / name)

    def read_file(self, name: str) -> str:
        """Return the contents of a small text file."""
        file_system, path = (self / name)._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def mark_finished(self) -> None:
        self.write_file(SUCCESS_MARKER)

    def move_to(self, target: Folder) -> None:
        """Rename the folder to `target`, which must not already exist."""
        target.refuse_existing()
        (file_system, source), (_, destination) = self._resolve(), target._resolve()
        file_system.mkdirs(destination.getParent())
        if not file_system.rename(source, destination):
            raise OSError(f"could not move {self.path} to {target.path}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
