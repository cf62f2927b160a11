"""Directory listings and small state files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


class MissingTable(FileNotFoundError):
    """Raised when a required table is missing or only partially written."""


@dataclass(frozen=True)
class Folder:
    """A path on a Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> Folder:
        """Return the temporary directory (``hadoop.tmp.dir``) on the default file system."""
        return cls(spark, spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir"))

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def children(self) -> list[str]:
        """List sorted entry names, excluding those Spark ignores. Empty if the path is missing."""
        fs, path = self._resolve()
        entries = fs.listStatus(path) if fs.exists(path) else []
        names = [entry.getPath().getName() for entry in entries]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def absolute(self) -> str:
        """Return the absolute path without scheme, host or URL encoding."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().getPath()

    def uri(self) -> str:
        """Return the fully qualified URI, for readers other than Spark."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def size_bytes(self) -> int:
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def create_until_exit(self) -> None:
        """Create a directory that is deleted when the application exits."""
        fs, path = self._created()
        fs.deleteOnExit(path)

    @contextmanager
    def created_for_block(self) -> Iterator[Folder]:
        """Create a directory that is deleted on context exit. Fails if it already exists."""
        fs, path = self._created()
        try:
            yield self
        finally:
            fs.delete(path, True)

    def move_to(self, target: Folder) -> None:
        """Rename this path. Fails without overwriting if the target already exists."""
        fs, path = self._resolve()
        destination = target._resolve()[1]
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(path, destination):
            raise FileExistsError(f"Could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file. Fails if the file already exists."""
        fs, path = self._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _created(self) -> tuple[Any, Any]:
        fs, path = self._resolve()
        if fs.exists(path) or not fs.mkdirs(path):
            raise FileExistsError(f"Could not make {self.path}")
        return fs, path

    def _resolve(self) -> tuple[Any, Any]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


@dataclass(frozen=True)
class Journal:
    """A single-writer store for small JSON state. Each version is a new file, added atomically."""

    folder: Folder

    def latest(self) -> dict[str, Any]:
        """Return the latest state, or an empty dict if none has been recorded.

        Versions are contiguous, so binary search finds the latest without listing the directory.
        """
        low, high = 0, 1
        while self._file(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._file(mid).exists() else (low, mid)
        return self.at(low) if low else {}

    def at(self, version: int) -> dict[str, Any]:
        """Return the state at ``version``. Versions start at 1."""
        return json.loads(self._file(version).read_text())

    def record(self, state: dict[str, Any]) -> None:
        """Commit ``state`` as the next version after the one it was read from."""
        version = state.get("version", 0) + 1
        temp_file = self.folder / f"_{uuid.uuid4().hex}"
        temp_file.write_text(json.dumps(state | {"version": version}))
        temp_file.move_to(self._file(version))

    def _file(self, version: int) -> Folder:
        return self.folder / f"{version:010d}.json"
