"""File utilities for any file system that Spark supports (local, HDFS, object stores)."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

# Directories allocated by this process. Nothing outside them is ever deleted.
_owned_folders: set[str] = set()


class Location:
    """A path accessed through the session's Hadoop file system and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("a path is required")
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, child: str) -> Location:
        return Location(self._spark, f"{self}/{child}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this directory that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._path.suffix(f"/{pattern}")) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def read_json(self) -> Any:
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Atomically write a new JSON file. An existing file is never overwritten."""
        temp_file = Location(self._spark, f"{self}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(bytearray(json.dumps(value, indent=1).encode()))
        finally:
            stream.close()
        temp_file.rename_to(self)

    def rename_to(self, target: Location) -> None:
        """Move this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def new_folder(self, prefix: str) -> Location:
        """Return a unique subdirectory path to write to, marking it and its contents as owned by this run."""
        folder = self / f"{prefix}-{uuid.uuid4().hex[:12]}"
        if folder.exists():
            raise FileExistsError(f"{folder} already exists")
        _owned_folders.add(str(folder))
        return folder

    def remove_if_own(self) -> bool:
        """Delete this path if it is, or is under, a :meth:`new_folder` from this run. Return whether it was deleted."""
        parts = str(self).split("/")
        if not any(
            "/".join(parts[:depth]) in _owned_folders
            for depth in range(1, len(parts) + 1)
        ):
            return False
        _owned_folders.discard(str(self))
        return self._files.delete(self._path, True)

    def create_temporary_folder(self) -> None:
        """Create this directory, which must not already exist, and mark it for deletion when the application exits."""
        if self.exists():
            raise FileExistsError(f"{self} already exists")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
