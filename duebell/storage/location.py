"""File and directory operations on any file system available to the Spark session.

This module handles only paths and small JSON metadata. Executors read and write all table data.
"""

from __future__ import annotations

import json
import logging
import os
import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

PathLike = str | os.PathLike
Dispose = Callable[[str], object]


class Location:
    """A path resolved using the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, uri: PathLike) -> None:
        self.spark = spark
        self.uri = os.fspath(uri).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.uri!r})"

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @cached_property
    def hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def file_system(self) -> Any:
        fs = self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        # Use the raw local file system to avoid writing .crc files to published directories.
        return fs.getRawFileSystem() if fs.getScheme() == "file" else fs

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def modified(self) -> datetime:
        millis = self.file_system.getFileStatus(self.hadoop_path).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, UTC)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def children(self) -> list[Location]:
        """Return the directory's entries sorted by name, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self.file_system.listStatus(self.hadoop_path)
        return [
            self / name
            for name in sorted(entry.getPath().getName() for entry in entries)
        ]

    def numbered_children(self, prefix: str) -> dict[int, Location]:
        """Return the entries named ``<prefix><number>``, keyed and sorted by number."""
        children_by_number = {
            int(child.name.removeprefix(prefix)): child
            for child in self.children()
            if child.name.startswith(prefix)
            and child.name.removeprefix(prefix).isdecimal()
        }
        return dict(sorted(children_by_number.items()))

    def move_to(self, target: Location) -> None:
        """Rename this file or directory, raising ``FileExistsError`` if ``target`` exists."""
        if target.exists():
            raise FileExistsError(target.uri)
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def read_json(self) -> Any:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        """Create this JSON file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        stream = self.file_system.create(temp_file.hadoop_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        temp_file.move_to(self)


class StorageCleaner:
    """Cleans up storage that a job no longer needs. All file deletion goes through this class.

    It only deletes within directories that it created. Any other path, such as output from an
    earlier run, belongs to the caller: it is logged, appended to ``handed_over`` and passed to
    the optional ``dispose`` callback, once per cleaner instance.
    """

    def __init__(self, dispose: Dispose | None = None) -> None:
        self.handed_over: list[str] = []
        self.dispose = dispose
        self._created: set[str] = set()

    def create(self, directory: Location) -> Location:
        """Create a directory owned by this cleaner, raising ``FileExistsError`` if it exists."""
        if directory.exists():
            raise FileExistsError(directory.uri)
        if not directory.file_system.mkdirs(directory.hadoop_path):
            raise OSError(f"cannot create {directory.uri}")
        self._created.add(f"{directory.uri}/")
        return directory

    def release(self, location: Location) -> None:
        if self._owns(location):
            location.file_system.delete(location.hadoop_path, True)
            self._created.discard(f"{location.uri}/")
            return
        if location.uri in self.handed_over:
            return
        log.info("no longer needed: %s", location.uri)
        self.handed_over.append(location.uri)
        if self.dispose:
            self.dispose(location.uri)

    def _owns(self, location: Location) -> bool:
        has_path_traversal = ".." in location.uri.split("/")
        return not has_path_traversal and f"{location.uri}/".startswith(
            tuple(self._created)
        )
