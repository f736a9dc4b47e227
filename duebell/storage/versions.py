"""Table versions stored as numbered folders, each committed by writing its marker file.

Data is never overwritten or renamed, so a job can be stopped at any point, even on an object
store, and readers still see the last committed version. Assumes a single writer at a time.

A marker also lists obsolete folders that still exist. Every later writer retries their cleanup
until they are gone, so neither a crash nor a run without ``dispose`` orphans any data.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from itertools import takewhile
from typing import Any

from pyspark.sql import SparkSession

from duebell.storage.location import Dispose, StorageCleaner, Location, PathLike

# Specific enough that another table's folder is never mistaken for an uncommitted version
VERSION_COLUMN = "duebell_version"
COMMIT_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class VersionManifest:
    """The contents of a commit marker: current data folders, writer metadata and obsolete folders."""

    folders: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)
    released: list[str] = field(default_factory=list)


class VersionLog:
    def __init__(
        self, spark: SparkSession, path: PathLike, dispose: Dispose | None = None
    ) -> None:
        self.root = Location(spark, path)
        self.janitor = StorageCleaner(dispose)

    def current(self) -> VersionManifest:
        """Return the latest committed manifest, or an empty one if there is none."""
        for folder in reversed(self._folders().values()):
            if _is_complete(folder):
                return VersionManifest(**(folder / COMMIT_MARKER).read_json())
        return VersionManifest()

    @contextmanager
    def draft(self) -> Iterator[Location]:
        """Yield the next version's folder, and release it on exit unless it was committed."""
        version_number = max(self._folders(), default=0) + 1
        version = self.janitor.create(self.root / f"{VERSION_COLUMN}={version_number}")
        try:
            yield version
        finally:
            if not _is_complete(version):
                self.janitor.release(version)

    def commit(
        self, version: Location, folders: Sequence[str], metadata: Mapping[str, Any]
    ) -> None:
        """Commit ``folders`` as the current data, merge ``metadata`` and release replaced folders."""
        previous = self.current()
        replaced = set(previous.folders) - set(folders)
        released = sorted({*self._leftovers(previous), *replaced} - {version.name})
        manifest = VersionManifest(
            list(folders), {**previous.notes, **metadata}, released
        )
        (version / COMMIT_MARKER).write_json(asdict(manifest))
        self._release(released)

    def tidy(self) -> None:
        """Release obsolete and uncommitted folders from earlier writers, without writing anything."""
        self._release(self._leftovers(self.current()))

    def _leftovers(self, manifest: VersionManifest) -> list[str]:
        uncommitted = takewhile(
            lambda f: not _is_complete(f), reversed(self._folders().values())
        )
        obsolete = [
            folder for folder in manifest.released if (self.root / folder).exists()
        ]
        return [*obsolete, *(folder.name for folder in uncommitted)]

    def _release(self, folders: Sequence[str]) -> None:
        for folder in folders:
            self.janitor.release(self.root / folder)

    def _folders(self) -> dict[int, Location]:
        return self.root.numbered_children(f"{VERSION_COLUMN}=")


def _is_complete(version: Location) -> bool:
    return (version / COMMIT_MARKER).exists()
