"""Batch and streaming readers for source tables stored as Parquet files or directories."""

from __future__ import annotations

import os
from collections.abc import Mapping
from contextlib import suppress
from datetime import datetime
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duebell.errors import SourceUnreachableError
from duebell.sources.schemas import ALL_SCHEMAS, check_schema
from duebell.storage.location import Location, PathLike


class Tables:
    """Source tables at ``<directory>/<name>.parquet``, validated and loaded on first access.

    ``overrides`` maps a table name to an alternative path or a replacement DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        directory: PathLike,
        overrides: Mapping[str, PathLike | DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = os.fspath(directory).rstrip("/")
        self._overrides = dict(overrides or {})
        self._opened: dict[str, DataFrame] = {}
        if unknown_tables := sorted(set(self._overrides) - set(ALL_SCHEMAS)):
            raise ValueError(f"unknown tables: {', '.join(unknown_tables)}")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self.check(name)
            table = self._overrides.get(name)
            if not isinstance(table, DataFrame):
                table = self.spark.read.schema(ALL_SCHEMAS[name]).parquet(
                    self.path(name)
                )
            self._opened[name] = table
        return self._opened[name]

    def path(self, name: str) -> str:
        return os.fspath(self._overrides.get(name, f"{self.folder}/{name}.parquet"))

    def paths(self) -> dict[str, str] | None:
        """Return each table's path, or ``None`` if any table is overridden with a DataFrame."""
        if any(isinstance(table, DataFrame) for table in self._overrides.values()):
            return None
        return {name: self.path(name) for name in ALL_SCHEMAS}

    def replacing(self, **overrides: PathLike | DataFrame) -> Tables:
        return Tables(self.spark, self.folder, {**self._overrides, **overrides})

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, including files of any age."""
        # A table with no files yet has no schema to validate.
        with suppress(SourceUnreachableError):
            self.check(name)
        reader = self.spark.readStream.schema(ALL_SCHEMAS[name])
        # Use a glob pattern so the path can be either a single file or a directory.
        parent, separator, basename = self.path(name).rstrip("/").rpartition("/")
        return reader.options(**file_stream_options(files_per_batch)).parquet(
            f"{parent}{separator}{{{basename}}}"
        )

    def check_reachable(self) -> None:
        if not Location(self.spark, self.folder).exists():
            raise SourceUnreachableError(f"no source folder at {self.folder}")

    def check(self, name: str) -> None:
        """Validate a table's schema. Without this, a missing column would be read as nulls."""
        table = self._overrides.get(name)
        if isinstance(table, DataFrame):
            return check_schema(name, table.schema)
        location = Location(self.spark, self.path(name))
        modified = location.modified() if location.exists() else None
        try:
            actual_schema = _read_cached_schema(self.spark, location.uri, modified)
        except AnalysisException as error:
            raise SourceUnreachableError(
                f"cannot read {name} at {location.uri}"
            ) from error
        check_schema(name, actual_schema)


@lru_cache(maxsize=256)
def _read_cached_schema(
    spark: SparkSession, path: str, modified: datetime | None
) -> StructType:
    """Infer the Parquet schema. This runs a Spark job, so it is cached until the path changes."""
    return spark.read.parquet(path).schema


Source = PathLike | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Convert a job's source, either a directory path or a ``Tables`` instance, to ``Tables``."""
    return source if isinstance(source, Tables) else Tables(spark, source)


def file_stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Return file stream options.

    ``maxFileAge`` is raised because Spark by default skips files a week older than the newest.
    """
    options = {"maxFileAge": "36500d"}
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return options
