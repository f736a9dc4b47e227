"""Parquet tables that persist job state between runs.

Every write is committed atomically with its metadata (``notes``), such as the ID of the micro-batch
that produced it. This lets a restarted job detect which work is already done.

A ``searched`` table is sorted by its first key column. Looking up a batch's keys then reads only
the Parquet pages in those key ranges, and small writes are compacted without rewriting large ones.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from duebell.storage.location import Dispose, Location, PathLike
from duebell.storage.ranges import KeyRanges
from duebell.storage.versions import VERSION_COLUMN, VersionLog

REMOVED = "removed"

# After this many writes, compact the latest ones, stopping at one over SIZE_RATIO times their size.
MAX_APPENDS = 64
MAX_CHANGE_SETS = 32
SIZE_RATIO = 4
# Keep Parquet pages small, because a page is the smallest unit that a lookup can read.
SMALL_PAGES = {"parquet.page.row.count.limit": "2000"}

Partition = tuple[str, ...]
Schema = StructType | str


class StoredTable:
    """A table that supports full overwrites and appends, keyed on all of its columns.

    It reads as empty before the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        schema: Schema,
        partition_by: Sequence[str] = (),
        dispose: Dispose | None = None,
        searched: bool = False,
    ) -> None:
        self.spark = spark
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self.schema = declared_schema.toNullable()
        self.key = self.schema.names
        self.partition_by = list(partition_by)
        self.searched = searched
        self.versions = VersionLog(spark, path, dispose)

    @property
    def notes(self) -> dict[str, Any]:
        return self.versions.current().notes

    def is_unwritten(self) -> bool:
        return not self.versions.current().folders

    def read(self) -> DataFrame:
        return self._scan(self.versions.current().folders).select(self.schema.names)

    def read_last(self) -> DataFrame:
        """Return the rows of the most recent write."""
        return self._scan(self.versions.current().folders[-1:]).select(
            self.schema.names
        )

    def read_near(self, df: DataFrame) -> DataFrame:
        """Return a superset of the stored rows that match ``df`` on the first key column."""
        return self.read().filter(KeyRanges.covering(df, self.key[0]).hold(self.key[0]))

    def with_stored(self, df: DataFrame) -> DataFrame:
        """Add a ``stored`` struct column with the table's row for the same key, or null if none.

        The table is first filtered to the keys in ``df``, so a small input avoids shuffling it.
        """
        if self.is_unwritten():
            return df.withColumn("stored", F.lit(None).cast(self.schema))
        matched_df = self._by_key(self.read_near(df), df.select(self.key), "left_semi")
        stored_df = matched_df.select(
            *self.key, F.struct(*self.schema.names).alias("stored")
        )
        return self._by_key(df, stored_df, "left")

    def replace(self, df: DataFrame, **metadata: Any) -> None:
        self._write(df.to(self.schema), [], metadata)

    def append(self, df: DataFrame, **metadata: Any) -> None:
        if len(self.versions.current().folders) >= MAX_APPENDS:
            self.compact()
        self._write(df.to(self.schema), self.versions.current().folders, metadata)

    def compact(self) -> None:
        """Compact the latest writes into one, leaving older, much larger writes untouched."""
        folders = self.versions.current().folders
        sizes = [(self.versions.root / folder).size() for folder in folders]
        start = max(len(folders) - 2, 0)
        while start and sizes[start - 1] <= SIZE_RATIO * sum(sizes[start:]):
            start -= 1
        self._write(
            self._newest(folders[start:]) if start else self.read(), folders[:start], {}
        )

    def _newest(self, folders: Sequence[str]) -> DataFrame:
        return self._scan(folders).drop(VERSION_COLUMN)

    def _write(
        self, df: DataFrame, retained_folders: Sequence[str], metadata: dict[str, Any]
    ) -> None:
        if self.partition_by:
            # Rebalance to write few files per partition while still splitting large partitions.
            df = df.hint("rebalance", *self.partition_by)
        elif self.searched:
            df = df.orderBy(self.key)
        table_metadata = {"schema": self.schema.toDDL(), "key": self.key}
        writer = df.write.options(**(SMALL_PAGES if self.searched else {}))
        with self.versions.draft() as version:
            writer.mode("append").partitionBy(self.partition_by).parquet(version.uri)
            self.versions.commit(
                version,
                self._folders_with(version, retained_folders),
                table_metadata | metadata,
            )

    def _folders_with(
        self, version: Location, retained_folders: Sequence[str]
    ) -> list[str]:
        return [*retained_folders, version.name]

    def _scan(self, folders: Sequence[str], *extra_fields: StructField) -> DataFrame:
        root = self.versions.root
        schema = StructType(
            [*self.schema, *extra_fields, StructField(VERSION_COLUMN, LongType())]
        )
        reader = self.spark.read.schema(schema)
        if not folders:
            return reader.parquet().limit(0)
        return reader.option("basePath", root.uri).parquet(
            *[(root / f).uri for f in folders]
        )

    def _by_key(self, df: DataFrame, other: DataFrame, how: str) -> DataFrame:
        aliases = {name: f"other_{name}" for name in self.key}
        condition = F.expr(
            " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
        )
        return df.join(other.withColumnsRenamed(aliases), condition, how).drop(
            *aliases.values()
        )


class PartitionedTable(StoredTable):
    """A table whose partitions can be overwritten or dropped without touching the others.

    A partition is identified by its values as they appear in folder names.
    """

    def partitions(self) -> list[Partition]:
        return sorted(
            {self._partition(folder) for folder in self.versions.current().folders}
        )

    def append(self, df: DataFrame, **metadata: Any) -> None:
        self._write(df.to(self.schema), self.versions.current().folders, metadata)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[Partition]
    ) -> None:
        """Atomically drop ``partitions`` and append ``df``."""
        retained_folders = self._without(self.versions.current().folders, partitions)
        self._write(df.to(self.schema), retained_folders, {})

    def drop_partitions(self, partitions: Collection[Partition]) -> None:
        if partitions:
            retained_folders = self._without(
                self.versions.current().folders, partitions
            )
            with self.versions.draft() as version:
                self.versions.commit(version, retained_folders, {})
        self.versions.tidy()

    def _folders_with(
        self, version: Location, retained_folders: Sequence[str]
    ) -> list[str]:
        leaves = [version]
        for name in self.partition_by:
            leaves = [
                c for f in leaves for c in f.children() if c.name.startswith(f"{name}=")
            ]
        return [
            *retained_folders,
            *(leaf.uri.removeprefix(f"{self.versions.root.uri}/") for leaf in leaves),
        ]

    def _without(
        self, folders: Sequence[str], partitions: Collection[Partition]
    ) -> list[str]:
        excluded = set(partitions)
        return [folder for folder in folders if self._partition(folder) not in excluded]

    @staticmethod
    def _partition(folder: str) -> Partition:
        return tuple(segment.partition("=")[2] for segment in folder.split("/")[1:])


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, using null-safe key equality.

    An upsert writes only the changed rows. Reads apply the change sets to the last full snapshot,
    and the change sets are compacted once there are more than ``max_change_sets`` of them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: PathLike,
        schema: Schema,
        key: Sequence[str],
        dispose: Dispose | None = None,
        max_change_sets: int = MAX_CHANGE_SETS,
    ) -> None:
        super().__init__(spark, path, schema, dispose=dispose, searched=True)
        self.key = list(key)
        self.max_change_sets = max_change_sets

    def read(self) -> DataFrame:
        folders = self.versions.current().folders
        df = self._newest(folders[:1])
        if folders[1:]:
            changes = self._newest(folders[1:])
            df = self._by_key(df, changes.select(self.key), "left_anti").unionByName(
                changes
            )
        return df.filter(F.col(REMOVED).isNull()).select(self.schema.names)

    def upsert(
        self, df: DataFrame, remove: DataFrame | None = None, **metadata: Any
    ) -> None:
        """Upsert ``df`` and delete the keys in ``remove``. Keys must be unique across both."""
        changes = df.to(self.schema)
        if remove is not None:
            tombstones = remove.select(*self.key, F.lit(True).alias(REMOVED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        folders = self.versions.current().folders
        self._write(changes, folders, metadata)
        if len(folders) > self.max_change_sets:
            self.compact()

    def _newest(self, folders: Sequence[str]) -> DataFrame:
        """Return the latest row or tombstone for each key in ``folders``."""
        df = self._scan(folders, StructField(REMOVED, BooleanType()))
        if len(folders) <= 1:
            return df.drop(VERSION_COLUMN)
        values = F.struct(
            *[name for name in df.columns if name not in (*self.key, VERSION_COLUMN)]
        )
        latest_df = df.groupBy(self.key).agg(
            F.max_by(values, VERSION_COLUMN).alias("newest")
        )
        return latest_df.select(*self.key, "newest.*")


def overwrite_table(
    df: DataFrame, path: PathLike, dispose: Dispose | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the stored rows."""
    table = StoredTable(df.sparkSession, path, df.schema, dispose=dispose)
    table.replace(df)
    return table.read()


def load(spark: SparkSession, path: PathLike) -> DataFrame:
    """Read the current rows of any stored table."""
    metadata = VersionLog(spark, path).current().notes
    if "schema" not in metadata:
        raise FileNotFoundError(f"no complete table at {path}")
    table = StoredTable(spark, path, metadata["schema"])
    if metadata["key"] != table.key:
        table = KeyedTable(spark, path, table.schema, metadata["key"])
    return table.read()
