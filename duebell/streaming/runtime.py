"""Shared runtime for writing streams to stored tables with exactly-once semantics.

Rows may arrive arbitrarily late and must still be counted, so state can never be evicted by a
watermark. Jobs that need row-level state therefore keep it in stored tables instead of Spark's
state store. Joins with those tables are batch joins, in which Spark can split skewed keys, and
they read only the key ranges that cover the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebell.sources.tables import Source, open_tables
from duebell.storage.location import Dispose, Location, PathLike
from duebell.storage.scratch import new_scratch_path, temporary_table
from duebell.storage.stored import KeyedTable, PartitionedTable, Schema, StoredTable


@dataclass(frozen=True)
class StreamOptions:
    """Options for a streaming job. By default, a job processes all available data and returns.

    With a trigger interval in ``every``, such as ``"1 minute"``, it runs until its query is stopped.
    ``dispose`` is a cleanup callback for obsolete folders written by earlier calls.
    """

    files_per_batch: int | None = None
    every: str | None = None
    dispose: Dispose | None = None


class StreamJob:
    """Manages a streaming job's output folder, which contains its checkpoint and tables.

    The folder is tied to the job's ``name`` and ``job_params``, because resuming with a different
    run date or time zone would mix rows selected by different criteria.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        output: PathLike | None,
        options: StreamOptions,
        **job_params: object,
    ) -> None:
        self.spark, self.options = spark, options
        self.folder = Location(spark, new_scratch_path(spark, output))
        metadata_file = self.folder / "job.json"
        expected = {
            "job": name,
            **{key: str(value) for key, value in job_params.items()},
        }
        if not metadata_file.exists():
            metadata_file.write_json(expected)
        elif (actual := metadata_file.read_json()) != expected:
            raise ValueError(
                f"{self.folder.uri} holds the state of {actual}, not of {expected}"
            )

    def arriving(self, source: Source, table: str) -> DataFrame:
        return open_tables(self.spark, source).stream(
            table, self.options.files_per_batch
        )

    def table(self, name: str, schema: Schema, searched: bool = False) -> StoredTable:
        path = (self.folder / name).uri
        return StoredTable(self.spark, path, schema, (), self.options.dispose, searched)

    def partitioned_table(
        self, name: str, schema: Schema, partition_by: Sequence[str]
    ) -> PartitionedTable:
        path = (self.folder / name).uri
        return PartitionedTable(
            self.spark, path, schema, partition_by, self.options.dispose
        )

    def keyed_table(self, name: str, schema: Schema, key: Sequence[str]) -> KeyedTable:
        return KeyedTable(
            self.spark, (self.folder / name).uri, schema, key, self.options.dispose
        )

    def drain(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its ID, resuming from the checkpoint."""
        interval = self.options.every
        query = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", (self.folder / "checkpoint").uri)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def append_idempotent(table: StoredTable, rows: DataFrame, batch_id: int) -> None:
    """Append a micro-batch's rows, skipping a replayed batch that the table has already committed.

    When one table's rows depend on another's previous contents, write the dependent table first.
    """
    if _is_new_batch(table, batch_id):
        table.append(rows, batch_id=batch_id)


def append_unseen(table: StoredTable, rows: DataFrame, batch_id: int) -> None:
    """Like ``append_idempotent``, but deduplicate rows within the batch and against the table."""
    if _is_new_batch(table, batch_id):
        with compared(rows.select(table.schema.names).distinct(), table) as candidates:
            table.append(candidates.filter("stored IS NULL"), batch_id=batch_id)


def add_counts_idempotent(
    table: KeyedTable, rows: DataFrame, count_columns: Sequence[str], batch_id: int
) -> None:
    """Add a micro-batch's ``count_columns`` to the stored totals by key, unless already committed.

    A total is null only if both the stored and the incoming value are null.
    """
    if _is_new_batch(table, batch_id):
        totals = {
            n: F.expr(f"coalesce({n} + stored.{n}, {n}, stored.{n})")
            for n in count_columns
        }
        with compared(rows, table) as increments:
            table.upsert(increments.withColumns(totals), batch_id=batch_id)


@contextmanager
def compared(rows: DataFrame, table: StoredTable) -> Iterator[DataFrame]:
    """Yield a batch's rows with the matching row of ``table``, or null, in a ``stored`` column.

    The rows are materialized first, so Spark knows they are small and avoids shuffling the table.
    """
    with (
        nullcontext(rows) if table.is_unwritten() else temporary_table(rows)
    ) as materialized_df:
        yield table.with_stored(materialized_df)


def _is_new_batch(table: StoredTable, batch_id: int) -> bool:
    return batch_id > table.notes.get("batch_id", -1)
