"""A replica of the record metadata table, kept up to date with incremental upserts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from duebell.functions.dates import EPOCH, timestamp_literal
from duebell.sources.schemas import SCHEMAS, STRING
from duebell.storage.location import Dispose, PathLike
from duebell.storage.scratch import materialize
from duebell.storage.stored import KeyedTable

LAST_UPDATED_COLUMN = "record_last_updated_gmt"
COPY_SCHEMA = StructType([*SCHEMAS["record_metadata"], StructField("action", STRING)])


class RecordCopy:
    """An incrementally synced replica of ``record_metadata``.

    The ``action`` column holds each row's last operation: ``kept``, ``updated`` or ``inserted``.
    """

    def __init__(
        self, spark: SparkSession, path: PathLike, dispose: Dispose | None = None
    ) -> None:
        self._table = KeyedTable(spark, path, COPY_SCHEMA, ["id"], dispose)

    @property
    def synced_until(self) -> datetime | None:
        """The high-water mark: the latest update time the replica is known to include."""
        watermark = self._table.notes.get("synced_until")
        return watermark and datetime.fromisoformat(watermark)

    def read(self) -> DataFrame:
        return self._table.read()

    def load(self, records_df: DataFrame, synced_until: datetime) -> None:
        """Overwrite the replica with a full snapshot taken at ``synced_until``."""
        snapshot_df = records_df.withColumn("action", F.lit("kept"))
        self._table.replace(snapshot_df, synced_until=synced_until.isoformat())

    def sync(self, records_df: DataFrame, since: datetime | None = None) -> None:
        """Upsert records updated strictly after ``since``, which defaults to the high-water mark.

        A record only replaces a strictly older version, so repeated or overlapping syncs are
        idempotent. The new high-water mark is committed atomically with the upserted rows.
        """
        watermark = self.synced_until
        if watermark is None:
            raise FileNotFoundError("load a full copy before the first sync")
        changed_df = materialize(
            records_df.filter(
                F.col(LAST_UPDATED_COLUMN) > timestamp_literal(since or watermark)
            )
        )
        max_updated_micros = changed_df.agg(
            F.unix_micros(F.max(LAST_UPDATED_COLUMN))
        ).first()[0]
        if max_updated_micros is None:
            return
        stored_updated_at = F.col(f"stored.{LAST_UPDATED_COLUMN}")
        action = F.when(F.col("stored").isNull(), "inserted").otherwise("updated")
        upserts_df = self._table.with_stored(changed_df).filter(
            stored_updated_at.isNull()
            | (stored_updated_at < F.col(LAST_UPDATED_COLUMN))
        )
        synced_until = max(
            watermark, EPOCH + timedelta(microseconds=max_updated_micros)
        ).isoformat()
        self._table.upsert(
            upserts_df.withColumn("action", action), synced_until=synced_until
        )
