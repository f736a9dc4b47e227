"""Ledger of overdue notices that makes reruns idempotent, preventing duplicate counts and sends."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebell.functions.dates import date_literal
from duebell.plans.loans import NOTICE_KEY
from duebell.storage.location import Dispose, PathLike
from duebell.storage.scratch import materialize_with_count
from duebell.storage.stored import KeyedTable

# The feed's schedule bounds the size of ``run_dates``: at most 30 entries for the daily feed.
LEDGER_SCHEMA = (
    "patron_no string, item_no string, due_date string, run_dates array<date>"
)


class NoticeLedger:
    def __init__(
        self, spark: SparkSession, path: PathLike, dispose: Dispose | None = None
    ) -> None:
        # Every run updates all current notices, so change sets are large and are compacted early.
        self._table = KeyedTable(
            spark, path, LEDGER_SCHEMA, NOTICE_KEY, dispose, max_change_sets=4
        )

    def merge(self, feed_df: DataFrame, run_date: date) -> DataFrame:
        """Upsert one run's notices and return those not already recorded for that date.

        The merge is idempotent, and runs may arrive out of order.
        """
        notices_df = feed_df.select(*NOTICE_KEY).distinct()
        run_date_col = date_literal(run_date)
        existing_dates = F.coalesce("stored.run_dates", F.array())
        changes_df, change_count = materialize_with_count(
            self._table.with_stored(notices_df)
            .filter(~F.array_contains(existing_dates, run_date_col))
            .select(
                *NOTICE_KEY,
                F.array_append(existing_dates, run_date_col).alias("run_dates"),
            )
        )
        if change_count:
            self._table.upsert(changes_df)
        return changes_df.select(*NOTICE_KEY)

    def read(self) -> DataFrame:
        """Return each notice with its first run date, last run date and run count."""
        return self._table.read().select(
            *NOTICE_KEY,
            F.array_min("run_dates").alias("first_run"),
            F.array_max("run_dates").alias("last_run"),
            F.size("run_dates").alias("runs"),
        )
