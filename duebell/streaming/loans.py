"""Streaming jobs over loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebell.clock import Run, resolve_run
from duebell.functions.dates import days_between
from duebell.operators import relations
from duebell.operators.filters import filter_overdue_exact
from duebell.plans.loans import (
    DAILY_SCHEDULE,
    HOLD_COUNTS,
    LOAN_FIELD_TYPES,
    LOAN_KEY,
    LOAN_TABLES,
    SCHEDULES,
    overdue_recent,
)
from duebell.sources.schemas import SCHEMAS
from duebell.sources.tables import Source, open_tables
from duebell.storage.location import PathLike
from duebell.streaming.narrowing import narrowed
from duebell.streaming.runtime import (
    StreamJob,
    StreamOptions,
    add_counts_idempotent,
    append_idempotent,
    append_unseen,
)


def stream_overdue_feed(
    spark: SparkSession,
    source: Source,
    output: PathLike | None = None,
    run: Run | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain the overdue feed for one run date in a stored table, and return that table.

    The feed's hold counts are additive over loans, so a batch only increments the affected rows.
    """
    tables, run = open_tables(spark, source), resolve_run(output, run)
    job = StreamJob(
        spark, "overdue_feed", output, options, run_date=run.day, zone=run.zone
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in LOAN_FIELD_TYPES.items()
    )
    feed_table = job.keyed_table("feed", schema, LOAN_KEY)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        overdue_loans = filter_overdue_exact(batch, run, SCHEDULES["overdue_recent"])
        static_table_names = set(LOAN_TABLES) - {"checkout"}
        with narrowed(
            tables, static_table_names, relations.loans(overdue_loans, run.zone)
        ) as pruned_tables:
            notices = overdue_recent(
                spark, pruned_tables.replacing(checkout=overdue_loans), run
            )
            add_counts_idempotent(feed_table, notices, HOLD_COUNTS, batch_id)

    job.drain(job.arriving(tables, "checkout"), process_batch)
    return feed_table.read()


def stream_loan_notices_once(
    spark: SparkSession,
    source: Source,
    output: PathLike | None = None,
    run: Run | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Emit a run date's overdue and renewal notices, deduplicated across micro-batches.

    Rows missing a patron, copy or due time go to the ``quarantine`` table. Returns all notices.
    """
    run = resolve_run(output, run)
    job = StreamJob(
        spark, "loan_notices_once", output, options, run_date=run.day, zone=run.zone
    )
    schema = (
        "patron_id bigint, item_id bigint, due_day date, days_late int, kind string"
    )
    notices_table = job.table("notices", schema, searched=True)
    quarantine_table = job.table("quarantine", SCHEMAS["checkout"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        is_incomplete = (
            "patron_record_id IS NULL OR item_record_id IS NULL OR due_gmt IS NULL"
        )
        append_idempotent(quarantine_table, batch.filter(is_incomplete), batch_id)
        notices = (
            relations.distinct_loans(
                filter_overdue_exact(batch, run, DAILY_SCHEDULE), run.zone
            )
            .withColumn("days_late", days_between(run.day, "due_day"))
            .withColumn(
                "kind", F.when(F.col("days_late") > 0, "overdue").otherwise("renew")
            )
        )
        append_unseen(notices_table, notices, batch_id)

    checkout = job.arriving(source, "checkout")
    job.drain(checkout, process_batch)
    return notices_table.read()
