"""Streaming jobs over hold requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebell import codes
from duebell.clock import DEFAULT_RUN, Run, resolve_run
from duebell.functions.dates import local_date
from duebell.operators import relations
from duebell.operators.filters import filter_present
from duebell.plans.holds import READY_FIELDS, READY_TABLES, holds_ready
from duebell.sources.tables import Source, open_tables
from duebell.storage.location import PathLike
from duebell.streaming.narrowing import narrowed
from duebell.streaming.runtime import (
    StreamJob,
    StreamOptions,
    add_counts_idempotent,
    append_idempotent,
    compared,
)

NOTICE_SCHEMA = ", ".join(f"{name} string" for name in READY_FIELDS)
DAILY_KEY_COLUMNS = ["placed_day", "pickup_location"]
DAILY_SCHEMA = "placed_day date, pickup_location string, holds bigint, patrons bigint"
COUNTED_PATRONS_SCHEMA = "placed_day date, pickup_location string, patron_id bigint"


def stream_ready_holds(
    spark: SparkSession,
    source: Source,
    output: PathLike | None = None,
    run: Run | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append the pickup notices for each incoming hold to a stored table, and return that table."""
    tables, run = open_tables(spark, source), resolve_run(output, run)
    job = StreamJob(
        spark, "ready_holds", output, options, as_of=run.as_of, zone=run.zone
    )
    notices_table = job.table("notices", NOTICE_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_tables = tables.replacing(hold_request=batch)
        holds = relations.holds(batch_tables).withColumnRenamed("record_id", "item_id")
        with narrowed(
            batch_tables, set(READY_TABLES) - {"hold_request"}, holds
        ) as pruned_tables:
            append_idempotent(
                notices_table, holds_ready(spark, pruned_tables, run), batch_id
            )

    job.drain(job.arriving(tables, "hold_request"), process_batch)
    return notices_table.read()


def stream_hold_counts(
    spark: SparkSession,
    source: Source,
    output: PathLike | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain hold counts per title and copy in a stored table, and return that table.

    The running totals live in Spark's state store, one small row per record. Each batch upserts
    the totals that changed, so replaying a batch is idempotent.
    """
    job = StreamJob(spark, "hold_counts", output, options)
    holds = job.arriving(source, "hold_request")
    totals = (
        filter_present(holds, "record_id")
        .groupBy("record_id")
        .agg(
            F.count("*").alias("holds"),
            F.count_if(F.col("status") == codes.WAITING).alias("waiting_holds"),
            F.max("placed_gmt").alias("last_placed"),
        )
    )
    counts_table = job.keyed_table("counts", totals.schema, ["record_id"])
    job.drain(totals, lambda updates, _: counts_table.upsert(updates), "update")
    return counts_table.read()


def stream_daily_holds_by_location(
    spark: SparkSession,
    source: Source,
    output: PathLike | None = None,
    run: Run = DEFAULT_RUN,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Count holds and distinct patrons per day and pickup location, including late-arriving holds."""
    job = StreamJob(spark, "daily_holds_by_location", output, options, zone=run.zone)
    daily_table = job.keyed_table("daily", DAILY_SCHEMA, DAILY_KEY_COLUMNS)
    seen_patrons_table = job.table(
        "counted_patrons", COUNTED_PATRONS_SCHEMA, searched=True
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with compared(
            batch.groupBy(*DAILY_KEY_COLUMNS, "patron_id").count(), seen_patrons_table
        ) as patron_counts:
            is_new_patron = F.expr("stored IS NULL AND patron_id IS NOT NULL")
            increments = patron_counts.groupBy(DAILY_KEY_COLUMNS).agg(
                F.sum("count").alias("holds"),
                F.count_if(is_new_patron).alias("patrons"),
            )
            add_counts_idempotent(
                daily_table, increments, ["holds", "patrons"], batch_id
            )
            append_idempotent(
                seen_patrons_table, patron_counts.filter(is_new_patron), batch_id
            )

    holds = job.arriving(source, "hold_request")
    dated_holds = filter_present(holds, "placed_gmt").select(
        local_date("placed_gmt", run.zone).alias("placed_day"),
        F.col("pickup_location_code").alias("pickup_location"),
        F.col("patron_record_id").alias("patron_id"),
    )
    job.drain(dated_holds, process_batch)
    return daily_table.read()
