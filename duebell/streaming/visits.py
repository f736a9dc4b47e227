"""Sessionize a stream of loans into visits, so that one message covers items borrowed together.

Loans are first pre-aggregated into time slots the size of the session gap. A slot never spans two
visits, and a patron has at most one slot per half hour of history. This bounds the sessionization
work per patron, even for a skewed key such as an institution with a third of all loans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebell.operators.filters import filter_present
from duebell.operators.skew import lookup
from duebell.sources.tables import Source
from duebell.storage.location import PathLike
from duebell.storage.scratch import temporary_table
from duebell.streaming.runtime import StreamJob, StreamOptions, append_idempotent

SESSION_GAP_SECONDS = 30 * 60

VISIT_KEY = ["patron_id", "first_checkout"]
VISIT_SCHEMA = (
    "patron_id bigint, first_checkout timestamp, last_checkout timestamp, copies bigint, "
    "earliest_due timestamp"
)
SLOT_KEY = ["patron_id", "slot"]
BORROWED_SCHEMA = (
    "patron_id bigint, slot bigint, item_id bigint, opened timestamp, closed timestamp, "
    "due timestamp, batch_id bigint"
)


def stream_checkout_visits(
    spark: SparkSession,
    source: Source,
    output: PathLike | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert patron visits into a stored table and return it. A gap over 30 minutes ends a visit.

    A late-arriving loan may extend a visit or merge two. Each batch rewrites only affected visits.
    """
    job = StreamJob(spark, "checkout_visits", output, options)
    borrowed_table = job.table("borrowed", BORROWED_SCHEMA, searched=True)
    visits_table = job.keyed_table("visits", VISIT_SCHEMA, VISIT_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_idempotent(
            borrowed_table,
            _aggregate_by_slot(batch_df).withColumn("batch_id", F.lit(batch_id)),
            batch_id,
        )
        patrons_df = batch_df.selectExpr("patron_record_id AS patron_id").distinct()
        with (
            temporary_table(
                lookup(borrowed_table.read_near(patrons_df), patrons_df, "patron_id")
            ) as history_df,
            temporary_table(_affected_visit_slots(history_df, batch_id)) as slots_df,
        ):
            updates_df = _aggregate_visits(lookup(history_df, slots_df, SLOT_KEY))
            visits_table.upsert(
                updates_df,
                remove=_superseded_visits(visits_table.read_near(slots_df), slots_df),
            )

    checkout_df = job.arriving(source, "checkout")
    job.drain(
        filter_present(checkout_df, "patron_record_id", "checkout_gmt"), process_batch
    )
    return visits_table.read()


def _time_slot(timestamp_col: str) -> Column:
    return F.floor(F.unix_seconds(timestamp_col) / SESSION_GAP_SECONDS).alias("slot")


def _aggregate_by_slot(checkout_df: DataFrame) -> DataFrame:
    return checkout_df.groupBy(
        F.col("patron_record_id").alias("patron_id"),
        _time_slot("checkout_gmt"),
        F.col("item_record_id").alias("item_id"),
    ).agg(
        F.min("checkout_gmt").alias("opened"),
        F.max("checkout_gmt").alias("closed"),
        F.min("due_gmt").alias("due"),
    )


def _affected_visit_slots(borrowed_df: DataFrame, batch_id: int) -> DataFrame:
    """Return all slots of the visits with a loan in this batch, each with its visit's start time."""
    patron_window = Window.partitionBy("patron_id").orderBy("slot")
    gap_micros = F.unix_micros("opened") - F.unix_micros(
        F.lag("closed").over(patron_window)
    )
    is_visit_start = gap_micros.isNull() | (
        gap_micros > SESSION_GAP_SECONDS * 1_000_000
    )
    return (
        borrowed_df.groupBy(SLOT_KEY)
        .agg(
            F.min("opened").alias("opened"),
            F.max("closed").alias("closed"),
            F.bool_or(F.col("batch_id") == batch_id).alias("is_new"),
        )
        .withColumn("start", F.when(is_visit_start, F.col("opened")))
        .withColumn("first_checkout", F.max("start").over(patron_window))
        .withColumn("touched", F.bool_or("is_new").over(Window.partitionBy(VISIT_KEY)))
        .filter("touched")
        .select(*SLOT_KEY, "first_checkout")
    )


def _aggregate_visits(borrowed_df: DataFrame) -> DataFrame:
    return borrowed_df.groupBy(VISIT_KEY).agg(
        F.max("closed").alias("last_checkout"),
        F.count_distinct("item_id").alias("copies"),
        F.min("due").alias("earliest_due"),
    )


def _superseded_visits(visits_df: DataFrame, slots_df: DataFrame) -> DataFrame:
    """Return the stored visits whose start time now falls within a visit that began earlier."""
    stored_starts_df = visits_df.select(*VISIT_KEY, _time_slot("first_checkout"))
    new_starts_df = slots_df.withColumnRenamed("first_checkout", "new_start")
    return stored_starts_df.join(new_starts_df, SLOT_KEY).filter(
        "new_start < first_checkout"
    )
