"""Audits for missing or duplicate loan and hold notices, which the feeds do not report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebell import codes
from duebell.clock import DEFAULT_RUN, Run
from duebell.functions.dates import record_age_seconds
from duebell.functions.values import first_matching_label, is_true
from duebell.operators import relations
from duebell.operators.filters import (
    SETTLING_TIME,
    filter_overdue_exact,
    filter_present,
    filter_type_code,
)
from duebell.operators.joins import join_item
from duebell.operators.presence import key_presence_flags
from duebell.operators.skew import lookup
from duebell.operators.sorts import queue_sort_key
from duebell.plans.loans import DAILY_SCHEDULE
from duebell.sources.tables import Source, Tables, open_tables


def dropped_loans_audit(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find loans missing from the daily overdue or renewal feed, with the first failed check."""
    tables = open_tables(spark, source)
    checkout = tables["checkout"]
    candidates = filter_overdue_exact(checkout, run, DAILY_SCHEDULE).union(
        checkout.filter(F.col("due_gmt").isNull())
    )
    item_flags = key_presence_flags(
        "item_id",
        is_item=relations.items(tables),
        has_item_metadata=relations.record_ids(tables, codes.ITEM),
        has_barcode=relations.barcode_fields(tables),
        has_link=relations.bib_item_links(tables),
    )
    joined = lookup(
        relations.loans(candidates, run.zone),
        _get_patron_presence(tables),
        "patron_id",
        "left",
    )
    joined = lookup(joined, item_flags, "item_id", "left")
    reason = first_matching_label(
        {
            "no_due_date": F.col("due_gmt").isNull(),
            "no_patron": ~is_true("is_patron"),
            "no_patron_metadata": ~is_true("has_patron_metadata"),
            "no_item": ~is_true("is_item"),
            "no_item_metadata": ~is_true("has_item_metadata"),
            "no_barcode": ~is_true("has_barcode"),
            "no_bib_link": ~is_true("has_link"),
        }
    )
    return filter_present(joined.withColumn("reason", reason), "reason").selectExpr(
        "patron_id AS patron_record_id",
        "item_id AS item_record_id",
        "due_gmt",
        "reason",
    )


def withheld_holds_audit(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find holds on pickup-ready items that get no pickup notice, with the first failed check."""
    tables = open_tables(spark, source)
    holds = relations.holds(tables).withColumnRenamed("record_id", "item_id")
    metadata = filter_type_code(
        tables["record_metadata"], record_type_code=codes.ITEM
    ).selectExpr(
        "id AS item_id",
        "true AS has_item_metadata",
        "record_last_updated_gmt AS changed",
    )
    primary_bib_flags = key_presence_flags(
        "item_id", has_primary_bib=relations.bib_item_links(tables, codes.PRIMARY_BIB)
    )
    joined = join_item(holds, tables, codes.READY_FOR_PICKUP)
    joined = lookup(joined, metadata, "item_id", "left")
    joined = lookup(joined, primary_bib_flags, "item_id", "left")
    joined = lookup(joined, _get_patron_presence(tables), "patron_id", "left")
    reason = first_matching_label(
        {
            "hold_status": ~is_true(F.col("status").isin(*codes.ACTIVE_HOLD)),
            "no_pickup_location": F.col("pickup_location").isNull(),
            "no_patron": ~is_true(F.col("is_patron") & F.col("has_patron_metadata")),
            "no_item_metadata": ~is_true("has_item_metadata"),
            "no_primary_bib": ~is_true("has_primary_bib"),
            "no_update_time": F.col("changed").isNull(),
            "too_recent": record_age_seconds("changed", run.as_of)
            <= SETTLING_TIME.total_seconds(),
        }
    )
    classified = joined.select(
        "hold_id", "patron_id", "item_id", reason.alias("reason")
    )
    return filter_present(classified, "reason")


def duplicate_hold_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Find active holds that duplicate an earlier hold by the same patron on the same bib or item.

    Each duplicate causes an extra pickup notice or inflates a hold queue. ``kept_hold_id``
    identifies the hold to keep.
    """
    active_holds = relations.holds(open_tables(spark, source), codes.ACTIVE_HOLD)
    key_cols = ["patron_id", "record_id"]
    duplicate_keys = active_holds.groupBy(key_cols).count().filter("count > 1")
    candidates = lookup(active_holds, duplicate_keys, key_cols)
    earliest_holds = candidates.groupBy(key_cols).agg(
        F.min(queue_sort_key())["hold_id"].alias("kept_hold_id")
    )
    duplicates = lookup(candidates, earliest_holds, key_cols).filter(
        "hold_id <> kept_hold_id"
    )
    return duplicates.select("hold_id", *key_cols, "kept_hold_id")


def _get_patron_presence(tables: Tables) -> DataFrame:
    return key_presence_flags(
        "patron_id",
        is_patron=relations.patrons(tables),
        has_patron_metadata=relations.record_ids(tables, codes.PATRON),
    )
