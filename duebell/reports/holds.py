"""Reports on holds: shelves, queues and demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebell import codes
from duebell.clock import DEFAULT_RUN, Run
from duebell.functions.dates import days_between, local_date
from duebell.functions.values import null_to_zero
from duebell.operators import joins, relations
from duebell.operators.aggregates import get_display_titles
from duebell.operators.allocation import allocate
from duebell.operators.filters import filter_present
from duebell.operators.overlaps import union_sizes
from duebell.operators.skew import top_n_per_group, lookup, rank_within
from duebell.operators.sorts import queue_order, queue_sort_key
from duebell.sources.tables import Source, Tables, open_tables
from duebell.storage.scratch import materialize


def pickup_shelf_load(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    stale_after_days: int = 7,
) -> DataFrame:
    """Summarize hold shelf counts and wait times for each pickup location."""
    tables = open_tables(spark, source)
    holds = relations.holds(tables, codes.ACTIVE_HOLD).withColumnRenamed(
        "record_id", "item_id"
    )
    shelf_holds = joins.join_item(holds, tables, codes.READY_FOR_PICKUP)
    shelf_holds = joins.join_record_num(
        shelf_holds, tables, codes.ITEM, with_last_update=True, how="left"
    )
    days_on_shelf = days_between(
        run.day, local_date("record_last_updated_gmt", run.zone)
    )

    # Count distinct copies and patrons in one pass and aggregate to a histogram of wait days.
    # This gives an exact median without collecting all of a branch's rows.
    stack_expr = "stack(2, true, item_id, waited, false, patron_id, NULL) AS (is_copy, member, wait)"
    histogram = (
        shelf_holds.withColumn("waited", days_on_shelf)
        .selectExpr("pickup_location", stack_expr)
        .groupBy("pickup_location", "is_copy", "member", "wait")
        .count()
        .groupBy("pickup_location", "is_copy", "wait")
        .agg(F.sum("count").alias("holds"), F.count("member").alias("members"))
    )
    is_copy = F.col("is_copy")
    wait_days = F.col("wait")
    frequency = F.col("members")
    return histogram.groupBy("pickup_location").agg(
        F.sum(F.when(is_copy, F.col("holds"))).alias("holds"),
        F.sum(F.when(is_copy, frequency)).alias("copies"),
        F.sum(F.when(~is_copy, frequency)).alias("patrons"),
        null_to_zero(F.sum(F.when(wait_days > stale_after_days, frequency))).alias(
            "stale_copies"
        ),
        F.percentile(wait_days, 0.5, frequency).alias("median_wait_days"),
        F.max(wait_days).alias("max_wait_days"),
    )


def expired_pickups(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN, pickup_days: int = 7
) -> DataFrame:
    """Return copies shelved for more than ``pickup_days``, with their uncollected and next holds.

    The uncollected hold is the first ready hold on the copy, falling back to the first waiting
    one. The next hold is the first waiting hold by another patron on the copy or its titles.
    Only the first two patrons in a queue can qualify, so copies are never joined to full queues.
    """
    tables = open_tables(spark, source)
    shelf_items = relations.items(tables, codes.READY_FOR_PICKUP)
    days_on_shelf = days_between(
        run.day, local_date("record_last_updated_gmt", run.zone)
    )
    expired = materialize(
        joins.join_record_num(shelf_items, tables, codes.ITEM, with_last_update=True)
        .select("item_id", days_on_shelf.alias("days_on_shelf"))
        .filter(F.col("days_on_shelf") > pickup_days)
    )
    queue_entry = F.struct(
        queue_sort_key().alias("turn"), "patron_id", "pickup_location"
    ).alias("claim")
    active_holds = relations.holds(tables, codes.ACTIVE_HOLD).withColumnRenamed(
        "record_id", "item_id"
    )
    first_hold = F.min(F.struct(F.col("status") == codes.WAITING, queue_entry))[
        "claim"
    ].alias("uncollected")
    uncollected = (
        lookup(active_holds, expired, "item_id").groupBy("item_id").agg(first_hold)
    )
    copies = materialize(expired.join(uncollected, "item_id", "left"))

    waiting_holds = filter_present(
        relations.waiting_holds(tables), "record_id", "patron_id"
    )
    per_patron = waiting_holds.groupBy("record_id", "patron_id").agg(
        F.min(queue_entry).alias("claim")
    )
    first_two_patrons = top_n_per_group(
        per_patron, "record_id", [F.col("claim")], 2, "place"
    )
    titles = joins.join_all_bibs(copies, tables).withColumnRenamed(
        "bib_id", "record_id"
    )
    records = titles.unionByName(copies.withColumn("record_id", F.col("item_id")))
    next_holds = (
        lookup(records, first_two_patrons, "record_id")
        .filter("NOT patron_id <=> uncollected.patron_id")
        .groupBy("item_id")
        .agg(F.min("claim").alias("next"))
    )
    return copies.join(next_holds, "item_id", "left").selectExpr(
        "item_id",
        "days_on_shelf",
        "uncollected.turn.hold_id",
        "uncollected.patron_id",
        "uncollected.pickup_location",
        "next.turn.hold_id AS next_hold_id",
        "next.patron_id AS next_patron_id",
        "next.pickup_location AS next_pickup_location",
    )


def filled_hold_waits(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Summarize wait days for filled holds by pickup location and month shelved.

    Holds missing either timestamp, or shelved before they were placed, count as ``unmeasured``.
    Exact percentiles are computed from a histogram to avoid collecting all of a branch's rows.
    """
    placed_date = local_date("placed_gmt", run.zone)
    shelved_date = local_date("shelved_gmt", run.zone)
    days_to_shelf = F.when(
        F.col("placed_gmt") <= F.col("shelved_gmt"),
        F.datediff(shelved_date, placed_date),
    )
    grouped = open_tables(spark, source)["filled_hold"].groupBy(
        F.col("pickup_location_code").alias("pickup_location"),
        F.trunc(shelved_date, "month").alias("month"),
        days_to_shelf.alias("wait"),
    )
    wait_days = F.col("wait")
    frequency = F.col("count")
    return (
        grouped.count()
        .groupBy("pickup_location", "month")
        .agg(
            F.sum(frequency).alias("holds"),
            null_to_zero(F.sum(F.when(wait_days.isNull(), frequency))).alias(
                "unmeasured"
            ),
            F.percentile(wait_days, 0.5, frequency).alias("median_wait_days"),
            F.percentile(wait_days, 0.75, frequency).alias("p75_wait_days"),
            F.max(wait_days).alias("max_wait_days"),
        )
    )


def hold_queue_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each waiting hold's position in its title or copy queue, and the queue length."""
    waiting_holds = filter_present(
        relations.waiting_holds(open_tables(spark, source)), "record_id"
    )
    holds = waiting_holds.select("hold_id", "record_id", "patron_id", "placed_gmt")
    ranked = rank_within(
        holds, "record_id", queue_order(), "queue_position", "queue_length"
    )
    return ranked.drop("placed_gmt")


def high_demand_titles(
    spark: SparkSession, source: Source, holds_per_copy: int = 3
) -> DataFrame:
    """Return titles that exceed the ``holds_per_copy`` threshold, as purchase candidates."""
    tables = open_tables(spark, source)
    copies = joins.join_item(relations.distinct_bib_item_links(tables), tables)
    copies = joins.join_item_holds(copies, tables)
    copy_totals = copies.groupBy("bib_id").agg(
        F.count("*").alias("copies"), F.sum("holds_on_item").alias("item_holds")
    )
    demand = (
        joins.join_bib_holds(relations.record_ids(tables, codes.BIB), tables)
        .join(copy_totals, "bib_id", "left")
        .select(
            "bib_id",
            null_to_zero("copies").alias("copies"),
            F.col("holds_on_bib").alias("bib_holds"),
            null_to_zero("item_holds").alias("item_holds"),
        )
    )
    total_holds = F.col("bib_holds") + F.col("item_holds")
    return _with_title(
        demand.filter(total_holds > holds_per_copy * F.col("copies")), tables
    ).select(
        "bib_id",
        "title",
        "copies",
        "bib_holds",
        "item_holds",
        F.try_divide(total_holds, "copies").alias("holds_per_copy"),
    )


def top_titles_by_location(
    spark: SparkSession, source: Source, places: int = 10
) -> DataFrame:
    """Return the top ``places`` titles per pickup location, ranked by distinct patrons with holds.

    A hold on a copy counts toward the copy's primary titles.
    """
    tables = open_tables(spark, source)
    bibs = relations.record_ids(tables, codes.BIB).selectExpr(
        "bib_id", "bib_id AS record_id"
    )
    links = relations.distinct_bib_item_links(tables, codes.PRIMARY_BIB).toDF(
        "bib_id", "record_id"
    )
    record_to_bib = bibs.unionByName(
        links.join(bibs.select("record_id"), "record_id", "left_anti")
    )
    holds = filter_present(relations.holds(tables), "patron_id", "pickup_location")
    demand = union_sizes(
        holds, record_to_bib, ["pickup_location"], "patron_id", "patrons"
    )
    order = [F.desc("patrons"), F.asc("bib_id")]
    top_titles = top_n_per_group(demand, "pickup_location", order, places, "place")
    return _with_title(top_titles, tables).select(
        "pickup_location", "place", "bib_id", "title", "patrons"
    )


def allocate_copies_to_holds(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate available copies to waiting title holds in FIFO order.

    ``item_id`` is null only if every available copy of the title was allocated to an earlier hold.
    """
    tables = open_tables(spark, source)
    waiting_holds = relations.waiting_holds(tables).withColumnRenamed(
        "record_id", "bib_id"
    )
    bib_holds = lookup(waiting_holds, relations.record_ids(tables, codes.BIB), "bib_id")
    checked_out = tables["checkout"].selectExpr("item_record_id AS item_id").distinct()
    available = relations.items(tables, [codes.IN_NORMAL_USE]).join(
        checked_out, "item_id", "left_anti"
    )
    return allocate(
        bib_holds,
        lookup(relations.distinct_bib_item_links(tables), available, "item_id"),
    )


def _with_title(df: DataFrame, tables: Tables) -> DataFrame:
    """Add display titles, looking up only the bib records present in ``df``."""
    materialized = materialize(df)
    return lookup(
        materialized,
        get_display_titles(tables, materialized.select("bib_id")),
        "bib_id",
        "left",
    )
