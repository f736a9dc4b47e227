"""Forecast how long each waiting hold will take to reach the pickup shelf, for use in notices.

Items fill holds in queue order as they are returned, and again after each subsequent loan. Only
the loan duration is estimated from the data.

The forecast is computed in closed form rather than by simulation. Time is divided into loan cycles
(``lap`` in column names), and each available item fills one hold per cycle. A queue's throughput is
therefore constant between the cycles in which more items become available, so each hold's wait
can be calculated directly from its queue position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebell import codes
from duebell.clock import DEFAULT_RUN, Run
from duebell.functions.dates import days_between, local_date
from duebell.functions.values import null_to_zero
from duebell.operators import relations
from duebell.operators.skew import lookup
from duebell.plans.loans import LAST_NOTICE_DAYS
from duebell.reports.holds import hold_queue_positions
from duebell.session import run_concurrently
from duebell.sources.tables import Source, Tables, open_tables
from duebell.storage.scratch import materialize

DEFAULT_LOAN_DAYS = 21


def hold_wait_forecast(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    transit_days: int = 2,
    overdue_return_days: int = 7,
) -> DataFrame:
    """Forecast ``wait_days`` for each waiting hold, or null if no item is expected back.

    ``copies`` is the number of items serving the hold's queue. Queues are forecast independently,
    so the wait is underestimated when an item also has item-level holds or belongs to another bib.
    """
    tables = open_tables(spark, source)
    loan_days = median_loan_days(tables, run)
    queue, phases = run_concurrently(
        spark,
        lambda build: build(),
        [
            lambda: hold_queue_positions(spark, tables),
            lambda: _build_queue_phases(
                _forecast_copy_supply(tables, run, loan_days, overdue_return_days),
                loan_days,
            ),
        ],
    )
    phase_offset = F.col("queue_position") - 1 - F.col("served_before")
    in_phase = (phase_offset >= 0) & F.coalesce(
        phase_offset < F.col("serves"), F.lit(True)
    )
    cycle = F.col("first_lap") + F.call_function("div", phase_offset, "per_lap")
    day_in_cycle = F.filter(
        "days", lambda entry: entry["served"] > phase_offset % F.col("per_lap")
    )[0]["day"]
    return (
        lookup(queue, phases, "record_id", "left")
        .filter(F.col("copies").isNull() | in_phase)
        .select(
            "hold_id",
            "record_id",
            "queue_position",
            null_to_zero("copies").alias("copies"),
            (cycle * loan_days + day_in_cycle + transit_days).alias("wait_days"),
        )
    )


def median_loan_days(tables: Tables, run: Run) -> int:
    """Return the median number of days from checkout to due date, including renewals."""
    loans = relations.loans(tables["checkout"], run.zone)
    days = F.datediff("due_day", local_date("checkout_gmt", run.zone)).alias("days")
    histogram = loans.groupBy(days).count().filter("days > 0")
    median = histogram.agg(F.percentile("days", 0.5, F.col("count"))).first()[0]
    return DEFAULT_LOAN_DAYS if median is None else int(median)


def _forecast_copy_supply(
    tables: Tables, run: Run, loan_days: int, overdue_return_days: int
) -> DataFrame:
    """Count the items of each ``record_id`` that become available in ``free_in`` days."""
    loans = relations.loans(tables["checkout"], run.zone)
    loaned_items = loans.groupBy("item_id").agg(
        F.coalesce(days_between(run.day, F.max("due_day")), F.lit(-loan_days)).alias(
            "late"
        )
    )
    days_overdue = F.col("late")
    status = F.col("item_status_code")
    days_until_available = (
        # An item that is still checked out after the last notice is not expected back.
        F.when(days_overdue > LAST_NOTICE_DAYS, None)
        .when(days_overdue > 0, overdue_return_days)
        .when(days_overdue <= 0, -days_overdue)
        .when(status.isin(codes.IN_NORMAL_USE, codes.IN_TRANSIT), 0)
        .when(status.isin(*codes.READY_FOR_PICKUP), loan_days)
    )
    items = relations.items(tables).join(loaned_items, "item_id", "left")
    availability = items.select(
        "item_id", days_until_available.alias("free_in")
    ).dropna()

    held_records = relations.waiting_holds(tables).select("record_id").distinct()
    record_items = (
        lookup(
            relations.bib_item_links(tables).toDF("record_id", "item_id"),
            held_records,
            "record_id",
        )
        .unionByName(held_records.withColumn("item_id", F.col("record_id")))
        .distinct()
    )
    return materialize(
        lookup(record_items, availability, "item_id")
        .groupBy("record_id", "free_in")
        .count()
    )


def _build_queue_phases(supply: DataFrame, loan_days: int) -> DataFrame:
    """Build one row (a phase) per record and loan cycle in which more items become available.

    The number of phases is bounded by the date range. From cycle ``first_lap`` on, the queue
    advances by ``per_lap`` holds per cycle until the phase's capacity, ``serves``, is used up; the
    last phase is unbounded. ``days`` lists the days of a cycle on which items become available,
    each with the cumulative number of holds filled in that cycle.
    """
    supply_by_cycle = supply.withColumn("lap", F.expr(f"free_in div {loan_days}"))
    phase_starts = supply_by_cycle.selectExpr(
        "record_id", "lap AS first_lap"
    ).distinct()
    phase_keys = ["record_id", "first_lap"]
    record_window = Window.partitionBy("record_id")
    ordered_window = record_window.orderBy("first_lap")
    num_cycles = F.lead("first_lap").over(ordered_window) - F.col("first_lap")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    return materialize(
        lookup(phase_starts, supply_by_cycle, "record_id")
        .filter("lap <= first_lap")
        .groupBy(*phase_keys, (F.col("free_in") % loan_days).alias("day"))
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "served", F.sum("count").over(Window.partitionBy(phase_keys).orderBy("day"))
        )
        .groupBy(phase_keys)
        .agg(
            F.sum("count").alias("per_lap"),
            F.sort_array(F.collect_list(F.struct("day", "served"))).alias("days"),
        )
        .withColumn("serves", num_cycles * F.col("per_lap"))
        .withColumn(
            "served_before", null_to_zero(F.sum("serves").over(preceding_window))
        )
        .withColumn("copies", F.max("per_lap").over(record_window))
    )
