"""Overdue and renewal notice feeds. The four feeds differ only in their due date filter."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebell import codes
from duebell.clock import DEFAULT_RUN, Run
from duebell.functions.dates import days_between, format_date
from duebell.functions.text import record_key, trim_title
from duebell.functions.values import null_to_zero, round_money
from duebell.operators import joins, relations
from duebell.operators.aggregates import count_holds_once, group_loans
from duebell.operators.catalogue import (
    MULTIPLICITY_COLUMN,
    item_barcode_counts,
    distinct_join_keys,
    bib_title_counts,
)
from duebell.operators.filters import (
    filter_due_on_days,
    filter_due_in,
    filter_overdue_exact,
    filter_overdue_range,
)
from duebell.operators.skew import lookup
from duebell.sources.tables import Source, Tables, open_tables

# Loan notice schema, in output file order
LOAN_FIELD_TYPES = {
    "patron_no": "string",
    "item_barcode": "string",
    "title": "string",
    "due_date": "string",
    "item_no": "string",
    "money_owed": "decimal(27,2)",
    "loan_rule": "int",
    "item_holds": "bigint",
    "bib_holds": "bigint",
    "renewals": "int",
    "bib_no": "string",
}
LOAN_FIELDS = tuple(LOAN_FIELD_TYPES)
HOLD_COUNTS = ("item_holds", "bib_holds")
LOAN_KEY = tuple(name for name in LOAN_FIELDS if name not in HOLD_COUNTS)

# Business key of a notice, regardless of how many titles and barcodes its item has
NOTICE_KEY = ("patron_no", "item_no", "due_date")

LOAN_TABLES = (
    "checkout",
    "patron_record",
    "record_metadata",
    "item_record",
    "varfield",
    "bib_record_item_record_link",
    "subfield",
    "hold_request",
)

# A loan produces a notice only if all of these joins match and its item has a link and a barcode.
REQUIRED_LOAN_STEPS: dict[str, joins.Step] = {
    "patron": joins.join_patron,
    "patron_number": partial(joins.join_record_num, type_code=codes.PATRON),
    "item": joins.join_item,
    "item_number": partial(joins.join_record_num, type_code=codes.ITEM),
}

OVERDUE_WEEKS = 7
OVERDUE_DAYS = 30
COURTESY_DAYS = 2

# Calendar days overdue on which each feed includes a loan, given its settings; negative is not yet due
SCHEDULE_BUILDERS = {
    "overdue_weekly": lambda weeks=OVERDUE_WEEKS: range(7, 7 * weeks + 1, 7),
    "overdue_recent": lambda min_days=1, max_days=OVERDUE_DAYS: range(
        min_days, max_days + 1
    ),
    "renewals_exact": lambda days=COURTESY_DAYS: [-days],
    "renewals_upcoming": lambda days=range(COURTESY_DAYS + 1): sorted(
        {-day for day in days}
    ),
}
SCHEDULES = {
    feed: build_schedule() for feed, build_schedule in SCHEDULE_BUILDERS.items()
}
DAILY_SCHEDULE = range(-COURTESY_DAYS, OVERDUE_DAYS + 1)
LAST_NOTICE_DAYS = max(map(max, SCHEDULES.values()))

# An evening run in US Pacific time whose 30-day window spans the end of daylight saving time
PACIFIC_RUN = Run(datetime(2023, 11, 20, 3, tzinfo=UTC), "America/Los_Angeles")


def overdue_recent(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    min_days: int = 1,
    max_days: int = OVERDUE_DAYS,
    holds_once: bool = False,
) -> DataFrame:
    """Return notices for loans that are 1 to 30 calendar days overdue."""
    tables = open_tables(spark, source)
    loans = filter_overdue_range(tables["checkout"], run, min_days, max_days)
    return loan_notices(loans, tables, run.zone, holds_once).drop("due_day")


def overdue_weekly(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    weeks: int = OVERDUE_WEEKS,
) -> DataFrame:
    """Return notices for loans exactly one to seven weeks overdue, with a ``week`` column."""
    tables = open_tables(spark, source)
    loans = filter_overdue_exact(
        tables["checkout"], run, SCHEDULE_BUILDERS["overdue_weekly"](weeks)
    )
    week = _whole_weeks(days_between(run.day, "due_day"))
    return loan_notices(loans, tables, run.zone).select(
        *LOAN_FIELDS, week.alias("week")
    )


def renewals_exact(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    days: int = COURTESY_DAYS,
) -> DataFrame:
    """Return courtesy notices for loans due in exactly two days, whether renewable or not."""
    return renewals_upcoming(spark, source, run, [days])


def renewals_upcoming(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    days: Iterable[int] = range(COURTESY_DAYS + 1),
) -> DataFrame:
    """Return courtesy notices for loans due today or in the next two days."""
    tables = open_tables(spark, source)
    loans = filter_due_in(tables["checkout"], run, days)
    return loan_notices(loans, tables, run.zone).drop("due_day")


def overdue_true_hold_counts(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return recent overdue notices with distinct hold counts."""
    return overdue_recent(spark, source, run, holds_once=True)


def overdue_local_time(
    spark: SparkSession, source: Source, run: Run = PACIFIC_RUN
) -> DataFrame:
    """Return recent overdue notices for a library in a non-UTC time zone."""
    return overdue_recent(spark, source, run)


def loan_notices(
    checkout: DataFrame, tables: Tables, time_zone: str, holds_once: bool = False
) -> DataFrame:
    """Build notices from checkout rows, returning ``LOAN_FIELDS`` and ``due_day`` as a date.

    A loan produces one notice per combination of item barcode and title of each linked bib.
    Identical notices are merged. ``money_owed`` is the patron's total balance.
    """
    loans = relations.loans(checkout, time_zone)
    item_ids = distinct_join_keys(loans, "item_id")
    bib_ids = distinct_join_keys(joins.join_all_bibs(item_ids, tables), "bib_id")
    item_details = joins.join_item_holds(
        item_barcode_counts(item_ids, tables), tables, joins.in_place
    )
    bib_details = joins.join_bib_holds(
        bib_title_counts(bib_ids, tables), tables, joins.in_place
    )

    # Keep joins on the same key adjacent, and join the wide string columns last.
    df = lookup(
        joins.apply_steps(loans, tables, REQUIRED_LOAN_STEPS), item_details, "item_id"
    )
    df = joins.join_bib_num(df, tables).withColumnRenamed(
        MULTIPLICITY_COLUMN, "copy_repeats"
    )
    enriched = lookup(df, bib_details, "bib_id", "left").withColumns(
        {
            MULTIPLICITY_COLUMN: F.col("copy_repeats")
            * F.coalesce(MULTIPLICITY_COLUMN, F.lit(1)),
            "holds_on_bib": null_to_zero("holds_on_bib"),
            "title": trim_title("title"),
            "money_owed": round_money("owed_amt"),
        }
    )
    # Raw numbers and dates group identically to their formatted strings and are cheaper to shuffle.
    formatted_cols = {
        "patron_no": record_key(codes.PATRON, "patron_num"),
        "item_no": record_key(codes.ITEM, "item_num"),
        "bib_no": record_key(codes.BIB, "bib_num"),
        "due_date": format_date("due_day"),
    }
    group_keys = ["patron_num", "item_num", "bib_num", "due_day"]
    group_keys += [name for name in LOAN_KEY if name not in formatted_cols]
    aggregate = count_holds_once if holds_once else group_loans
    return (
        aggregate(enriched, group_keys)
        .withColumns(formatted_cols)
        .select(*LOAN_FIELDS, "due_day")
    )


def notices_by_run_date(
    tables: Tables,
    feeds: Collection[str],
    run_dates: Collection[date],
    time_zone: str,
    schedules: Mapping[str, Collection[int]] = SCHEDULES,
) -> DataFrame:
    """Build notices for multiple loan feeds and run dates in a single pass over the tables.

    Adds ``feed``, ``run_date`` and ``week`` to the columns of ``loan_notices``.
    """
    day_offsets = {days_late for feed in feeds for days_late in schedules[feed]}
    due_days = {
        day - timedelta(days_late) for day in run_dates for days_late in day_offsets
    }
    notices = loan_notices(
        filter_due_on_days(tables["checkout"], due_days, time_zone), tables, time_zone
    )

    def get_matching_runs(feed: str) -> Column:
        run_structs = [
            f"('{feed}' AS feed, DATE '{day}' AS run_date)"
            for day in sorted(set(run_dates))
        ]
        offsets_sql = ", ".join(map(str, schedules[feed])) or "NULL"
        predicate = f"run -> datediff(run.run_date, due_day) IN ({offsets_sql})"
        return F.expr(f"filter(array({', '.join(run_structs)}), {predicate})")

    exploded = notices.select("*", F.inline(F.concat(*map(get_matching_runs, feeds))))
    return exploded.withColumn("week", _whole_weeks(F.datediff("run_date", "due_day")))


def _whole_weeks(days: Column) -> Column:
    return (days / 7).cast("int")
