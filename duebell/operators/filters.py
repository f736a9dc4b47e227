"""Row filters for the source tables. Each compares stored values to allow predicate pushdown."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebell import codes
from duebell.clock import Run, start_of_day
from duebell.functions.dates import days_between, timestamp_literal, local_date

# A pickup notice is delayed until the item record has been unchanged for this long.
SETTLING_TIME = timedelta(hours=1)


def filter_item_status(items: DataFrame, statuses: Iterable[str]) -> DataFrame:
    return items.filter(F.col("item_status_code").isin(*statuses))


def filter_hold_status(holds: DataFrame, statuses: Iterable[str]) -> DataFrame:
    return holds.filter(F.col("status").isin(*statuses))


def filter_present(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep rows in which none of ``columns`` is null. Empty strings are kept."""
    return rows.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def filter_settled(
    records: DataFrame, run: Run, delay: timedelta = SETTLING_TIME
) -> DataFrame:
    """Keep records last updated strictly more than ``delay`` ago. Null timestamps are dropped."""
    return records.filter(
        F.col("record_last_updated_gmt") < timestamp_literal(run.earlier_by(delay))
    )


def filter_due_between(
    checkout: DataFrame, start_date: date, end_date: date, zone: str
) -> DataFrame:
    """Keep loans that are due between two local dates, inclusive.

    The bounds apply to the stored timestamp rather than a derived date, which enables data skipping.
    """
    start = start_of_day(start_date, zone)
    end = start_of_day(end_date + timedelta(1), zone)
    return checkout.filter(
        (F.col("due_gmt") >= timestamp_literal(start))
        & (F.col("due_gmt") < timestamp_literal(end))
    )


def filter_due_on_days(
    checkout: DataFrame, due_dates: Collection[date], zone: str
) -> DataFrame:
    """Keep loans that are due on one of the given local dates."""
    if not due_dates:
        return checkout.filter(F.lit(False))
    start_date = min(due_dates)
    end_date = max(due_dates)
    loans_in_range = filter_due_between(checkout, start_date, end_date, zone)
    offsets = sorted({(end_date - due_date).days for due_date in due_dates})
    if len(offsets) == (end_date - start_date).days + 1:
        return loans_in_range
    return loans_in_range.filter(
        days_between(end_date, local_date("due_gmt", zone)).isin(offsets)
    )


def filter_overdue_exact(
    checkout: DataFrame, run: Run, days_late: Iterable[int]
) -> DataFrame:
    """Keep loans overdue by any of ``days_late`` calendar days. Negative values mean not yet due."""
    return filter_due_on_days(
        checkout, [run.days_ago(days) for days in days_late], run.zone
    )


def filter_overdue_range(
    checkout: DataFrame, run: Run, least: int, most: int
) -> DataFrame:
    return filter_due_between(
        checkout, run.days_ago(most), run.days_ago(least), run.zone
    )


def filter_due_in(
    checkout: DataFrame, run: Run, days_ahead: Iterable[int]
) -> DataFrame:
    return filter_overdue_exact(checkout, run, [-days for days in days_ahead])


def filter_overdue(checkout: DataFrame, run: Run, more_than_days: int = 0) -> DataFrame:
    """Keep loans that were due before the run date. A loan due earlier today is not yet overdue."""
    cutoff = start_of_day(run.days_ago(more_than_days), run.zone)
    return checkout.filter(F.col("due_gmt") < timestamp_literal(cutoff))


def filter_type_code(rows: DataFrame, **values: str | int) -> DataFrame:
    """Keep rows in which each named column equals the given code."""
    for column, value in values.items():
        rows = rows.filter(F.col(column) == value)
    return rows


def filter_preference(fields: DataFrame, choices: Iterable[str]) -> DataFrame:
    """Keep the preference fields whose content exactly matches one of ``choices``."""
    preferences = filter_type_code(fields, varfield_type_code=codes.PREFERENCE_FIELD)
    return preferences.filter(F.col("field_content").isin(*choices))


def filter_marc(
    fields: DataFrame, marc_tag: str | None, tag: str | None = None
) -> DataFrame:
    """Keep one MARC field or subfield, or the non-MARC fields if ``marc_tag`` is ``None``."""
    if marc_tag is None:
        return fields.filter(F.col("marc_tag").isNull())
    fields = filter_type_code(fields, marc_tag=marc_tag)
    return fields if tag is None else filter_type_code(fields, tag=tag)
