"""Date arithmetic that is independent of the Spark session and system time zones."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

NOTICE_DATE_FORMAT = "MM-dd-yyyy"
SECONDS_PER_DAY = 86_400
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def epoch_micros(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(microseconds=1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal. Spark constant-folds it, which allows predicate pushdown."""
    return F.timestamp_micros(F.lit(epoch_micros(timestamp)))


def date_literal(day: date) -> Column:
    """Return a date literal."""
    return F.lit(day.isoformat()).cast("date")


def local_date(timestamp: Column | str, zone: str) -> Column:
    """Convert a timestamp to a date in ``zone``, using the UTC offset in effect at that instant."""
    local_timestamp = (
        timestamp if zone == "UTC" else F.from_utc_timestamp(timestamp, zone)
    )
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(local_timestamp) / SECONDS_PER_DAY).cast("int")
    )


def format_date(day: Column | str) -> Column:
    """Format a date for notices as ``MM-dd-yyyy``."""
    return F.date_format(day, NOTICE_DATE_FORMAT)


def parse_date(text: Column) -> Column:
    """Strictly parse an ``MM-dd-yyyy`` string, returning null for malformed or invalid dates."""
    pattern = r"\A([0-9]{2})-([0-9]{2})-(?!0000)([0-9]{4})\z"
    return F.when(
        text.rlike(pattern),
        F.regexp_replace(text, pattern, "$3-$1-$2").try_cast("date"),
    )


def days_between(end: date, start: Column | str) -> Column:
    """Return the calendar days from ``start`` to ``end``, negative if ``start`` is later."""
    return F.datediff(date_literal(end), start)


def record_age_seconds(timestamp: Column | str, as_of: datetime) -> Column:
    """Return the seconds elapsed from ``timestamp`` to ``as_of``."""
    return (epoch_micros(as_of) - F.unix_micros(timestamp)) / 1_000_000
