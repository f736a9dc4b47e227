"""The as-of time of a job run, and time-zone-aware date helpers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo


@dataclass(frozen=True)
class Run:
    """The as-of time shared by all of a job's filters and file names, making runs reproducible.

    ``zone`` is the library's IANA time zone and defines day boundaries. The system and Spark
    session time zones are ignored.
    """

    as_of: datetime
    zone: str = "UTC"

    def __post_init__(self) -> None:
        if self.as_of.utcoffset() is None:
            raise ValueError("the run time must carry a UTC offset")
        try:
            ZoneInfo(self.zone)
        except KeyError:
            raise ValueError(f"unknown time zone {self.zone!r}") from None

    @classmethod
    def now(cls, zone: str = "UTC") -> Run:
        return cls(datetime.now(UTC), zone)

    @classmethod
    def at_noon(cls, day: date, zone: str = "UTC") -> Run:
        return cls(datetime.combine(day, time(12), ZoneInfo(zone)), zone)

    @property
    def day(self) -> date:
        """The run date in the library's time zone."""
        return self.as_of.astimezone(ZoneInfo(self.zone)).date()

    def days_ago(self, days: int) -> date:
        return self.day - timedelta(days)

    def earlier_by(self, delay: timedelta) -> datetime:
        """Return the run time minus ``delay``, computed in UTC so that DST does not affect it."""
        return self.as_of.astimezone(UTC) - delay


def start_of_day(day: date, zone: str) -> datetime:
    """Return the start of a local day in UTC. Days with a DST transition are not 24 hours long."""
    return datetime.combine(day, time(), ZoneInfo(zone)).astimezone(UTC)


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


# The Python API never reads the system clock: reports and dry runs default to this fixed run.
DEFAULT_RUN = Run.at_noon(date(2024, 1, 31))


def resolve_run(output: object, run: Run | None) -> Run:
    """Return ``run``, falling back to ``DEFAULT_RUN`` only for a dry run with no ``output``."""
    if run is None and output is not None:
        raise ValueError(
            "a job with an output folder needs its run, such as Run.now(zone)"
        )
    return run or DEFAULT_RUN
