"""The notice vendor's file layout for each feed: directory, file name, header and sort order."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebell.clock import Run
from duebell.functions.dates import date_literal
from duebell.functions.text import format_file_name
from duebell.plans import contacts, holds, loans
from duebell.sources.tables import Tables

# Matches stem, month, day, year, optional week, and the optional suffix of an archived duplicate
FILE_NAME_PATTERN = (
    r"^([a-z]+)([0-9]{2})([0-9]{2})([0-9]{2})(?:_([0-9]+))?(?:\.[0-9]+)?\.txt$"
)

CONTACT_HEADER = ("phone", "barcode")
RESERVED_DIRECTORIES = ("archive", "quarantine", "runs")

# Feed names, or a mapping from feed name to keyword arguments for that feed's query function
FeedSelection = Iterable[str] | Mapping[str, Mapping[str, Any]]


@dataclass(frozen=True)
class FileFormat:
    directory: str
    stem: str
    header: tuple[str, ...]
    sort_key: str | None

    def __post_init__(self) -> None:
        if not re.fullmatch("[a-z]+", self.stem):
            raise ValueError(
                f"a file stem has only the letters a to z, unlike {self.stem!r}"
            )
        if (
            not re.fullmatch(r"[^\W_][\w-]*", self.directory)
            or self.directory in RESERVED_DIRECTORIES
        ):
            raise ValueError(f"{self.directory!r} cannot be the directory of a feed")


HOLDS_FORMAT = FileFormat("Holds", "holds", holds.SHELF_FIELDS, None)
OVERDUE_FORMAT = FileFormat("Overdue", "overdue", loans.LOAN_FIELDS, "patron_no")
RENEW_FORMAT = FileFormat("Renew", "renew", loans.LOAN_FIELDS, "patron_no")
SMS_FORMAT = FileFormat("text_patrons", "sms", CONTACT_HEADER, "barcode")
VOICE_FORMAT = FileFormat("voice_patrons", "voice", CONTACT_HEADER, "barcode")


@dataclass(frozen=True)
class Feed:
    """A query and its output file format. A feed with ``weeks`` writes one file per week."""

    query: Callable[..., DataFrame]
    format: FileFormat
    fields: tuple[str, ...] = loans.LOAN_FIELDS
    tables: tuple[str, ...] = loans.LOAN_TABLES
    weeks: int = 0
    timed: bool = True
    settings: Mapping[str, Any] = field(default_factory=dict, compare=False)

    @property
    def name(self) -> str:
        return self.query.__name__

    def with_settings(self, settings: Mapping[str, Any]) -> Feed:
        """Return a copy with the given query arguments. ``delay`` may be given in seconds."""
        accepted_params = set(inspect.signature(self.query).parameters) - {
            "spark",
            "source",
            "run",
        }
        if unknown := sorted(settings.keys() - accepted_params):
            raise ValueError(f"{self.name} has no setting {', '.join(unknown)}")
        weeks = settings.get("weeks", self.weeks)
        if self.weeks and weeks < 1:
            raise ValueError(f"{self.name} needs at least one week")
        return replace(
            self,
            weeks=weeks,
            settings={k: _to_json_value(v) for k, v in settings.items()},
        )

    def schedule(self) -> Collection[int] | None:
        """Return the days-late values to select, or ``None`` if the feed can't share the loan scan."""
        if self.name in loans.SCHEDULE_BUILDERS and "holds_once" not in self.settings:
            return loans.SCHEDULE_BUILDERS[self.name](**self.settings)
        return None

    def rows(self, spark: SparkSession, tables: Tables, run: Run) -> DataFrame:
        """Return the feed's rows for one run, with a ``run_date`` column added."""
        kwargs = {**self.settings, "run": run} if self.timed else dict(self.settings)
        if "delay" in kwargs:
            kwargs["delay"] = timedelta(seconds=kwargs["delay"])
        return self.query(spark, tables, **kwargs).withColumn(
            "run_date", date_literal(run.day)
        )

    def file_names(self, run_date: date) -> list[str]:
        suffixes = [f"_{week}" for week in range(1, self.weeks + 1)] or [""]
        return [
            f"{self.format.stem}{run_date:%m%d%y}{suffix}.txt" for suffix in suffixes
        ]

    def with_full_header(self) -> Feed:
        """Return a copy whose header has a column name for every field."""
        header = self.format.header + self.fields[len(self.format.header) :]
        return replace(self, format=replace(self.format, header=header))


def _build_contact_feed(
    query: Callable[..., DataFrame], file_format: FileFormat, tables: tuple[str, ...]
) -> Feed:
    return Feed(query, file_format, contacts.CONTACT_FIELDS, tables, timed=False)


FEEDS = {
    feed.name: feed
    for feed in (
        Feed(
            holds.holds_on_shelf, HOLDS_FORMAT, holds.SHELF_FIELDS, holds.SHELF_TABLES
        ),
        # The vendor receives six fields per row under the five-column holds header.
        Feed(holds.holds_ready, HOLDS_FORMAT, holds.READY_FIELDS, holds.READY_TABLES),
        Feed(loans.overdue_weekly, OVERDUE_FORMAT, weeks=loans.OVERDUE_WEEKS),
        Feed(loans.overdue_recent, OVERDUE_FORMAT),
        Feed(loans.overdue_true_hold_counts, OVERDUE_FORMAT),
        Feed(loans.renewals_exact, RENEW_FORMAT),
        Feed(loans.renewals_upcoming, RENEW_FORMAT),
        _build_contact_feed(contacts.sms_patrons, SMS_FORMAT, contacts.SMS_TABLES),
        _build_contact_feed(
            contacts.sms_patrons_strict, SMS_FORMAT, contacts.SMS_TABLES
        ),
        _build_contact_feed(
            contacts.voice_patrons, VOICE_FORMAT, contacts.VOICE_TABLES
        ),
    )
}


def _to_json_value(value: Any) -> Any:
    """Make a setting JSON-serializable, so that a resumed run uses the same settings."""
    if isinstance(value, timedelta):
        return value.total_seconds()
    return list(value) if isinstance(value, Iterable) else value


def resolve_feeds(selection: FeedSelection) -> list[Feed]:
    settings_by_feed = (
        selection if isinstance(selection, Mapping) else dict.fromkeys(selection, {})
    )
    if not settings_by_feed:
        raise ValueError("name at least one feed")
    if unknown := [name for name in settings_by_feed if name not in FEEDS]:
        raise ValueError(
            f"unknown feeds {', '.join(unknown)}; choose from {', '.join(FEEDS)}"
        )
    return [
        FEEDS[name].with_settings(settings)
        for name, settings in settings_by_feed.items()
    ]


def check_unique_file_names(feeds: Iterable[Feed], run_date: date) -> None:
    feed_by_file_name: dict[str, str] = {}
    for feed in feeds:
        for file_name in feed.file_names(run_date):
            existing_feed = feed_by_file_name.setdefault(file_name, feed.name)
            if existing_feed != feed.name:
                raise ValueError(
                    f"{existing_feed} and {feed.name} would both write {file_name}"
                )


def route_feed(df: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's ``directory`` and a ``file_name`` derived from ``run_date`` and ``week``."""
    file_name = format_file_name(
        feed.format.stem, "run_date", "week" if feed.weeks else None
    )
    return df.withColumns(
        {"directory": F.lit(feed.format.directory), "file_name": file_name}
    )


def parse_file_date(file_name: str) -> date | None:
    """Parse the run date from a feed file name, or return ``None`` if it has no valid date."""
    match = re.match(FILE_NAME_PATTERN, file_name)
    if not match:
        return None
    month, day, year = map(int, match.group(2, 3, 4))
    try:
        return date(2000 + year, month, day)
    except ValueError:
        return None
