"""Scheduled export jobs.

``run`` is required when ``output`` is set. Without ``output``, a job is a dry run in scratch space.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebell.clock import Run, date_range, resolve_run
from duebell.exports.folder import OutputFolder
from duebell.exports.layout import FEEDS, FeedSelection, route_feed
from duebell.exports.runner import ExportOptions, export_feeds
from duebell.exports.writer import write_delimited
from duebell.functions.dates import date_literal
from duebell.plans.holds import READY_FIELDS
from duebell.plans.loans import LOAN_FIELDS, notices_by_run_date
from duebell.session import run_concurrently
from duebell.sources.tables import Source, open_tables
from duebell.storage.location import Dispose, PathLike
from duebell.storage.scratch import materialize, new_scratch_path

JOBS = {
    "circulation_notices": ("holds_on_shelf", "overdue_weekly", "renewals_exact"),
    "ready_holds": ("holds_ready",),
    "loan_notices": ("overdue_recent", "renewals_upcoming"),
    "contact_lists": ("sms_patrons", "voice_patrons"),
    "daily": (
        "holds_ready",
        "overdue_weekly",
        "overdue_recent",
        "renewals_upcoming",
        "sms_patrons",
        "voice_patrons",
    ),
}

BACKFILL_DAYS = 10
BACKFILL_DAYS_PER_WRITE = 14


def export_circulation_notices(
    spark: SparkSession,
    source: Source,
    output: PathLike | None = None,
    run: Run | None = None,
    dispose: Dispose | None = None,
) -> DataFrame:
    """Publish shelf holds, seven weekly overdue files and two-day renewals; return the lines."""
    return _run_job("circulation_notices", spark, source, output, run, dispose)


def export_ready_holds(
    spark: SparkSession,
    source: Source,
    output: PathLike | None = None,
    run: Run | None = None,
    dispose: Dispose | None = None,
) -> DataFrame:
    """Publish the holds that have been ready for pickup for over an hour; return the lines."""
    return _run_job("ready_holds", spark, source, output, run, dispose)


def export_loan_notices(
    spark: SparkSession,
    source: Source,
    output: PathLike | None = None,
    run: Run | None = None,
    dispose: Dispose | None = None,
) -> DataFrame:
    """Publish the loans up to 30 days overdue and those due within two days; return the lines."""
    return _run_job("loan_notices", spark, source, output, run, dispose)


def export_contact_lists(
    spark: SparkSession,
    source: Source,
    output: PathLike | None = None,
    run: Run | None = None,
    dispose: Dispose | None = None,
) -> DataFrame:
    """Publish the SMS and voice patron contact lists; return the lines."""
    return _run_job("contact_lists", spark, source, output, run, dispose)


def export_run_manifest(
    spark: SparkSession,
    source: Source,
    output: PathLike | None = None,
    run: Run | None = None,
    feeds: FeedSelection = JOBS["daily"],
    dispose: Dispose | None = None,
) -> DataFrame:
    """Publish the given feeds in one run; return a manifest of each file's row count and status."""
    run = resolve_run(output, run)
    export = export_feeds(
        spark, feeds, source, new_scratch_path(spark, output), run, dispose=dispose
    )
    return export.manifest().select(
        "feed", "directory", "file_name", "row_count", "status"
    )


def export_ready_holds_checked(
    spark: SparkSession,
    source: Source,
    output: PathLike | None = None,
    run: Run | None = None,
    dispose: Dispose | None = None,
) -> DataFrame:
    """Publish ready holds with a full header, quarantining rows with delimiters or line breaks.

    Returns every notice with its ``destination`` and, if quarantined, its first ``bad_column``.
    """
    run = resolve_run(output, run)
    output_path = new_scratch_path(spark, output)
    options = ExportOptions(checked=True)
    export = export_feeds(
        spark, JOBS["ready_holds"], source, output_path, run, options, dispose
    )
    validated_df = export.raise_on_failure().screened["holds_ready"]
    destination = F.when(F.col("bad_column").isNull(), "published").otherwise(
        "quarantined"
    )
    return validated_df.select(
        *READY_FIELDS, destination.alias("destination"), "bad_column"
    )


def backfill_overdue_weekly(
    spark: SparkSession,
    source: Source,
    output: PathLike | None = None,
    run: Run | None = None,
    first: date | None = None,
) -> DataFrame:
    """Backfill the weekly overdue files for each date from ``first`` through the run date.

    A loan is included only when it is an exact number of weeks overdue, so the next day's run does
    not catch up on a missed one. The range defaults to ten days and is computed in a single pass
    over the tables. Returns the published rows.
    """
    run = resolve_run(output, run)
    first = first or run.days_ago(BACKFILL_DAYS - 1)
    last = run.day
    if last < first:
        raise ValueError("the last run date lies before the first")
    feed = FEEDS["overdue_weekly"]
    tables = open_tables(spark, source)
    run_concurrently(spark, tables.check, feed.tables)
    run_dates = date_range(first, last)
    notices_df = materialize(
        notices_by_run_date(tables, [feed.name], run_dates, run.zone)
    )

    folder = OutputFolder(spark, new_scratch_path(spark, output))
    staging_dir = folder.janitor.create(
        folder.root / "runs" / f"backfill-{uuid.uuid4().hex}"
    )
    for start in range(0, len(run_dates), BACKFILL_DAYS_PER_WRITE):
        days = run_dates[start : start + BACKFILL_DAYS_PER_WRITE]
        batch_df = notices_df.filter(
            F.col("run_date").between(date_literal(days[0]), date_literal(days[-1]))
        )
        file_names = [name for day in days for name in feed.file_names(day)]
        for staged_file in write_delimited(
            batch_df, feed, file_names, staging_dir / str(days[0]), stored=True
        ):
            folder.publish(feed, staged_file)
    folder.janitor.release(staging_dir)
    return route_feed(notices_df, feed).select(
        "run_date", "file_name", *LOAN_FIELDS, "week"
    )


def _run_job(
    job_name: str,
    spark: SparkSession,
    source: Source,
    output: PathLike | None,
    run: Run | None,
    dispose: Dispose | None,
) -> DataFrame:
    """Run a job's feeds, publishing the successful ones before raising for any failures."""
    run = resolve_run(output, run)
    output_path = new_scratch_path(spark, output)
    export = export_feeds(
        spark, JOBS[job_name], source, output_path, run, dispose=dispose
    )
    return export.raise_on_failure().published_lines()
