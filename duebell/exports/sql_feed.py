"""Publish the result of a custom SQL query as a dated feed file."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from duebell.clock import Run, resolve_run
from duebell.exports.folder import OutputFolder
from duebell.exports.layout import Feed, FileFormat
from duebell.exports.writer import write_in_order
from duebell.functions.text import DELIMITER
from duebell.sources.feed_files import read_lines
from duebell.sources.sql_reports import run_query
from duebell.sources.tables import Source
from duebell.storage.location import Dispose, PathLike
from duebell.storage.scratch import new_scratch_path


@dataclass(frozen=True)
class SqlFeed:
    """A query for ``run_query`` and its output file, ``<directory>/<stem>MMDDYY.txt``."""

    sql: str
    header: str
    directory: str
    stem: str
    parameters: Mapping[str, Any] = field(default_factory=dict)


PATRONS_OWING_QUERY = """
    WITH overdue AS (
        SELECT patron_record_id AS id, count(*) AS loans, min(due_gmt) AS oldest
        FROM checkout
        WHERE due_gmt < timestamp(:run_date || ' 00:00:00 ' || :zone)
        GROUP BY ALL)
    SELECT id, barcode, round(owed_amt, 2) AS money_owed, coalesce(loans, 0) AS overdue_loans,
           date_from_unix_date(int(floor(unix_seconds(from_utc_timestamp(oldest, :zone)) / 86400)))
    FROM patron_record LEFT JOIN patron_view USING (id) LEFT JOIN overdue USING (id)
    WHERE owed_amt >= :least
    ORDER BY barcode NULLS LAST, id"""

FINES_FEED = SqlFeed(
    sql=PATRONS_OWING_QUERY,
    header="patron_id|barcode|money_owed|overdue_loans|oldest_due",
    directory="Fines",
    stem="fines",
    parameters={"least": 10},
)


def export_sql_feed(
    spark: SparkSession,
    source: Source,
    output: PathLike | None = None,
    run: Run | None = None,
    request: SqlFeed = FINES_FEED,
    single_file: bool = False,
    dispose: Dispose | None = None,
) -> DataFrame:
    """Publish a query result, preserving row order; defaults to patrons who owe 10 or more.

    As with the built-in feeds, earlier files are archived and expired, and a rerun overwrites its
    file. A failed query leaves existing files unchanged. Returns the published lines.
    """
    run = resolve_run(output, run)
    header = tuple(request.header.split(DELIMITER))
    feed = Feed(run_query, FileFormat(request.directory, request.stem, header, None))
    result_df = run_query(spark, source, request.sql, request.parameters, run)

    folder = OutputFolder(spark, new_scratch_path(spark, output), dispose)
    staging_dir = folder.janitor.create(
        folder.root / "runs" / f"sql-{uuid.uuid4().hex}"
    )
    try:
        staged_file = write_in_order(
            result_df, feed, run.day, staging_dir / "lines", single_file
        )
        folder.archive_earlier([feed], run.day)
        folder.publish(feed, staged_file)
    finally:
        folder.janitor.release(staging_dir)
    folder.expire(run)
    return read_lines(spark, [folder.published(feed, staged_file.name).uri])
