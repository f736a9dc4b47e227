"""Run the circulation notice jobs from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
import tomllib
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path
from zoneinfo import ZoneInfo

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from duebell import audits, exports, models, plans, reports, streaming
from duebell.clock import Run
from duebell.errors import ExportIncomplete, SourceError
from duebell.exports.jobs import JOBS
from duebell.exports.layout import FEEDS
from duebell.session import build_session
from duebell.sources.database import Database
from duebell.sources.live_extract import ChangeLog, extract_snapshot
from duebell.sources.snapshot import open_snapshot, stage_source_snapshot
from duebell.sources.sql_reports import run_query
from duebell.storage.scratch import clear_scratch
from duebell.streaming import StreamOptions

# Every public function that needs no more than a session and a source
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for package in (plans, exports, audits, reports, models, streaming)
    for name, function in inspect.getmembers(package, inspect.isfunction)
    if list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Exit with 0 on success, 1 if a feed or the source failed, and 2 for a wrong request."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("duebell").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        args.command(spark, args)
    except (
        AnalysisException,
        ExportIncomplete,
        OSError,
        SourceError,
        ValueError,
    ) as error:
        print(f"duebell: {error}", file=sys.stderr)
        return 2 if isinstance(error, ValueError) else 1
    finally:
        clear_scratch(spark)
    return 0


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish feeds, or whole jobs, as files for the notice vendor."""
    feeds = {feed: {} for name in args.feeds for feed in JOBS.get(name, [name])}
    for feed, setting, value in args.set:
        if feed not in feeds:
            raise ValueError(f"{feed} is not among the feeds of this export")
        feeds[feed][setting] = json.loads(value)
    options = exports.ExportOptions(
        args.checked, args.single_file, "\r\n" if args.crlf else "\n"
    )
    job = args.output, _build_run(args), options, _stale
    if args.source:
        return _report_export_result(
            exports.export_feeds(spark, feeds, args.source, *job)
        )
    database, change_log = _load_connection_settings(args.database)
    if change_log:
        raise ValueError(
            "to use the change log, extract a snapshot and export from that"
        )
    _report_export_result(exports.export_from_database(spark, database, feeds, *job))


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the result of a file of Spark SQL as a dated feed file."""
    text, parameters = _load_sql_statement(args)
    request = exports.SqlFeed(text, args.header, args.directory, args.stem, parameters)
    run = _build_run(args)
    exports.export_sql_feed(
        spark, args.source, args.output, run, request, args.single_file, _stale
    )


def resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Finish an export that was stopped or had failed feeds."""
    _report_export_result(
        exports.resume_export(spark, args.output, args.run_number, _stale)
    )


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the weekly overdue files of missed days."""
    last = Run.at_noon(args.last, args.zone)
    exports.backfill_overdue_weekly(spark, args.source, args.output, last, args.first)


def history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Record feeds in the history table and expire its old runs."""
    table = exports.FeedHistory(spark, args.output, _stale)
    run = _build_run(args)
    table.record(args.source, args.feeds, [run])
    table.expire(run)


def snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check and copy Parquet source tables, and print the folder of the copy."""
    run = _build_run(args)
    stage_source_snapshot(spark, args.source, args.output, run, _stale)
    print(open_snapshot(spark, args.output, run.day).folder)


def extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the tables of a live database as of one moment, and print the folder of the copy."""
    database, change_log = _load_connection_settings(args.database)
    print(
        extract_snapshot(
            spark, database, args.output, _build_run(args), change_log, _stale
        ).folder
    )


def intake(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the new files of an archive folder into a history table."""
    streaming.take_in_archive(
        spark, args.source, args.output, StreamOptions(dispose=_stale)
    )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a feed, audit, report, model or streaming job by name."""
    function = QUERIES[args.name]
    accepted = inspect.signature(function).parameters
    if args.output and "output" not in accepted:
        raise ValueError(f"{args.name} keeps no table of its own; use --save")
    offered = {
        "run": _build_run(args),
        "output": args.output,
        "dispose": _stale,
        "options": StreamOptions(dispose=_stale),
    }
    options = {name: value for name, value in offered.items() if name in accepted}
    _write_or_show(function(spark, args.source, **options), args.save)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a file of Spark SQL over the source tables."""
    _write_or_show(
        run_query(spark, args.source, *_load_sql_statement(args), _build_run(args)),
        args.save,
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="duebell", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    shared = {
        "--source": {"required": True, "help": "folder to read"},
        "--output": {"required": True, "help": "folder to write"},
        "--as-of": {
            "type": datetime.fromisoformat,
            "help": "run time in ISO format; default now",
        },
        "--zone": {"default": "UTC", "help": "the library's time zone; default UTC"},
        "--save": {
            "help": "new folder for the result as Parquet; without it, a preview is shown"
        },
        "--single-file": {
            "action": "store_true",
            "help": "plain files, not folders of pieces",
        },
        "--parameter": {
            "nargs": 2,
            "action": "append",
            "default": [],
            "metavar": ("NAME", "INT"),
        },
    }

    def add(command: Command, *flags: str) -> argparse.ArgumentParser:
        summary = command.__doc__
        sub = commands.add_parser(command.__name__, help=summary, description=summary)
        sub.set_defaults(command=command)
        for flag in flags:
            sub.add_argument(flag, **shared[flag])
        return sub

    clock = ("--as-of", "--zone")
    sub = add(export, "--output", "--single-file", *clock)
    origin = sub.add_mutually_exclusive_group(required=True)
    origin.add_argument("--source", help="folder to read")
    origin.add_argument(
        "--database", type=Path, help="TOML file with the connection settings"
    )
    sub.add_argument(
        "feeds", nargs="+", choices=JOBS | FEEDS, metavar="FEED", help="%(choices)s"
    )
    sub.add_argument(
        "--checked", action="store_true", help="quarantine rows that break their line"
    )
    setting = ("FEED", "SETTING", "JSON")
    sub.add_argument("--set", nargs=3, action="append", default=[], metavar=setting)
    sub.add_argument(
        "--crlf", action="store_true", help="end lines with CR LF instead of LF"
    )
    sub = add(publish, "--source", "--output", "--parameter", "--single-file", *clock)
    sub.add_argument("file", type=Path)
    sub.add_argument("--header", required=True, help="the first line of the feed file")
    sub.add_argument(
        "--directory", required=True, help="its directory in the output folder"
    )
    sub.add_argument(
        "--stem", required=True, help="its name before the date, in letters a to z"
    )
    sub = add(resume, "--output")
    sub.add_argument("--run-number", type=int, help="default: the latest run")
    sub = add(backfill, "--source", "--output", "--zone")
    sub.add_argument("first", type=date.fromisoformat)
    sub.add_argument("last", type=date.fromisoformat)
    sub = add(history, "--source", "--output", *clock)
    sub.add_argument(
        "feeds", nargs="+", choices=FEEDS, metavar="FEED", help="%(choices)s"
    )
    add(snapshot, "--source", "--output", *clock)
    sub = add(extract, "--output", *clock)
    sub.add_argument(
        "database", type=Path, help="TOML file with the connection settings"
    )
    add(intake, "--source", "--output")
    sub = add(query, "--source", "--save", *clock)
    sub.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of those listed below"
    )
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{n}\n    {f.__doc__.splitlines()[0]}" for n, f in QUERIES.items()
    )
    sub.add_argument(
        "--output", help="where a job that keeps tables or stream state stores them"
    )
    sub = add(sql, "--source", "--save", "--parameter", *clock)
    sub.add_argument("file", type=Path)
    return parser


def _load_connection_settings(file: Path) -> tuple[Database, ChangeLog | None]:
    settings = tomllib.loads(file.read_text(encoding="utf-8"))
    change_log = (
        ChangeLog(**settings.pop("change_log")) if "change_log" in settings else None
    )
    return Database(**settings), change_log


def _load_sql_statement(args: argparse.Namespace) -> tuple[str, dict[str, int]]:
    parameters = {name: int(value) for name, value in args.parameter}
    return args.file.read_text(encoding="utf-8"), parameters


def _build_run(args: argparse.Namespace) -> Run:
    """A run time without an offset is read in the library's time zone."""
    now = Run.now(args.zone)
    if args.as_of is None:
        return now
    return Run(
        args.as_of.replace(tzinfo=args.as_of.tzinfo or ZoneInfo(args.zone)), args.zone
    )


def _report_export_result(finished: exports.Export) -> None:
    for entry in finished.entries:
        rows = "" if entry.row_count is None else entry.row_count
        print(entry.status, f"{entry.directory}/{entry.file_name}", rows, sep="\t")
    finished.raise_on_failure()


def _stale(path: str) -> None:
    print("stale", path, sep="\t")


def _write_or_show(rows: DataFrame, folder: str | None) -> None:
    if folder:
        rows.write.parquet(folder)
    else:
        rows.show(truncate=40)
