"""Incremental ingestion of archived feed files into a history table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebell.exports.layout import FILE_NAME_PATTERN
from duebell.functions.values import null_to_zero
from duebell.operators.joins import join_count
from duebell.sources.feed_files import TEXT_OPTIONS, number_lines, with_origin
from duebell.sources.tables import file_stream_options
from duebell.storage.location import PathLike
from duebell.storage.scratch import temporary_table
from duebell.streaming.runtime import (
    StreamJob,
    StreamOptions,
    append_idempotent,
    append_unseen,
)

FILE_SCHEMA = "file_name string, stem string, run_date date, week int"


def take_in_archive(
    spark: SparkSession,
    archive: PathLike,
    output: PathLike,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append each new feed file's non-header lines to a table partitioned by stem, run date and file.

    Files without a dated feed name are skipped. A rerun leaves several versions of a file in the
    archive, and only the lines of the latest are kept. Returns every current file with its stored
    line count in ``lines``.
    """
    job = StreamJob(spark, "archive_intake", output, options)
    files_table = job.table("files", FILE_SCHEMA)
    partition_columns = ["stem", "run_date", "file_name"]
    history_table = job.partitioned_table(
        "lines", f"{FILE_SCHEMA}, line string", partition_columns
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with temporary_table(
            number_lines(batch).withColumns(_parse_file_name())
        ) as numbered_lines:
            feed_lines = numbered_lines.filter("run_date IS NOT NULL")
            append_idempotent(
                history_table, feed_lines.filter("NOT is_header"), batch_id
            )
            append_unseen(files_table, feed_lines.filter("line_no = 1"), batch_id)
        replaced_files = {
            row.file_name
            for row in _flag_replaced_files(files_table.read())
            .filter("replaced")
            .collect()
        }
        history_table.drop_partitions(
            [key for key in history_table.partitions() if key[-1] in replaced_files]
        )

    reader = spark.readStream.options(
        **TEXT_OPTIONS, **file_stream_options(options.files_per_batch)
    )
    job.drain(with_origin(reader.text(os.fspath(archive))), process_batch)
    current_files = (
        _flag_replaced_files(files_table.read()).filter("NOT replaced").drop("replaced")
    )
    return join_count(current_files, history_table.read(), "file_name", "lines")


def _flag_replaced_files(files: DataFrame) -> DataFrame:
    """Add a ``replaced`` flag for files superseded by a higher-numbered version in the archive."""
    version = null_to_zero(
        F.regexp_extract("file_name", r"\.([0-9]+)\.txt$", 1).try_cast("bigint")
    )
    latest_version = F.max(version).over(Window.partitionBy("stem", "run_date", "week"))
    return files.withColumn("replaced", version < latest_version)


def _parse_file_name() -> dict[str, Column]:
    stem, month, day, year, week = [
        F.regexp_extract("file_name", FILE_NAME_PATTERN, group) for group in range(1, 6)
    ]
    run_date = F.format_string("20%s-%s-%s", year, month, day).try_cast("date")
    return {"stem": stem, "run_date": run_date, "week": week.try_cast("int")}
