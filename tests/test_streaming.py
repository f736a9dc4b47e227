"""Test the streaming jobs across multiple micro-batches, restarts, replays and failures."""

import inspect
import itertools
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from duebell import DEFAULT_RUN, Run, Tables, plans, streaming
from duebell.plans import feeds_sql
from duebell.storage import stored
from duebell.storage.versions import VersionLog
from duebell.streaming import streams_sql
from tests.datasets import WORKED_EXAMPLE, generate_messy_tables, utc, write_rows
from tests.helpers import assert_matches_sql, row_counts, settings

ONE_FILE_PER_BATCH = streaming.StreamOptions(files_per_batch=1)

JOBS = {
    "stream_ready_holds": (["hold_request"], feeds_sql.HOLDS_READY_SQL),
    "stream_overdue_feed": (["checkout"], feeds_sql.OVERDUE_RECENT_SQL),
    "stream_hold_counts": (["hold_request"], streams_sql.STREAM_HOLD_COUNTS_SQL),
    "stream_daily_holds_by_location": (
        ["hold_request"],
        streams_sql.STREAM_DAILY_HOLDS_BY_LOCATION_SQL,
    ),
    "stream_loan_notices_once": (
        ["checkout"],
        streams_sql.STREAM_LOAN_NOTICES_ONCE_SQL,
    ),
    "stream_checkout_visits": (["checkout"], streams_sql.STREAM_CHECKOUT_VISITS_SQL),
    "stream_recall_alerts": (
        ["checkout", "hold_request"],
        streams_sql.STREAM_RECALL_ALERTS_SQL,
    ),
    "stream_sms_enrolment": (["varfield_view"], streams_sql.STREAM_SMS_ENROLMENT_SQL),
    "stream_source_replica": (["row_change"], streams_sql.STREAM_SOURCE_REPLICA_SQL),
}


def get_job(name: str):
    job = getattr(streaming, name)
    return (
        partial(job, run=DEFAULT_RUN)
        if "run" in inspect.signature(job).parameters
        else job
    )


def add_source_file(source: Path, table: str, rows) -> None:
    table_dir = source / f"{table}.parquet"
    write_rows(table_dir / "_upload", table, rows)
    (table_dir / "_upload").rename(
        table_dir / f"{len(list(table_dir.glob('*')))}.parquet"
    )


def delete_last_commit(output: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the batch was written."""
    commits_dir = output / "checkpoint/commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_batches_restarts_and_replays_do_not_change_the_result(
    spark, messy, tmp_path, name
):
    job, (streamed_tables, sql), tables = (
        get_job(name),
        JOBS[name],
        generate_messy_tables(),
    )
    source = tmp_path / "source"
    output = tmp_path / "output"
    for table, rows in tables.items():
        add_source_file(source, table, rows[0::3] if table in streamed_tables else rows)
    job(spark, source, output)

    for table, offset in itertools.product(streamed_tables, (2, 1)):
        add_source_file(source, table, tables[table][offset::3])
    assert (
        assert_matches_sql(
            job(spark, source, output, options=ONE_FILE_PER_BATCH), sql, messy
        )
        > 0
    )
    delete_last_commit(output)
    assert_matches_sql(job(spark, source, output), sql, messy)


@pytest.mark.parametrize("name", JOBS)
def test_accepts_single_empty_file_as_source(spark, empty, name):
    assert_matches_sql(getattr(streaming, name)(spark, empty), JOBS[name][1], empty)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_daily_holds_by_location", "counted_patrons"),
        ("stream_checkout_visits", "visits"),
        ("stream_recall_alerts", "loans"),
        ("stream_sms_enrolment", "roster"),
        ("stream_source_replica", "quarantine"),
    ],
)
def test_recovers_from_crash_between_commits(
    spark, sample, tmp_path, monkeypatch, name, table
):
    job = get_job(name)
    original_commit = VersionLog.commit

    def failing_commit(version_log, *args):
        if version_log.root.name == table:
            raise OSError("made-up fault")
        original_commit(version_log, *args)

    monkeypatch.setattr(VersionLog, "commit", failing_commit)
    with pytest.raises(StreamingQueryException, match="made-up fault"):
        job(spark, sample, tmp_path)
    monkeypatch.undo()
    assert_matches_sql(job(spark, sample, tmp_path), JOBS[name][1], sample)


def test_sms_enrolment_is_correct_after_state_compaction(
    spark, messy, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_APPENDS", 2)
    tables = generate_messy_tables()
    disposed_paths = []
    add_source_file(tmp_path, "patron_view", tables["patron_view"])
    for offset in range(3):
        add_source_file(tmp_path, "varfield_view", tables["varfield_view"][offset::3])
        options = streaming.StreamOptions(dispose=disposed_paths.append)
        roster_df = streaming.stream_sms_enrolment(
            spark, tmp_path, tmp_path / "output", options
        )
    assert_matches_sql(roster_df, streams_sql.STREAM_SMS_ENROLMENT_SQL, messy)
    assert str(tmp_path / "output/numbers/duebell_version=1") in disposed_paths


def test_ready_holds_match_sql_with_broadcast_disabled(spark, messy):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        notices_df = streaming.stream_ready_holds(spark, messy)
    assert_matches_sql(notices_df, feeds_sql.HOLDS_READY_SQL, messy)


def measure_bytes_read(spark, action) -> int:
    def get_total_bytes_read() -> int:
        statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(fs_stats.getBytesRead() for fs_stats in statistics)

    # Vectored reads would bypass the file system's counters.
    with settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        bytes_before = get_total_bytes_read()
        action()
        return get_total_bytes_read() - bytes_before


def parquet_size_bytes(directory: Path) -> int:
    return sum(file.stat().st_size for file in directory.rglob("*.parquet"))


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("stream_loan_notices_once", 1_000_001),
        ("stream_checkout_visits", 1_000_001),
        ("stream_recall_alerts", 1),
    ],
)
def test_small_batch_avoids_full_state_scan(spark, tmp_path, name, rows):
    loans_df = spark.range(1_000_000).selectExpr(
        "xxhash64(id) AS patron_record_id",
        "xxhash64(id, 1) AS item_record_id",
        "TIMESTAMP '2024-01-24 00:00:00Z' AS due_gmt",
        "1 AS loanrule_code_num",
        "0 AS renewal_count",
        "due_gmt AS checkout_gmt",
    )
    loans_df.write.parquet(str(tmp_path / "checkout.parquet"))
    add_source_file(tmp_path, "hold_request", [])
    job = partial(get_job(name), spark, tmp_path, tmp_path / "output")
    job()

    day = utc("2024-01-24")
    seen_keys = [row[:2] for row in loans_df.take(10)]
    add_source_file(
        tmp_path, "checkout", [(*key, day, 1, 0, day) for key in [*seen_keys, (1, 1)]]
    )
    add_source_file(tmp_path, "hold_request", [(1, 1, seen_keys[0][1], "0", None, day)])
    assert (
        0 < measure_bytes_read(spark, job) < parquet_size_bytes(tmp_path / "output") / 5
    )
    assert job().count() == rows


def test_small_batch_avoids_full_catalogue_scan(spark, worked, tmp_path):
    spark.range(2_000_000, numPartitions=2).selectExpr(
        "id AS record_id",
        "'245' AS marc_tag",
        "'a' AS tag",
        "hex(xxhash64(id)) AS content",
    ).write.parquet(str(tmp_path / "titles"))
    source = Tables(spark, worked, {"subfield": tmp_path / "titles"})
    job = partial(get_job("stream_ready_holds"), spark, source, tmp_path / "output")
    assert (
        0 < measure_bytes_read(spark, job) < parquet_size_bytes(tmp_path / "titles") / 5
    )
    assert row_counts(job()) == row_counts(plans.holds_ready(spark, source))


def test_feeds_read_replica_and_late_change_does_not_restore_deleted_row(
    spark, tmp_path
):
    def apply_changes_and_get_overdue_items(*changes):
        rows = [
            (n, n, None, "checkout", op, None, None, item, 1, due)
            for n, op, item in changes
        ]
        add_source_file(tmp_path, "row_change", rows)
        streaming.stream_source_replica(spark, tmp_path, tmp_path / "replica")
        replica = streaming.open_replica(spark, tmp_path, tmp_path / "replica")
        return {row.item_no for row in plans.overdue_recent(spark, replica).collect()}

    due = utc("2024-01-30")
    for table, rows in WORKED_EXAMPLE.items():
        add_source_file(tmp_path, table, rows)
    initial_changes = [(5, "delete", 14), (6, "update", 18), (7, "remove", 15)]
    assert apply_changes_and_get_overdue_items(*initial_changes) == {"i505a", "i508a"}
    assert apply_changes_and_get_overdue_items(
        (4, "insert", 14), (8, "delete", 18)
    ) == {"i505a"}
    assert [
        row.id for row in stored.load(spark, tmp_path / "replica/quarantine").collect()
    ] == [7]


def test_rejects_output_dir_reuse_for_different_job_or_run_date(spark, empty, tmp_path):
    streaming.stream_loan_notices_once(spark, empty, tmp_path, DEFAULT_RUN)
    with pytest.raises(ValueError, match="2024-02-01"):
        streaming.stream_loan_notices_once(
            spark, empty, tmp_path, Run.at_noon(date(2024, 2, 1))
        )
    with pytest.raises(ValueError, match="hold_counts"):
        streaming.stream_hold_counts(spark, empty, tmp_path)


def test_job_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    add_source_file(tmp_path, "hold_request", [(1, 1, 31, "0")])
    output = tmp_path / "output"
    options = streaming.StreamOptions(every="100 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streaming.stream_hold_counts, spark, tmp_path, output, options
        )
        while not future.done() and not (output / "checkpoint/commits/0").exists():
            time.sleep(0.05)
        add_source_file(tmp_path, "hold_request", [(2, 1, 31, "t")])
        (query,) = spark.streams.active
        try:
            while query.isActive and not (output / "checkpoint/commits/1").exists():
                time.sleep(0.05)
        finally:
            query.stop()
    assert future.result().collect() == [(31, 2, 1, None)]


def test_incomplete_loans_are_quarantined(spark, messy, tmp_path):
    streaming.stream_loan_notices_once(spark, messy, tmp_path, DEFAULT_RUN)
    quarantine_df = stored.load(spark, tmp_path / "quarantine")
    sql = "FROM checkout WHERE patron_record_id + item_record_id IS NULL OR due_gmt IS NULL"
    assert assert_matches_sql(quarantine_df, sql, messy) > 0


def test_late_arriving_loan_merges_two_visit_sessions(spark, tmp_path):
    def add_loans_and_get_visits(*loans):
        rows = [
            (1, item, None, None, None, utc(f"2024-01-05 {ts}")) for item, ts in loans
        ]
        add_source_file(tmp_path, "checkout", rows)
        visits = row_counts(
            streaming.stream_checkout_visits(spark, tmp_path, tmp_path / "output")
        )
        return sorted(
            (f"{start:%H:%M}", f"{end:%H:%M}", n) for _, start, end, n, _ in visits
        )

    unmerged = add_loans_and_get_visits(
        (11, "10:10"), (11, "11:10"), (None, "11:40:00.000001")
    )
    assert unmerged == [
        ("10:10", "10:10", 1),
        ("11:10", "11:10", 1),
        ("11:40", "11:40", 0),
    ]
    assert add_loans_and_get_visits((12, "10:40")) == [
        ("10:10", "11:10", 2),
        ("11:40", "11:40", 0),
    ]


def test_archive_ingestion_loads_each_file_once_and_skips_header(spark, tmp_path):
    archive = tmp_path / "archive"
    output = tmp_path / "history"

    def write_archive_file(name: str, content: str) -> Path:
        (archive / name).parent.mkdir(parents=True, exist_ok=True)
        (archive / name).write_bytes(content.encode())
        return archive / name

    # The file contents are dummy data; only how they split into lines matters here.
    write_archive_file("holds013024.txt", "head\nhead\né\r\n\n")
    write_archive_file("overdue013024_7.txt", "head\n")
    write_archive_file("notes.txt", "not\na feed\n")
    streaming.take_in_archive(spark, archive, output)
    delete_last_commit(output)

    os.utime(write_archive_file("renew120123.txt/part-00001-x.txt", "b\nc\n"), (1, 1))
    write_archive_file("renew120123.txt/part-00000.txt", "head\na\n")
    ingested_df = streaming.take_in_archive(
        spark, archive, output, options=ONE_FILE_PER_BATCH
    )
    assert sorted(ingested_df.collect()) == [
        ("holds013024.txt", "holds", date(2024, 1, 30), None, 3),
        ("overdue013024_7.txt", "overdue", date(2024, 1, 30), 7, 0),
        ("renew120123.txt", "renew", date(2023, 12, 1), None, 3),
    ]
    lines_df = stored.load(spark, output / "lines")
    assert sorted(row.line for row in lines_df.collect()) == [
        "",
        "a",
        "b",
        "c",
        "head",
        "é\r",
    ]


def test_archive_ingestion_keeps_only_latest_rerun(spark, tmp_path):
    (tmp_path / "archive").mkdir()
    for lines_by_suffix in [{"": "first"}, {".10": "last", ".2": "second"}]:
        for suffix, line in lines_by_suffix.items():
            (tmp_path / f"archive/sms013024{suffix}.txt").write_text(f"head\n{line}\n")
        ingested_df = streaming.take_in_archive(
            spark, tmp_path / "archive", tmp_path / "history"
        )
    assert ingested_df.collect() == [
        ("sms013024.10.txt", "sms", date(2024, 1, 30), None, 1)
    ]
    assert row_counts(
        stored.load(spark, tmp_path / "history/lines").select("line")
    ) == {("last",): 1}
