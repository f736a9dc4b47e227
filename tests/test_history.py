"""Test the feed run history, the notice ledger and the incremental sync of record metadata."""

import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from duebell import DEFAULT_RUN, Run, Tables
from duebell.exports import FeedHistory, NoticeLedger
from duebell.sources.record_copy import RecordCopy
from tests.datasets import utc, write_tables
from tests.helpers import row_counts


def row_counts_by_run(history: FeedHistory) -> dict:
    return dict(row_counts(history.read().select("feed", F.dayofmonth("run_date"))))


def data_files(directory) -> set:
    return {(file, file.stat().st_mtime_ns) for file in directory.rglob("*.parquet")}


def test_rerun_overwrites_only_its_own_partition_even_when_empty(
    spark, worked, empty, tmp_path
):
    runs = [Run.at_noon(date(2024, 1, 30)), DEFAULT_RUN]
    FeedHistory(spark, tmp_path).record(
        worked, ["overdue_recent", "voice_patrons"], runs
    )
    files_before = data_files(tmp_path)
    replaced_paths = []

    history = FeedHistory(spark, tmp_path, dispose=replaced_paths.append)
    history.record(worked, ["overdue_recent"], runs[1:])
    history.record(empty, ["voice_patrons"], runs[:1])
    assert row_counts_by_run(history) == {
        ("overdue_recent", 30): 4,
        ("overdue_recent", 31): 3,
        ("voice_patrons", 31): 1,
    }
    voice_row = ("voice_patrons", DEFAULT_RUN.day, "voice013124.txt", "555-0112|2200")
    assert voice_row in row_counts(history.read())
    assert files_before < data_files(tmp_path)
    assert [
        path.removeprefix(f"{tmp_path}/duebell_version=1/") for path in replaced_paths
    ] == [
        "feed=overdue_recent/run_date=2024-01-31",
        "feed=voice_patrons/run_date=2024-01-30",
    ]


def test_retention_keeps_day_30_and_drops_day_31(spark, worked, tmp_path):
    history = FeedHistory(spark, tmp_path)
    runs = [Run.at_noon(DEFAULT_RUN.days_ago(days)) for days in (31, 30)]
    history.record(worked, ["sms_patrons", "voice_patrons"], runs)
    retained_files = {
        entry for entry in data_files(tmp_path) if "2024-01-01" in str(entry[0])
    }
    for _ in range(2):
        history.expire(DEFAULT_RUN)
        assert row_counts_by_run(history) == {
            ("sms_patrons", 1): 4,
            ("voice_patrons", 1): 1,
        }
        assert data_files(tmp_path) == retained_files


def test_cleanup_of_expired_data_is_retried_until_deleted(spark, worked, tmp_path):
    def fail_dispose(path: str) -> None:
        raise OSError("made-up fault")

    expired_run = Run.at_noon(DEFAULT_RUN.days_ago(31))
    FeedHistory(spark, tmp_path).record(
        worked, ["sms_patrons", "voice_patrons"], [expired_run]
    )
    with pytest.raises(OSError, match="made-up fault"):
        FeedHistory(spark, tmp_path, dispose=fail_dispose).expire(DEFAULT_RUN)
    FeedHistory(spark, tmp_path).expire(DEFAULT_RUN)
    assert len(data_files(tmp_path)) == 2
    assert row_counts_by_run(FeedHistory(spark, tmp_path)) == {}

    FeedHistory(spark, tmp_path, dispose=shutil.rmtree).expire(DEFAULT_RUN)
    assert data_files(tmp_path) == set()
    FeedHistory(spark, tmp_path, dispose=fail_dispose).expire(DEFAULT_RUN)


def make_notices(spark, *items: str):
    rows = ", ".join(f"(string(NULL), '{item}', '01-24-2024')" for item in items)
    return spark.sql(f"VALUES {rows}").toDF("patron_no", "item_no", "due_date")


@pytest.mark.parametrize("order", [(28, 29, 30), (30, 28, 30, 29, 28)])
def test_ledger_merge_is_idempotent_and_order_independent(spark, tmp_path, order):
    items_by_day = {28: ["i1a", "i1a", "i2a"], 29: ["i2a"], 30: ["i1a", "i3a"]}
    for day in order:
        NoticeLedger(spark, tmp_path).merge(
            make_notices(spark, *items_by_day[day]), date(2024, 1, day)
        )
    ledger_rows = NoticeLedger(spark, tmp_path).read().collect()
    assert sorted(
        (r.item_no, r.first_run.day, r.last_run.day, r.runs) for r in ledger_rows
    ) == [
        ("i1a", 28, 30, 2),
        ("i2a", 28, 29, 2),
        ("i3a", 30, 30, 1),
    ]


def test_same_day_rerun_returns_only_new_notices(spark, tmp_path):
    ledger = NoticeLedger(spark, tmp_path)
    ledger.merge(make_notices(spark, "i1a"), DEFAULT_RUN.day)
    new_notices = ledger.merge(make_notices(spark, "i1a", "i2a"), DEFAULT_RUN.day)
    assert [row.item_no for row in new_notices.collect()] == ["i2a"]


def test_record_copy_upserts_only_newer_versions_and_advances_watermark(
    spark, tmp_path
):
    def make_records(name, *rows):
        return Tables(spark, write_tables(tmp_path / name, record_metadata=rows))[
            "record_metadata"
        ]

    initial_watermark = utc("2024-01-24")
    later = utc("2024-01-25")
    latest = utc("2024-01-26 00:00:00.000001")
    record_copy = RecordCopy(spark, tmp_path / "copy")
    initial_df = make_records(
        "old",
        (1, "i", 1, initial_watermark),
        (2, "i", 2),
        (3, "i", 3, latest),
        (4, "p"),
    )
    record_copy.load(initial_df, initial_watermark)
    update_times = {1: initial_watermark, 2: later, 3: later, 5: latest, 6: None}
    source_df = make_records(
        "new", *[(record, None, 9, time) for record, time in update_times.items()]
    )

    with pytest.raises(Exception, match="made-up fault"):
        record_copy.sync(
            source_df.withColumn(
                "record_num", F.raise_error("made-up fault").cast("bigint")
            )
        )
    assert record_copy.synced_until == initial_watermark

    for since in (None, initial_watermark):
        record_copy.sync(source_df, since)
        assert record_copy.synced_until == latest
        assert sorted(
            row_counts(record_copy.read().select("id", "record_num", "action"))
        ) == [
            (1, 1, "kept"),
            (2, 9, "updated"),
            (3, 3, "kept"),
            (4, None, "kept"),
            (5, 9, "inserted"),
        ]
