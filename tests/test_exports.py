"""Test the contents of the files exported to the vendor and their lifecycle across runs.

All phone numbers, card numbers and corrupt files are synthetic.
"""

import json
import os
from datetime import date, timedelta
from pathlib import Path

import pytest

from duebell import DEFAULT_RUN, Tables, exports
from duebell.errors import ExportIncomplete, SourceUnreachableError
from duebell.storage.stored import load
from tests.helpers import (
    row_counts,
    read_feed_text,
    list_file_names,
    published,
    settings,
)

HOLDS_HEADER = "title|last_update|item_no|patron_no|pickup_location\n"
LOANS_HEADER = (
    "patron_no|item_barcode|title|due_date|item_no|money_owed|loan_rule|item_holds|bib_holds|"
    "renewals|bib_no\n"
)
WEEK_LATE_ROW = "p9a|3014|Dune |01-24-2024|i504a|2.35|5|6|6|1|b701a\n"
DUE_IN_TWO_DAYS_ROW = "p11a|3017|Dune |02-02-2024|i507a||5||6|2|b701a\n"
CONTACT_FILES = {
    "text_patrons/sms013124.txt": (
        "phone|barcode\n555-0101|2100\n555-0101|2100\n555-0102|2200\n555-0103|\n"
    ),
    "voice_patrons/voice013124.txt": "phone|barcode\n555-0112|2200\n",
}
CONTACT_FEEDS = ["sms_patrons", "voice_patrons"]
ADJUSTED_FEEDS = {
    "holds_ready": {
        "item_statuses": ["!"],
        "hold_statuses": ["b"],
        "delay": timedelta(minutes=59),
    },
    "overdue_recent": {"min_days": 31, "max_days": 48},
    "overdue_weekly": {"weeks": 2},
    "renewals_upcoming": {"days": range(1, 4)},
}
ADJUSTED_FILES = {
    "Holds/holds013124.txt": f"{HOLDS_HEADER}AC/DC kit|01-31-2024|i502a|p9a|main|3012\n",
    "Overdue/overdue013124.txt": f"{LOANS_HEADER}p9a|3020|Dune |12-31-2023|i510a|2.35|5||3|0|b701a\n",
    "Overdue/overdue013124_1.txt": LOANS_HEADER + WEEK_LATE_ROW,
    "Overdue/overdue013124_2.txt": LOANS_HEADER,
    "Renew/renew013124.txt": LOANS_HEADER + DUE_IN_TWO_DAYS_ROW,
}
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def write_file(path: Path, text: str = "earlier\n") -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    return path


def test_exports_circulation_files(spark, worked, tmp_path):
    exports.export_circulation_notices(spark, worked, tmp_path, DEFAULT_RUN)
    assert published(tmp_path) == {
        "Holds/holds013124.txt": (
            f"{HOLDS_HEADER}AC/DC kit|01-31-2024|i502a|p9a|main\nDune |01-31-2024|i10a|p10a|main\n"
            "Dune |01-31-2024|i10a|p11a|\nDune |01-31-2024|i10a|p9a|main\n"
        ),
        "Overdue/overdue013124_1.txt": LOANS_HEADER + WEEK_LATE_ROW,
        **{f"Overdue/overdue013124_{week}.txt": LOANS_HEADER for week in range(2, 7)},
        "Overdue/overdue013124_7.txt": (
            f"{LOANS_HEADER}p10a|3016|AC/DC kit|12-13-2023|i506a|0.00|6|||0|b702a\n"
        ),
        "Renew/renew013124.txt": LOANS_HEADER + DUE_IN_TWO_DAYS_ROW,
    }


def test_exports_daily_loan_files(spark, worked, tmp_path):
    exports.export_loan_notices(spark, worked, tmp_path, DEFAULT_RUN)
    assert published(tmp_path) == {
        "Overdue/overdue013124.txt": (
            f"{LOANS_HEADER}p10a|3015|AC/DC kit|01-01-2024|i505a|0.00|5|||0|b702a\n"
            f"p10a|3015||01-01-2024|i505a|0.00|5|||0|\n{WEEK_LATE_ROW}"
        ),
        "Renew/renew013124.txt": (
            f"{LOANS_HEADER}{DUE_IN_TWO_DAYS_ROW}p9a|3018|AC/DC kit|01-31-2024|i508a|2.35|5|||0|b702a\n"
        ),
    }


def test_ready_holds_file_has_six_fields_and_five_column_header(
    spark, worked, tmp_path
):
    exports.export_ready_holds(spark, worked, tmp_path, DEFAULT_RUN)
    expected_rows = (
        "Dune |01-31-2024|i10a|p9a|main|3011\n|01-29-2024|i503a|p10a|east|\n"
    )
    assert published(tmp_path) == {
        "Holds/holds013124.txt": HOLDS_HEADER + expected_rows
    }


def test_exports_contact_files(spark, worked, tmp_path):
    exports.export_contact_lists(spark, worked, tmp_path, DEFAULT_RUN)
    assert published(tmp_path) == CONTACT_FILES


@pytest.mark.parametrize(
    "job",
    [
        exports.export_loan_notices,
        exports.backfill_overdue_weekly,
        exports.export_sql_feed,
    ],
)
def test_output_directory_requires_explicit_run(spark, worked, tmp_path, job):
    with pytest.raises(ValueError, match="needs its run"):
        job(spark, worked, tmp_path)
    assert list_file_names(tmp_path) == []


def test_archives_older_files_with_same_stem(spark, worked, tmp_path):
    retained_files = [
        "text_patrons/notes.txt",
        "text_patrons/sms020124.txt",
        "Holds/holds013024.txt",
    ]
    for name in [*retained_files, "text_patrons/sms013024.txt"]:
        write_file(tmp_path / name)
    exports.export_contact_lists(spark, worked, tmp_path, DEFAULT_RUN)
    assert set(published(tmp_path)) == {*retained_files, *CONTACT_FILES}
    assert list_file_names(tmp_path / "archive") == ["sms013024.txt"]


def test_unreachable_source_fails_before_archiving(spark, tmp_path):
    write_file(tmp_path / "out/Holds/holds013024.txt")
    with pytest.raises(SourceUnreachableError):
        exports.export_ready_holds(
            spark, tmp_path / "nowhere", tmp_path / "out", DEFAULT_RUN
        )
    assert list_file_names(tmp_path / "out") == ["Holds"]


@pytest.mark.parametrize("fault", ["missing", "not_parquet", "wrong_columns"])
def test_failed_feed_is_recorded_in_manifest_and_not_published(
    spark, worked, tmp_path, fault
):
    phone_table_paths = {
        "missing": tmp_path / "nowhere",
        "not_parquet": write_file(tmp_path / "damaged.parquet", "made-up damage"),
        "wrong_columns": f"{worked}/item_record.parquet",
    }
    source = Tables(spark, worked, {"patron_record_phone": phone_table_paths[fault]})
    with pytest.raises(ExportIncomplete, match="voice_patrons"):
        exports.export_contact_lists(spark, source, tmp_path, DEFAULT_RUN)
    assert list(published(tmp_path)) == ["text_patrons/sms013124.txt"]
    sms, voice = json.loads(
        (tmp_path / "runs/run-1/attempt-1/manifest.json").read_text()
    )
    assert (sms["status"], sms["row_count"], sms["error"]) == ("published", 4, None)
    assert (voice["status"], voice["row_count"], bool(voice["error"])) == (
        "failed",
        None,
        True,
    )


def test_checked_export_publishes_valid_rows_and_quarantines_invalid_rows(
    spark, messy, tmp_path
):
    result_df = exports.export_ready_holds_checked(spark, messy, tmp_path, DEFAULT_RUN)
    header, *lines = read_feed_text(tmp_path / "Holds/holds013124.txt").splitlines()
    assert header == f"{HOLDS_HEADER.strip()}|item_barcode"
    assert len(lines) == result_df.filter("destination = 'published'").count() > 0
    assert all(line.count("|") == 5 for line in lines)
    quarantined = row_counts(
        load(spark, tmp_path / "quarantine/holds_ready/2024-01-31")
    )
    assert quarantined and quarantined == row_counts(
        result_df.filter("bad_column > ''").drop("destination")
    )
