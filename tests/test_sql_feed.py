"""Tests for exporting the result of user-supplied SQL as a feed file."""

from dataclasses import replace
from datetime import date

import pytest

from duebell import DEFAULT_RUN, Run
from duebell.exports import SqlFeed, export_sql_feed
from duebell.exports.sql_feed import FINES_FEED
from tests.helpers import read_feed_text, list_file_names, settings

HEADER = "patron_id|barcode|money_owed|overdue_loans|oldest_due\n"
ALL_BALANCES_FEED = replace(FINES_FEED, parameters={"least": 0})


def test_rerun_replaces_file_and_next_day_run_archives_it(spark, worked, tmp_path):
    export_sql_feed(spark, worked, tmp_path, DEFAULT_RUN)
    assert read_feed_text(tmp_path / "Fines/fines013124.txt") == HEADER
    export_sql_feed(spark, worked, tmp_path, DEFAULT_RUN, ALL_BALANCES_FEED)
    rows = "1|2100|2.35|3|2023-12-31\n2|2200|0.00|2|2023-12-13\n"
    assert read_feed_text(tmp_path / "Fines/fines013124.txt") == HEADER + rows
    export_sql_feed(spark, worked, tmp_path, Run.at_noon(date(2024, 2, 1)))
    assert list_file_names(tmp_path / "Fines") == ["fines020124.txt"]
    assert list_file_names(tmp_path / "archive") == [
        "fines013124.2.txt",
        "fines013124.txt",
    ]


@pytest.mark.parametrize("single_file", [False, True])
def test_preserves_query_order_across_partitions(spark, worked, tmp_path, single_file):
    sql = "SELECT id, NULL, id FROM range(0, 3000, 1, 7) ORDER BY id % 10, id DESC"
    feed = SqlFeed(sql, "any text", "Numbers", "numbers")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export_sql_feed(spark, worked, tmp_path, DEFAULT_RUN, feed, single_file)
    file = tmp_path / "Numbers/numbers013124.txt"
    expected_ids = sorted(range(3000), key=lambda number: (number % 10, -number))
    assert read_feed_text(file) == "any text\n" + "".join(
        f"{n}||{n}\n" for n in expected_ids
    )
    assert file.is_file() == single_file


def test_failed_query_leaves_published_files_unchanged(spark, worked, tmp_path):
    export_sql_feed(spark, worked, tmp_path, DEFAULT_RUN)
    failing_feed = replace(
        FINES_FEED, sql="SELECT raise_error('made-up fault') FROM checkout"
    )
    with pytest.raises(Exception, match="made-up fault"):
        export_sql_feed(
            spark, worked, tmp_path, Run.at_noon(date(2024, 2, 1)), failing_feed
        )
    assert list_file_names(tmp_path / "Fines") == ["fines013124.txt"]
    assert list_file_names(tmp_path / "runs") == []


@pytest.mark.parametrize(
    "place", [{"directory": "../up"}, {"directory": "runs"}, {"stem": "a1"}]
)
def test_rejects_output_path_that_cannot_be_archived(spark, worked, tmp_path, place):
    with pytest.raises(ValueError):
        export_sql_feed(
            spark, worked, tmp_path, DEFAULT_RUN, replace(FINES_FEED, **place)
        )
    assert list_file_names(tmp_path) == []
