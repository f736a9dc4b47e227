"""Tests for reports on skewed data, where one copy dominates the loans, holds and links."""

import pytest
from pyspark.sql import functions as F

from duebell import reports
from duebell.operators import overlaps
from duebell.reports import reports_sql
from tests.datasets import utc, write_tables
from tests.helpers import assert_matches_sql

COPY, COUNT = 1, 40_000
PATRONS = range(100_000, 100_000 + COUNT)
TITLES = range(200_000, 200_000 + COUNT)


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write a dataset where every patron borrows one copy and holds it and one of its titles."""
    hold_pairs = [*zip(PATRONS, TITLES), *[(patron, COPY) for patron in PATRONS]]
    due_times = [utc("2024-01-24"), utc("2024-02-01")]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        checkout=[(patron, COPY, due) for patron in PATRONS for due in due_times],
        bib_record_item_record_link=[(title, COPY, 0) for title in TITLES],
        hold_request=[
            (hold, *pair, "0", "main") for hold, pair in enumerate(hold_pairs)
        ],
    )


@pytest.mark.parametrize(
    ("report", "column", "expected"),
    [
        (reports.renewal_eligibility, "bib_holds", (COUNT - 1, COUNT)),
        (reports.overdue_recall_list, "waiting_holds", (2 * COUNT - 2, COUNT)),
        (reports.top_titles_by_location, "patrons", (COUNT, 10)),
    ],
)
def test_avoids_patron_title_cross_product(spark, crowded, report, column, expected):
    assert report(spark, crowded).groupBy(column).agg(F.count("*")).collect() == [
        expected
    ]


@pytest.mark.parametrize(
    "name", ["renewal_eligibility", "overdue_recall_list", "top_titles_by_location"]
)
def test_high_fan_out_path_matches_reference_sql(spark, messy, monkeypatch, name):
    monkeypatch.setattr(overlaps, "MAX_FAN_OUT", 1)
    sql = getattr(reports_sql, f"{name.upper()}_SQL")
    assert_matches_sql(getattr(reports, name)(spark, messy), sql, messy)
