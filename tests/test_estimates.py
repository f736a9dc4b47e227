"""Test sketch-based estimates and samples against exact counts."""

from collections import Counter
from datetime import date, timedelta

import pytest

from duebell import Tables, plans, reports
from duebell.reports.reports_sql import EXACT_OVERDUE_REACH_SQL
from duebell.storage.stored import load
from tests.datasets import WORKED_EXAMPLE, utc, write_tables
from tests.helpers import assert_matches_sql, row_counts, run_duckdb


@pytest.mark.parametrize("dataset", ["messy", "empty"])
def test_reach_is_exact_at_low_cardinality(spark, request, dataset):
    source = request.getfixturevalue(dataset)
    assert_matches_sql(
        reports.approx_overdue_reach(spark, source), EXACT_OVERDUE_REACH_SQL, source
    )


def test_reach_at_high_cardinality_is_accurate_bounded_and_ignores_duplicates(
    spark, tmp_path
):
    loans = [
        (n % 150_001, 1, utc("2024-01-10") + timedelta(n % 4 * 9))
        for n in range(240_000)
    ]
    source = write_tables(tmp_path / "once", checkout=loans)
    duplicated_source = write_tables(tmp_path / "twice", checkout=loans[::-1] + loans)
    estimated = sorted(
        row_counts(reports.approx_overdue_reach(spark, source, tmp_path / "summaries"))
    )
    exact = sorted(row_counts(run_duckdb(EXACT_OVERDUE_REACH_SQL, source)))
    for actual, (day, count, patrons) in zip(estimated, exact, strict=True):
        assert actual == (day, count, pytest.approx(patrons, rel=0.03))
    assert sorted(
        row_counts(reports.approx_overdue_reach(spark, duplicated_source))
    ) == [(day, 2 * count, patrons) for day, count, patrons in estimated]
    sketch_rows = load(spark, tmp_path / "summaries").collect()
    assert min(row.due_day for row in sketch_rows) == date(2024, 1, 10)
    assert max(len(row.patrons) for row in sketch_rows) <= 2**18


@pytest.mark.parametrize(
    "records",
    [
        pytest.param(
            [r for r in range(1, 60_000) for _ in range(1 + 3_000 // r)], id="skewed"
        ),
        pytest.param(list(range(24_577)), id="so even that the sketch keeps nothing"),
        pytest.param([5, None, 5, 6], id="few"),
        pytest.param([None], id="none"),
    ],
)
def test_most_held_records_are_within_error_bounds(spark, tmp_path, records):
    source = write_tables(
        tmp_path, hold_request=[(n, None, r) for n, r in enumerate(records)]
    )
    exact_counts = Counter(record for record in records if record is not None)
    top_rows = sorted(reports.approx_most_held_records(spark, source).collect())
    assert [row.place for row in top_rows] == list(
        range(1, min(20, len(exact_counts)) + 1)
    )
    assert [row.holds for row in top_rows] == sorted(
        (row.holds for row in top_rows), reverse=True
    )
    total = exact_counts.total()
    exact_top_counts = [exact_counts.pop(row.record_id) for row in top_rows]
    for row, holds in zip(top_rows, exact_top_counts):
        assert (row.holds, row.total_holds) == (
            pytest.approx(holds, abs=total / 2_000),
            total,
        )
    assert (
        max(exact_counts.values(), default=0)
        <= min(exact_top_counts, default=0) + total / 1_000
    )


def test_sample_is_stratified_by_loan_rule_and_independent_of_row_order(spark, messy):
    feed_rows = row_counts(plans.overdue_recent(spark, messy))
    sampled_rows = row_counts(reports.sample_notices_for_review(spark, messy))
    assert Counter(row[:-2] for row in sampled_rows) < feed_rows
    for rule, stratum_size in Counter(row[6] for row in feed_rows).items():
        ranks_and_sizes = sorted(row[-2:] for row in sampled_rows if row[6] == rule)
        assert ranks_and_sizes == [
            (rank, stratum_size) for rank in range(1, min(stratum_size, 25) + 1)
        ]

    tables = Tables(spark, messy)
    repartitioned = tables.replacing(checkout=tables["checkout"].repartition(7))
    assert (
        row_counts(reports.sample_notices_for_review(spark, repartitioned))
        == sampled_rows
    )
    assert (
        row_counts(reports.sample_notices_for_review(spark, messy, seed=1))
        != sampled_rows
    )


def test_sample_is_uniform_within_loan_rules(spark, tmp_path):
    loans = [
        (1, 14, utc("2024-01-24"), rule, n) for rule in range(20) for n in range(200)
    ]
    source = write_tables(tmp_path, **{**WORKED_EXAMPLE, "checkout": loans})
    sampled_rows = reports.sample_notices_for_review(spark, source).collect()
    quartile_counts = Counter(row.renewals // 50 for row in sampled_rows)
    assert [quartile_counts[n] for n in range(4)] == pytest.approx([125] * 4, abs=30)
