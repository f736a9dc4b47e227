"""Tests for reading snapshots, user-supplied SQL and feed files. Malformed lines are synthetic."""

from datetime import date

import pytest

from duebell import DEFAULT_RUN, Run, Tables, plans, streaming
from duebell.errors import SchemaMismatchError
from duebell.plans.loans import LOAN_FIELDS
from duebell.sources.sql_reports import run_query, run_sql_report
from duebell.storage.stored import load
from tests.datasets import utc
from tests.helpers import executed_plan, settings

HEADER = "|".join(LOAN_FIELDS)


@pytest.mark.parametrize("job", [plans.overdue_recent, streaming.stream_overdue_feed])
def test_renamed_column_raises_schema_mismatch(spark, worked, tmp_path, job):
    tables = Tables(spark, worked)
    renamed_path = str(tmp_path / "renamed")
    tables["checkout"].withColumnRenamed("due_gmt", "due").write.parquet(renamed_path)
    with pytest.raises(SchemaMismatchError, match="due_gmt is missing"):
        job(spark, tables.replacing(checkout=renamed_path))


def test_run_query_binds_parameters_and_leaves_no_temp_views(spark, worked):
    sql = """SELECT id, '{x}' AS braces, :run_date AS day FROM Item_Record
             WHERE item_status_code = :status ORDER BY id DESC -- newest first"""
    actual = run_query(spark, worked, sql, {"status": "!"}).collect()
    assert actual == [(12, "{x}", DEFAULT_RUN.day), (11, "{x}", DEFAULT_RUN.day)]
    assert (
        run_query(spark, worked, f"{sql}\n;", {"status": "' OR ''='"}).collect() == []
    )
    assert spark.catalog.listTables() == []


def test_sql_report_uses_local_dates_and_pushes_down_filter(spark, worked):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        utc_df = run_sql_report(spark, worked, days=7)
        assert "GreaterThanOrEqual(due_gmt" in executed_plan(utc_df)
    assert utc_df.collect() == [(5, 2, 1, 1)]
    pacific_run = Run(utc("2024-01-31 20:00"), "America/Los_Angeles")
    assert run_sql_report(spark, worked, days=7, run=pacific_run).collect() == [
        (5, 1, 1, 1)
    ]
