"""Run user-supplied SQL against the source tables, so feeds can be added without code changes."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from duebell.clock import DEFAULT_RUN, Run
from duebell.sources.schemas import SCHEMAS
from duebell.sources.tables import Source, open_tables

LOANS_LATE_BY_RULE = """
    WITH by_patron AS (
        SELECT loanrule_code_num AS loan_rule, patron_record_id AS id, count(*) AS loans
        FROM checkout
        WHERE due_gmt >= timestamp(date_sub(:run_date, :days) || ' 00:00:00 ' || :zone)
          AND due_gmt < timestamp(date_sub(:run_date, :days - 1) || ' 00:00:00 ' || :zone)
        GROUP BY ALL)
    SELECT loan_rule, sum(loans) AS loans, count(*) AS patrons,
           count_if(owed_amt > 0) AS patrons_owing
    FROM by_patron JOIN patron_record USING (id)
    GROUP BY loan_rule"""


def run_sql_report(
    spark: SparkSession,
    source: Source,
    sql: str = LOANS_LATE_BY_RULE,
    days: int = 14,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Run a SQL report with the ``:days`` parameter bound.

    The default query counts loans that are exactly ``days`` days overdue, grouped by loan rule.
    """
    return run_query(spark, source, sql, {"days": days}, run)


def run_query(
    spark: SparkSession,
    source: Source,
    sql: str,
    parameters: Mapping[str, Any] | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Run a Spark SQL query that references the source tables by name.

    Parameters are bound, never interpolated. ``:run_date``, ``:as_of`` and ``:zone`` are always
    available. Tables are exposed as CTEs scoped to this query, so session views are unaffected.
    """
    tables = open_tables(spark, source)
    tokens = set(re.findall(r"\w+", sql.lower()))
    referenced_tables = {name: tables[name] for name in SCHEMAS if name in tokens}
    if referenced_tables:
        ctes = ", ".join(f"{name} AS (TABLE {{{name}}})" for name in referenced_tables)
        escaped_sql = sql.rstrip("; \t\r\n").replace("{", "{{").replace("}", "}}")
        sql = f"WITH {ctes} ({escaped_sql}\n)"
    run_parameters = {"run_date": run.day, "as_of": run.as_of, "zone": run.zone}
    return spark.sql(
        sql, args={**run_parameters, **(parameters or {})}, **referenced_tables
    )
