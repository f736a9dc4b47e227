"""Reference DuckDB SQL for the source jobs with default parameters, used as the test oracle."""

from duebell.plans.feeds_sql import LOANS
from duebell.sources.schemas import SCHEMAS

STAGE_SOURCE_SNAPSHOT_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count
    FROM {table}""" for table, schema in SCHEMAS.items() for column in schema.names)

RUN_SQL_REPORT_SQL = f"""
    SELECT loan_rule, count(*) AS loans, count(DISTINCT id) AS patrons,
           count(DISTINCT id) FILTER (owed_amt > 0) AS patrons_owing
    FROM {LOANS} JOIN patron_record ON id = patron_id WHERE days_late = 14 GROUP BY loan_rule"""
