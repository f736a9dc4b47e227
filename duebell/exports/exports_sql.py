"""DuckDB reference queries that give tests the expected export results for the default run."""

from duebell.audits.audits_sql import UNSAFE_CHARS_PATTERN
from duebell.plans import feeds_sql as feeds

# Feed file header lines
SHELF_HEADER = "title|last_update|item_no|patron_no|pickup_location"
READY_HEADER = f"{SHELF_HEADER}|item_barcode"
LOAN_HEADER = "|".join(name.strip() for name in feeds.LOAN_COLUMNS.split(","))


def build_line_sql(header: str) -> str:
    return " || '|' || ".join(
        f"ifnull({name}::VARCHAR, '')" for name in header.split("|")
    )


def _build_file_sql(
    feed: str,
    rows_sql: str,
    path: str,
    header: str,
    fields: str = "",
    sort_key: str = "''",
) -> str:
    """Build a subquery for a file's header and data rows, each with ``position`` and ``text``."""
    directory, file_name = path.split("/")
    return f"""(
    SELECT '{feed}' AS feed, '{directory}' AS directory, '{file_name}' AS file_name, * FROM (
        SELECT '{header}' AS text, 0 AS position
        UNION ALL SELECT text, row_number() OVER (ORDER BY sort_key NULLS LAST, text)
        FROM (SELECT {build_line_sql(fields or header)} AS text, {sort_key} AS sort_key FROM ({rows_sql}))))"""


def build_loan_file_sql(feed: str, path: str, days_late_predicate: str) -> str:
    rows_sql = f"FROM loan_notices WHERE days_late {days_late_predicate}"
    return _build_file_sql(feed, rows_sql, path, LOAN_HEADER, sort_key="patron_no")


def build_ready_file_sql(rows_sql: str) -> str:
    return _build_file_sql(
        "holds_ready", rows_sql, "Holds/holds013124.txt", SHELF_HEADER, READY_HEADER
    )


def _build_contact_file_sql(feed: str, rows_sql: str, path: str) -> str:
    return _build_file_sql(
        feed, rows_sql, path, "phone|barcode", "phone_number|barcode", "barcode"
    )


def union_files_sql(*file_queries: str) -> str:
    return f"(WITH loan_notices AS {feeds.LOAN_NOTICES} {' UNION ALL '.join(file_queries)})"


def build_numbered_lines_sql(*file_queries: str) -> str:
    return f"""
    SELECT directory, file_name,
           row_number() OVER (PARTITION BY file_name ORDER BY position, part) AS line_no, line
    FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS part
          FROM (SELECT *, string_split(text, chr(10)) AS lines FROM {union_files_sql(*file_queries)}))"""


_HOLDS_PATH = "Holds/holds013124.txt"
SHELF_FILE = _build_file_sql(
    "holds_on_shelf", feeds.HOLDS_ON_SHELF_SQL, _HOLDS_PATH, SHELF_HEADER
)
READY_FILE = build_ready_file_sql(feeds.HOLDS_READY_SQL)
WEEKLY_FILES = [
    build_loan_file_sql(
        "overdue_weekly", f"Overdue/overdue013124_{week}.txt", f"= {7 * week}"
    )
    for week in range(1, 8)
]
RECENT_FILE = build_loan_file_sql(
    "overdue_recent", "Overdue/overdue013124.txt", "BETWEEN 1 AND 30"
)
EXACT_FILE = build_loan_file_sql("renewals_exact", "Renew/renew013124.txt", "= -2")
UPCOMING_FILE = build_loan_file_sql(
    "renewals_upcoming", "Renew/renew013124.txt", "BETWEEN -2 AND 0"
)
SMS_FILE = _build_contact_file_sql(
    "sms_patrons", feeds.SMS_PATRONS_SQL, "text_patrons/sms013124.txt"
)
VOICE_FILE = _build_contact_file_sql(
    "voice_patrons", feeds.VOICE_PATRONS_SQL, "voice_patrons/voice013124.txt"
)

EXPORT_CIRCULATION_NOTICES_SQL = build_numbered_lines_sql(
    SHELF_FILE, *WEEKLY_FILES, EXACT_FILE
)
EXPORT_READY_HOLDS_SQL = build_numbered_lines_sql(READY_FILE)
EXPORT_LOAN_NOTICES_SQL = build_numbered_lines_sql(RECENT_FILE, UPCOMING_FILE)
EXPORT_CONTACT_LISTS_SQL = build_numbered_lines_sql(SMS_FILE, VOICE_FILE)

EXPORT_RUN_MANIFEST_SQL = f"""
    SELECT feed, directory, file_name, max(position) AS row_count, 'published' AS status
    FROM {union_files_sql(READY_FILE, *WEEKLY_FILES, RECENT_FILE, UPCOMING_FILE, SMS_FILE, VOICE_FILE)}
    GROUP BY ALL"""

_UNSAFE_COLUMN_CASES = " ".join(
    f"WHEN regexp_matches({name}, {UNSAFE_CHARS_PATTERN}) THEN '{name}'"
    for name in READY_HEADER.split("|")
)

EXPORT_READY_HOLDS_CHECKED_SQL = f"""
    SELECT * EXCLUDE (bad_column),
           if(bad_column IS NULL, 'published', 'quarantined') AS destination, bad_column
    FROM (SELECT *, CASE {_UNSAFE_COLUMN_CASES} END AS bad_column FROM ({feeds.HOLDS_READY_SQL}))"""

BACKFILL_OVERDUE_WEEKLY_SQL = f"""
    SELECT due_day + 7 * week AS run_date,
           format('overdue{{}}_{{}}.txt', strftime(run_date, '%m%d%y'), week) AS file_name,
           {feeds.LOAN_COLUMNS}, week
    FROM (SELECT *, unnest(range(1, 8))::INT AS week FROM {feeds.LOAN_NOTICES})
    WHERE run_date BETWEEN DATE '2024-01-22' AND DATE '2024-01-31'"""

_PATRONS_OWING_SQL = f"""
    SELECT id AS patron_id, barcode, owed_amt::DECIMAL(27, 2) AS money_owed,
           count(due_day) AS overdue_loans, min(due_day) AS oldest_due
    FROM patron_record LEFT JOIN patron_view USING (id)
    LEFT JOIN {feeds.LOANS} loans ON loans.patron_id = id AND days_late > 0
    WHERE owed_amt >= 10 GROUP BY ALL"""

EXPORT_SQL_FEED_SQL = build_numbered_lines_sql(
    _build_file_sql(
        "fines",
        _PATRONS_OWING_SQL,
        "Fines/fines013124.txt",
        "patron_id|barcode|money_owed|overdue_loans|oldest_due",
        sort_key="row(barcode IS NULL, barcode, patron_id)",
    )
)
