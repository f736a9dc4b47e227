"""Reference DuckDB SQL queries that give the tests each streaming job's expected final result."""

from duebell.plans.feeds_sql import HOLDS, LOANS, OWN_FIELDS, TEXT_CHOICES
from duebell.reports.reports_sql import DISTINCT_LOANS

STREAM_HOLD_COUNTS_SQL = """
    SELECT record_id, count(*) AS holds, count(*) FILTER (status = '0') AS waiting_holds,
           max(placed_gmt) AS last_placed
    FROM hold_request WHERE record_id IS NOT NULL GROUP BY ALL"""

STREAM_DAILY_HOLDS_BY_LOCATION_SQL = f"""
    SELECT timezone('UTC', placed_gmt)::DATE AS placed_day, pickup_location, count(*) AS holds,
           count(DISTINCT patron_id) AS patrons
    FROM {HOLDS} WHERE placed_gmt IS NOT NULL GROUP BY ALL"""

STREAM_LOAN_NOTICES_ONCE_SQL = f"""
    SELECT *, if(days_late > 0, 'overdue', 'renew') AS kind
    FROM {DISTINCT_LOANS} WHERE days_late BETWEEN -2 AND 30"""

STREAM_CHECKOUT_VISITS_SQL = f"""
    WITH paused AS (
        SELECT *, lag(checkout_gmt) OVER (PARTITION BY patron_id ORDER BY checkout_gmt) AS previous,
               checkout_gmt - previous > INTERVAL 30 MINUTE AS after_pause
        FROM {LOANS} WHERE patron_id IS NOT NULL AND checkout_gmt IS NOT NULL),
    numbered AS (
        SELECT *, sum(if(after_pause, 1, 0))
                  OVER (PARTITION BY patron_id ORDER BY checkout_gmt) AS visit
        FROM paused)
    SELECT patron_id, min(checkout_gmt) AS first_checkout, max(checkout_gmt) AS last_checkout,
           count(DISTINCT item_id) AS copies, min(due_gmt) AS earliest_due
    FROM numbered GROUP BY patron_id, visit"""

STREAM_RECALL_ALERTS_SQL = f"""
    SELECT DISTINCT hold_id, l.patron_id AS borrower_id, due_gmt, item_id,
           h.patron_id AS requester_id, placed_gmt
    FROM {HOLDS} h JOIN {LOANS} l ON record_id = item_id
    WHERE status = '0' AND h.patron_id <> l.patron_id
      AND placed_gmt BETWEEN checkout_gmt AND due_gmt"""

STREAM_SMS_ENROLMENT_SQL = f"""
    SELECT DISTINCT patron_id, field_content AS phone_number, barcode
    FROM {OWN_FIELDS} JOIN {TEXT_CHOICES} USING (record_num)
    WHERE code = 'o' AND is_own AND field_content IS NOT NULL"""

STREAM_SOURCE_REPLICA_SQL = """
    WITH original AS (
        SELECT 'checkout' AS table_name, item_record_id AS key, * FROM checkout
        UNION ALL BY NAME
        SELECT 'hold_request' AS table_name, id AS key, id AS hold_id, * FROM hold_request
        UNION ALL BY NAME
        SELECT 'item_record' AS table_name, id AS key, id AS record_id, * FROM item_record
        UNION ALL BY NAME
        SELECT 'patron_record' AS table_name, id AS key, id AS record_id, * FROM patron_record
        UNION ALL BY NAME
        SELECT 'record_metadata' AS table_name, id AS key, id AS record_id, * FROM record_metadata),
    deciding AS (
        SELECT *, CASE WHEN table_name = 'checkout' THEN item_record_id
                       WHEN table_name = 'hold_request' THEN hold_id
                       WHEN table_name IN ('item_record', 'patron_record', 'record_metadata')
                       THEN record_id END AS key
        FROM row_change WHERE operation IN ('insert', 'update', 'delete') AND key IS NOT NULL
        QUALIFY id = max(id) OVER (PARTITION BY table_name, key))
    SELECT * EXCLUDE (id, commit_no, committed_gmt, operation, key) FROM (
        FROM deciding WHERE operation <> 'delete'
        UNION ALL BY NAME FROM original ANTI JOIN deciding USING (table_name, key))"""
