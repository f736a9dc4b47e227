"""Reference DuckDB SQL for each report with its default parameters, used as the test oracle."""

from duebell.audits.audits_sql import national_digits_sql
from duebell.plans.feeds_sql import (
    BIBS,
    HOLDS,
    HOLDS_READY_SQL,
    LINKS,
    LOAN_NOTICES,
    LOANS,
    OWN_FIELDS,
    TODAY,
    VOICE_PHONES,
)

DISTINCT_LOANS = f"""(
    SELECT DISTINCT patron_id, item_id, due_day, days_late FROM {LOANS}
    WHERE patron_id IS NOT NULL AND item_id IS NOT NULL AND due_day IS NOT NULL)"""

_DAYS_NOTICES = f"""(
    SELECT if(days_late > 0, 'overdue', 'renew') AS kind, * FROM {LOAN_NOTICES}
    WHERE days_late BETWEEN -2 AND 30
    UNION ALL BY NAME SELECT 'hold' AS kind, * FROM ({HOLDS_READY_SQL}))"""

_MARC = "FROM subfield WHERE record_id = bib_id AND tag = 'a' AND marc_tag ="
_PLAIN = "FROM varfield WHERE record_id = bib_id AND varfield_type_code = 't' AND marc_tag IS NULL"
_MARC_TITLE = f"(SELECT min(content) {_MARC} '245')"
_PLAIN_TITLE = f"(SELECT min(field_content) {_PLAIN})"
_TITLE = f"rtrim(ifnull({_MARC_TITLE}, {_PLAIN_TITLE}), '/')"

NOTICE_OUTBOX_SQL = f"""
    WITH choices AS (
        SELECT patron_id, barcode, format('p{{}}a', record_num) AS patron_no,
               field_content AS choice
        FROM {OWN_FIELDS} WHERE code = 'e'),
    routes AS (
        SELECT patron_no, 'text' AS channel, field_content AS phone_number
        FROM choices JOIN {OWN_FIELDS} USING (patron_id) WHERE choice IN ('t', 'T') AND code = 'o'
        UNION ALL SELECT patron_no, 'voice', phone_number
        FROM choices JOIN {VOICE_PHONES} USING (patron_id)
        WHERE choice IN ('p', 'P') AND barcode IS NOT NULL)
    SELECT DISTINCT kind, patron_no, item_no, ifnull(channel, 'none') AS channel, phone_number
    FROM {_DAYS_NOTICES} LEFT JOIN (FROM routes WHERE phone_number IS NOT NULL) USING (patron_no)
    WHERE patron_no IS NOT NULL AND item_no IS NOT NULL"""

PATRON_NOTICE_DIGEST_SQL = f"""
    SELECT * EXCLUDE (names), ifnull(array_to_string(names[:3], '; '), '') AS titles,
           greatest(len(names) - 3, 0) AS more_titles
    FROM (
        SELECT patron_no, count(DISTINCT item_no) FILTER (kind = 'hold') AS ready_items,
               count(DISTINCT item_no) FILTER (kind = 'overdue') AS overdue_items,
               count(DISTINCT item_no) FILTER (kind = 'renew') AS due_soon_items,
               min(due_day) AS earliest_due, max(money_owed) AS money_owed,
               list_sort(list(DISTINCT title) FILTER (title <> '')) AS names
        FROM {_DAYS_NOTICES} WHERE patron_no IS NOT NULL GROUP BY patron_no)"""

OVERDUE_CHANGES_BETWEEN_RUNS_SQL = f"""
    SELECT patron_no, item_no, due_date,
           CASE WHEN earlier_rows = 0 THEN 'new' WHEN later_rows = 0 THEN 'aged_out'
                ELSE 'continuing' END AS change, earlier_rows, later_rows
    FROM (SELECT patron_no, item_no, due_date, count(*) FILTER (days_late >= 8) AS earlier_rows,
                 count(*) FILTER (days_late <= 30) AS later_rows
          FROM {LOAN_NOTICES} WHERE days_late BETWEEN 1 AND 37 GROUP BY ALL)"""

NOTICE_VOLUME_CALENDAR_SQL = f"""
    WITH schedules(schedule, lates) AS (
        VALUES ('overdue_weekly', range(7, 50, 7)), ('overdue_recent', range(1, 31)),
               ('renewals_exact', [-2]), ('renewals_upcoming', [-2, -1, 0])),
    days AS (SELECT *, {TODAY} + unnest(range(30))::INT AS run_date FROM schedules),
    cells AS (SELECT run_date, schedule, run_date - unnest(lates)::INT AS due_day FROM days)
    SELECT run_date, schedule, count(item_id) AS loans, count(DISTINCT patron_id) AS patrons
    FROM cells LEFT JOIN {DISTINCT_LOANS} USING (due_day) GROUP BY ALL"""

RENEWAL_ELIGIBILITY_SQL = f"""
    SELECT *, item_holds + bib_holds = 0 AS renewable FROM (
        SELECT patron_id, item_id, due_day,
               (SELECT count(*) FROM {HOLDS} h WHERE record_id = l.item_id AND status = '0'
                AND h.patron_id IS DISTINCT FROM l.patron_id) AS item_holds,
               (SELECT count(DISTINCT hold_id) FROM {HOLDS} h JOIN {LINKS} k ON record_id = bib_id
                WHERE k.item_id = l.item_id
                AND h.patron_id IS DISTINCT FROM l.patron_id) AS bib_holds
        FROM {DISTINCT_LOANS} l WHERE days_late BETWEEN -2 AND 0)"""

OVERDUE_RECALL_LIST_SQL = f"""
    WITH wanted AS (
        SELECT *, item_id AS record_id FROM {DISTINCT_LOANS}
        UNION SELECT l.*, bib_id FROM {DISTINCT_LOANS} l JOIN {LINKS} USING (item_id))
    SELECT w.patron_id, item_id, due_day, days_late, count(*) AS waiting_holds,
           first(hold_id ORDER BY placed_gmt NULLS LAST, hold_id) AS first_hold_id,
           first(h.patron_id ORDER BY placed_gmt NULLS LAST, hold_id) AS first_patron_id
    FROM wanted w JOIN {HOLDS} h USING (record_id)
    WHERE days_late > 0 AND status = '0' AND h.patron_id <> w.patron_id
    GROUP BY ALL"""

OVERDUE_AGING_BY_RULE_SQL = f"""
    SELECT ['band', 'rule', '', 'total'][grouping(loan_rule, band) + 1] AS level, loan_rule, band,
           count(*) AS loans, count(DISTINCT patron_id) AS patrons,
           ifnull(list_sum([p.owed FOR p IN list(DISTINCT {{'id': id, 'owed': owed_amt}})]), 0)
               ::DECIMAL(38, 2) AS money_owed
    FROM (SELECT *, CASE WHEN days_late < 8 THEN '1-7' WHEN days_late < 31 THEN '8-30'
                         WHEN days_late < 50 THEN '31-49' ELSE '50+' END AS band
          FROM {LOANS} JOIN patron_record ON id = patron_id WHERE days_late > 0)
    GROUP BY ROLLUP (loan_rule, band)"""

LOANS_PAST_LAST_NOTICE_SQL = f"""
    SELECT patron_id, count(DISTINCT item_id) AS copies, min(due_day) AS oldest_due,
           owed_amt::DECIMAL(27, 2) AS money_owed
    FROM {DISTINCT_LOANS} JOIN patron_record ON id = patron_id WHERE days_late > 49 GROUP BY ALL"""

PICKUP_SHELF_LOAD_SQL = f"""
    WITH shelf AS (
        SELECT h.*, {TODAY} - timezone('UTC', record_last_updated_gmt)::DATE AS waited,
               row_number() OVER (PARTITION BY pickup_location, record_id) = 1 AS once
        FROM {HOLDS} h JOIN item_record i ON i.id = record_id
        LEFT JOIN record_metadata m ON m.id = record_id AND record_type_code = 'i'
        WHERE status IN ('b', 'i', '0') AND item_status_code IN ('!', '#'))
    SELECT pickup_location, count(*) AS holds, count(DISTINCT record_id) AS copies,
           count(DISTINCT patron_id) AS patrons,
           count(*) FILTER (once AND waited > 7) AS stale_copies,
           median(waited) FILTER (once) AS median_wait_days, max(waited)::INT AS max_wait_days
    FROM shelf GROUP BY ALL"""

HOLD_QUEUE_POSITIONS_SQL = f"""
    SELECT hold_id, record_id, patron_id,
           row_number() OVER (PARTITION BY record_id ORDER BY placed_gmt NULLS LAST, hold_id)
               AS queue_position,
           count(*) OVER (PARTITION BY record_id) AS queue_length
    FROM {HOLDS} WHERE status = '0' AND record_id IS NOT NULL"""

HIGH_DEMAND_TITLES_SQL = f"""
    WITH stock AS (SELECT DISTINCT bib_id, item_id FROM {LINKS} JOIN item_record ON id = item_id)
    SELECT *, (bib_holds + item_holds) / nullif(copies, 0) AS holds_per_copy FROM (
        SELECT bib_id, {_TITLE} AS title,
               (SELECT count(*) FROM stock s WHERE s.bib_id = b.bib_id) AS copies,
               (SELECT count(*) FROM hold_request WHERE record_id = b.bib_id) AS bib_holds,
               (SELECT count(*) FROM stock s JOIN hold_request ON record_id = item_id
                WHERE s.bib_id = b.bib_id AND status = '0') AS item_holds
        FROM {BIBS} b)
    WHERE bib_holds + item_holds > 3 * copies"""

TOP_TITLES_BY_LOCATION_SQL = f"""
    WITH asked AS (
        SELECT h.*, bib_id FROM {HOLDS} h JOIN {BIBS} ON bib_id = record_id
        UNION ALL SELECT h.*, bib_id FROM {HOLDS} h JOIN {LINKS} ON item_id = record_id
        WHERE is_primary AND bib_id IS NOT NULL AND record_id NOT IN {BIBS}),
    ranked AS (
        SELECT pickup_location, bib_id, count(DISTINCT patron_id) AS patrons,
               row_number() OVER (PARTITION BY pickup_location ORDER BY patrons DESC, bib_id)
                   AS place
        FROM asked WHERE patron_id IS NOT NULL AND pickup_location IS NOT NULL
        GROUP BY pickup_location, bib_id)
    SELECT pickup_location, place::INT AS place, bib_id, {_TITLE} AS title, patrons
    FROM ranked WHERE place <= 10"""

PATRON_CONTACT_TABLE_SQL = f"""
    WITH gathered AS (
        SELECT id, barcode, owed_amt,
            ARRAY(SELECT field_content FROM {OWN_FIELDS} WHERE patron_id = id AND code = 'e') AS e,
            ARRAY(SELECT field_content FROM {OWN_FIELDS} WHERE patron_id = id AND code = 'o') AS o,
            ARRAY(SELECT phone_number FROM {VOICE_PHONES} WHERE patron_id = id) AS phones
        FROM patron_view LEFT JOIN patron_record USING (id))
    SELECT id AS patron_id, barcode, owed_amt::DECIMAL(27, 2) AS money_owed,
           CASE WHEN e && ['t', 'T'] AND e && ['p', 'P'] THEN 'both'
                WHEN e && ['t', 'T'] THEN 'text' WHEN e && ['p', 'P'] THEN 'voice'
                WHEN len(e) > 0 THEN 'other' ELSE 'none' END AS preference,
           list_sort(list_distinct(o)) AS text_numbers,
           list_sort(list_distinct(phones)) AS voice_numbers
    FROM gathered"""

BIB_CATALOG_TABLE_SQL = f"""
    SELECT bib_id, {_TITLE} AS title,
           CASE WHEN {_MARC_TITLE} IS NOT NULL THEN 'marc'
                WHEN {_PLAIN_TITLE} IS NOT NULL THEN 'plain' ELSE 'none' END AS title_source,
           greatest((SELECT count(*) {_MARC} '245'), 1)
               * greatest((SELECT count(*) {_PLAIN}), 1) AS title_rows,
           (SELECT min(content) {_MARC} '100') AS author,
           list_sort(list_distinct(ARRAY(SELECT content {_MARC} '650'))) AS subjects,
           (SELECT count(*) FROM subfield WHERE record_id = bib_id) AS subfields
    FROM {BIBS}"""


def _connected_components_sql(members_sql: str) -> str:
    """Return SQL that labels each node with the smallest node ID in its connected component.

    ``members_sql`` selects (node, value) pairs. Nodes that share a value are connected.
    """
    return f"""(
    WITH RECURSIVE members(node, shared) AS MATERIALIZED ({members_sql}),
    edges AS MATERIALIZED (
        SELECT DISTINCT x.node, y.node AS neighbour FROM members x JOIN members y USING (shared)),
    reach(origin, node) AS (
        SELECT node, node FROM members
        UNION SELECT origin, neighbour FROM reach JOIN edges USING (node) WHERE neighbour > origin)
    SELECT node, min(origin) AS group_id FROM reach GROUP BY node)"""


_PHONE_HOLDERS = f"""
    SELECT id, NULL::VARCHAR FROM patron_view
    UNION SELECT patron_id, {national_digits_sql("number")} AS digits FROM (
        SELECT patron_id, field_content AS number FROM {OWN_FIELDS} WHERE code = 'o'
        UNION SELECT id, phone_number FROM patron_record_phone
        JOIN patron_view ON id = patron_record_id)
    WHERE length(digits) = 10 AND digits <> repeat(digits[1], 10)"""

SHARED_PHONE_HOUSEHOLDS_SQL = f"""
    SELECT node AS patron_id, group_id AS household_id,
           count(*) OVER (PARTITION BY group_id) AS members
    FROM {_connected_components_sql(_PHONE_HOLDERS)}"""

_BOUND = f"SELECT bib_id, item_id FROM {LINKS} WHERE bib_id IS NOT NULL AND item_id IS NOT NULL"

_GROUP_HOLDS = """(
    SELECT count(*) FROM grouped o JOIN hold_request ON record_id = o.node
    WHERE o.group_id = g.group_id)"""

BOUND_VOLUME_GROUPS_SQL = f"""
    WITH grouped AS MATERIALIZED {_connected_components_sql(_BOUND)}
    SELECT node AS bib_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_bibs,
           (SELECT count(DISTINCT item_id) FROM grouped o JOIN ({_BOUND}) k ON k.bib_id = o.node
            WHERE o.group_id = g.group_id) AS group_copies,
           {_GROUP_HOLDS} AS group_holds
    FROM grouped g"""

_WORK_KEYS = r"""
    WITH keyed AS (
        SELECT record_id, marc_tag, regexp_replace(content, '[^0-9]', '', 'g') AS digits,
               translate(regexp_replace(content, '[^0-9A-Za-z[:^ascii:]]', '', 'g'),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS words
        FROM subfield WHERE tag = 'a' AND record_id IS NOT NULL)
    SELECT record_id, [digits] FROM keyed WHERE marc_tag = '020' AND length(digits) IN (10, 13)
    UNION SELECT record_id, [t.words, a.words] FROM keyed t JOIN keyed a USING (record_id)
    WHERE t.marc_tag = '245' AND a.marc_tag = '100' AND t.words <> '' AND a.words <> ''"""

DUPLICATE_BIB_GROUPS_SQL = f"""
    WITH grouped AS MATERIALIZED {_connected_components_sql(_WORK_KEYS)}
    SELECT node AS bib_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_bibs,
           {_GROUP_HOLDS} AS group_holds
    FROM grouped g QUALIFY group_bibs > 1"""

APPROX_LATENESS_PERCENTILES_SQL = f"""
    SELECT loan_rule, count(*) AS loans, max(days_late) AS max_days,
           quantile_disc(days_late, 0.5) AS p50_days, quantile_disc(days_late, 0.9) AS p90_days,
           quantile_disc(days_late, 0.99) AS p99_days
    FROM {LOANS} WHERE days_late > 0 GROUP BY loan_rule"""

EXACT_OVERDUE_REACH_SQL = f"""
    SELECT run_date, count(due_day) AS loans, count(DISTINCT patron_id) AS patrons
    FROM (SELECT DATE '2024-01-01' + range::INT AS run_date FROM range(60))
    LEFT JOIN {LOANS} ON due_day BETWEEN run_date - 30 AND run_date - 1 GROUP BY ALL"""

WAITING_TITLE_HOLDS_SQL = f"""
    SELECT hold_id, bib_id, placed_gmt
    FROM {HOLDS} JOIN {BIBS} ON bib_id = record_id WHERE status = '0'"""

AVAILABLE_COPIES_SQL = f"""
    SELECT bib_id, item_id FROM {LINKS} ANTI JOIN {LOANS} USING (item_id)
    JOIN item_record ON id = item_id WHERE item_status_code = '-'"""

EXPIRED_PICKUPS_SQL = f"""
    WITH expired AS (
        SELECT id AS item_id,
               ({TODAY} - timezone('UTC', record_last_updated_gmt)::DATE)::INT AS days_on_shelf
        FROM item_record JOIN record_metadata USING (id)
        WHERE item_status_code IN ('!', '#') AND record_type_code = 'i' AND days_on_shelf > 7),
    uncollected AS (
        SELECT item_id, days_on_shelf, hold_id, patron_id, pickup_location
        FROM expired LEFT JOIN {HOLDS} ON record_id = item_id AND status IN ('b', 'i', '0')
        QUALIFY row_number() OVER (
            PARTITION BY item_id ORDER BY status = '0', placed_gmt NULLS LAST, hold_id) = 1),
    waiting AS (
        FROM {HOLDS} JOIN (
            SELECT item_id, bib_id AS record_id FROM {LINKS}
            UNION SELECT item_id, item_id FROM expired) USING (record_id)
        WHERE status = '0' AND patron_id IS NOT NULL)
    SELECT u.*, w.hold_id AS next_hold_id, w.patron_id AS next_patron_id,
           w.pickup_location AS next_pickup_location
    FROM uncollected u
    LEFT JOIN waiting w ON w.item_id = u.item_id AND w.patron_id IS DISTINCT FROM u.patron_id
    QUALIFY row_number() OVER (
        PARTITION BY u.item_id ORDER BY placed_gmt NULLS LAST, w.hold_id) = 1"""

FILLED_HOLD_WAITS_SQL = """
    WITH waits AS (
        SELECT pickup_location_code AS pickup_location, timezone('UTC', shelved_gmt)::DATE AS day,
               if(placed_gmt <= shelved_gmt, day - timezone('UTC', placed_gmt)::DATE, NULL) AS wait
        FROM filled_hold)
    SELECT pickup_location, date_trunc('month', day)::DATE AS month, count(*) AS holds,
           count(*) - count(wait) AS unmeasured, median(wait) AS median_wait_days,
           quantile_cont(wait, 0.75) AS p75_wait_days, max(wait)::INT AS max_wait_days
    FROM waits GROUP BY ALL"""
