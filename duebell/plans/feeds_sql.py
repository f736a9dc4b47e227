"""Reference DuckDB SQL for each feed at its default run, used to verify the Spark plans in tests.

These queries aggregate after the full join fan-out, which the Spark plans avoid.
"""

TODAY = "DATE '2024-01-31'"

LOANS = f"""(
    SELECT patron_record_id AS patron_id, item_record_id AS item_id, due_gmt, checkout_gmt,
           loanrule_code_num AS loan_rule, renewal_count AS renewals,
           timezone('UTC', due_gmt)::DATE AS due_day, ({TODAY} - due_day)::INT AS days_late
    FROM checkout)"""

HOLDS = """(
    SELECT id AS hold_id, patron_record_id AS patron_id, record_id, status, placed_gmt,
           pickup_location_code AS pickup_location
    FROM hold_request)"""

LINKS = """(
    SELECT bib_record_id AS bib_id, item_record_id AS item_id, bibs_display_order = 0 AS is_primary
    FROM bib_record_item_record_link)"""

BIBS = "(SELECT id AS bib_id FROM record_metadata WHERE record_type_code = 'b')"

MARC_TITLES = """(
    SELECT record_id AS bib_id, content AS marc
    FROM subfield WHERE tag = 'a' AND marc_tag = '245')"""

PLAIN_TITLES = """(
    SELECT record_id AS bib_id, field_content AS plain
    FROM varfield WHERE marc_tag IS NULL AND varfield_type_code = 't')"""

BARCODE_FIELDS = """(
    SELECT record_id AS item_id, translate(field_content, ' ', '') AS item_barcode
    FROM varfield WHERE varfield_type_code = 'b')"""

_RECORDS = f"""
    numbered AS (
        SELECT *, format('{{}}{{}}a', record_type_code, record_num) AS label FROM record_metadata),
    patrons AS (
        SELECT id AS patron_id, label AS patron_no, owed_amt::DECIMAL(27, 2) AS money_owed
        FROM patron_record JOIN numbered USING (id) WHERE record_type_code = 'p'),
    copies AS (
        SELECT id AS item_id, label AS item_no, item_status_code, record_last_updated_gmt AS changed
        FROM item_record JOIN numbered USING (id) WHERE record_type_code = 'i'),
    titled_links AS (
        SELECT item_id, bib_id, is_primary, rtrim(ifnull(marc, plain), '/') AS title
        FROM {LINKS}
        LEFT JOIN {MARC_TITLES} USING (bib_id)
        LEFT JOIN {PLAIN_TITLES} USING (bib_id))"""

LOAN_COLUMNS = """patron_no, item_barcode, title, due_date, item_no, money_owed, loan_rule,
    item_holds, bib_holds, renewals, bib_no"""


def _loan_notices(zone: str = "UTC", counting: str = "ALL") -> str:
    return f"""(
    WITH {_RECORDS},
    counted AS (
        SELECT patron_no, item_barcode, title, item_no, money_owed, loan_rule, renewals, bib_no,
               timezone('{zone}', due_gmt)::DATE AS local_day,
               count({counting} item_hold) AS on_item, count({counting} bib_hold) AS on_bib
        FROM {LOANS}
        JOIN patrons USING (patron_id)
        JOIN copies USING (item_id)
        JOIN {BARCODE_FIELDS} USING (item_id)
        JOIN titled_links USING (item_id)
        LEFT JOIN (SELECT id AS bib_id, label AS bib_no FROM numbered
                   WHERE record_type_code = 'b') USING (bib_id)
        LEFT JOIN (SELECT record_id AS item_id, id AS item_hold FROM hold_request
                   WHERE status = '0') USING (item_id)
        LEFT JOIN (SELECT record_id AS bib_id, id AS bib_hold FROM hold_request) USING (bib_id)
        GROUP BY ALL)
    SELECT *, local_day AS due_day, strftime(local_day, '%m-%d-%Y') AS due_date,
           {TODAY} - local_day AS days_late,
           CASE WHEN on_item > 0 THEN on_item END AS item_holds,
           CASE WHEN on_bib > 0 THEN on_bib END AS bib_holds
    FROM counted)"""


LOAN_NOTICES = _loan_notices()

PICKUP_NOTICES = f"""(
    WITH {_RECORDS}
    SELECT *, strftime(timezone('UTC', changed), '%m-%d-%Y') AS last_update
    FROM (SELECT *, record_id AS item_id FROM {HOLDS})
    JOIN patrons USING (patron_id)
    JOIN copies USING (item_id)
    JOIN titled_links USING (item_id)
    WHERE is_primary)"""

OVERDUE_RECENT_SQL = (
    f"SELECT {LOAN_COLUMNS} FROM {LOAN_NOTICES} WHERE days_late BETWEEN 1 AND 30"
)

OVERDUE_WEEKLY_SQL = f"""
    SELECT {LOAN_COLUMNS}, (days_late // 7)::INT AS week
    FROM {LOAN_NOTICES} WHERE days_late IN (7, 14, 21, 28, 35, 42, 49)"""

RENEWALS_EXACT_SQL = f"SELECT {LOAN_COLUMNS} FROM {LOAN_NOTICES} WHERE days_late = -2"

RENEWALS_UPCOMING_SQL = f"""
    SELECT {LOAN_COLUMNS} FROM {LOAN_NOTICES} WHERE days_late BETWEEN -2 AND 0"""

OVERDUE_TRUE_HOLD_COUNTS_SQL = f"""
    SELECT {LOAN_COLUMNS} FROM {_loan_notices(counting="DISTINCT")}
    WHERE days_late BETWEEN 1 AND 30"""

OVERDUE_LOCAL_TIME_SQL = f"""
    SELECT {LOAN_COLUMNS} FROM {_loan_notices(zone="America/Los_Angeles")}
    WHERE due_day BETWEEN DATE '2023-10-20' AND DATE '2023-11-18'"""

HOLDS_ON_SHELF_SQL = f"""
    SELECT title, last_update, item_no, patron_no, pickup_location
    FROM {PICKUP_NOTICES} WHERE item_status_code = '!'"""

HOLDS_READY_SQL = f"""
    SELECT title, last_update, item_no, patron_no, pickup_location, barcode AS item_barcode
    FROM {PICKUP_NOTICES} LEFT JOIN item_record_property ON item_record_id = item_id
    WHERE changed < TIMESTAMPTZ '2024-01-31 11:00:00+00' AND pickup_location IS NOT NULL
      AND item_status_code IN ('!', '#') AND status IN ('b', 'i', '0')"""

OWN_FIELDS = """(
    SELECT id AS patron_id, barcode, record_num, varfield_type_code AS code, field_content
    FROM patron_view JOIN varfield_view USING (record_num) WHERE record_type_code = 'p')"""

TEXT_CHOICES = """(
    SELECT record_num, record_type_code IS NOT DISTINCT FROM 'p' AS is_own
    FROM varfield_view WHERE varfield_type_code = 'e' AND field_content IN ('t', 'T'))"""

SMS_PATRONS_SQL = f"""
    SELECT field_content AS phone_number, barcode
    FROM {OWN_FIELDS} JOIN {TEXT_CHOICES} USING (record_num) WHERE code = 'o'"""

SMS_PATRONS_STRICT_SQL = f"{SMS_PATRONS_SQL} AND is_own"

VOICE_PHONES = """(
    SELECT patron_record_id AS patron_id, phone_number
    FROM patron_record_phone WHERE patron_record_phone_type_id = 1)"""

VOICE_PATRONS_SQL = f"""
    SELECT phone_number, barcode FROM {OWN_FIELDS} JOIN {VOICE_PHONES} USING (patron_id)
    WHERE code = 'e' AND field_content IN ('p', 'P') AND barcode IS NOT NULL"""
