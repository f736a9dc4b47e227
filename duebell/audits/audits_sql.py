"""DuckDB reference queries for the audits at the default run, used for expected test results."""

from duebell.plans.feeds_sql import (
    BARCODE_FIELDS,
    HOLDS,
    LINKS,
    LOANS,
    MARC_TITLES,
    OWN_FIELDS,
    PLAIN_TITLES,
    SMS_PATRONS_SQL,
    TEXT_CHOICES,
    VOICE_PATRONS_SQL,
    VOICE_PHONES,
)

UNSAFE_CHARS_PATTERN = r"'[|\r\n]'"


def _has_metadata_sql(column: str, type_code: str) -> str:
    return f"EXISTS (FROM record_metadata WHERE id = {column} AND record_type_code = '{type_code}')"


def national_digits_sql(column: str) -> str:
    digits = f"regexp_replace({column}, '[^0-9]', '', 'g')"
    return f"if(length({digits}) = 11 AND {digits}[1] = '1', {digits}[2:], {digits})"


DROPPED_LOANS_AUDIT_SQL = f"""
    FROM (
        SELECT patron_id AS patron_record_id, item_id AS item_record_id, due_gmt, CASE
            WHEN due_gmt IS NULL THEN 'no_due_date'
            WHEN NOT EXISTS (FROM patron_record WHERE id = patron_id) THEN 'no_patron'
            WHEN NOT {_has_metadata_sql("patron_id", "p")} THEN 'no_patron_metadata'
            WHEN NOT EXISTS (FROM item_record WHERE id = item_id) THEN 'no_item'
            WHEN NOT {_has_metadata_sql("item_id", "i")} THEN 'no_item_metadata'
            WHEN NOT EXISTS (FROM varfield WHERE record_id = item_id AND varfield_type_code = 'b')
                THEN 'no_barcode'
            WHEN NOT EXISTS (FROM {LINKS} k WHERE k.item_id = l.item_id) THEN 'no_bib_link'
            END AS reason
        FROM {LOANS} l WHERE due_gmt IS NULL OR days_late BETWEEN -2 AND 30)
    WHERE reason IS NOT NULL"""

WITHHELD_HOLDS_AUDIT_SQL = f"""
    FROM (
        SELECT hold_id, patron_id, record_id AS item_id, CASE
            WHEN status IS NULL OR status NOT IN ('b', 'i', '0') THEN 'hold_status'
            WHEN pickup_location IS NULL THEN 'no_pickup_location'
            WHEN NOT EXISTS (FROM patron_record WHERE id = patron_id)
                OR NOT {_has_metadata_sql("patron_id", "p")} THEN 'no_patron'
            WHEN m.id IS NULL THEN 'no_item_metadata'
            WHEN NOT EXISTS (FROM {LINKS} k WHERE k.item_id = record_id AND is_primary)
                THEN 'no_primary_bib'
            WHEN record_last_updated_gmt IS NULL THEN 'no_update_time'
            WHEN record_last_updated_gmt >= TIMESTAMPTZ '2024-01-31 11:00:00+00' THEN 'too_recent'
            END AS reason
        FROM {HOLDS}
        JOIN item_record i ON i.id = record_id AND item_status_code IN ('!', '#')
        LEFT JOIN record_metadata m ON m.id = record_id AND m.record_type_code = 'i')
    WHERE reason IS NOT NULL"""

SMS_ENROLLED_WITHOUT_CONSENT_SQL = f"""
    SELECT patron_id, barcode, count(*) AS feed_rows,
           patron_id IN (SELECT patron_id FROM {OWN_FIELDS}
                         WHERE code = 'e' AND field_content IN ('p', 'P')) AS chose_voice
    FROM {OWN_FIELDS} JOIN {TEXT_CHOICES} USING (record_num)
    WHERE code = 'o'
    GROUP BY patron_id, barcode HAVING NOT bool_or(is_own)"""

UNREACHABLE_PATRONS_SQL = f"""
    WITH chosen AS (
        SELECT patron_id, lower(field_content) AS channel FROM {OWN_FIELDS}
        WHERE code = 'e' AND field_content IN ('t', 'T', 'p', 'P')),
    numbers AS (
        SELECT patron_id, 't' AS channel, field_content AS number FROM {OWN_FIELDS} WHERE code = 'o'
        UNION ALL SELECT patron_id, 'p', phone_number FROM {VOICE_PHONES}),
    judged AS (
        SELECT patron_id, CASE
            WHEN v.id IS NULL THEN 'unknown_patron'
            WHEN patron_id NOT IN (SELECT patron_id FROM chosen) THEN 'no_preference'
            WHEN patron_id NOT IN (
                SELECT patron_id FROM chosen JOIN numbers USING (patron_id, channel)
                WHERE regexp_matches(number, '[0-9]')) THEN 'no_number'
            WHEN ifnull(barcode, '') = '' THEN 'no_barcode' END AS reason
        FROM {LOANS} LEFT JOIN patron_view v ON v.id = patron_id
        WHERE patron_id IS NOT NULL AND days_late BETWEEN -2 AND 30)
    SELECT patron_id, count(*) AS loans, reason FROM judged WHERE reason IS NOT NULL GROUP BY ALL"""

PHONE_NUMBER_VALIDATION_SQL = f"""
    WITH contacts AS (
        SELECT 'text' AS channel, * FROM ({SMS_PATRONS_SQL})
        UNION ALL SELECT 'voice', * FROM ({VOICE_PATRONS_SQL})),
    judged AS (
        SELECT *, {national_digits_sql("phone_number")} AS digits, CASE
            WHEN ifnull(digits, '') = '' THEN 'missing'
            WHEN length(digits) <> 10 THEN 'wrong_length'
            WHEN digits = repeat(digits[1], 10) THEN 'placeholder'
            ELSE 'valid' END AS verdict
        FROM contacts)
    SELECT channel, barcode, phone_number,
           if(verdict = 'valid', digits, NULL) AS normalized, verdict
    FROM judged"""

_VARFIELD_BARCODES_SQL = """(
    SELECT DISTINCT record_id, translate(field_content, ' ', '') AS cleaned
    FROM varfield WHERE varfield_type_code = 'b' AND cleaned <> '')"""

ITEM_BARCODE_MISMATCHES_SQL = f"""
    WITH properties AS (
        SELECT DISTINCT item_record_id AS record_id, translate(barcode, ' ', '') AS cleaned
        FROM item_record_property WHERE cleaned <> ''),
    listed AS (
        SELECT id AS item_id,
               list_sort(ARRAY(SELECT cleaned FROM {_VARFIELD_BARCODES_SQL} WHERE record_id = id)) AS f,
               list_sort(ARRAY(SELECT cleaned FROM properties WHERE record_id = id)) AS p
        FROM item_record)
    SELECT item_id, CASE
            WHEN len(f) + len(p) = 0 THEN 'no_barcode' WHEN len(f) = 0 THEN 'no_field'
            WHEN len(p) = 0 THEN 'no_property' WHEN f <> p THEN 'different' END AS problem,
           f AS field_barcodes, p AS property_barcodes
    FROM listed WHERE problem IS NOT NULL"""

SHARED_BARCODES_SQL = f"""
    SELECT kind, cleaned AS barcode, record_id,
           count(*) OVER (PARTITION BY kind, cleaned) AS records
    FROM (SELECT 'patron' AS kind, id AS record_id, translate(barcode, ' ', '') AS cleaned
          FROM patron_view WHERE cleaned <> ''
          UNION ALL SELECT 'item', * FROM {_VARFIELD_BARCODES_SQL} SEMI JOIN item_record ON id = record_id)
    QUALIFY records > 1"""

ITEM_STATE_CONFLICTS_SQL = f"""
    WITH shelved AS (SELECT id AS item_id FROM item_record WHERE item_status_code IN ('!', '#')),
    primaries AS (FROM {LINKS} WHERE is_primary AND bib_id IS NOT NULL),
    conflicts AS (
        SELECT item_id, 'shelved_and_loaned' AS conflict FROM shelved
            SEMI JOIN {LOANS} USING (item_id)
        UNION ALL SELECT item_id, 'shelved_without_hold' FROM shelved
            ANTI JOIN hold_request ON record_id = item_id AND status IN ('b', 'i', '0')
        UNION ALL SELECT item_id, 'several_borrowers' FROM {LOANS}
            GROUP BY item_id HAVING count(DISTINCT patron_id) > 1
        UNION ALL SELECT id, 'no_primary_bib' FROM item_record ANTI JOIN primaries ON item_id = id
        UNION ALL SELECT item_id, 'several_primary_bibs' FROM primaries
            GROUP BY item_id HAVING count(DISTINCT bib_id) > 1)
    FROM conflicts SEMI JOIN item_record ON id = item_id"""


def _build_orphan_check_sql(table: str, column: str, target: str) -> str:
    is_orphan = f"{column} IS NOT NULL AND target.id IS NULL"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_rows, count(*) FILTER ({is_orphan}) AS orphan_rows,
           count(DISTINCT {column}) FILTER ({is_orphan}) AS orphan_keys
    FROM {table} LEFT JOIN (SELECT id FROM {target}) target ON target.id = {column}"""


_METADATA_BY_TYPE_SQL = "record_metadata WHERE record_type_code IN"

ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    [
        _build_orphan_check_sql("checkout", "patron_record_id", "patron_record"),
        _build_orphan_check_sql("hold_request", "patron_record_id", "patron_record"),
        _build_orphan_check_sql(
            "patron_record_phone", "patron_record_id", "patron_record"
        ),
        _build_orphan_check_sql("checkout", "item_record_id", "item_record"),
        _build_orphan_check_sql(
            "item_record_property", "item_record_id", "item_record"
        ),
        _build_orphan_check_sql(
            "bib_record_item_record_link", "item_record_id", "item_record"
        ),
        _build_orphan_check_sql(
            "bib_record_item_record_link",
            "bib_record_id",
            f"{_METADATA_BY_TYPE_SQL} ('b')",
        ),
        _build_orphan_check_sql(
            "subfield", "record_id", f"{_METADATA_BY_TYPE_SQL} ('b')"
        ),
        _build_orphan_check_sql(
            "hold_request", "record_id", f"{_METADATA_BY_TYPE_SQL} ('b', 'i')"
        ),
        _build_orphan_check_sql("varfield", "record_id", "record_metadata"),
    ]
)

FIELD_VIEW_RECONCILIATION_SQL = """
    SELECT * EXCLUDE (side), count(*) FILTER (side = 'table') AS expected_rows,
           count(*) FILTER (side = 'view') AS view_rows
    FROM (SELECT record_type_code, record_num, varfield_type_code, field_content, 'table' AS side
          FROM varfield JOIN record_metadata ON id = record_id
          UNION ALL BY NAME SELECT *, 'view' AS side FROM varfield_view)
    GROUP BY ALL HAVING expected_rows <> view_rows"""

MARC_FIELD_USAGE_SQL = f"""
    SELECT marc_tag, tag, count(*) AS row_count, count(DISTINCT record_id) AS records,
           max(of_record) AS max_per_record,
           count(*) FILTER (ifnull(content, '') = '') AS blank_rows,
           count(*) FILTER (regexp_matches(content, {UNSAFE_CHARS_PATTERN})) AS unsafe_rows,
           max(length(content))::INT AS max_length
    FROM (SELECT *, count(record_id) OVER (PARTITION BY marc_tag, tag, record_id) AS of_record
          FROM subfield)
    GROUP BY ALL"""

UNSAFE_SOURCE_FIELDS_SQL = f"""
    FROM (
        SELECT 'marc_title' AS field, record_id, content AS value
            FROM subfield WHERE marc_tag = '245' AND tag = 'a'
        UNION SELECT 'plain_title', record_id, field_content
            FROM varfield WHERE varfield_type_code = 't' AND marc_tag IS NULL
        UNION SELECT 'loan_barcode', id, field_content
            FROM varfield JOIN item_record ON id = record_id WHERE varfield_type_code = 'b'
        UNION SELECT 'pickup_barcode', item_record_id, barcode FROM item_record_property
        UNION SELECT 'pickup_location', id, pickup_location_code FROM hold_request
        UNION SELECT 'card_barcode', id, barcode FROM patron_view
        UNION SELECT 'text_number', patron_id, field_content FROM {OWN_FIELDS} WHERE code = 'o'
        UNION SELECT 'voice_number', * FROM {VOICE_PHONES})
    WHERE regexp_matches(value, {UNSAFE_CHARS_PATTERN})"""

DUPLICATE_HOLD_REQUESTS_SQL = f"""
    SELECT hold_id, patron_id, record_id, first_value(hold_id) OVER (
        PARTITION BY patron_id, record_id ORDER BY placed_gmt NULLS LAST, hold_id) AS kept_hold_id
    FROM {HOLDS} WHERE status IN ('b', 'i', '0') AND patron_id + record_id IS NOT NULL
    QUALIFY hold_id <> kept_hold_id"""

# item_holds and bib_holds only add aggregated hold counts, so they cannot change the row count.
_STEP_JOINS = {
    "input": "",
    "item_holds": "",
    "bib_holds": "",
    "patron": "JOIN patron_record ON patron_record.id = patron_id",
    "item": "JOIN item_record ON item_record.id = item_id",
    "shelf": "JOIN item_record ON item_record.id = item_id AND item_status_code = '!'",
    "patron_number": f"JOIN (SELECT id AS patron_id FROM {_METADATA_BY_TYPE_SQL} ('p')) USING (patron_id)",
    "item_number": f"JOIN (SELECT id AS item_id FROM {_METADATA_BY_TYPE_SQL} ('i')) USING (item_id)",
    "bib_number": f"LEFT JOIN (SELECT id AS bib_id FROM {_METADATA_BY_TYPE_SQL} ('b')) USING (bib_id)",
    "bib_links": f"JOIN {LINKS} USING (item_id)",
    "primary_bibs": f"JOIN (FROM {LINKS} WHERE is_primary) USING (item_id)",
    "barcodes": f"JOIN {BARCODE_FIELDS} USING (item_id)",
    "marc_titles": f"LEFT JOIN {MARC_TITLES} USING (bib_id)",
    "plain_titles": f"LEFT JOIN {PLAIN_TITLES} USING (bib_id)",
}


def _build_funnel_queries(feed: str, input_sql: str, steps: str) -> list[str]:
    step_names = ["input", *steps.split()]
    return [
        f"""SELECT '{feed}' AS feed, {step_no} AS step_no, '{name}' AS step, count(*) AS row_count
        FROM ({input_sql}) {" ".join(_STEP_JOINS[step] for step in step_names[: step_no + 1])}"""
        for step_no, name in enumerate(step_names)
    ]


FEED_FUNNEL_SQL = " UNION ALL ".join(
    _build_funnel_queries(
        "loans",
        f"FROM {LOANS} WHERE days_late BETWEEN -2 AND 30",
        "patron patron_number item item_number bib_links barcodes item_holds bib_number bib_holds "
        "marc_titles plain_titles",
    )
    + _build_funnel_queries(
        "holds",
        f"SELECT patron_id, record_id AS item_id FROM {HOLDS}",
        "shelf item_number primary_bibs patron patron_number marc_titles plain_titles",
    )
)
