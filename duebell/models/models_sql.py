"""Reference DuckDB queries for the model inputs, used as expected results in tests."""

from duebell.plans.feeds_sql import BIBS, HOLDS, LINKS, LOANS

LABELLED_LOANS_SQL = f"""
    SELECT patron_id, item_id, due_gmt, days_late > 0 AS overdue, patron_id % 5 = 0 AS held_out
    FROM {LOANS} JOIN patron_record ON id = patron_id WHERE due_gmt IS NOT NULL"""

TITLE_COPIES_AND_HOLDS_SQL = f"""
    SELECT bib_id, (SELECT count(DISTINCT item_id) FROM {LINKS} WHERE bib_id = b.bib_id) AS copies,
           (SELECT count(*) FROM hold_request WHERE record_id = bib_id) AS holds,
           bib_id % 5 = 0 AS held_out
    FROM {BIBS} b"""

PATRON_ACTIVITY_SQL = f"""
    SELECT id AS patron_id, (SELECT count(*) FROM {LOANS} WHERE patron_id = id) AS loans,
           (SELECT count(*) FROM {LOANS} WHERE patron_id = id AND days_late > 0) AS overdue_loans,
           (SELECT count(*) FROM {HOLDS} WHERE patron_id = id) AS holds
    FROM patron_record"""

PATRON_INTERESTS_SQL = f"""
    FROM (SELECT patron_id, bib_id FROM {LOANS} JOIN {LINKS} USING (item_id) WHERE is_primary
          UNION SELECT patron_id, record_id FROM {HOLDS})
    SEMI JOIN {BIBS} USING (bib_id) WHERE patron_id IS NOT NULL"""
