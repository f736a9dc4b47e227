"""Unit tests for each filter and join used by the feeds, run on the worked example dataset."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from duebell import DEFAULT_RUN, Tables, codes
from duebell.operators import filters, joins

# Column that identifies each table's rows in the filter output; defaults to ``id``
OUTPUT_COLUMN_BY_TABLE = {
    "checkout": "item_record_id",
    "varfield_view": "record_num",
    "subfield": "content",
    "varfield": "record_id",
}

# (filter, input table, extra arguments, expected row identifiers)
FILTER_CASES = [
    (filters.filter_item_status, "item_record", [codes.ON_HOLD_SHELF], [11, 12]),
    (filters.filter_hold_status, "hold_request", [["b", "i"]], [1, 4]),
    (filters.filter_present, "patron_view", ["barcode"], [1, 2]),
    (filters.filter_settled, "record_metadata", [DEFAULT_RUN], [11, 13]),
    (filters.filter_overdue_exact, "checkout", [DEFAULT_RUN, [7, 49]], [14, 16, 19]),
    (filters.filter_overdue_exact, "checkout", [DEFAULT_RUN, []], []),
    (filters.filter_overdue_range, "checkout", [DEFAULT_RUN, 1, 30], [14, 15, 19]),
    (filters.filter_due_in, "checkout", [DEFAULT_RUN, [0, 2]], [17, 18]),
    (filters.filter_overdue, "checkout", [DEFAULT_RUN, 30], [16, 20]),
    (filters.filter_preference, "varfield_view", [codes.PREFERS_TEXT], [9, 9, 10, 11]),
    (
        partial(filters.filter_type_code, record_type_code="b"),
        "record_metadata",
        [],
        [31, 32],
    ),
    (filters.filter_marc, "subfield", codes.TITLE, ["Dune /"]),
    (filters.filter_marc, "varfield", [None], [14, 15, 16, 17, 17, 18, 20, 32]),
]

# (join, extra arguments, join key, expected values per key); an empty list means the row is dropped
JOIN_CASES = [
    (joins.join_patron, [], "patron_id", {2: [0], 3: [None], 4: []}),
    (joins.join_item, [], "item_id", {13: ["#"], 31: []}),
    (joins.join_record_num, [codes.PATRON], "patron_id", {1: [9], 11: []}),
    (joins.join_bib_num, [], "bib_id", {31: [701], 33: [None], 11: [None]}),
    (joins.join_primary_bib, [], "item_id", {11: [31], 99: []}),
    (joins.join_all_bibs, [], "item_id", {11: [31, 32], 99: []}),
    (joins.join_marc_title, [], "bib_id", {31: ["Dune /"], 32: [None]}),
    (joins.join_plain_title, [], "bib_id", {32: ["AC/DC kit//"], 33: [None]}),
    (joins.join_barcode_field, [], "item_id", {17: ["3017", "3017"], 19: []}),
    (joins.join_barcode_property, [], "item_id", {11: ["3011"], 13: [None]}),
    (joins.join_bib_holds, [], "bib_id", {31: [3], 32: [0]}),
    (joins.join_item_holds, [], "item_id", {14: [2], 12: [0]}),
    (
        joins.join_patron_field,
        ["e", "choice"],
        "record_num",
        {10: ["P", "text"], 12: []},
    ),
    (
        joins.join_preference,
        [codes.PREFERS_TEXT, False],
        "record_num",
        {9: [9, 9], 10: [10]},
    ),
    (
        joins.join_preference,
        [codes.PREFERS_TEXT, True],
        "record_num",
        {9: [9, 9], 10: []},
    ),
    (joins.join_patron_phone, [], "patron_id", {1: [], 2: ["555-0112"]}),
]


def step_name(value: object) -> str:
    return getattr(value, "func", value).__name__ if callable(value) else ""


@pytest.mark.parametrize(
    ("step", "table", "arguments", "kept"), FILTER_CASES, ids=step_name
)
def test_filter(spark, worked, step, table, arguments, kept):
    df = step(Tables(spark, worked)[table], *arguments)
    assert (
        sorted(row[OUTPUT_COLUMN_BY_TABLE.get(table, "id")] for row in df.collect())
        == kept
    )


@pytest.mark.parametrize(
    ("step", "arguments", "key", "expected"), JOIN_CASES, ids=step_name
)
def test_join(spark, worked, step, arguments, key, expected):
    keys_df = spark.sql("SELECT 1").select(F.explode(F.lit(list(expected))).alias(key))
    rows = step(keys_df, Tables(spark, worked), *arguments).collect()
    assert {
        value: sorted(r[-1] for r in rows if r[key] == value) for value in expected
    } == expected
