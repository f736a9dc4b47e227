"""Test each audit against hand-computed results, with one row per reason code or boundary case.

All phone numbers, barcodes and malformed strings are synthetic.
"""

from duebell import audits
from tests.datasets import WORKED_EXAMPLE, utc

LATE, OLD = utc("2024-01-24"), utc("2024-01-20")


def test_sms_enrolled_without_consent(expect):
    patron_fields = [
        ("p", record_num, "o", "555-0101") for record_num in (1, 1, 2, 4, 5)
    ]
    patron_fields += [("p", 1, "e", "P"), ("p", 2, "e", "T"), ("p", 4, "e", "text")]
    non_patron_fields = [("i", record_num, "e", "t") for record_num in (1, 2, 3, 4)]
    non_patron_fields += [(None, 1, "e", "T"), ("b", 1, "e", "t"), ("i", 5, "e", "t ")]
    expect(
        audits.sms_enrolled_without_consent,
        [(101, "card", 6, True), (104, "card", 1, False)],
        patron_view=[
            (100 + record_num, record_num, "card") for record_num in range(1, 6)
        ],
        varfield_view=patron_fields + non_patron_fields,
    )


def test_dropped_loans_audit(expect):
    window_start = utc("2024-01-01")
    window_end = utc("2024-02-02 23:59:59.999999")
    dropped_loans = [
        (None, None, None, "no_due_date"),
        (None, 15, window_start, "no_patron"),
        (9, 9, window_end, "no_patron"),
        (2, 9, LATE, "no_patron_metadata"),
        (1, 9, LATE, "no_item"),
        (1, 12, LATE, "no_item_metadata"),
        (1, 13, LATE, "no_barcode"),
        *[(1, 14, LATE, "no_bib_link")] * 2,
    ]
    unflagged_loans = [
        (1, 15, LATE),
        (9, 9, utc("2023-12-31 23:59:59")),
        (9, 9, utc("2024-02-03")),
    ]
    expect(
        audits.dropped_loans_audit,
        dropped_loans,
        checkout=[row[:3] for row in dropped_loans] + unflagged_loans,
        patron_record=[(1,), (2,)],
        item_record=[(12,), (13,), (14,), (15,)],
        record_metadata=[
            (1, "p"),
            (2, "i"),
            (12, "b"),
            (13, "i"),
            (14, "i"),
            (15, "i"),
        ],
        varfield=[(13, "x"), (14, "b"), (15, "b")],
        bib_record_item_record_link=[(None, 15)],
    )


def test_withheld_holds_audit(expect):
    reason_by_hold = {
        (1, 1, 11, None, None): "hold_status",
        (2, 1, 11, "t", "main"): "hold_status",
        (3, None, 11, "b", None): "no_pickup_location",
        (4, None, 11, "i", "main"): "no_patron",
        (5, 2, 11, "0", "main"): "no_patron",
        (6, 1, 12, "0", "main"): "no_item_metadata",
        (7, 1, 13, "0", "main"): "no_primary_bib",
        (8, 1, 14, "0", "main"): "no_update_time",
        (9, 1, 15, "0", "main"): "too_recent",
    }
    before_cutoff = utc("2024-01-31 10:59:59.999999")
    at_cutoff = utc("2024-01-31 11:00")
    update_times = {11: before_cutoff, 13: OLD, 14: None, 15: at_cutoff}
    expect(
        audits.withheld_holds_audit,
        [(*hold[:3], reason) for hold, reason in reason_by_hold.items()],
        hold_request=[*reason_by_hold, (10, 1, 11, "0", ""), (11, None, 16)],
        item_record=[(11, "!"), (12, "#"), (13, "!"), (14, "!"), (15, "!"), (16, "-")],
        patron_record=[(1,), (2,)],
        record_metadata=[
            (1, "p"),
            *[(item, "i", None, time) for item, time in update_times.items()],
        ],
        bib_record_item_record_link=[
            (31, 11, 0),
            (31, 13, 1),
            (31, 14, 0),
            (31, 15, 0),
        ],
    )


def test_unreachable_patrons(expect):
    fields = [
        ("p", 2, "e", "text"),
        ("i", 2, "e", "t"),
        ("p", 3, "e", "t"),
        ("p", 3, "o", "none"),
    ]
    fields += [
        ("p", 4, "e", "P"),
        ("p", 5, "e", "T"),
        ("p", 5, "o", "5"),
        ("p", 6, "e", "p"),
    ]
    reasons = ["no_preference", "no_number", "no_number", "no_barcode"]
    expect(
        audits.unreachable_patrons,
        [
            (1, 2, "unknown_patron"),
            *[(patron, 1, reason) for patron, reason in enumerate(reasons, 2)],
        ],
        checkout=[(patron, 11, LATE) for patron in (None, 1, 1, 2, 3, 4, 5, 6)]
        + [(7, 11)],
        patron_view=[(2, 2, "a"), (3, 3, "a"), (4, 4, "a"), (5, 5, ""), (6, 6, "a")],
        varfield_view=fields,
        patron_record_phone=[
            (3, 1, "555-0103"),
            (4, 2, "555-0104"),
            (6, 1, "555-0106"),
        ],
    )


def test_orphan_references(expect):
    link_table = "bib_record_item_record_link"
    expect(
        audits.orphan_references,
        [
            ("checkout", "patron_record_id", 4, 1, 2, 1),
            ("checkout", "item_record_id", 4, 0, 2, 2),
            ("hold_request", "patron_record_id", 3, 0, 0, 0),
            ("hold_request", "record_id", 3, 0, 1, 1),
            ("patron_record_phone", "patron_record_id", 0, 0, 0, 0),
            ("item_record_property", "item_record_id", 1, 1, 0, 0),
            (link_table, "item_record_id", 2, 0, 0, 0),
            (link_table, "bib_record_id", 2, 0, 1, 1),
            ("subfield", "record_id", 2, 0, 1, 1),
            ("varfield", "record_id", 2, 0, 1, 1),
        ],
        patron_record=[(1,)],
        item_record=[(11,)],
        record_metadata=[(1, "p"), (11, "i"), (31, "b")],
        checkout=[(1, 11), (None, 11), (9, 8), (9, 9)],
        hold_request=[(1, 1, 11), (2, 1, 31), (3, 1, 1)],
        item_record_property=[(None,)],
        bib_record_item_record_link=[(31, 11), (11, 11)],
        subfield=[(31,), (11,)],
        varfield=[(1,), (9,)],
    )


def test_field_view_reconciliation(expect):
    expect(
        audits.field_view_reconciliation,
        [
            ("p", 7, "x", "twice", 2, 1),
            ("p", 7, "e", "t", 1, 0),
            ("p", 7, "e", "T", 0, 1),
        ],
        record_metadata=[(1, "p", 7), (2,)],
        varfield=[
            *[(1, "x", None, "twice")] * 2,
            (1, "e", None, "t"),
            (2,),
            (9, "e", None, "t"),
        ],
        varfield_view=[("p", 7, "x", "twice"), ("p", 7, "e", "T"), (None,)],
    )


def test_item_barcode_mismatches(expect):
    barcodes_by_item = {
        1: [" ", None],
        3: ["3"],
        4: ["4", "4\t", "4"],
        5: ["5 5"],
        9: ["9"],
    }
    expect(
        audits.item_barcode_mismatches,
        [
            (1, "no_barcode", (), ()),
            (2, "no_field", (), ("B", "a")),
            (3, "no_property", ("3",), ()),
            (4, "different", ("4", "4\t"), ("4",)),
        ],
        item_record=[(item,) for item in range(1, 6)],
        varfield=[
            (item, "b", None, barcode)
            for item, barcodes in barcodes_by_item.items()
            for barcode in barcodes
        ],
        item_record_property=[(2, "a"), (2, "B"), (3, ""), (4, "4"), (5, " 55")],
    )


def test_shared_barcodes(expect):
    patron_barcodes = ["2 1", "21", "", " ", "a", "A", "77"]
    item_barcodes = [
        (11, "30"),
        (12, "3 0"),
        (12, "30"),
        (13, "77"),
        (13, "77"),
        (99, "77"),
    ]
    expect(
        audits.shared_barcodes,
        [("patron", "21", n, 2) for n in (0, 1)]
        + [("item", "30", n, 2) for n in (11, 12)],
        patron_view=[
            (patron, None, barcode) for patron, barcode in enumerate(patron_barcodes)
        ],
        item_record=[(11,), (12,), (13,)],
        varfield=[(item, "b", None, barcode) for item, barcode in item_barcodes],
    )


def test_phone_number_validation(expect):
    phone_cases = [
        (None, None, "missing"),
        ("０５５５５５０１００", None, "missing"),
        ("555-0100", None, "wrong_length"),
        ("2 055 555 0100", None, "wrong_length"),
        ("1 111 111 1111", None, "placeholder"),
        *[("+1 (055) 555-0100", "0555550100", "valid")] * 2,
    ]
    expect(
        audits.phone_number_validation,
        [
            ("text", "21", "none", None, "missing"),
            *[("voice", "21", *row) for row in phone_cases],
        ],
        patron_view=[(1, 7, "21")],
        varfield_view=[("p", 7, "e", "p"), ("p", 7, "e", "t"), ("p", 7, "o", "none")],
        patron_record_phone=[(1, 1, number) for number, _, _ in phone_cases],
    )


def test_item_state_conflicts(expect):
    links = [
        (31, 1, 0),
        (31, 1, 0),
        (31, 2, 0),
        (None, 3, 0),
        (31, 3, 1),
        (31, 4, 0),
        (32, 4, 0),
    ]
    expect(
        audits.item_state_conflicts,
        [
            (1, "shelved_and_loaned"),
            (2, "shelved_without_hold"),
            (3, "several_borrowers"),
            (3, "no_primary_bib"),
            (4, "several_primary_bibs"),
        ],
        item_record=[(1, "!"), (2, "#"), (3, "-"), (4, "! ")],
        checkout=[(7, 1), (7, 1), (None, 1), (7, 3), (8, 3)],
        hold_request=[(1, None, 1, "b"), (2, 7, 2, "t"), (3, 7, 31, "0")],
        bib_record_item_record_link=links,
    )


def test_marc_field_usage(expect):
    titles = [(1, "a|b"), (1, ""), (1, None), (2, "😀😀😀😀"), (2, " "), (None, "\r")]
    expect(
        audits.marc_field_usage,
        [("245", "a", 6, 2, 3, 2, 2, 4), ("245", None, 1, 0, 0, 1, 0, None)],
        subfield=[(record, "245", "a", text) for record, text in titles]
        + [(None, "245")],
    )


def test_unsafe_source_fields(expect):
    expect(
        audits.unsafe_source_fields,
        [
            ("marc_title", 31, "a|b"),
            ("plain_title", 31, "a\n"),
            ("loan_barcode", 11, "3|0"),
            ("pickup_barcode", 11, "30\r"),
            ("pickup_location", 5, "|"),
            ("card_barcode", 1, "2|1"),
            ("text_number", 1, "555|0101"),
            ("voice_number", 1, "555|0102"),
        ],
        subfield=[
            *[(31, "245", "a", "a|b")] * 2,
            (31, "245", "c", "|"),
            (32, "245", "a", "\t"),
        ],
        varfield=[
            (31, "t", None, "a\n"),
            (11, "b", None, "3|0"),
            (1, "b", None, "2|1"),
        ],
        item_record=[(11,)],
        item_record_property=[(11, "30\r")],
        hold_request=[(5, 1, 11, "0", "|")],
        patron_view=[(1, 7, "2|1")],
        varfield_view=[("p", 7, "o", "555|0101"), ("i", 7, "o", "|")],
        patron_record_phone=[(1, 1, "555|0102"), (1, 2, "|")],
    )


def test_duplicate_hold_requests(expect):
    duplicate_holds = [
        (1, "0", None),
        (2, "b", LATE),
        (3, "i", OLD),
        (4, "0", OLD),
        (5, "t", OLD),
    ]
    other_holds = [
        (6, 8, 31, "0"),
        (7, 7, 32, "0"),
        (8, None, 31, "0"),
        (9, None, 31, "0"),
    ]
    expect(
        audits.duplicate_hold_requests,
        [(hold, 7, 31, 3) for hold in (1, 2, 4)],
        hold_request=[
            (hold, 7, 31, status, "", time) for hold, status, time in duplicate_holds
        ]
        + other_holds,
    )


def test_feed_funnel(expect):
    loan_counts = {
        "input": 5,
        "patron": 5,
        "patron_number": 5,
        "item": 5,
        "item_number": 5,
    }
    loan_counts |= {
        "bib_links": 6,
        "barcodes": 6,
        "item_holds": 6,
        "bib_number": 6,
        "bib_holds": 6,
    }
    loan_counts |= {"marc_titles": 9, "plain_titles": 9}
    hold_counts = {
        "input": 11,
        "shelf": 4,
        "item_number": 4,
        "primary_bibs": 4,
        "patron": 4,
    }
    hold_counts |= {"patron_number": 4, "marc_titles": 7, "plain_titles": 7}
    expect(
        audits.feed_funnel,
        [
            (feed, step_index, *step)
            for feed, steps in {"loans": loan_counts, "holds": hold_counts}.items()
            for step_index, step in enumerate(steps.items())
        ],
        **{**WORKED_EXAMPLE, "subfield": WORKED_EXAMPLE["subfield"] * 2},
    )
