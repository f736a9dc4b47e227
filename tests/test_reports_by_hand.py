"""Tests for reports on small inputs with hand-computed results. Phone numbers are fictitious."""

from datetime import date, timedelta
from decimal import Decimal

from duebell import reports
from tests.datasets import WORKED_EXAMPLE, utc


def ago(days: int):
    return utc("2024-01-31") - timedelta(days)


def test_loans_past_last_notice(expect):
    expect(
        reports.loans_past_last_notice,
        [(1, 2, date(2023, 12, 2), Decimal("2.35"))],
        checkout=[
            (1, 11, ago(50)),
            (1, 11, ago(60)),
            (1, 12, ago(50)),
            (2, 13, ago(49)),
        ]
        + [(9, 14, ago(50))],
        patron_record=[(1, Decimal("2.345")), (2,)],
    )


def test_overdue_changes_between_runs(expect):
    expect(
        reports.overdue_changes_between_runs,
        [
            ("p9a", "i504a", "01-24-2024", "new", 0, 1),
            ("p10a", "i505a", "01-01-2024", "continuing", 2, 2),
            ("p9a", "i510a", "12-31-2023", "aged_out", 1, 0),
        ],
        **WORKED_EXAMPLE,
    )


def test_notice_outbox(expect):
    fields = [
        row for row in WORKED_EXAMPLE["varfield_view"] if row != ("p", 11, "e", "t")
    ]
    expect(
        reports.notice_outbox,
        [
            ("hold", "p9a", "i10a", "text", "555-0101"),
            ("overdue", "p9a", "i504a", "text", "555-0101"),
            ("renew", "p9a", "i508a", "text", "555-0101"),
            ("hold", "p10a", "i503a", "voice", "555-0112"),
            ("overdue", "p10a", "i505a", "voice", "555-0112"),
            ("renew", "p11a", "i507a", "none", None),
        ],
        **{**WORKED_EXAMPLE, "varfield_view": fields},
    )


def test_patron_notice_digest(expect):
    titles = [
        *WORKED_EXAMPLE["subfield"],
        *[(33, "245", "a", text) for text in [*"aZZB", "/"]],
    ]
    expect(
        reports.patron_notice_digest,
        [
            ("p9a", 1, 1, 1, date(2024, 1, 24), Decimal("2.35"), "AC/DC kit; Dune ", 0),
            ("p10a", 1, 1, 0, date(2024, 1, 1), Decimal(0), "AC/DC kit; B; Z", 1),
            ("p11a", 0, 0, 1, date(2024, 2, 2), None, "Dune ", 0),
        ],
        **{**WORKED_EXAMPLE, "subfield": titles},
    )


def test_notice_volume_calendar(expect):
    nonzero_volumes = {
        "renewals_exact": {0: (2, 1)},
        "renewals_upcoming": dict.fromkeys(range(3), (2, 1)),
        "overdue_recent": {0: (1, 1), **dict.fromkeys(range(3, 30), (2, 1))},
        "overdue_weekly": dict.fromkeys([5, 12, 19], (1, 1))
        | dict.fromkeys([9, 16, 23], (2, 1)),
    }
    expect(
        reports.notice_volume_calendar,
        [
            (ago(-days_ahead).date(), schedule, *volume_by_day.get(days_ahead, (0, 0)))
            for schedule, volume_by_day in nonzero_volumes.items()
            for days_ahead in range(30)
        ],
        checkout=[(1, item, ago(-2)) for item in (11, 11, 12, None)]
        + [(2, 13, ago(30))],
    )


def test_overdue_aging_by_rule(expect):
    loans = [(1, 7, 5), (1, 7, 5), (1, 8, 5), (2, 30, 5), (2, 49, None), (3, 50, None)]
    expect(
        reports.overdue_aging_by_rule,
        [
            ("band", 5, "1-7", 2, 1, Decimal("1.01")),
            ("band", 5, "8-30", 2, 2, Decimal("-2.00")),
            ("rule", 5, None, 4, 2, Decimal("-2.00")),
            ("band", None, "31-49", 1, 1, Decimal(-3)),
            ("band", None, "50+", 1, 1, Decimal(0)),
            ("rule", None, None, 2, 2, Decimal(-3)),
            ("total", None, None, 6, 3, Decimal("-2.00")),
        ],
        checkout=[
            (patron, 11, ago(days), rule)
            for patron, days, rule in [*loans, (1, 0, 5), (9, 1, 5)]
        ],
        patron_record=[(1, Decimal("1.005")), (2, Decimal(-3)), (3,)],
    )


def test_pickup_shelf_load(expect):
    holds = [
        (1, 11, "b", "main"),
        (2, 11, "0", "main"),
        (None, 12, "i", "main"),
        (1, 13, "0", ""),
    ]
    holds += [(1, 14, "0", None), (3, 12, "t", "main"), (3, 15, "0", "main")]
    expect(
        reports.pickup_shelf_load,
        [
            ("main", 3, 2, 2, 1, 7.5, 8),
            ("", 1, 1, 1, 0, None, None),
            (None, 1, 1, 1, 0, -1.0, -1),
        ],
        hold_request=[(hold_id, *hold) for hold_id, hold in enumerate(holds)],
        item_record=[(11, "!"), (12, "#"), (13, "!"), (14, "!"), (15, "-")],
        record_metadata=[
            (11, "i", 1, ago(8)),
            (12, "i", 2, ago(7)),
            (14, "i", 4, ago(-1)),
        ],
    )


def test_expired_pickups(expect):
    expect(
        reports.expired_pickups,
        [
            (11, 8, 2, 7, "ready", 5, 8, "second"),
            (12, 30, None, None, None, 3, 7, "first"),
            (13, 9, 7, None, "nobody", None, None, None),
        ],
        item_record=[(11, "!"), (12, "#"), (13, "!"), (14, "!"), (15, "-"), (16, "!")],
        record_metadata=[
            (item, "i", 1, ago(days))
            for item, days in {11: 8, 12: 30, 13: 9, 14: 7, 15: 9}.items()
        ],
        bib_record_item_record_link=[(31, 11, 1), (31, 11, 1), (31, 12, 0)],
        hold_request=[
            (1, 9, 11, "0", "undated", None),
            (2, 7, 11, "i", "ready", None),
            (3, 7, 31, "0", "first", ago(50)),
            (4, 7, 31, "0", "again", ago(50)),
            (5, 8, 31, "0", "second", ago(40)),
            (6, None, 31, "0", "nobody", ago(60)),
            (7, None, 13, "0", "nobody", ago(60)),
            (8, 9, 13, "t", "in transit", ago(70)),
        ],
    )


def test_filled_hold_waits(expect):
    waits = [(0, 0), (2, 1), (40, 30), (25, 5), (1, 2), (40, 31)]
    expect(
        reports.filled_hold_waits,
        [
            ("main", date(2024, 1, 1), 5, 1, 5.5, 12.5, 20),
            ("main", date(2023, 12, 1), 1, 0, 9.0, 9.0, 9),
            (None, None, 1, 1, None, None, None),
        ],
        filled_hold=[
            (n, 7, 31, "main", *map(ago, days)) for n, days in enumerate(waits)
        ]
        + [(9,)],
    )


def test_hold_queue_positions(expect):
    queue = [(1, 7, None), (2, 7, ago(1)), (3, None, ago(2)), (4, 8, ago(2))]
    expect(
        reports.hold_queue_positions,
        [(3, 31, None, 1, 4), (4, 31, 8, 2, 4), (2, 31, 7, 3, 4), (1, 31, 7, 4, 4)]
        + [(5, 9, 7, 1, 1)],
        hold_request=[
            (hold, patron, 31, "0", "", placed) for hold, patron, placed in queue
        ]
        + [(5, 7, 9, "0"), (6, 7, 31, "0 "), (7, 7, None, "0")],
    )


def test_high_demand_titles(expect):
    holds = [
        *[(31, "t")] * 6,
        (11, "0"),
        (11, "b"),
        *[(32, "0")] * 3,
        (33, None),
        (34, "0"),
    ]
    expect(
        reports.high_demand_titles,
        [(31, "Zoo ", 2, 6, 1, 3.5), (33, "Kit", 0, 1, 0, None)],
        record_metadata=[(31, "b"), (32, "b"), (33, "b")],
        hold_request=[(hold_id, None, *hold) for hold_id, hold in enumerate(holds)],
        item_record=[(11,), (12,)],
        bib_record_item_record_link=[
            (31, 11, 0),
            (31, 11, 1),
            (31, 12, 1),
            (32, 12),
            (33, 99),
        ],
        subfield=[
            (31, "245", "a", "ape"),
            (31, "245", "a", "Zoo //"),
            (33, "245", "a"),
        ],
        varfield=[(31, "t", None, "A"), (33, "t", None, "Kit/"), (33, "t", "245", "A")],
    )


def test_patron_contact_table(expect):
    preferences = [(1, "t"), (1, "P"), (2, "T"), (3, "p"), (4, None)]
    phones = [
        ("p", 1, "o", number) for number in ("555-0102", "555-0101", "555-0101", None)
    ]
    expect(
        reports.patron_contact_table,
        [
            (1, "21", Decimal("-2.35"), "both", ("555-0101", "555-0102"), ()),
            (2, "21", None, "text", (), ("555-0103",)),
            (3, "21", None, "voice", (), ()),
            (4, "21", None, "other", (), ()),
            (5, "21", None, "none", (), ()),
        ],
        patron_view=[(patron, patron, "21") for patron in range(1, 6)],
        patron_record=[(1, Decimal("-2.345"))],
        varfield_view=[("p", n, "e", text) for n, text in preferences]
        + phones
        + [("i", 5, "e", "t")],
        patron_record_phone=[(2, 1, "555-0103"), (2, 2, "555-0104"), (2, 1)],
    )


def test_bib_catalog_table(expect):
    fields = [
        ("245", "b"),
        ("245", "B /"),
        ("100", "Lee"),
        ("100", "Kim"),
        ("650", None),
    ]
    fields += [("650", "Sand"), ("650", "Ecology"), ("650", "Sand")]
    expect(
        reports.bib_catalog_table,
        [
            (31, "B ", "marc", 6, "Kim", ("Ecology", "Sand"), 9),
            (32, "Kit", "plain", 1, None, (), 1),
            (33, None, "none", 1, None, (), 0),
        ],
        record_metadata=[(31, "b"), (32, "b"), (33, "b"), (11, "i")],
        subfield=[(31, tag, "a", text) for tag, text in fields]
        + [(31, "245"), (32, "245", "a")],
        varfield=[*[(31, "t", None, "A")] * 3, (32, "t", None, "Kit//")],
    )


def test_bound_volume_groups(expect):
    links = [
        (3, 11),
        (2, 11),
        (2, 12),
        (2, 12),
        (1, 12),
        (1, 13),
        (4, 14),
        (4, None),
        (1, None),
    ]
    expect(
        reports.bound_volume_groups,
        [*[(bib, 1, 3, 3, 2) for bib in (1, 2, 3)], (4, 4, 1, 1, 0)],
        bib_record_item_record_link=[*links, (None, 13), (None, 14), (5, None)],
        hold_request=[(1, 7, 1, "0"), (2, 7, 3, "t"), (3, 7, 14, "0")],
    )


def test_approx_lateness_percentiles(expect):
    days_overdue = [1] * 90 + [2] * 30 + [9] * 70 + [40] * 9 + [300]
    expect(
        reports.approx_lateness_percentiles,
        [(5, 200, 300, 2, 9, 40), (None, 1, 3, 3, 3, 3)],
        checkout=[(1, 11, ago(days), 5) for days in [*days_overdue, 0]]
        + [(1, 11, ago(3))],
    )
