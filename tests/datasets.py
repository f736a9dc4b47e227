"""Small source tables for the tests. All names, numbers and malformed strings are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from duebell.sources.schemas import ALL_SCHEMAS


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_rows(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write rows, given in schema order, to Parquet. Omitted trailing columns are null."""
    schema = to_arrow_schema(ALL_SCHEMAS[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(directory: Path, **tables: Iterable[Sequence]) -> str:
    """Write all source tables to a directory. Tables that are not given are written empty."""
    for name in ALL_SCHEMAS:
        write_rows(directory / f"{name}.parquet", name, tables.pop(name, []))
    assert not tables, f"unknown tables {list(tables)}"
    return str(directory)


# Three patrons, ten copies and three titles, chosen to cover the feeds' boundary conditions
WORKED_EXAMPLE = {
    "record_metadata": [
        *[(1, "p", 9), (2, "p", 10), (3, "p", 11), (31, "b", 701), (32, "b", 702)],
        (11, "i", 10, utc("2024-01-31 10:59:59.999999")),
        (12, "i", 502, utc("2024-01-31 11:00:00")),
        (13, "i", 503, utc("2024-01-29 08:00:00")),
        *[(item, "i", 490 + item) for item in range(14, 21)],
    ],
    "patron_record": [(1, Decimal("2.345")), (2, Decimal(0)), (3, None)],
    "patron_view": [(1, 9, "2100"), (2, 10, "2200"), (3, 11, None)],
    "patron_record_phone": [(2, 1, "555-0112"), (2, 2, "555-0122"), (3, 1, "555-0113")],
    "item_record": [
        (11, "!"),
        (12, "!"),
        (13, "#"),
        *[(item, "-") for item in range(14, 21)],
    ],
    "item_record_property": [(11, "3011"), (12, "3012")],
    "bib_record_item_record_link": [
        *[(31, item, 0) for item in (11, 14, 17, 19, 20)],
        *[(32, item, 0) for item in (12, 15, 16, 18)],
        *[(32, 11, 1), (33, 13, 0), (33, 15, 1)],
    ],
    "checkout": [
        (1, 14, utc("2024-01-24 23:59:59"), 5, 1),
        (2, 15, utc("2024-01-01 00:00:00"), 5, 0),
        (2, 16, utc("2023-12-13 04:00:00"), 6, 0),
        (3, 17, utc("2024-02-02 04:00:00"), 5, 2),
        (1, 18, utc("2024-01-31 04:00:00"), 5, 0),
        (1, 19, utc("2024-01-24 04:00:00"), 5, 0),
        (1, 20, utc("2023-12-31 23:59:59"), 5, 0),
    ],
    "hold_request": [
        *[(1, 1, 11, "i", "main"), (2, 2, 11, "t", "main"), (3, 3, 11, "0", None)],
        *[(4, 1, 12, "b", "main"), (5, 2, 13, "0", "east")],
        *[(6, 2, 14, "0", "main"), (7, 3, 14, "0", "main"), (8, 3, 14, "t", "main")],
        *[(9, 1, 31, "0", "main"), (10, 2, 31, "0", "main"), (11, 3, 31, "t", "main")],
    ],
    "subfield": [
        (31, "245", "a", "Dune /"),
        (31, "245", "c", "decoy"),
        (32, "100", "a", "decoy"),
    ],
    "varfield": [
        *[(32, "t", None, "AC/DC kit//"), (33, "t", "245", "decoy")],
        *[(14, "b", None, "30 14"), (17, "b", None, "30 17")],
        *[(item, "b", None, f"30{item}") for item in (15, 16, 17, 18, 20)],
    ],
    "varfield_view": [
        *[("p", 9, "o", "555-0101"), ("p", 9, "e", "t"), ("p", 9, "e", "T")],
        *[("p", 10, "o", "555-0102"), ("p", 10, "e", "P"), ("p", 10, "e", "text")],
        *[("i", 10, "e", "t")],
        *[("p", 11, "o", "555-0103"), ("p", 11, "e", "t"), ("p", 11, "e", "p")],
    ],
}

TITLES = [
    *["Ab /", "ab", "A-b//", "Ab / ", "", "/"],
    *["x|y", "two\nlines", "cr\r", 'é"\t', "É", "😀", "ｚ"],
]
PHONES = [
    *["", "none", "000-000-0000", "555-0100", "０５５５５５０１００", "055|555|0101"],
    *[
        template.format(n)
        for n in range(9)
        for template in ("055-555-010{}", "+1 (055) 555 010{}")
    ],
]
STANDARD_NUMBERS = [
    "n/a",
    "123",
    *[f"0-00-00000{n}-1 (pbk.)" for n in range(9)],
    "9780000000002",
]
BALANCES = [
    Decimal(text)
    for text in ("0", "2.345", "-2.345", "-0.004", "19.999999", "184250.125")
]
DAYS_LATE = [
    -29,
    -3,
    -2,
    -2,
    -1,
    0,
    1,
    2,
    7,
    8,
    14,
    29,
    30,
    31,
    33,
    35,
    49,
    50,
    74,
    87,
    103,
]


def generate_messy_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate random tables with few ids, so nulls, duplicates, conflicts and orphans co-occur."""
    rng = random.Random(seed)
    choice, noon = rng.choice, utc("2024-01-31 12:00")
    patrons = [*range(1, 25)]
    items = [*range(101, 151)]
    bibs = [*range(201, 241)]
    all_ids = patrons + items + bibs

    def foreign_key(ids: list[int]) -> int:
        return choice(all_ids + [999]) if rng.random() < 0.08 else choice(ids)

    def inject_nulls(*values: object) -> tuple:
        return tuple(None if rng.random() < 0.06 else value for value in values)

    def keyed_rows(ids: list[int], make_values) -> list[tuple]:
        return [
            (key, *inject_nulls(*make_values(key)))
            for key in ids
            if rng.random() > 0.05
        ]

    def rows_with_duplicates(count: int, make_values) -> list[tuple]:
        rows = [inject_nulls(*make_values()) for _ in range(count)]
        rows += rng.choices(rows, k=count // 6)
        return rng.sample(rows, len(rows))

    def make_metadata(key: int) -> tuple:
        record_type = choice("pibv") if rng.random() < 0.05 else "pib"[key // 100]
        age = timedelta(
            hours=choice([-30, 0, 1, 1, 13, 168, 200, 900]), microseconds=choice([0, 1])
        )
        return record_type, make_record_num(key), noon - age

    def make_record_num(key: int) -> int:
        return rng.randint(1, 24) if rng.random() < 0.15 else key % 100

    def make_barcode(key: int) -> str:
        return choice([f"3{key}"] * 4 + [f"3 {key} ", f"3{key}\t", "3101", "", " "])

    def make_checkout() -> tuple:
        time_of_day = timedelta(
            hours=choice([-12, -12, -4.5, 0, 12]), microseconds=choice([0, 0, -1])
        )
        due_at = noon - timedelta(choice(DAYS_LATE)) + time_of_day
        checkout_at = noon - timedelta(
            60, minutes=10 * rng.randrange(50), microseconds=choice([0, 0, 1])
        )
        return (
            foreign_key(patrons),
            foreign_key(items[:38]),
            due_at,
            choice([2, 3, 5]),
            choice([0, 1]),
            checkout_at,
        )

    def make_hold(_: int) -> tuple:
        status = choice([*"00000bit", "0 ", "B"])
        branch = choice(["main", "main", "", "MAIN", "a|b"])
        placed_at = noon - timedelta(rng.randrange(0, 70, 5))
        return (
            foreign_key(patrons),
            foreign_key(items + bibs + bibs[:3] * 9),
            status,
            branch,
            placed_at,
        )

    def make_subfield() -> tuple:
        marc_tag = choice(["245", "245", "100", "020", "650", "264"])
        contents = {"020": STANDARD_NUMBERS, "264": ["©2024.", "c1999", "n.d."]}.get(
            marc_tag, TITLES
        )
        return foreign_key(bibs), marc_tag, choice("aaaaAc"), choice(contents)

    def make_varfield() -> tuple:
        if rng.random() < 0.3:
            return foreign_key(bibs), "t", choice([None, None, "245"]), choice(TITLES)
        return (item := foreign_key(items)), choice("bbbbx"), None, make_barcode(item)

    def make_varfield_view() -> tuple:
        code = choice("oeex")
        content = choice(PHONES if code == "o" else [*"tTpP", "text", "t "])
        return choice("pppib"), rng.randint(1, 24), code, content

    def make_filled_hold(key: int) -> tuple:
        patron, record, _, branch, placed_at = make_hold(key)
        return (
            patron,
            record,
            branch,
            placed_at,
            placed_at + timedelta(hours=choice([-1, 0, 12, 99, 999])),
        )

    def make_row_change(key: int) -> tuple:
        _, item, *checkout_fields = make_checkout()
        values_by_table = {
            "checkout": (None, None, item, foreign_key(patrons), *checkout_fields),
            "hold_request": (
                choice(bibs),
                choice([1, 2, 999]),
                None,
                choice(patrons),
                *[None] * 4,
                "0",
            ),
            "item_record": (choice(items[:4]), *[None] * 10, choice("!-")),
            "patron_record": (choice(patrons[:4]), *[None] * 11, choice(BALANCES)),
            "record_metadata": (choice(bibs[:4]), *[None] * 12, *make_metadata(201)),
            "patron_login": (choice(patrons),),
        }
        table = choice(list(values_by_table))
        operation = choice(["insert", "update", "delete", "DELETE"])
        return key // 3, noon, table, operation, *values_by_table[table]

    # Rare in random data: a patron whose text opt-ins come only from non-patron records
    indirect_opt_in_rows = [
        ("p", 77, "o"),
        ("p", 77, "e", "P"),
        (None, 77, "e", "t"),
        ("i", 77, "e", "T"),
    ]
    return {
        "record_metadata": keyed_rows(all_ids, make_metadata),
        "patron_record": keyed_rows(patrons, lambda _: [choice(BALANCES)]),
        "patron_view": keyed_rows(
            patrons, lambda key: (make_record_num(key), make_barcode(key))
        )
        + [(77, 77)],
        "patron_record_phone": rows_with_duplicates(
            20, lambda: (foreign_key(patrons), choice([1, 1, 2]), choice(PHONES))
        ),
        "item_record": keyed_rows(items, lambda _: [choice([*"!!#---tm", "! "])]),
        "item_record_property": rows_with_duplicates(
            55, lambda: ((item := foreign_key(items)), make_barcode(item))
        ),
        "bib_record_item_record_link": rows_with_duplicates(
            75, lambda: (foreign_key(bibs), foreign_key(items), choice([0, 0, 0, 1]))
        ),
        "checkout": rows_with_duplicates(260, make_checkout),
        "hold_request": keyed_rows([*range(1, 300)], make_hold),
        "subfield": rows_with_duplicates(150, make_subfield),
        "varfield": rows_with_duplicates(150, make_varfield),
        "varfield_view": rows_with_duplicates(130, make_varfield_view)
        + indirect_opt_in_rows,
        "row_change": keyed_rows([*range(1, 200)], make_row_change),
        "filled_hold": keyed_rows([*range(1, 200)], make_filled_hold),
    }
