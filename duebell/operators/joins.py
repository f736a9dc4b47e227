"""Lookup joins that enrich holds, loans and library cards into notice rows.

Each takes rows with ``patron_id``, ``item_id``, ``bib_id`` or ``record_num`` and adds columns.
Multi-valued attributes fan out into multiple rows, because the feeds include every combination.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebell import codes
from duebell.functions.text import clean_barcode
from duebell.functions.values import null_to_zero
from duebell.operators import relations
from duebell.operators.filters import filter_preference, filter_type_code
from duebell.operators.skew import lookup
from duebell.sources.tables import Tables

Step = Callable[[DataFrame, Tables], DataFrame]
Join = Callable[[DataFrame, DataFrame, str, str], DataFrame]


def apply_steps(
    rows: DataFrame, tables: Tables, steps: Mapping[str, Step]
) -> DataFrame:
    for step in steps.values():
        rows = step(rows, tables)
    return rows


def join_patron(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add ``owed_amt``, the patron's total balance. Rows for deleted patrons are dropped."""
    return lookup(rows, relations.patrons(tables), "patron_id")


def join_item(
    rows: DataFrame, tables: Tables, statuses: Iterable[str] | None = None
) -> DataFrame:
    """Add ``item_status_code``. Drops items that are deleted or not in the given ``statuses``."""
    return lookup(rows, relations.items(tables, statuses), "item_id")


def join_record_num(
    rows: DataFrame,
    tables: Tables,
    type_code: str,
    with_last_update: bool = False,
    how: str = "inner",
) -> DataFrame:
    """Add ``patron_num``, ``item_num`` or ``bib_num``, and optionally the last update timestamp."""
    extra_cols = ["record_last_updated_gmt"] if with_last_update else []
    record_kind = relations.RECORD_KINDS[type_code]
    records = filter_type_code(tables["record_metadata"], record_type_code=type_code)
    record_nums = records.selectExpr(
        f"id AS {record_kind}_id", f"record_num AS {record_kind}_num", *extra_cols
    )
    return lookup(rows, record_nums, f"{record_kind}_id", how)


def join_bib_num(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add ``bib_num``, or null if the bib has no metadata."""
    return join_record_num(rows, tables, codes.BIB, how="left")


def join_primary_bib(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add ``bib_id`` from each of the item's primary bib links. Items without one are dropped."""
    return lookup(rows, relations.bib_item_links(tables, codes.PRIMARY_BIB), "item_id")


def join_all_bibs(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add ``bib_id`` from each of the item's bib links. Items without one are dropped."""
    return lookup(rows, relations.bib_item_links(tables), "item_id")


def join_marc_title(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add each ``marc_title`` of the bib, or null if it has none."""
    return lookup(
        rows, relations.subfields(tables, codes.TITLE, "marc_title"), "bib_id", "left"
    )


def join_plain_title(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add each ``plain_title`` of the bib, or null if it has none."""
    return lookup(rows, relations.plain_titles(tables), "bib_id", "left")


def join_barcode_field(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add each barcode field, without spaces, as ``item_barcode``. Copies with none are dropped."""
    cleaned_barcode = clean_barcode("item_barcode").alias("item_barcode")
    return lookup(
        rows,
        relations.barcode_fields(tables).select("item_id", cleaned_barcode),
        "item_id",
    )


def join_barcode_property(rows: DataFrame, tables: Tables) -> DataFrame:
    """Add each barcode property, unchanged, as ``item_barcode``, or null."""
    return lookup(rows, relations.barcode_properties(tables), "item_id", "left")


def join_bib_holds(rows: DataFrame, tables: Tables, join: Join = lookup) -> DataFrame:
    """Add ``holds_on_bib``, the number of holds on the bib, regardless of status or patron."""
    holds = relations.holds(tables).selectExpr("record_id AS bib_id")
    return join_count(rows, holds, "bib_id", "holds_on_bib", join)


def join_item_holds(rows: DataFrame, tables: Tables, join: Join = lookup) -> DataFrame:
    """Add ``holds_on_item``, the number of waiting holds on the item."""
    holds = relations.waiting_holds(tables).selectExpr("record_id AS item_id")
    return join_count(rows, holds, "item_id", "holds_on_item", join)


def join_patron_field(
    rows: DataFrame, tables: Tables, type_code: str, name: str
) -> DataFrame:
    """Add each field of type ``type_code`` from the patron's own record as column ``name``."""
    fields = relations.patron_fields(tables, type_code)
    return lookup(
        rows, fields.selectExpr("record_num", f"field_content AS {name}"), "record_num"
    )


def join_preference(
    rows: DataFrame,
    tables: Tables,
    choices: Iterable[str],
    own_record_only: bool = True,
) -> DataFrame:
    """Inner-join on ``record_num``, emitting one row per preference field that matches ``choices``.

    Items and bibs are numbered independently of patrons and reuse the field code for other data.
    If ``own_record_only`` is false, their fields can match too.
    """
    fields = filter_preference(tables["varfield_view"], choices)
    if own_record_only:
        fields = filter_type_code(fields, record_type_code=codes.PATRON)
    return lookup(rows, fields.select("record_num"), "record_num")


def join_patron_phone(
    rows: DataFrame, tables: Tables, type_id: int = codes.VOICE_PHONE
) -> DataFrame:
    """Add each ``phone_number`` of the given type. Patrons without one are dropped."""
    return lookup(rows, relations.patron_phones(tables, type_id), "patron_id")


def join_count(
    rows: DataFrame, other_df: DataFrame, key: str, name: str, join: Join = lookup
) -> DataFrame:
    """Add the row count of ``other_df`` per ``key``, aggregating before the join to avoid fan-out."""
    counts = other_df.groupBy(key).agg(F.count("*").alias(name))
    return join(rows, counts, key, "left").withColumn(name, null_to_zero(name))


def in_place(rows: DataFrame, side: DataFrame, key: str, how: str) -> DataFrame:
    """Join two inputs that are already co-partitioned by ``key``, so neither is shuffled again."""
    return rows.join(side, key, how)
