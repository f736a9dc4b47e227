"""Source table projections with standard key names: ``patron_id``, ``item_id``, ``bib_id``.

Duplicate rows and nulls in the source tables are preserved unless stated otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebell import codes
from duebell.functions.dates import local_date
from duebell.functions.values import is_true
from duebell.operators.filters import (
    filter_hold_status,
    filter_item_status,
    filter_marc,
    filter_present,
    filter_type_code,
)
from duebell.sources.tables import Tables

RECORD_KINDS = {codes.PATRON: "patron", codes.ITEM: "item", codes.BIB: "bib"}


def record_ids(tables: Tables, type_code: str) -> DataFrame:
    """Return one record type's metadata ids as ``patron_id``, ``item_id`` or ``bib_id``."""
    records = filter_type_code(tables["record_metadata"], record_type_code=type_code)
    return records.selectExpr(f"id AS {RECORD_KINDS[type_code]}_id")


def patrons(tables: Tables) -> DataFrame:
    return tables["patron_record"].selectExpr("id AS patron_id", "owed_amt")


def patron_cards(tables: Tables) -> DataFrame:
    return tables["patron_view"].selectExpr("id AS patron_id", "record_num", "barcode")


def patron_fields(tables: Tables, *type_codes: str) -> DataFrame:
    """Return varfields of the given types on patron records, keyed by record number."""
    fields = filter_type_code(tables["varfield_view"], record_type_code=codes.PATRON)
    return fields.filter(F.col("varfield_type_code").isin(*type_codes))


def patron_phones(tables: Tables, type_id: int | None = None) -> DataFrame:
    phones = tables["patron_record_phone"]
    if type_id is not None:
        phones = filter_type_code(phones, patron_record_phone_type_id=type_id)
    return phones.selectExpr("patron_record_id AS patron_id", "phone_number")


def items(tables: Tables, statuses: Iterable[str] | None = None) -> DataFrame:
    records = tables["item_record"]
    if statuses is not None:
        records = filter_item_status(records, statuses)
    return records.selectExpr("id AS item_id", "item_status_code")


def barcode_fields(tables: Tables) -> DataFrame:
    """Return the barcodes used in loan notices. Includes barcode fields of non-item records."""
    fields = filter_type_code(
        tables["varfield"], varfield_type_code=codes.BARCODE_FIELD
    )
    return fields.selectExpr("record_id AS item_id", "field_content AS item_barcode")


def barcode_properties(tables: Tables) -> DataFrame:
    """Return the barcodes used in pickup notices."""
    properties = tables["item_record_property"]
    return properties.selectExpr("item_record_id AS item_id", "barcode AS item_barcode")


def bib_item_links(tables: Tables, display_order: int | None = None) -> DataFrame:
    """Return bib-item links, optionally filtered by display order."""
    links = tables["bib_record_item_record_link"]
    if display_order is not None:
        links = filter_type_code(links, bibs_display_order=display_order)
    return links.selectExpr("bib_record_id AS bib_id", "item_record_id AS item_id")


def distinct_bib_item_links(
    tables: Tables, display_order: int | None = None
) -> DataFrame:
    """Return distinct bib-item pairs, excluding null keys."""
    return filter_present(
        bib_item_links(tables, display_order), "bib_id", "item_id"
    ).distinct()


def is_subfield(field: tuple[str, str]) -> Column:
    marc_tag, tag = field
    return (F.col("marc_tag") == marc_tag) & (F.col("tag") == tag)


def subfields(tables: Tables, field: tuple[str, str], output_col: str) -> DataFrame:
    """Return the content of one MARC subfield as ``output_col``."""
    df = filter_marc(tables["subfield"], *field)
    return df.selectExpr("record_id AS bib_id", f"content AS {output_col}")


def plain_titles(tables: Tables) -> DataFrame:
    """Return non-MARC titles, from records entered without full cataloguing."""
    fields = filter_type_code(tables["varfield"], varfield_type_code=codes.TITLE_FIELD)
    non_marc_fields = filter_marc(fields, None)
    return non_marc_fields.selectExpr(
        "record_id AS bib_id", "field_content AS plain_title"
    )


def holds(tables: Tables, statuses: Iterable[str] | None = None) -> DataFrame:
    """Return hold requests. ``record_id`` references either an item or a bib."""
    df = tables["hold_request"]
    if statuses is not None:
        df = filter_hold_status(df, statuses)
    return df.selectExpr(
        "id AS hold_id",
        "patron_record_id AS patron_id",
        "record_id",
        "status",
        "pickup_location_code AS pickup_location",
        "placed_gmt",
    )


def waiting_holds(tables: Tables) -> DataFrame:
    return holds(tables, [codes.WAITING])


def loans(checkout: DataFrame, time_zone: str) -> DataFrame:
    """Return checkout rows with their local due date as ``due_day``."""
    return checkout.selectExpr(
        "patron_record_id AS patron_id",
        "item_record_id AS item_id",
        "loanrule_code_num AS loan_rule",
        "renewal_count AS renewals",
        "checkout_gmt",
        "due_gmt",
    ).withColumn("due_day", local_date("due_gmt", time_zone))


def distinct_loans(checkout: DataFrame, time_zone: str) -> DataFrame:
    """Return distinct combinations of patron, item and due date, excluding nulls."""
    non_null_df = filter_present(
        checkout, "patron_record_id", "item_record_id", "due_gmt"
    )
    return (
        loans(non_null_df, time_zone)
        .select("patron_id", "item_id", "due_day")
        .distinct()
    )


def matches_channel_preference(values: Iterable[str]) -> Column:
    """Return whether a varfield row is a channel preference set to one of ``values``."""
    is_preference = F.col("varfield_type_code") == codes.PREFERENCE_FIELD
    return is_true(is_preference & F.col("field_content").isin(*values))


def text_number() -> Column:
    """Return the varfield content if the row is an SMS number field, otherwise null."""
    return F.when(
        F.col("varfield_type_code") == codes.TEXT_NUMBER_FIELD, F.col("field_content")
    )


def patron_channel_preferences(tables: Tables, *extra_aggs: Column) -> DataFrame:
    """Return ``chose_text`` and ``chose_voice`` per ``record_num``, from patron records only.

    ``extra_aggs`` are additional aggregates over the preference and SMS number fields.
    """
    fields = patron_fields(tables, codes.PREFERENCE_FIELD, codes.TEXT_NUMBER_FIELD)
    return (
        filter_present(fields, "record_num")
        .groupBy("record_num")
        .agg(
            F.bool_or(matches_channel_preference(codes.PREFERS_TEXT)).alias(
                "chose_text"
            ),
            F.bool_or(matches_channel_preference(codes.PREFERS_VOICE)).alias(
                "chose_voice"
            ),
            *extra_aggs,
        )
    )
