"""SMS and voice contact feeds. Phone numbers are neither normalized nor deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebell import codes
from duebell.operators import joins, relations
from duebell.operators.filters import filter_present
from duebell.sources.tables import Source, open_tables

CONTACT_FIELDS = ("phone_number", "barcode")

SMS_TABLES = ("patron_view", "varfield_view")
VOICE_TABLES = (*SMS_TABLES, "patron_record_phone")


def sms_patrons(
    spark: SparkSession, source: Source, own_record_only: bool = False
) -> DataFrame:
    """Return the phone numbers and card barcodes of patrons enrolled for SMS.

    By default the preference is matched on record number regardless of record type, so a field on
    an item can enrol a patron who never opted in. ``sms_patrons_strict`` prevents this.
    """
    tables = open_tables(spark, source)
    cards = relations.patron_cards(tables)
    df = joins.join_preference(cards, tables, codes.PREFERS_TEXT, own_record_only)
    df = joins.join_patron_field(df, tables, codes.TEXT_NUMBER_FIELD, "phone_number")
    return df.select(*CONTACT_FIELDS)


def sms_patrons_strict(spark: SparkSession, source: Source) -> DataFrame:
    """Return the SMS feed restricted to patrons who opted in on their own record."""
    return sms_patrons(spark, source, own_record_only=True)


def voice_patrons(spark: SparkSession, source: Source) -> DataFrame:
    """Return the phone numbers and card barcodes of patrons with a card who opted in to calls."""
    tables = open_tables(spark, source)
    cards = filter_present(relations.patron_cards(tables), "barcode")
    df = joins.join_preference(cards, tables, codes.PREFERS_VOICE)
    return joins.join_patron_phone(df, tables).select(*CONTACT_FIELDS)
