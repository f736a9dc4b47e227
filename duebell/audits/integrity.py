"""Full-table integrity checks on the source data that the feeds depend on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebell import codes
from duebell.functions.text import has_unsafe_chars, field_text
from duebell.functions.values import null_to_zero
from duebell.operators import relations
from duebell.operators.joins import join_item
from duebell.operators.skew import lookup
from duebell.sources.schemas import SCHEMAS
from duebell.sources.tables import Source, open_tables

# (table, foreign key column, SQL predicate that the referenced id must satisfy)
FOREIGN_KEYS = (
    ("checkout", "patron_record_id", "is_patron"),
    ("hold_request", "patron_record_id", "is_patron"),
    ("patron_record_phone", "patron_record_id", "is_patron"),
    ("checkout", "item_record_id", "is_item"),
    ("item_record_property", "item_record_id", "is_item"),
    ("bib_record_item_record_link", "item_record_id", "is_item"),
    ("bib_record_item_record_link", "bib_record_id", "record_type_code = 'b'"),
    ("subfield", "record_id", "record_type_code = 'b'"),
    ("hold_request", "record_id", "record_type_code IN ('b', 'i')"),
    ("varfield", "record_id", "is_record"),
)


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and orphaned references for each foreign key that the feeds join on.

    All references to an id are aggregated into one row, so the check shuffles by id only once.
    """
    tables = open_tables(spark, source)
    reference_dfs = [
        tables[table].selectExpr(f"{index} AS foreign_key", f"{column} AS id")
        for index, (table, column, _) in enumerate(FOREIGN_KEYS)
    ]
    count_exprs = [
        F.expr(f"count_if(foreign_key = {n}) AS uses_{n}")
        for n in range(len(FOREIGN_KEYS))
    ]
    per_id = (
        reduce(DataFrame.union, reference_dfs)
        .groupBy("id")
        .agg(*count_exprs)
        .join(
            tables["patron_record"].selectExpr("id", "true AS is_patron"), "id", "left"
        )
        .join(tables["item_record"].selectExpr("id", "true AS is_item"), "id", "left")
        .join(
            tables["record_metadata"].selectExpr("*", "true AS is_record"), "id", "left"
        )
    )

    def build_summary_sql(index: int, table: str, column: str, is_valid: str) -> str:
        count_col = f"uses_{index}"
        is_orphan = f"id IS NOT NULL AND ({is_valid}) IS NOT TRUE"
        return f"""struct(
            '{table}' AS table_name,
            '{column}' AS column_name,
            coalesce(sum({count_col}), 0) AS row_count,
            coalesce(sum({count_col}) FILTER (WHERE id IS NULL), 0) AS null_rows,
            coalesce(sum({count_col}) FILTER (WHERE {is_orphan}), 0) AS orphan_rows,
            count_if({count_col} > 0 AND {is_orphan}) AS orphan_keys)"""

    summaries = ", ".join(
        build_summary_sql(index, *key) for index, key in enumerate(FOREIGN_KEYS)
    )
    return per_id.selectExpr(f"array({summaries}) AS keys").selectExpr("inline(keys)")


def field_view_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Find rows whose occurrence counts differ between ``varfield`` and ``varfield_view``.

    The loan feeds read the table and the contact feeds read the view, so the two should match.
    """
    tables = open_tables(spark, source)
    columns = SCHEMAS["varfield_view"].names
    metadata = tables["record_metadata"].withColumnRenamed("id", "record_id")
    expected = lookup(tables["varfield"], metadata, "record_id")
    return (
        expected.selectExpr(*columns, "true AS is_expected")
        .union(tables["varfield_view"].selectExpr(*columns, "false"))
        .groupBy(columns)
        .agg(
            F.count_if("is_expected").alias("expected_rows"),
            F.count_if(~F.col("is_expected")).alias("view_rows"),
        )
        .filter("expected_rows <> view_rows")
    )


def marc_field_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Profile how often each MARC subfield is used, repeated, blank or unsafe for a feed file."""
    per_record = (
        open_tables(spark, source)["subfield"]
        .groupBy("marc_tag", "tag", "record_id")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(field_text("content") == "").alias("blank"),
            F.count_if(has_unsafe_chars("content")).alias("unsafe"),
            F.max(F.length("content")).alias("longest"),
        )
    )
    rows_per_record = F.when(F.col("record_id").isNotNull(), F.col("rows"))
    return per_record.groupBy("marc_tag", "tag").agg(
        F.sum("rows").alias("row_count"),
        F.count("record_id").alias("records"),
        null_to_zero(F.max(rows_per_record)).alias("max_per_record"),
        F.sum("blank").alias("blank_rows"),
        F.sum("unsafe").alias("unsafe_rows"),
        F.max("longest").alias("max_length"),
    )


def unsafe_source_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Find source values with delimiters or line breaks that would corrupt a feed file.

    Returns one row per distinct ``field``, ``record_id`` and ``value`` for staff to correct,
    whether or not a notice is due.
    """
    tables = open_tables(spark, source)

    def filter_unsafe(df: DataFrame, column: str) -> DataFrame:
        return df.filter(has_unsafe_chars(column)).withColumnRenamed(column, "value")

    sms_numbers = filter_unsafe(
        relations.patron_fields(tables, codes.TEXT_NUMBER_FIELD), "field_content"
    )
    voice_numbers = filter_unsafe(
        relations.patron_phones(tables, codes.VOICE_PHONE), "phone_number"
    )
    barcodes = filter_unsafe(relations.barcode_fields(tables), "item_barcode")
    cards = relations.patron_cards(tables)
    unsafe_by_field = {
        "marc_title": (
            filter_unsafe(relations.subfields(tables, codes.TITLE, "text"), "text"),
            "bib_id",
        ),
        "plain_title": (
            filter_unsafe(relations.plain_titles(tables), "plain_title"),
            "bib_id",
        ),
        "loan_barcode": (join_item(barcodes, tables), "item_id"),
        "pickup_barcode": (
            filter_unsafe(relations.barcode_properties(tables), "item_barcode"),
            "item_id",
        ),
        "pickup_location": (
            filter_unsafe(relations.holds(tables), "pickup_location"),
            "hold_id",
        ),
        "card_barcode": (filter_unsafe(cards, "barcode"), "patron_id"),
        "text_number": (
            lookup(sms_numbers.distinct(), cards, "record_num"),
            "patron_id",
        ),
        "voice_number": (voice_numbers, "patron_id"),
    }
    unsafe_dfs = [
        df.selectExpr(f"'{field}' AS field", f"{id_col} AS record_id", "value")
        for field, (df, id_col) in unsafe_by_field.items()
    ]
    return reduce(DataFrame.union, unsafe_dfs).distinct()
