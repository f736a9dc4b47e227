"""Audits for barcodes and item records that cause incorrect, duplicate or missing notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebell import codes
from duebell.functions.text import clean_barcode
from duebell.functions.values import first_matching_label, is_true, collect_sorted_set
from duebell.operators import relations
from duebell.operators.filters import filter_present
from duebell.operators.presence import key_presence_flags
from duebell.operators.skew import lookup
from duebell.sources.tables import Source, open_tables
from duebell.storage.scratch import materialize


def item_barcode_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find items whose loan and pickup notices would show mismatched or missing barcodes.

    The two notice types read barcodes from different tables. The comparison uses presence flags,
    so barcode arrays are collected only for the reported items.
    """
    tables = open_tables(spark, source)
    barcode_flags = key_presence_flags(
        "item_id",
        "barcode",
        in_field=_with_clean_barcode(relations.barcode_fields(tables), "item_barcode"),
        in_property=_with_clean_barcode(
            relations.barcode_properties(tables), "item_barcode"
        ),
    )
    in_field = F.col("in_field")
    in_property = F.col("in_property")
    item_flags = barcode_flags.groupBy("item_id").agg(
        F.bool_or(in_field).alias("any_field"),
        F.bool_or(in_property).alias("any_property"),
        F.bool_or(in_field != in_property).alias("differ"),
    )
    no_field = ~is_true("any_field")
    no_property = ~is_true("any_property")
    problem = first_matching_label(
        {
            "no_barcode": no_field & no_property,
            "no_field": no_field,
            "no_property": no_property,
            "different": F.col("differ"),
        }
    )
    joined = relations.items(tables).join(item_flags, "item_id", "left")
    mismatches = filter_present(
        joined.select("item_id", problem.alias("problem")), "problem"
    )
    return (
        lookup(mismatches, barcode_flags, "item_id", "left")
        .groupBy("item_id", "problem")
        .agg(
            collect_sorted_set(F.when(in_field, F.col("barcode"))).alias(
                "field_barcodes"
            ),
            collect_sorted_set(F.when(in_property, F.col("barcode"))).alias(
                "property_barcodes"
            ),
        )
    )


def shared_barcodes(spark: SparkSession, source: Source) -> DataFrame:
    """Find barcodes shared by multiple patrons or multiple items, listing each affected record."""
    tables = open_tables(spark, source)
    patron_barcodes = _with_clean_barcode(relations.patron_cards(tables), "barcode")
    item_barcodes = _with_clean_barcode(
        relations.barcode_fields(tables), "item_barcode"
    )
    all_barcodes = patron_barcodes.selectExpr(
        "'patron' AS kind", "barcode", "patron_id AS record_id"
    ).union(item_barcodes.selectExpr("'item'", "barcode", "item_id"))
    # Nearly all barcodes belong to a single record, so prune those early with one aggregation.
    barcode_flags = all_barcodes.groupBy("kind", "barcode").agg(
        _has_multiple_values("record_id").alias("several")
    )
    candidates = lookup(
        all_barcodes, materialize(barcode_flags.filter("several")), ["kind", "barcode"]
    )
    items = relations.items(tables).selectExpr(
        "item_id AS record_id", "true AS is_copy"
    )
    barcode_records = (
        lookup(candidates, items, "record_id", "left")
        .filter("kind = 'patron' OR is_copy")
        .select("kind", "barcode", "record_id")
        .distinct()
    )
    record_counts = barcode_records.groupBy("kind", "barcode").agg(
        F.count("*").alias("records")
    )
    shared = lookup(
        barcode_records, record_counts.filter("records > 1"), ["kind", "barcode"]
    )
    return shared.select("kind", "barcode", "record_id", "records")


def item_state_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find items with inconsistent status, loans, holds or bib links, one row per conflict."""
    tables = open_tables(spark, source)
    loan_flags = (
        tables["checkout"]
        .groupBy(F.col("item_record_id").alias("item_id"))
        .agg(
            F.lit(True).alias("on_loan"),
            _has_multiple_values("patron_record_id").alias("several_borrowers"),
        )
    )
    active_holds = relations.holds(tables, codes.ACTIVE_HOLD).withColumnRenamed(
        "record_id", "item_id"
    )
    primary_bib_flags = (
        filter_present(relations.bib_item_links(tables, codes.PRIMARY_BIB), "bib_id")
        .groupBy("item_id")
        .agg(_has_multiple_values("bib_id").alias("several_bibs"))
    )
    is_shelved = F.col("item_status_code").isin(*codes.READY_FOR_PICKUP)
    conflict_rules = {
        "shelved_and_loaned": is_shelved & F.col("on_loan"),
        "shelved_without_hold": is_shelved & ~is_true("is_held"),
        "several_borrowers": F.col("several_borrowers"),
        "no_primary_bib": F.col("several_bibs").isNull(),
        "several_primary_bibs": F.col("several_bibs"),
    }
    labels = F.array(
        [F.when(condition, label) for label, condition in conflict_rules.items()]
    )
    joined = (
        relations.items(tables)
        .join(loan_flags, "item_id", "left")
        .join(key_presence_flags("item_id", is_held=active_holds), "item_id", "left")
        .join(primary_bib_flags, "item_id", "left")
    )
    return filter_present(
        joined.select("item_id", F.explode(labels).alias("conflict")), "conflict"
    )


def _with_clean_barcode(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn("barcode", clean_barcode(column)).filter(
        F.col("barcode") != ""
    )


def _has_multiple_values(column: str) -> Column:
    """Check whether a group has multiple distinct non-null values, without collecting them."""
    return F.min(column) < F.max(column)
