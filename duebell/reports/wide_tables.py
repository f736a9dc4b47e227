"""Denormalize multi-valued attributes into wide tables with one row per patron or bib record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebell import codes
from duebell.functions.text import coalesce_title, trim_title
from duebell.functions.values import (
    first_matching_label,
    null_to_empty_array,
    null_to_zero,
    round_money,
    collect_sorted_set,
)
from duebell.operators import relations
from duebell.operators.filters import filter_present
from duebell.operators.skew import lookup
from duebell.sources.tables import Source, open_tables
from duebell.storage.location import Dispose, PathLike
from duebell.storage.scratch import new_scratch_path
from duebell.storage.stored import overwrite_table


def patron_contact_table(
    spark: SparkSession,
    source: Source,
    output: PathLike | None = None,
    dispose: Dispose | None = None,
) -> DataFrame:
    """Write each patron's barcode, balance, channel preference and distinct phone numbers."""
    tables = open_tables(spark, source)
    preferences_df = relations.patron_channel_preferences(
        tables,
        F.bool_or(F.col("varfield_type_code") == codes.PREFERENCE_FIELD).alias(
            "has_preference"
        ),
        collect_sorted_set(relations.text_number()).alias("text_numbers"),
    )
    voice_phones_df = (
        filter_present(relations.patron_phones(tables, codes.VOICE_PHONE), "patron_id")
        .groupBy("patron_id")
        .agg(collect_sorted_set("phone_number").alias("voice_numbers"))
    )
    chose_text = F.col("chose_text")
    chose_voice = F.col("chose_voice")
    preference = first_matching_label(
        {
            "both": chose_text & chose_voice,
            "text": chose_text,
            "voice": chose_voice,
            "other": F.col("has_preference"),
        },
        otherwise="none",
    )
    contacts_df = (
        lookup(relations.patron_cards(tables), preferences_df, "record_num", "left")
        .join(relations.patrons(tables), "patron_id", "left")
        .join(voice_phones_df, "patron_id", "left")
        .select(
            "patron_id",
            "barcode",
            round_money("owed_amt").alias("money_owed"),
            preference.alias("preference"),
            null_to_empty_array("text_numbers").alias("text_numbers"),
            null_to_empty_array("voice_numbers").alias("voice_numbers"),
        )
    )
    return overwrite_table(contacts_df, new_scratch_path(spark, output), dispose)


def bib_catalog_table(
    spark: SparkSession,
    source: Source,
    output: PathLike | None = None,
    dispose: Dispose | None = None,
) -> DataFrame:
    """Write each bib record's title, author, subjects and title join fan-out in the feeds."""
    tables = open_tables(spark, source)

    def extract_subfield(field: tuple[str, str], alias: str) -> Column:
        return F.when(relations.is_subfield(field), F.col("content")).alias(alias)

    # Long notes and holdings are only counted, so drop their text before the aggregation.
    marc_fields_df = (
        filter_present(tables["subfield"], "record_id")
        .select(
            F.col("record_id").alias("bib_id"),
            relations.is_subfield(codes.TITLE).alias("is_title"),
            extract_subfield(codes.TITLE, "title"),
            extract_subfield(codes.AUTHOR, "author"),
            extract_subfield(codes.SUBJECT, "subject"),
        )
        .groupBy("bib_id")
        .agg(
            F.min("title").alias("marc_title"),
            F.count_if("is_title").alias("marc_rows"),
            F.min("author").alias("author"),
            collect_sorted_set("subject").alias("subjects"),
            F.count("*").alias("subfields"),
        )
    )
    plain_titles_df = (
        relations.plain_titles(tables)
        .groupBy("bib_id")
        .agg(
            F.min("plain_title").alias("plain_title"), F.count("*").alias("plain_rows")
        )
    )
    title_source = first_matching_label(
        {
            "marc": F.col("marc_title").isNotNull(),
            "plain": F.col("plain_title").isNotNull(),
        },
        "none",
    )
    catalog_df = (
        relations.record_ids(tables, codes.BIB)
        .join(marc_fields_df, "bib_id", "left")
        .join(plain_titles_df, "bib_id", "left")
        .select(
            "bib_id",
            trim_title(coalesce_title("marc_title", "plain_title")).alias("title"),
            title_source.alias("title_source"),
            F.expr("greatest(marc_rows, 1) * greatest(plain_rows, 1)").alias(
                "title_rows"
            ),
            "author",
            null_to_empty_array("subjects").alias("subjects"),
            null_to_zero("subfields").alias("subfields"),
        )
    )
    return overwrite_table(catalog_df, new_scratch_path(spark, output), dispose)
