"""Audits for patrons who are contacted without consent or cannot be reached."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebell import codes
from duebell.clock import DEFAULT_RUN, Run
from duebell.functions.phones import national_digits, classify_phone_number
from duebell.functions.values import first_matching_label, is_true
from duebell.operators import relations
from duebell.operators.filters import filter_overdue_exact, filter_present
from duebell.operators.presence import key_presence_flags
from duebell.operators.skew import lookup
from duebell.plans.contacts import sms_patrons, voice_patrons
from duebell.plans.loans import DAILY_SCHEDULE
from duebell.sources.tables import Source, open_tables
from duebell.storage.location import Dispose, PathLike
from duebell.storage.scratch import materialize, new_scratch_path
from duebell.storage.stored import overwrite_table


def sms_enrolled_without_consent(spark: SparkSession, source: Source) -> DataFrame:
    """Find patrons in the SMS feed only because a non-patron record shares their ``record_num``.

    ``feed_rows`` is the number of rows each patron contributes to that feed.
    """
    tables = open_tables(spark, source)
    field_type = F.col("varfield_type_code")
    is_patron = F.col("record_type_code").eqNullSafe(codes.PATRON)
    prefers_sms = relations.matches_channel_preference(codes.PREFERS_TEXT)
    sms_number_count = F.count_if(is_patron & (field_type == codes.TEXT_NUMBER_FIELD))
    enrolled = (
        tables["varfield_view"]
        .filter(field_type.isin(codes.TEXT_NUMBER_FIELD, codes.PREFERENCE_FIELD))
        .groupBy("record_num")
        .agg(
            (sms_number_count * F.count_if(~is_patron & prefers_sms)).alias(
                "feed_rows"
            ),
            F.bool_or(is_patron & prefers_sms).alias("chose_text"),
            F.bool_or(
                is_patron & relations.matches_channel_preference(codes.PREFERS_VOICE)
            ).alias("chose_voice"),
        )
        .filter("feed_rows > 0 AND NOT chose_text")
    )
    joined = lookup(relations.patron_cards(tables), enrolled, "record_num")
    return joined.select("patron_id", "barcode", "feed_rows", "chose_voice")


def unreachable_patrons(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find patrons with overdue or soon-due loans who cannot be reached by SMS or voice.

    ``reason`` is the first check that failed.
    """
    tables = open_tables(spark, source)
    loans = relations.loans(
        filter_overdue_exact(tables["checkout"], run, DAILY_SCHEDULE), run.zone
    )
    loan_counts = filter_present(loans, "patron_id").groupBy("patron_id").count()
    cards = relations.patron_cards(tables).withColumn("has_card", F.lit(True))
    phones = relations.patron_phones(tables, codes.VOICE_PHONE)
    voice_flags = key_presence_flags(
        "patron_id", has_voice_number=phones.filter("phone_number RLIKE '[0-9]'")
    )
    has_sms_number = F.bool_or(relations.text_number().rlike("[0-9]")).alias(
        "has_text_number"
    )

    joined = loan_counts.join(cards, "patron_id", "left").join(
        voice_flags, "patron_id", "left"
    )
    joined = lookup(
        joined,
        relations.patron_channel_preferences(tables, has_sms_number),
        "record_num",
        "left",
    )
    prefers_sms = F.col("chose_text")
    prefers_voice = F.col("chose_voice")
    reason = first_matching_label(
        {
            "unknown_patron": ~is_true("has_card"),
            "no_preference": ~is_true(prefers_sms | prefers_voice),
            "no_number": ~is_true(
                (prefers_sms & F.col("has_text_number"))
                | (prefers_voice & F.col("has_voice_number"))
            ),
            "no_barcode": ~is_true(F.col("barcode") != ""),
        }
    )
    classified = joined.select(
        "patron_id", F.col("count").alias("loans"), reason.alias("reason")
    )
    return filter_present(classified, "reason")


def phone_number_validation(
    spark: SparkSession,
    source: Source,
    output: PathLike | None = None,
    dispose: Dispose | None = None,
) -> DataFrame:
    """Validate and normalize the phone numbers in the SMS and voice contact feeds.

    Returns both valid and invalid rows. Invalid rows are also written to a quarantine table at
    ``output``.
    """
    tables = open_tables(spark, source)
    sms_contacts = sms_patrons(spark, tables).withColumn("channel", F.lit("text"))
    voice_contacts = voice_patrons(spark, tables).withColumn("channel", F.lit("voice"))
    digits = F.col("digits")
    is_valid = F.col("verdict") == "valid"
    classified = materialize(
        sms_contacts.union(voice_contacts)
        .withColumn("digits", national_digits("phone_number"))
        .withColumn("verdict", classify_phone_number(digits))
        .withColumn("normalized", F.when(is_valid, digits))
        .select("channel", "barcode", "phone_number", "normalized", "verdict")
    )
    quarantined = overwrite_table(
        classified.filter(~is_valid), new_scratch_path(spark, output), dispose
    )
    return classified.filter(is_valid).union(quarantined)
