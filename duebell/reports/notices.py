"""Reports on notices: routing, digests, changes, volume and samples."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebell import codes
from duebell.clock import DEFAULT_RUN, Run
from duebell.functions.dates import date_literal, days_between
from duebell.functions.text import record_key, trim_title
from duebell.functions.values import first_matching_label, null_to_zero
from duebell.operators import joins, relations
from duebell.operators.catalogue import (
    item_barcode_counts,
    distinct_join_keys,
    bib_title_counts,
)
from duebell.operators.filters import filter_overdue_exact, filter_present
from duebell.operators.skew import top_n_per_group, lookup
from duebell.operators.sorts import nulls_last
from duebell.plans.holds import get_ready_holds
from duebell.plans.loans import (
    DAILY_SCHEDULE,
    LAST_NOTICE_DAYS,
    LOAN_FIELDS,
    LOAN_KEY,
    REQUIRED_LOAN_STEPS,
    NOTICE_KEY,
    SCHEDULES,
    loan_notices,
    notices_by_run_date,
    overdue_recent,
)
from duebell.sources.tables import Source, Tables, open_tables
from duebell.storage.scratch import materialize

DIGEST_TITLES = 3
MAX_CALENDAR_DAYS = 63


def notice_outbox(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return the day's notices, with one row per channel and phone number the patron opted into.

    An undeliverable notice gets a single row with channel ``none``.
    """
    tables = open_tables(spark, source)
    checkout = filter_overdue_exact(tables["checkout"], run, DAILY_SCHEDULE)
    due_loans = relations.loans(checkout, run.zone)
    catalogued_items = (
        item_barcode_counts(distinct_join_keys(due_loans, "item_id"), tables)
        .select("item_id")
        .distinct()
    )
    due_loans = lookup(
        joins.apply_steps(due_loans, tables, REQUIRED_LOAN_STEPS),
        catalogued_items,
        "item_id",
    )
    key_columns = [F.col("patron_num").alias("record_num"), "item_num"]
    loans = due_loans.select(_loan_kind(run), *key_columns)
    holds = get_ready_holds(tables, run).select(F.lit("hold"), *key_columns)
    notices = filter_present(loans.union(holds), "record_num", "item_num").distinct()
    return lookup(notices, _contact_channels(tables), "record_num", "left").select(
        "kind",
        record_key(codes.PATRON, "record_num").alias("patron_no"),
        record_key(codes.ITEM, "item_num").alias("item_no"),
        F.coalesce("channel", F.lit("none")).alias("channel"),
        "phone_number",
    )


def patron_notice_digest(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Aggregate the day's notices into one row per patron, to be sent as a single message."""
    notices = materialize(_daily_notices(open_tables(spark, source), run))
    per_item = notices.groupBy("patron_no", "kind", "item_no").agg(
        F.min("due_day").alias("due_day"), F.max("money_owed").alias("money_owed")
    )
    kind_by_column = {
        "ready_items": "hold",
        "overdue_items": "overdue",
        "due_soon_items": "renew",
    }
    totals = per_item.groupBy("patron_no").agg(
        *[
            F.count(F.when(F.col("kind") == kind, F.col("item_no"))).alias(name)
            for name, kind in kind_by_column.items()
        ],
        F.min("due_day").alias("earliest_due"),
        # Every loan row repeats the patron's full balance, so summing would overcount.
        F.max("money_owed").alias("money_owed"),
    )

    titles = (
        notices.filter(F.col("title") != "").select("patron_no", "title").distinct()
    )
    digest_titles = (
        top_n_per_group(titles, "patron_no", [F.col("title")], DIGEST_TITLES, "place")
        .groupBy("patron_no")
        .agg(F.sort_array(F.collect_list("title")).alias("titles"))
    )
    return (
        totals.join(digest_titles, "patron_no", "left")
        .join(titles.groupBy("patron_no").count(), "patron_no", "left")
        .select(
            *totals.columns,
            F.concat_ws("; ", "titles").alias("titles"),
            F.greatest(F.col("count") - DIGEST_TITLES, F.lit(0)).alias("more_titles"),
        )
    )


def overdue_changes_between_runs(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    earlier: date | None = None,
) -> DataFrame:
    """Classify overdue notices as new, continuing or aged out since an earlier run date.

    ``earlier`` defaults to one week before the run. Both runs are computed in a single pass over
    the same tables.
    """
    run_dates = {"earlier_rows": earlier or run.days_ago(7), "later_rows": run.day}
    tables = open_tables(spark, source)
    notices = notices_by_run_date(
        tables, ["overdue_recent"], list(run_dates.values()), run.zone
    )
    counts = [
        F.count_if(F.col("run_date") == date_literal(day)).alias(name)
        for name, day in run_dates.items()
    ]
    change = first_matching_label(
        {"new": F.col("earlier_rows") == 0, "aged_out": F.col("later_rows") == 0},
        "continuing",
    )
    return (
        notices.groupBy(*NOTICE_KEY)
        .agg(*counts)
        .select(*NOTICE_KEY, change.alias("change"), *run_dates)
    )


def notice_volume_calendar(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN, days: int = 30
) -> DataFrame:
    """Forecast daily loan and patron counts per notice schedule, assuming no items are returned.

    The run dates on which a schedule includes a loan are encoded as a bitmask. A patron's mask is
    the bitwise OR of their loans' masks, which avoids duplicating loan rows for each run date.
    """
    if not 1 <= days <= MAX_CALENDAR_DAYS:
        raise ValueError(f"the calendar covers 1 to {MAX_CALENDAR_DAYS} days")
    days_late_range = range(min(DAILY_SCHEDULE) - days, LAST_NOTICE_DAYS + 1)
    checkout = filter_overdue_exact(
        open_tables(spark, source)["checkout"], run, days_late_range
    )
    loans = relations.distinct_loans(checkout, run.zone)

    def build_run_date_mask(schedule: Collection[int]) -> Column:
        masks = [
            sum(1 << day for day in range(days) if days_late + day in schedule)
            for days_late in days_late_range
        ]
        masks_by_days_late = F.expr(f"array({', '.join(f'{mask}L' for mask in masks)})")
        return F.get(
            masks_by_days_late, days_between(run.day, "due_day") - days_late_range.start
        )

    schedule_masks = {
        name: build_run_date_mask(schedule) for name, schedule in SCHEDULES.items()
    }
    per_due_day = (
        loans.groupBy("due_day")
        .agg(F.count("*").alias("loans"))
        .withColumns(schedule_masks)
    )
    per_patron = loans.groupBy("patron_id").agg(
        F.lit(1).alias("patrons"),
        *[F.bit_or(mask).alias(name) for name, mask in schedule_masks.items()],
    )
    volume = (
        per_due_day.unionByName(per_patron, allowMissingColumns=True)
        .unpivot(["loans", "patrons"], list(SCHEDULES), "schedule", "bits")
        .filter("bits <> 0")
        .selectExpr("*", f"explode(sequence(0, {days - 1})) AS ahead")
        .filter("bit_get(bits, ahead) = 1")
        .groupBy("schedule", "ahead")
        .agg(F.sum("loans").alias("loans"), F.sum("patrons").alias("patrons"))
    )
    calendar = spark.range(days, numPartitions=1).select(
        F.col("id").cast("int").alias("ahead"),
        F.explode(F.lit(list(SCHEDULES))).alias("schedule"),
    )
    return calendar.join(volume, ["schedule", "ahead"], "left").select(
        F.date_add(date_literal(run.day), "ahead").alias("run_date"),
        "schedule",
        null_to_zero("loans").alias("loans"),
        null_to_zero("patrons").alias("patrons"),
    )


def sample_notices_for_review(
    spark: SparkSession,
    source: Source,
    run: Run = DEFAULT_RUN,
    per_rule: int = 25,
    seed: int = 0,
) -> DataFrame:
    """Return a random sample of overdue notices, stratified by loan rule, for staff to proofread.

    Rows are selected by content hash, so the sample is deterministic for the same data and seed.
    """
    notices = materialize(overdue_recent(spark, source, run))
    sample_hash = F.xxhash64(
        F.lit(seed), *LOAN_KEY, *[F.isnull(name) for name in LOAN_KEY]
    )
    order = nulls_last("lot", *LOAN_KEY)
    sampled = top_n_per_group(
        notices.withColumn("lot", sample_hash), "loan_rule", order, per_rule, "draw"
    )
    rule_counts = notices.groupBy(F.col("loan_rule").alias("rule")).agg(
        F.count("*").alias("rule_rows")
    )
    return sampled.join(rule_counts, F.expr("loan_rule <=> rule")).select(
        *LOAN_FIELDS, "draw", "rule_rows"
    )


def _loan_kind(run: Run) -> Column:
    is_overdue = F.col("due_day") < date_literal(run.day)
    return F.when(is_overdue, "overdue").otherwise("renew").alias("kind")


def _daily_notices(tables: Tables, run: Run) -> DataFrame:
    """Union the three daily feeds, labelled by ``kind``, and drop rows without a patron."""
    checkout = filter_overdue_exact(tables["checkout"], run, DAILY_SCHEDULE)
    loans = loan_notices(checkout, tables, run.zone).select(
        _loan_kind(run), "patron_no", "item_no", "title", "due_day", "money_owed"
    )
    ready_holds = get_ready_holds(tables, run).select(
        "patron_num", "item_num", "bib_id"
    )
    ready_holds = materialize(ready_holds.distinct())
    holds = lookup(
        ready_holds,
        bib_title_counts(distinct_join_keys(ready_holds, "bib_id"), tables),
        "bib_id",
        "left",
    ).select(
        F.lit("hold").alias("kind"),
        record_key(codes.PATRON, "patron_num").alias("patron_no"),
        record_key(codes.ITEM, "item_num").alias("item_no"),
        trim_title("title").alias("title"),
    )
    return filter_present(
        loans.unionByName(holds, allowMissingColumns=True), "patron_no"
    )


def _contact_channels(tables: Tables) -> DataFrame:
    """Return the distinct opted-in ``channel`` and ``phone_number`` pairs per ``record_num``."""
    cards = relations.patron_cards(tables)
    preferences = relations.patron_channel_preferences(tables)
    text_opt_ins = preferences.filter("chose_text").join(
        cards.select("record_num").distinct(), "record_num"
    )
    text_numbers = joins.join_patron_field(
        text_opt_ins, tables, codes.TEXT_NUMBER_FIELD, "phone_number"
    )
    voice_opt_ins = lookup(
        filter_present(cards, "barcode"),
        preferences.filter("chose_voice"),
        "record_num",
    )
    voice_numbers = joins.join_patron_phone(voice_opt_ins, tables)
    channels = text_numbers.selectExpr(
        "record_num", "'text' AS channel", "phone_number"
    ).union(voice_numbers.selectExpr("record_num", "'voice'", "phone_number"))
    return filter_present(channels, "phone_number").distinct()
