"""Reports on current loans: renewal eligibility, recalls and outstanding balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebell import codes
from duebell.clock import DEFAULT_RUN, Run
from duebell.functions.dates import days_between
from duebell.functions.values import first_matching_label, null_to_zero, round_money
from duebell.operators import relations
from duebell.operators.filters import (
    filter_overdue,
    filter_overdue_exact,
    filter_present,
)
from duebell.operators.joins import join_patron
from duebell.operators.overlaps import crowded
from duebell.operators.skew import top_n_per_group, lookup
from duebell.operators.sorts import queue_sort_key
from duebell.plans.loans import LAST_NOTICE_DAYS, SCHEDULES
from duebell.sources.tables import Source, Tables, open_tables
from duebell.storage.scratch import materialize

# Maps each aging band to its inclusive upper bound in days overdue.
AGE_BANDS = {"1-7": 7, "8-30": 30, "31-49": 49}
OLDEST_BAND = "50+"

LOAN_KEY_COLUMNS = ["patron_id", "item_id", "due_day"]
RECORD_KEY_COLUMNS = ["record_id", "pooled"]


def renewal_eligibility(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count other patrons' holds that block renewal of each loan due within two days.

    Holds are pre-aggregated per record and the borrower's own are subtracted, which avoids a
    many-to-many join between loans and holds.
    """
    tables = open_tables(spark, source)
    checkout = filter_overdue_exact(
        tables["checkout"], run, SCHEDULES["renewals_upcoming"]
    )
    loans = relations.distinct_loans(checkout, run.zone)
    keyed_loans, holds = _key_by_record(loans, relations.holds(tables), tables)
    per_patron = holds.groupBy(*RECORD_KEY_COLUMNS, "patron_id").agg(
        F.count("*").alias("own"),
        F.count_if(F.col("status") == codes.WAITING).alias("own_waiting"),
    )
    totals = per_patron.groupBy(RECORD_KEY_COLUMNS).agg(
        F.sum("own").alias("all"), F.sum("own_waiting").alias("all_waiting")
    )
    keyed_loans = lookup(keyed_loans, totals, RECORD_KEY_COLUMNS, "left")
    keyed_loans = lookup(
        keyed_loans, per_patron, [*RECORD_KEY_COLUMNS, "patron_id"], "left"
    )

    item_holds = F.when(
        F.col("is_item"), F.col("all_waiting") - null_to_zero("own_waiting")
    )
    bib_holds = F.when(~F.col("is_item"), F.col("all") - null_to_zero("own"))
    return (
        keyed_loans.groupBy(LOAN_KEY_COLUMNS)
        .agg(
            null_to_zero(F.sum(item_holds)).alias("item_holds"),
            null_to_zero(F.sum(bib_holds)).alias("bib_holds"),
        )
        .withColumn("renewable", F.col("item_holds") + F.col("bib_holds") == 0)
    )


def overdue_recall_list(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return overdue loans that other patrons are waiting for, with the oldest such hold.

    Each queue is reduced to its length and first two patrons. The second patron is used when the
    first is the borrower.
    """
    tables = open_tables(spark, source)
    loans = relations.distinct_loans(filter_overdue(tables["checkout"], run), run.zone)
    waiting_holds = filter_present(
        relations.waiting_holds(tables), "record_id", "patron_id"
    )
    keyed_loans, holds = _key_by_record(
        loans, waiting_holds, tables, links_to_self=False
    )
    per_patron = holds.groupBy(*RECORD_KEY_COLUMNS, "patron_id").agg(
        F.count("*").alias("own"), F.min(queue_sort_key()).alias("turn")
    )
    queue_entry = F.struct("turn", "patron_id")
    first_two_patrons = (
        top_n_per_group(per_patron, RECORD_KEY_COLUMNS, [F.col("turn")], 2, "place")
        .groupBy(RECORD_KEY_COLUMNS)
        .agg(F.min(queue_entry).alias("first"), F.max(queue_entry).alias("second"))
    )
    queues = (
        per_patron.groupBy(RECORD_KEY_COLUMNS)
        .agg(F.sum("own").alias("all"))
        .join(first_two_patrons, RECORD_KEY_COLUMNS)
    )

    keyed_loans = lookup(keyed_loans, queues, RECORD_KEY_COLUMNS)
    keyed_loans = lookup(
        keyed_loans, per_patron.drop("turn"), [*RECORD_KEY_COLUMNS, "patron_id"], "left"
    )
    next_entry = F.expr("IF(first.patron_id <> patron_id, first, second)")
    return (
        keyed_loans.withColumn("others", F.col("all") - null_to_zero("own"))
        .filter("others > 0")
        .groupBy(LOAN_KEY_COLUMNS)
        .agg(F.sum("others").alias("waiting_holds"), F.min(next_entry).alias("next"))
        .select(
            *LOAN_KEY_COLUMNS,
            days_between(run.day, "due_day").alias("days_late"),
            "waiting_holds",
            F.col("next.turn.hold_id").alias("first_hold_id"),
            F.col("next.patron_id").alias("first_patron_id"),
        )
    )


def overdue_aging_by_rule(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Roll up overdue loans, patrons and balances by loan rule and aging band.

    Includes per-rule subtotals and a grand total. Each patron and their balance are counted once
    per output row they belong to, so only the loan counts are additive.
    """
    tables = open_tables(spark, source)
    days_late = days_between(run.day, "due_day")
    band = first_matching_label(
        {label: days_late <= max_days for label, max_days in AGE_BANDS.items()},
        OLDEST_BAND,
    )
    loans = relations.loans(filter_overdue(tables["checkout"], run), run.zone)
    loan_counts = loans.groupBy("patron_id", "loan_rule", band.alias("band")).count()

    group_columns = ["level", "loan_rule", "band"]
    rollup_expr = "stack(3, 'band', loan_rule, band, 'rule', loan_rule, NULL, 'total', NULL, NULL)"
    per_patron = (
        join_patron(loan_counts, tables)
        .selectExpr(
            "patron_id",
            "owed_amt",
            "count",
            f"{rollup_expr} AS ({', '.join(group_columns)})",
        )
        .groupBy(*group_columns, "patron_id", "owed_amt")
        .agg(F.sum("count").alias("loans"))
    )
    empty_total = spark.sql("VALUES ('total', 0L)").toDF("level", "loans")
    return (
        per_patron.unionByName(empty_total, allowMissingColumns=True)
        .groupBy(group_columns)
        .agg(
            F.sum("loans").alias("loans"),
            F.count("patron_id").alias("patrons"),
            round_money(null_to_zero(F.sum("owed_amt")))
            .cast("decimal(38,2)")
            .alias("money_owed"),
        )
    )


def loans_past_last_notice(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return patrons to bill for loans that have aged out of every notice feed."""
    tables = open_tables(spark, source)
    checkout = filter_overdue(tables["checkout"], run, more_than_days=LAST_NOTICE_DAYS)
    per_patron = (
        relations.distinct_loans(checkout, run.zone)
        .groupBy("patron_id")
        .agg(
            F.count_distinct("item_id").alias("copies"),
            F.min("due_day").alias("oldest_due"),
        )
    )
    balance = round_money("owed_amt").alias("money_owed")
    return join_patron(per_patron, tables).select(*per_patron.columns, balance)


def _key_by_record(
    loans: DataFrame, holds: DataFrame, tables: Tables, links_to_self: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Return loans and holds keyed by ``RECORD_KEY_COLUMNS``.

    Each loan gets one row for its copy (``is_item``) and one per linked title. To limit join
    fan-out, the titles of a copy with both many loans and many titles are collapsed into one
    ``pooled`` record with all their holds. If ``links_to_self`` is false, links from a copy to
    itself are excluded.
    """
    links = relations.distinct_bib_item_links(tables).withColumnRenamed(
        "bib_id", "record_id"
    )
    if not links_to_self:
        links = links.filter("record_id <> item_id")
    titles, holds = [df.withColumn("pooled", F.lit(False)) for df in (links, holds)]

    skewed_items = materialize(
        crowded(loans, "item_id").join(crowded(links, "item_id"), "item_id")
    )
    pooled_key = {"record_id": F.col("item_id"), "pooled": F.lit(True)}
    pooled_holds = lookup(
        holds, materialize(lookup(links, skewed_items, "item_id")), "record_id"
    )
    holds = holds.unionByName(pooled_holds.withColumns(pooled_key).drop("item_id"))
    titles = titles.join(skewed_items, "item_id", "left_anti").unionByName(
        skewed_items.withColumns(pooled_key)
    )

    loans_by_item = loans.selectExpr(
        "*", "item_id AS record_id", "false AS pooled", "true AS is_item"
    )
    loans_by_title = lookup(loans, titles, "item_id").withColumn(
        "is_item", F.lit(False)
    )
    return loans_by_item.unionByName(loans_by_title), holds
