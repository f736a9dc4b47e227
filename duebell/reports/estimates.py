"""Reports computed from bounded-size sketches and histograms."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebell.clock import DEFAULT_RUN, Run
from duebell.functions.dates import date_literal, days_between
from duebell.functions.values import null_to_zero
from duebell.operators import relations
from duebell.operators.filters import filter_overdue, filter_present
from duebell.plans.loans import OVERDUE_DAYS
from duebell.sources.tables import Source, open_tables
from duebell.storage.location import Dispose, PathLike
from duebell.storage.scratch import materialize, new_scratch_path
from duebell.storage.stored import overwrite_table

# A theta sketch keeps about 2**14 hashes: at most 256 KB, with a standard error of 0.8%.
PATRON_SKETCH_BITS = 14

# A frequent-items sketch of this size has a maximum error of 1/9,000 of the total hold count.
TRACKED_RECORDS = 20_000
SKETCH_MERGE_BUCKETS = 256

QUANTILES = {"p50_days": 50, "p90_days": 90, "p99_days": 99}


def approx_overdue_reach(
    spark: SparkSession,
    source: Source,
    output: PathLike | None = None,
    run: Run = DEFAULT_RUN,
    dispose: Dispose | None = None,
) -> DataFrame:
    """Estimate the distinct patrons in the overdue feed on each of the 60 days around the run.

    Writes one sketch per due date to ``output``, which ``estimate_overdue_reach`` can query for
    any date range.
    """
    loans = relations.loans(open_tables(spark, source)["checkout"], run.zone)
    sketches = (
        filter_present(loans, "due_gmt")
        .groupBy("due_day", _merge_bucket())
        .agg(
            F.count("*").alias("loans"),
            F.theta_sketch_agg("patron_id", PATRON_SKETCH_BITS).alias("patrons"),
        )
        .groupBy("due_day")
        .agg(F.sum("loans").alias("loans"), _union_patron_sketches().alias("patrons"))
    )
    stored_sketches = overwrite_table(
        sketches, new_scratch_path(spark, output), dispose
    )
    return estimate_overdue_reach(stored_sketches, run.days_ago(30), run.days_ago(-29))


def estimate_overdue_reach(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return exact ``loans`` and estimated ``patrons`` in the overdue window of each run date.

    A union of theta sketches depends only on the set of patrons, not on duplicates or row order.
    """
    overdue_dates = F.sequence(
        F.date_add("due_day", 1), F.date_add("due_day", OVERDUE_DAYS)
    )
    patron_estimate = F.theta_sketch_estimate(_union_patron_sketches())
    daily_totals = (
        sketches.withColumn("run_date", F.explode(overdue_dates))
        .filter(
            F.col("run_date").between(date_literal(start_date), date_literal(end_date))
        )
        .groupBy("run_date")
        .agg(F.sum("loans").alias("loans"), patron_estimate.alias("patrons"))
    )
    offsets = sketches.sparkSession.range(
        (end_date - start_date).days + 1, numPartitions=1
    )
    run_date = F.date_add(date_literal(start_date), F.col("id").cast("int")).alias(
        "run_date"
    )
    return (
        offsets.select(run_date)
        .join(daily_totals, "run_date", "left")
        .select(
            "run_date",
            null_to_zero("loans").alias("loans"),
            null_to_zero("patrons").alias("patrons"),
        )
    )


def approx_lateness_percentiles(
    spark: SparkSession, source: Source, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return percentiles of days overdue per loan rule, for tuning notice schedules.

    Uses a histogram with one bin per day overdue. Its size scales with the date range rather than
    the loan count, and unlike a quantile sketch it is exact.
    """
    checkout = filter_overdue(open_tables(spark, source)["checkout"], run)
    days_late = days_between(run.day, "due_day").alias("days")
    rule_window = Window.partitionBy("loan_rule")
    histogram = (
        relations.loans(checkout, run.zone)
        .groupBy("loan_rule", days_late)
        .count()
        .withColumn("so_far", F.sum("count").over(rule_window.orderBy("days")))
        .withColumn("loans", F.sum("count").over(rule_window))
    )
    quantiles = [
        F.min(
            F.when(F.col("so_far") * 100 >= F.col("loans") * percent, F.col("days"))
        ).alias(name)
        for name, percent in QUANTILES.items()
    ]
    return histogram.groupBy("loan_rule", "loans").agg(
        F.max("days").alias("max_days"), *quantiles
    )


def approx_most_held_records(
    spark: SparkSession,
    source: Source,
    top_k: int = 20,
    max_tracked: int = TRACKED_RECORDS,
) -> DataFrame:
    """Estimate the ``top_k`` bibs or items by hold count, in one pass with fixed memory.

    Falls back to exact counts if holds are so uniform that the sketch retains too few records.
    """
    holds = filter_present(relations.holds(open_tables(spark, source)), "record_id")
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    summary = materialize(
        holds.groupBy(_merge_bucket())
        .agg(
            F.expr(f"approx_top_k_accumulate(record_id, {max_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("holds"),
        )
        .groupBy(F.lit(True).alias("any_holds"))
        .agg(F.expr(top_k_expr).alias("top"), F.sum("holds").alias("total_holds"))
    )
    if not summary.filter(F.size("top") < top_k).isEmpty():
        counts = holds.groupBy(F.col("record_id").alias("item")).count()
        exact_top_k = counts.orderBy(F.desc("count"), "item").limit(top_k)
        summary = summary.withColumn(
            "top", exact_top_k.agg(F.collect_list(F.struct("*"))).scalar()
        )

    sort_expr = (
        "array_sort(transform(top, entry -> (-entry.count AS fewer, entry.item AS id)))"
    )
    return summary.selectExpr("total_holds", f"posexplode({sort_expr})").selectExpr(
        "pos + 1 AS place", "col.id AS record_id", "-col.fewer AS holds", "total_holds"
    )


def _merge_bucket() -> Column:
    """Return the bucket key for a two-stage merge, so no task receives every partition's sketch."""
    return F.pmod(F.spark_partition_id(), F.lit(SKETCH_MERGE_BUCKETS))


def _union_patron_sketches() -> Column:
    return F.theta_union_agg("patrons", PATRON_SKETCH_BITS)
