"""Estimate the wait time to quote for a new hold, based on previously filled holds.

Waits are modelled as ``ln(1 + days)`` so that a few suspended holds do not dominate. A title's
estimate is its mean wait, shrunk towards the global mean when it has few holds. The margin for the
upper bound is a quantile of the leave-one-out residuals. Only per-title sums and a residual
histogram are aggregated, so a bestseller's holds never end up in a single skewed task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebell.functions.dates import SECONDS_PER_DAY
from duebell.functions.values import null_to_zero
from duebell.models.regression import HOLDOUT_MODULUS
from duebell.operators import relations
from duebell.operators.skew import lookup
from duebell.sources.tables import Source, Tables, open_tables
from duebell.storage.scratch import materialize

PRIOR_HOLD_COUNT = 3
CONFIDENCE = 0.9
# Rounding log residuals gives histogram bins about 1% of the wait time wide.
RESIDUAL_DECIMALS = 2


def hold_wait_quotes(
    spark: SparkSession,
    source: Source,
    confidence: float = CONFIDENCE,
    prior_holds: float = PRIOR_HOLD_COUNT,
) -> DataFrame:
    """Estimate ``usual_days`` and ``latest_days`` until pickup for waiting and filled holds.

    Both are measured from placement, and a ``confidence`` fraction of all holds is ready within
    ``latest_days``. Each title is smoothed with ``prior_holds`` pseudo-observations at the global
    mean; ``history`` is its own training hold count. Every fifth filled hold is ``held_out`` of
    training, and filled holds include their actual ``wait_days``, so accuracy can be evaluated from
    the output. Filled holds with a missing timestamp, or shelved before they were placed, are
    excluded. Both estimates are null if there is no training data.
    """
    if not (0 < confidence < 1 and prior_holds > 0):
        raise ValueError("confidence must lie between 0 and 1, and prior_holds above 0")
    tables = open_tables(spark, source)
    filled = _get_observed_waits(tables)
    training = filled.filter("NOT held_out").select(
        "record_id", F.log1p("wait_days").alias("wait")
    )
    aggregates = F.count("*").alias("history"), F.sum("wait").alias("total")
    record_stats = materialize(training.groupBy("record_id").agg(*aggregates))
    global_mean = F.lit(
        record_stats.agg(F.sum("total") / F.sum("history")).first()[0]
    ).cast("double")

    def smoothed_mean(total: Column, count: Column) -> Column:
        return (total + prior_holds * global_mean) / (count + prior_holds)

    total = null_to_zero("total")
    hold_count = null_to_zero("history")
    log_wait = F.col("wait")
    residual = F.round(
        log_wait - smoothed_mean(total - log_wait, hold_count - 1), RESIDUAL_DECIMALS
    ).alias("miss")
    residual_counts = (
        lookup(training, record_stats, "record_id").groupBy(residual).count()
    )
    margin = (
        residual_counts.agg(F.percentile("miss", confidence, F.col("count"))).first()[0]
        or 0.0
    )

    waiting = relations.waiting_holds(tables).select("hold_id", "record_id")
    holds = filled.unionByName(waiting, allowMissingColumns=True).fillna(
        False, ["held_out"]
    )
    return lookup(holds, record_stats, "record_id", "left").select(
        *holds.columns,
        hold_count.alias("history"),
        F.round(F.expm1(smoothed_mean(total, hold_count)), 1).alias("usual_days"),
        F.round(F.expm1(smoothed_mean(total, hold_count) + margin), 1).alias(
            "latest_days"
        ),
    )


def _get_observed_waits(tables: Tables) -> DataFrame:
    wait_seconds = F.unix_seconds("shelved_gmt") - F.unix_seconds("placed_gmt")
    valid_holds = tables["filled_hold"].filter("placed_gmt <= shelved_gmt")
    return valid_holds.select(
        F.col("id").alias("hold_id"),
        "record_id",
        (wait_seconds / SECONDS_PER_DAY).alias("wait_days"),
        (F.col("id") % HOLDOUT_MODULUS == 0).alias("held_out"),
    )
