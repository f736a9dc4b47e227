"""Bucketed point-in-interval range join that avoids a cross product per join key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebell.operators.skew import lookup


def interval_join(
    events: DataFrame,
    intervals: DataFrame,
    key: str,
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Join on ``key`` where ``time_col`` is between ``start_col`` and ``end_col``, inclusive.

    Each interval is exploded into the time buckets that it spans. The bucket width is a power of
    four scaled to the interval's length, so an interval of any length spans at most 17 buckets,
    which overshoot either end by at most a quarter of that length. Each event probes one bucket
    per width in use for its key.
    """

    def time_bucket(timestamp_col: str) -> Column:
        return F.call_function(
            "shiftright", F.unix_micros(timestamp_col), F.col("_scale")
        )

    duration_micros = F.unix_micros(end_col) - F.unix_micros(start_col)
    scale = F.greatest(2 * F.floor(F.log2(duration_micros + 1) / 2) - 2, F.lit(0)).cast(
        "int"
    )
    scaled_intervals = intervals.filter(duration_micros >= 0).withColumn(
        "_scale", scale
    )
    matched_intervals = lookup(scaled_intervals, events.select(key).distinct(), key)
    bucketed_intervals = matched_intervals.withColumn(
        "_bucket", F.explode(F.sequence(time_bucket(start_col), time_bucket(end_col)))
    )
    scaled_events = lookup(
        events, scaled_intervals.select(key, "_scale").distinct(), key
    )
    candidates = lookup(
        scaled_events.withColumn("_bucket", time_bucket(time_col)),
        bucketed_intervals,
        [key, "_scale", "_bucket"],
    )
    return candidates.filter(
        F.col(time_col).between(F.col(start_col), F.col(end_col))
    ).drop("_scale", "_bucket")
