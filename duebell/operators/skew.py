"""Joins and rankings that stay parallel under heavy key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebell.functions.values import null_to_zero
from duebell.session import FORCE_SKEW_JOIN_SETTING
from duebell.storage.scratch import materialize


def lookup(
    rows: DataFrame, side: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join ``side`` to ``rows`` on potentially skewed keys.

    AQE splits a skewed join partition only if both inputs come directly from a shuffle and
    nothing downstream relies on the join's partitioning. That excludes joins with an aggregate
    and chained joins on one key. Joining on a derived copy of the key meets both conditions.
    If the session lets AQE add a shuffle when it detects skew, ``rows`` keeps its original key,
    so chained joins without skew reuse the same partitioning.

    No broadcast hint is set: Spark broadcasts a side only if its measured size is small.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left_keys, right_keys = keys, [f"_side_{key}" for key in keys]
    if rows.sparkSession.conf.get(FORCE_SKEW_JOIN_SETTING) != "true":
        left_keys = [f"_rows_{key}" for key in keys]
        rows = rows.selectExpr("*", *_opaque_key_exprs(keys, left_keys))
    value_cols = [f"`{name}`" for name in side.columns if name not in keys]
    condition = " AND ".join(
        f"{left} = {right}" for left, right in zip(left_keys, right_keys)
    )
    joined = rows.join(
        side.selectExpr(*_opaque_key_exprs(keys, right_keys), *value_cols),
        F.expr(condition),
        how,
    )
    return joined.drop(*{*left_keys, *right_keys}.difference(keys))


def rank_within(
    rows: DataFrame,
    group_col: str,
    order_by: Sequence[Column],
    rank_col: str,
    size_col: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each non-null group, and optionally the group size.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned by
    group and sort order, then numbered within each partition. Only groups that span partitions
    need an offset, so at most two rows per shuffle partition are broadcast. ``order_by`` must
    not produce ties.
    """
    partitioned = rows.repartitionByRange(F.col(group_col), *order_by)
    with_partition_id = materialize(
        partitioned.withColumn("_slice", F.spark_partition_id())
    )
    group_window = Window.partitionBy(group_col)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        with_partition_id.groupBy(group_col, "_slice")
        .count()
        .withColumns(
            {
                "_before": F.sum("count").over(preceding_window),
                "_size": F.sum("count").over(group_window),
            }
        )
        .filter(F.col("_size") > F.col("count"))
    )
    local_window = Window.partitionBy(group_col, "_slice")
    output_cols = [
        (
            null_to_zero("_before")
            + F.row_number().over(local_window.orderBy(*order_by))
        ).alias(rank_col)
    ]
    if size_col:
        output_cols.append(
            F.coalesce("_size", F.count("*").over(local_window)).alias(size_col)
        )
    with_offsets = with_partition_id.join(
        F.broadcast(offsets.drop("count")), [group_col, "_slice"], "left"
    )
    return with_offsets.select(*rows.columns, *output_cols)


def top_n_per_group(
    rows: DataFrame,
    group_cols: str | list[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group with a 1-based row number.

    For limits up to 1,000, Spark applies the limit before the shuffle, so a large group shuffles
    at most ``limit`` rows per input partition.
    """
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(group_cols).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= limit)


def _opaque_key_exprs(keys: Sequence[str], aliases: Sequence[str]) -> list[str]:
    """Build expressions that equal the keys but that the optimizer treats as different columns."""
    return [f"greatest({key}, {key}) AS {alias}" for key, alias in zip(keys, aliases)]
