"""Operators for many-to-many relationships with high fan-out keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebell.operators.skew import lookup
from duebell.storage.scratch import materialize

# Maximum factor by which a join through a link table may multiply rows.
MAX_FAN_OUT = 32


def crowded(df: DataFrame, key: str) -> DataFrame:
    """Return the keys with more than ``MAX_FAN_OUT`` rows, which are unsafe to join directly."""
    return (
        df.groupBy(key)
        .agg(F.count(key).alias("n"))
        .filter(F.col("n") > MAX_FAN_OUT)
        .drop("n")
    )


def union_sizes(
    members: DataFrame,
    links: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    size_col: str,
) -> DataFrame:
    """Count the distinct members of each parent across the union of its child sets.

    ``links`` has two columns, parent and child, and no duplicates. ``members`` has the child
    column, ``member_col``, and the ``group_cols`` within which sets are formed. Each parent's
    largest child is only counted, and just the remaining children are anti-joined against it.
    """
    parent_col, child_col = links.columns
    deduped = materialize(members.select(*group_cols, child_col, member_col).distinct())
    child_sizes = materialize(
        lookup(deduped.groupBy(*group_cols, child_col).count(), links, child_col)
    )
    parent_keys = [*group_cols, parent_col]
    largest_child = (
        child_sizes.groupBy(parent_keys)
        .agg(F.max(F.struct("count", child_col)).alias("top"))
        .selectExpr(
            *parent_keys, "top.count AS _base_size", f"top.{child_col} AS _base"
        )
    )
    other_children = lookup(child_sizes, largest_child, parent_keys).filter(
        F.col(child_col) != F.col("_base")
    )
    added_counts = (
        lookup(other_children, deduped, [*group_cols, child_col])
        .join(
            deduped.withColumnRenamed(child_col, "_base"),
            [*group_cols, "_base", member_col],
            "left_anti",
        )
        .groupBy(parent_keys)
        .agg(F.count_distinct(member_col).alias("_added"))
    )
    size_expr = f"_base_size + coalesce(_added, 0) AS {size_col}"
    return largest_child.join(added_counts, parent_keys, "left").selectExpr(
        *parent_keys, size_expr
    )
