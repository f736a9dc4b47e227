"""Assign row numbers within a small number of very large groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebell.llm.documents import unused_column_name

BUCKETS_PER_PARTITION = 16


def count_rows_by_group(df: DataFrame, group_col: str) -> dict[int, int]:
    """Return the row count for each value of an integer column.

    The counts are collected to the driver, so the column must have low cardinality.
    """
    return dict(
        df.select(F.col(group_col).alias("group")).groupBy("group").count().collect()
    )


def number_rows_within_groups(
    df: DataFrame,
    group_col: str,
    group_sizes: Mapping[int, int],
    key_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Number each group's rows consecutively from 0, ordered by a hash of ``key_cols``.

    Groups are split into hash-range buckets in proportion to ``group_sizes``, so no task sorts a
    whole group and the numbering is independent of partitioning. One offset per bucket is
    broadcast: at most ``BUCKETS_PER_PARTITION`` per shuffle partition, plus one per group. ``df``
    is read twice and shuffled once.
    """
    spark = df.sparkSession
    target_buckets = BUCKETS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    total_rows = sum(group_sizes.values())
    buckets_per_group = pa.table(
        {
            "group": pa.array(group_sizes, pa.int64()),
            "slices": pa.array(
                [
                    1 + size * target_buckets // total_rows
                    for size in group_sizes.values()
                ],
                pa.int64(),
            ),
        }
    )
    bucket_col = unused_column_name(df)
    key_hash = F.shiftrightunsigned(F.xxhash64(*key_cols), 32)
    bucketed_df = df.join(
        F.broadcast(
            spark.createDataFrame(buckets_per_group).toDF(group_col, bucket_col)
        ),
        group_col,
    )
    bucketed_df = bucketed_df.withColumn(
        bucket_col, F.shiftright(key_hash * F.col(bucket_col), 32)
    )

    counts_df = (
        bucketed_df.select(group_col, bucket_col)
        .toDF("group", "part")
        .groupBy("group", "part")
        .count()
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("group").orderBy("part"))
    offset_col = unused_column_name(bucketed_df)
    offsets_df = counts_df.withColumn("count", cumulative_count - F.col("count")).toDF(
        group_col, bucket_col, offset_col
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(group_col, bucket_col).orderBy(key_hash, *key_cols)
    )
    joined_df = bucketed_df.join(F.broadcast(offsets_df), [group_col, bucket_col])
    return joined_df.withColumn(
        output_col, F.col(offset_col) + rank_in_bucket - 1
    ).drop(bucket_col, offset_col)
