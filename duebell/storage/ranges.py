"""Build range predicates from a batch's keys for predicate pushdown and data skipping."""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 64
KEY_BUCKETS = 4_096
KEYS_PER_TASK = 1_000_000

Key = int | str | date


@dataclass(frozen=True)
class KeyRanges:
    """Sorted, inclusive ranges covering a set of keys, with a flag for null keys."""

    bounds: Sequence[tuple[Key, Key]]
    has_null: bool

    @classmethod
    def covering(cls, df: DataFrame, column: str) -> KeyRanges:
        """Cover the column's values with at most ``MAX_RANGES`` ranges, split at the widest gaps.

        Spark first groups the sorted values into at most ``2 * KEY_BUCKETS`` equal-sized buckets.
        """
        row_count = df.count()
        keys_df = df.select(F.col(column).alias("key")).distinct()
        num_partitions = min(KEY_BUCKETS, 1 + row_count // KEYS_PER_TASK)
        bucket_id = F.call_function(
            "div", F.monotonically_increasing_id(), F.lit(1 + row_count // KEY_BUCKETS)
        )
        bucket_stats = (
            keys_df.repartitionByRange(num_partitions, "key")
            .sortWithinPartitions("key")
            .withColumn("share", bucket_id)
            .groupBy("share")
            .agg(F.min("key"), F.max("key"), F.bool_or(F.isnull("key")))
            .collect()
        )
        bounds = sorted(
            (low, high) for _, low, high, _ in bucket_stats if low is not None
        )
        return cls(
            _merge_ranges(bounds), any(has_null for *_, has_null in bucket_stats)
        )

    def hold(self, column: str) -> Column:
        """Return a range predicate that Parquet can test against row group and page statistics."""
        return F.expr(
            _binary_search_predicate(column, self.bounds)
            + f" OR {column} IS NULL" * self.has_null
        )


def _merge_ranges(bounds: list[tuple[Key, Key]]) -> list[tuple[Key, Key]]:
    def gap_before(index: int) -> int:
        return _as_number(bounds[index][0]) - _as_number(bounds[index - 1][1])

    split_indices = sorted(
        heapq.nlargest(MAX_RANGES - 1, range(1, len(bounds)), key=gap_before)
    )
    segments = itertools.pairwise([0, *split_indices, len(bounds)] if bounds else [])
    return [(bounds[start][0], bounds[end - 1][1]) for start, end in segments]


def _as_number(key: Key) -> int:
    if isinstance(key, str):
        return int.from_bytes(key.encode().ljust(16, b"\0")[:16])
    return key.toordinal() if isinstance(key, date) else key


def _binary_search_predicate(column: str, bounds: Sequence[tuple[Key, Key]]) -> str:
    """Build a SQL predicate nested as a binary search, so each row needs only a few comparisons."""
    if not bounds:
        return "false"
    in_range = f"{column} >= {_sql_literal(bounds[0][0])} AND {column} <= {_sql_literal(bounds[-1][1])}"
    mid = len(bounds) // 2
    if not mid:
        return in_range
    return f"{in_range} AND ({_binary_search_predicate(column, bounds[:mid])} OR {_binary_search_predicate(column, bounds[mid:])})"


def _sql_literal(key: Key) -> str:
    if isinstance(key, str):
        return f"string(X'{key.encode().hex()}')"
    return f"DATE '{key}'" if isinstance(key, date) else str(key)
