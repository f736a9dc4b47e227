"""Key presence checks across multiple tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebell.operators.filters import filter_present


def key_presence_flags(*keys: str, **tables: DataFrame) -> DataFrame:
    """Return one row per non-null key in any table, with a boolean column named after each table.

    A single aggregation replaces one join per table and deduplicates keys before the shuffle.
    """
    tagged_dfs = [
        df.selectExpr(*keys, f"{i} AS origin") for i, df in enumerate(tables.values())
    ]
    flags = [
        F.expr(f"bool_or(origin = {i})").alias(name) for i, name in enumerate(tables)
    ]
    return (
        filter_present(reduce(DataFrame.union, tagged_dfs), *keys)
        .groupBy(*keys)
        .agg(*flags)
    )
