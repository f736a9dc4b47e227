"""Sort orders for feed files and hold queues. Strings sort by code point, with nulls last."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch microseconds; sorts after any valid timestamp
NULLS_LAST_SENTINEL = 2**63 - 1


def nulls_last(*columns: str) -> list[Column]:
    """Return the ascending, nulls-last order of feed files, where ``p10a`` precedes ``p9a``."""
    return [F.asc_nulls_last(name) for name in columns]


def queue_order() -> list[Column]:
    """Return the FIFO hold order: by time placed with nulls last, then by hold id."""
    return nulls_last("placed_gmt", "hold_id")


def queue_sort_key() -> Column:
    """Return ``queue_order`` as a single struct that can be compared and aggregated."""
    placed_micros = F.coalesce(F.unix_micros("placed_gmt"), F.lit(NULLS_LAST_SENTINEL))
    return F.struct(placed_micros.alias("placed"), "hold_id")
