"""Pruning of static tables to the records that a micro-batch references."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebell.operators import relations
from duebell.operators.skew import lookup
from duebell.sources.tables import Tables
from duebell.storage.ranges import KeyRanges
from duebell.storage.scratch import temporary_table

# The join key that the feeds use to look up a patron, copy or title in each table
LOOKUP_KEYS = {
    "patron_record": "id",
    "record_metadata": "id",
    "item_record": "id",
    "item_record_property": "item_record_id",
    "bib_record_item_record_link": "item_record_id",
    "subfield": "record_id",
    "varfield": "record_id",
    "hold_request": "record_id",
}


@contextmanager
def narrowed(
    tables: Tables, names: Iterable[str], batch: DataFrame
) -> Iterator[Tables]:
    """Yield ``tables`` with the named ones pruned to a batch's patrons, copies and linked titles.

    ``batch`` must have ``patron_id`` and ``item_id`` columns. Pruning does not change a feed's rows.
    The IDs are materialized, so Spark knows when they are few and can avoid shuffling the tables.
    If a table is sorted by its lookup key, only the pages containing these IDs are read.
    """
    item_ids = batch.select("item_id").distinct()
    links = relations.bib_item_links(tables).filter(
        KeyRanges.covering(batch, "item_id").hold("item_id")
    )
    bib_ids = lookup(links, item_ids, "item_id").select("bib_id")
    referenced_ids = (
        batch.select("patron_id")
        .union(item_ids)
        .union(bib_ids)
        .toDF("reached")
        .distinct()
    )
    with temporary_table(referenced_ids.dropna()) as ids:
        key_ranges = KeyRanges.covering(ids, "reached")

        def prune_table(name: str) -> DataFrame:
            candidates = tables[name].filter(key_ranges.hold(LOOKUP_KEYS[name]))
            return candidates.join(
                ids, F.col(LOOKUP_KEYS[name]) == F.col("reached"), "left_semi"
            )

        yield tables.replacing(**{name: prune_table(name) for name in names})
