"""Assign documents to shards by weighted rendezvous hashing over regions, racks and shards.

At each level, every child gets an exponentially distributed score from a hash of the key and its
name, divided by its weight, and the lowest score is selected (Weil et al., "CRUSH", 2006;
Schindelhauer and Schomaker, "Weighted distributed hash tables", 2005). Selection is proportional to
weight and sibling scores are independent, so rows move only into or out of a reweighted subtree.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebell.llm.arrays import bind_once
from duebell.llm.ranks import count_rows_by_group, number_rows_within_groups
from duebell.storage.location import PathLike

HIERARCHY_LEVELS = ("region", "rack", "number")


@dataclass(frozen=True)
class Shard:
    """A leaf of the hierarchy. Racks and regions sum their shards' weights; 0 drains a shard."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_layout(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build ``num_shards`` equally weighted shards, filling racks and regions in order.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region
    raises the region's weight, so the other shards there both gain and lose some rows.
    """
    racks = [number // shards_per_rack for number in range(num_shards)]
    return [
        Shard(number, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for number, rack in enumerate(racks)
    ]


def assign_shards(
    docs: DataFrame,
    layout: Sequence[Shard],
    key: str = "doc_id",
    identity: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``shard`` and ``slot``, a 0-based row number per shard in deterministic shuffled order.

    The shard depends only on the key and the layout, so null, empty and long texts have no effect.
    Rows with equal keys, including null, share a shard. Slots are ordered by a hash of the
    ``identity`` columns, so a hot key such as a large source is still numbered in parallel. Rows
    with equal ``identity`` values, including nulls, get consecutive slots in a single task; if many
    ids are null or duplicated, add a column such as the text to avoid skew. Empty input gives empty
    output. Other columns are preserved unless they clash with the two new names.
    """
    sharded = docs.withColumn("shard", assign_shard(F.col(key), layout))
    return number_rows_within_groups(
        sharded, "shard", count_rows_by_group(sharded, "shard"), identity, "slot"
    )


def write_shards(sharded: DataFrame, output_path: PathLike) -> None:
    """Write rows to a new directory as Parquet, partitioned by shard and sorted by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(str(output_path))


def assign_shard(key: Column, layout: Sequence[Shard]) -> Column:
    """Return the shard number for ``key``. Score ties go to the name that sorts first."""
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("shard numbers must be distinct")
    if not all(0 <= shard.weight < math.inf for shard in layout):
        raise ValueError("shard weights must be finite and not negative")
    active_shards = [shard for shard in layout if shard.weight]
    if not active_shards:
        raise ValueError("at least one shard must have a weight")

    subtree = _build_subtree_literal(active_shards, HIERARCHY_LEVELS, "")
    for _ in HIERARCHY_LEVELS:
        subtree = bind_once(
            subtree,
            lambda children: _select_child(key.cast("string"), children)["below"],
        )
    return subtree


def _build_subtree_literal(
    shards: Sequence[Shard], levels: Sequence[str], path: str
) -> Column:
    """Build the subtree for ``shards`` as a nested array literal with shard numbers as leaves."""
    if not levels:
        return F.lit(shards[0].number)
    branches = defaultdict(list)
    for shard in shards:
        branches[f"{path}/{getattr(shard, levels[0])}"].append(shard)
    nodes = [
        F.struct(
            F.lit(name).alias("name"),
            F.lit(math.fsum(shard.weight for shard in members)).alias("weight"),
            _build_subtree_literal(members, levels[1:], name).alias("below"),
        )
        for name, members in sorted(branches.items())
    ]
    return F.array(*nodes)


def _select_child(key: Column, children: Column) -> Column:
    def compute_score(child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(child["name"], key), 11) + 1
        ) / float(1 << 53)
        return -F.ln(uniform) / child["weight"]

    def argmin(scores: Column) -> Column:
        return F.array_position(scores, F.array_min(scores)).cast("int")

    return F.element_at(
        children, bind_once(F.transform(children, compute_score), argmin)
    )
