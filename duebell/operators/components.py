"""Connected components: group records that share a value, directly or transitively.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020): each node merges into a neighbour with a lower random priority, which shrinks any
graph by a constant factor per iteration. Here the neighbourhood covers every node reachable within
one partition, so most components are resolved in the first iteration. No task ever has to hold a
whole component in memory.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebell.operators.kernels import local_leaders
from duebell.operators.skew import lookup
from duebell.storage.scratch import (
    free_materialized,
    materialize,
    materialize_with_count,
)

# About 200 MB of arrays in a Python worker
EDGES_PER_TASK = 1_000_000


def star_edges(df: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Build edges ``a``, ``b`` linking each node that shares a value to that value's minimum node.

    This gives the same connectivity as all pairs would, with only one edge per row.
    """
    hubs = df.groupBy(value_col).agg(
        F.min(node_col).alias("a"), F.max(node_col).alias("last")
    )
    shared_hubs = hubs.filter("a < last").drop("last")
    return lookup(df, shared_hubs, value_col).select("a", F.col(node_col).alias("b"))


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` with an edge to another node to its component's id, ``leader``."""
    remaining_edges, edge_count = materialize_with_count(_normalize_edges(edges))
    mappings: list[DataFrame] = []
    while edge_count > edges_per_task:
        mapping = _contract_edges(
            remaining_edges, math.ceil(edge_count / edges_per_task), len(mappings)
        )
        mappings.append(mapping)
        relabelled_edges = with_component_id(
            with_component_id(remaining_edges, mapping, "a", "a"), mapping, "b", "b"
        )
        contracted_edges, edge_count = materialize_with_count(
            _normalize_edges(relabelled_edges)
        )
        free_materialized(remaining_edges)
        remaining_edges = contracted_edges

    components = _contract_edges(remaining_edges, 1, len(mappings))
    free_materialized(remaining_edges)
    for mapping in reversed(mappings):
        composed_mapping = materialize(
            with_component_id(mapping, components, "leader", "leader")
        )
        free_materialized(mapping, components)
        components = composed_mapping
    return components


def with_component_id(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str = "leader"
) -> DataFrame:
    """Set ``output_col`` to the component id of ``node_col``. Isolated nodes use their own id."""
    joined_df = lookup(df, components.toDF(node_col, "_leader"), node_col, "left")
    return joined_df.withColumn(output_col, F.coalesce("_leader", node_col)).drop(
        "_leader"
    )


def with_component_totals(df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Add aggregates per ``leader`` without moving a component's rows into one partition."""
    return lookup(df, df.groupBy("leader").agg(*agg_exprs), "leader")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _contract_edges(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Run one contraction. Range partitioning co-locates related edges but can split hot nodes."""
    partitioned_edges = (
        edges.repartitionByRange(num_partitions, "a", "b")
        if num_partitions > 1
        else edges.coalesce(1)
    )
    # For a fixed seed this hash permutes the 64-bit integers, so node priorities never collide.
    hashed_edges = partitioned_edges.withColumns(
        {f"lot_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
    )
    mapping = hashed_edges.mapInArrow(
        local_leaders, "node bigint, leader bigint, lot bigint"
    )
    if num_partitions > 1:
        mapping = mapping.groupBy("node").agg(F.min_by("leader", "lot").alias("leader"))
    return materialize(mapping.select("node", "leader"))
