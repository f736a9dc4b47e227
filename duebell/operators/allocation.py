"""First-come, first-served allocation of items to holds, where an item may belong to several bibs.

Fairness guarantee: a hold is left unfilled only if every item of its bib went to an earlier hold.
Most items are requested through a single bib and are assigned by rank. The remaining, contested
items are partitioned into blocks of bounded size. Each block accepts holds provisionally, and a
hold rejected by one block is retried in another (deferred acceptance).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebell.operators.components import (
    connected_components,
    star_edges,
    with_component_id,
)
from duebell.operators.joins import join_count
from duebell.operators.kernels import serve_in_turn
from duebell.operators.skew import top_n_per_group, lookup, rank_within
from duebell.operators.sorts import queue_sort_key
from duebell.storage.scratch import (
    free_materialized,
    materialize,
    materialize_with_count,
)

OFFERS_PER_BLOCK = 250_000

# Claims on one item beyond this limit are deferred to the next iteration to keep its block small.
CLAIMS_PER_COPY = 1_000

HOLD = ["hold_id", "bib_id", "placed"]


def allocate(
    holds: DataFrame, offers: DataFrame, offers_per_block: int = OFFERS_PER_BLOCK
) -> DataFrame:
    """Return each hold's ``hold_id``, ``bib_id`` and allocated ``item_id`` (null if unfilled).

    ``holds`` has ``hold_id``, ``bib_id`` and ``placed_gmt``. ``offers`` has one row per distinct
    pair of ``bib_id`` and available ``item_id``.
    """
    hold_priorities = holds.select(
        "hold_id", "bib_id", queue_sort_key()["placed"].alias("placed")
    )
    ranked_holds = materialize(_rank_holds(hold_priorities))
    requested_offers = lookup(
        offers, ranked_holds.filter("place = 1").select("bib_id"), "bib_id"
    )
    requested_offers = materialize(requested_offers.select("bib_id", "item_id"))
    offers_with_counts = join_count(
        requested_offers, requested_offers, "item_id", "titles"
    )

    # Within each bib, rank uncontested items first so that they go to the earliest holds.
    ranked_offers = rank_within(
        offers_with_counts, "bib_id", [F.col("titles"), F.col("item_id")], "place"
    )
    initial_matches = materialize(ranked_holds.join(ranked_offers, ["bib_id", "place"]))
    contested_offers = offers_with_counts.filter("titles > 1")
    contested_allocations = _allocate_contested_copies(
        initial_matches.filter("titles > 1"), contested_offers, offers_per_block
    )

    allocations = (
        initial_matches.filter("titles = 1")
        .select("hold_id", "item_id")
        .union(contested_allocations)
    )
    return ranked_holds.join(allocations, "hold_id", "left").select(
        "hold_id", "bib_id", "item_id"
    )


def _allocate_contested_copies(
    candidate_holds: DataFrame, contested_offers: DataFrame, offers_per_block: int
) -> DataFrame:
    """Allocate the contested items, starting from each candidate hold's initial match.

    A bib has at most one candidate hold per contested item. Its later holds can be ignored: either
    the candidates take all those items, or one is left unfilled, which means that none remain.
    """
    offers, row_count = materialize_with_count(contested_offers)
    num_blocks = math.ceil(row_count / offers_per_block)
    if num_blocks <= 1:
        block = F.lit(0)
        allocations = _allocate_copies(
            candidate_holds.withColumn("block", block),
            offers.withColumn("block", block),
        )
        return allocations.select("hold_id", "item_id")

    offers = _assign_blocks(offers, num_blocks)
    claims = candidate_holds.join(offers.drop("titles"), ["bib_id", "item_id"])
    allocations = claims.limit(0)
    # Terminates because each iteration gives some item to an earlier hold and none to a later one.
    while row_count:
        previous_dfs = allocations, claims
        top_claims = top_n_per_group(
            claims, "item_id", _hold_priority_order(), CLAIMS_PER_COPY, "claim"
        )
        active_holds = top_claims.select(*HOLD, "block").union(
            allocations.select(*HOLD, "block")
        )
        allocations = _allocate_copies(
            active_holds, offers.join(active_holds, ["block", "bib_id"], "left_semi")
        )
        claims, row_count = materialize_with_count(
            _match_unserved_holds(candidate_holds, offers, allocations)
        )
        free_materialized(*previous_dfs)
    return allocations.select("hold_id", "item_id")


def _assign_blocks(offers: DataFrame, num_blocks: int) -> DataFrame:
    """Assign each item a ``block``, co-locating bibs that compete for the same items."""
    components = connected_components(star_edges(offers, "bib_id", "item_id"))
    partitioned_offers = with_component_id(
        offers, components, "bib_id"
    ).repartitionByRange(num_blocks, "leader", "item_id")
    return materialize(
        partitioned_offers.select(
            *offers.columns, F.spark_partition_id().alias("block")
        )
    )


def _allocate_copies(holds: DataFrame, offers: DataFrame) -> DataFrame:
    """Allocate items to holds independently within each block."""
    holds = holds.select(*HOLD, "block")
    # Re-alias the columns to avoid ambiguous references when both sides share the same lineage.
    offers = offers.select([F.col(name).alias(name) for name in offers.columns])
    cogrouped = holds.groupBy("block").cogroup(offers.groupBy("block"))
    schema = "hold_id bigint, bib_id bigint, placed bigint, block int, item_id bigint"
    return materialize(cogrouped.applyInArrow(serve_in_turn, schema))


def _match_unserved_holds(
    candidate_holds: DataFrame, offers: DataFrame, allocations: DataFrame
) -> DataFrame:
    """Match each bib's earliest unfilled holds to its free items, then to its latest holds' items."""
    unfilled_holds = candidate_holds.select(HOLD).join(
        allocations.select("hold_id"), "hold_id", "left_anti"
    )
    holders = allocations.select(
        "item_id", F.struct(*_hold_priority_order()).alias("holder")
    )
    offers_with_holders = lookup(offers, holders, "item_id", "left")
    ranked_offers = rank_within(
        offers_with_holders,
        "bib_id",
        [F.desc_nulls_first("holder"), F.col("item_id")],
        "place",
    )
    pairs = _rank_holds(unfilled_holds).join(ranked_offers, ["bib_id", "place"])
    valid_claims = pairs.filter(
        F.col("holder").isNull() | (F.struct(*_hold_priority_order()) < F.col("holder"))
    )
    return valid_claims.select(*HOLD, "item_id", "block")


def _rank_holds(holds: DataFrame) -> DataFrame:
    return rank_within(holds, "bib_id", _hold_priority_order(), "place")


def _hold_priority_order() -> list[Column]:
    return [F.col("placed"), F.col("hold_id")]
