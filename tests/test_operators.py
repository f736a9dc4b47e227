"""Tests comparing the skew and graph operators with brute-force results, using tiny partitions."""

import random
import time
from collections import Counter
from datetime import timedelta

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from duebell import reports
from duebell.operators import allocation
from duebell.operators.components import connected_components, star_edges
from duebell.operators.intervals import interval_join
from duebell.operators.kernels import local_leaders
from duebell.operators.skew import top_n_per_group, lookup, rank_within
from duebell.reports import reports_sql
from duebell.session import FORCE_SKEW_JOIN_SETTING
from duebell.storage.scratch import materialize
from tests.datasets import utc
from tests.helpers import row_counts, run_duckdb, executed_plan, settings

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
TINY_PARTITION_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


def make_skewed_rows(spark, count: int):
    """Return a DataFrame in which a third of the rows have the hot key 7."""
    df = spark.range(count, numPartitions=8)
    return df.selectExpr(
        "id", "IF(id % 3 = 0, 7, id % 1000) AS key", "nullif(id % 5, 0) AS mark"
    )


@pytest.mark.parametrize("splits_on_demand", ["true", "false"])
def test_chained_lookups_each_use_skew_join(spark, splits_on_demand):
    df = make_skewed_rows(spark, 60_000)
    counts_df = spark.range(3_000).groupBy((F.col("id") % 900).alias("key")).count()
    names_df = spark.range(1_000).selectExpr("id AS key", "id * 2 AS name")
    aggs = [F.sum("id"), F.sum("count"), F.sum("name")]
    expected = row_counts(
        df.join(counts_df, "key", "left")
        .join(names_df, "key")
        .groupBy("key")
        .agg(*aggs)
    )
    with settings(
        spark, {**TINY_PARTITION_SETTINGS, FORCE_SKEW_JOIN_SETTING: splits_on_demand}
    ):
        joined_df = lookup(lookup(df, counts_df, "key", "left"), names_df, "key")
        totals_df = joined_df.groupBy("key").agg(*aggs)
        assert executed_plan(totals_df).count("skew=true") == 2
        assert row_counts(totals_df) == expected


def test_rank_within_matches_window_rank_across_partitions(spark):
    df = make_skewed_rows(spark, 5_000)
    order = [F.desc_nulls_last("mark"), F.col("id")]
    window = Window.partitionBy("key")
    expected = df.select(
        "*", F.row_number().over(window.orderBy(order)), F.count("*").over(window)
    )
    with settings(spark, NO_COALESCE_SETTINGS):
        assert row_counts(rank_within(df, "key", order, "rank", "size")) == row_counts(
            expected
        )


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        make_skewed_rows(spark, 100), "key", [F.col("id")], 3, "place"
    )
    assert "row_number(), 3, Partial" in executed_plan(top_df)


def test_interval_join_matches_timestamps_to_containing_intervals(spark):
    rng = random.Random(3)
    times = [
        rng.randrange(-(8**exponent), 8**exponent)
        for exponent in range(18)
        for _ in range(8)
    ]
    events = [(rng.randrange(2), at) for at in times]
    intervals = [(rng.randrange(2), *rng.choices(times, k=2)) for _ in range(150)] + [
        (0, 0, 0)
    ]
    joined_df = interval_join(
        spark.createDataFrame(events, ["key", "at"]).selectExpr(
            "*", "timestamp_micros(at) t"
        ),
        spark.createDataFrame(intervals, ["key", "a", "b"]).selectExpr(
            "*", "timestamp_micros(a) since", "timestamp_micros(b) until"
        ),
        *("key", "t", "since", "until"),
    )
    assert row_counts(joined_df.select("key", "at", "a", "b")) == Counter(
        (key, at, a, b)
        for key, at in events
        for k, a, b in intervals
        if k == key and a <= at <= b
    )


def test_interval_join_avoids_cross_product_on_unmatched_hot_key(spark):
    """A cross product would need 90 billion comparisons."""
    df = spark.range(300_000).selectExpr(
        "1 AS key",
        *[f"timestamp_seconds(id * 3600 + {i * 1000}) AS t{i}" for i in range(3)],
    )
    df = materialize(df)
    joined_df = interval_join(
        df.select("key", "t2"), df.drop("t2"), "key", "t2", "t0", "t1"
    )
    start_time = time.monotonic()
    assert joined_df.count() == 0
    assert time.monotonic() - start_time < 60


def reference_components(edges) -> set[frozenset]:
    components: set[frozenset] = set()
    for edge in map(frozenset, edges):
        overlapping = {component for component in components if component & edge}
        components = components - overlapping | {edge.union(*overlapping)}
    return {component for component in components if len(component) > 1}


def group_by_component(pairs) -> set[frozenset]:
    pairs = list(pairs)
    assert len(pairs) == len(dict(pairs))
    return {
        frozenset(n for n, other in pairs if other == leader) for _, leader in pairs
    }


@hypothesis_settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(-20, 20), min_size=2, max_size=2, unique=True), min_size=1
    )
)
def test_local_leaders_finds_components_within_partition(edges):
    a, b = zip(*edges)
    priorities = {
        f"lot_{name}": [node * 37 % 101 for node in nodes]
        for name, nodes in zip("ab", (a, b))
    }
    (batch,) = local_leaders([pa.record_batch({"a": a, "b": b, **priorities})])
    assert group_by_component(
        zip(batch["node"].to_pylist(), batch["leader"].to_pylist())
    ) == reference_components(edges)


def test_connected_components_handles_long_chains_and_hubs_across_partitions(spark):
    rng = random.Random(1)
    random_ids = rng.sample(range(-(2**61), 2**61), 400)
    edges = [
        *zip(random_ids, random_ids[1:]),
        *[(n, n + 1) for n in range(300)],
        (5, 5),
        (1, 0),
    ]
    edges += [(2_000, leaf) for leaf in range(1_000, 1_300)]
    edges += [
        (rng.randrange(3_000, 3_400), rng.randrange(3_000, 3_400)) for _ in range(150)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), edges_per_task=120
    )
    assert group_by_component(components_df.collect()) == reference_components(edges)


def test_star_edges_emits_one_edge_per_node_sharing_a_value(spark):
    nodes_df = spark.range(1_000).selectExpr("id", "IF(id < 900, -1, id) AS value")
    assert star_edges(nodes_df, "id", "value").count() == 900


def assert_first_come_first_served(allocations, holds, offers):
    """Check FIFO allocation. ``holds`` are (id, title, time placed); ``offers`` (title, copy)."""
    assert sorted(row[:2] for row in allocations) == sorted(hold[:2] for hold in holds)
    priority = {hold: (placed is None, placed, hold) for hold, _, placed in holds}
    hold_by_item = {item: hold for hold, _, item in allocations if item is not None}
    assert set(
        Counter(item for _, _, item in allocations if item is not None).values()
    ) <= {1}
    for hold, bib, item in allocations:
        candidates = [copy for title, copy in offers if title == bib]
        if item is None:
            assert all(
                copy in hold_by_item and priority[hold_by_item[copy]] < priority[hold]
                for copy in candidates
            )
        else:
            assert item in candidates


@pytest.mark.parametrize("offers_per_block", [10_000, 60])
def test_contested_copies_are_allocated_to_earlier_holds(
    spark, monkeypatch, offers_per_block
):
    monkeypatch.setattr(allocation, "CLAIMS_PER_COPY", 5)
    rng = random.Random(2)
    offers = {(bib, 100 + bib + offset) for bib in range(30) for offset in (0, 1)}
    offers |= {(bib, item) for bib in (40, 41) for item in range(200, 260)}
    offers |= {(bib, 300) for bib in range(20, 50)}
    offers |= {(rng.randrange(45), n) for n in range(400, 410)}
    times = [None, *[utc("2024-01-01") + timedelta(days) for days in range(40)]]
    requested_bibs = [rng.randrange(52) for _ in range(70)] + [40, 41] * 45
    holds = [(hold, bib, rng.choice(times)) for hold, bib in enumerate(requested_bibs)]
    allocations_df = allocation.allocate(
        spark.createDataFrame(holds, "hold_id long, bib_id long, placed_gmt timestamp"),
        spark.createDataFrame(sorted(offers), "bib_id long, item_id long"),
        offers_per_block,
    )
    assert_first_come_first_served(allocations_df.collect(), holds, offers)


@pytest.mark.parametrize("dataset", ["sample", "messy", "empty"])
def test_allocation_report_is_first_come_first_served(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    holds = row_counts(run_duckdb(reports_sql.WAITING_TITLE_HOLDS_SQL, folder))
    offers = row_counts(run_duckdb(reports_sql.AVAILABLE_COPIES_SQL, folder))
    allocations = reports.allocate_copies_to_holds(spark, folder).collect()
    assert_first_come_first_served(allocations, holds, offers)
