import math
import zlib
from collections import Counter
from dataclasses import replace

import pytest
import xxhash
from pyspark.sql import functions as F

from duebell.llm.queries import shard_assignments
from duebell.llm.sharding import (
    Shard,
    assign_shards,
    even_layout,
    assign_shard,
    write_shards,
)
from tests.helpers import row_counts, settings
from tests.llm.corpus import make_documents, collect_by_id, sample_folder, sample_rows

UNEVEN_SHARDS = [
    Shard(0, "east", "a", 1),
    Shard(1, "east", "a", 3),
    Shard(2, "east", "b", 2),
    Shard(3, "west", "a", 4),
    Shard(4, "west", "a", 0),
]


def reference_shard(key, shards):
    path, shards = "", [shard for shard in shards if shard.weight]
    for level in ("region", "rack", "number"):
        scores = {}
        for name in {getattr(shard, level) for shard in shards}:
            seed = xxhash.xxh64_intdigest(f"{path}/{name}".encode(), 42)
            uniform = (
                (xxhash.xxh64_intdigest(str(key).encode(), seed) >> 11) + 1
            ) / 2**53
            weight = sum(
                shard.weight for shard in shards if getattr(shard, level) == name
            )
            scores[name] = -math.log(uniform) / weight
        selected = min(scores, key=scores.get)
        path, shards = f"{path}/{selected}", [
            s for s in shards if getattr(s, level) == selected
        ]
    return shards[0].number


def count_shard_assignments(spark, *layouts):
    return row_counts(
        spark.range(40_000).select(
            *(assign_shard(F.col("id"), layout) for layout in layouts)
        )
    )


def test_hierarchical_rendezvous_hashing_matches_reference(spark):
    rows = (
        spark.range(-200, 200)
        .select("id", assign_shard(F.col("id"), UNEVEN_SHARDS))
        .collect()
    )
    assert dict(rows) == {
        key: reference_shard(key, UNEVEN_SHARDS) for key in range(-200, 200)
    }


def test_shard_sizes_are_proportional_to_weights(spark):
    shares = {
        shard: count / 40_000
        for (shard,), count in count_shard_assignments(spark, UNEVEN_SHARDS).items()
    }
    assert shares == pytest.approx({0: 0.1, 1: 0.3, 2: 0.2, 3: 0.4}, abs=0.01)


def test_adding_shard_in_new_region_reassigns_only_its_share(spark):
    transitions = count_shard_assignments(spark, even_layout(8), even_layout(9))
    assert {new for old, new in transitions if old != new} == {8}
    assert sum(transitions[old, 8] for old in range(8)) / 40_000 == pytest.approx(
        1 / 9, abs=0.01
    )


def test_increasing_shard_weight_only_moves_rows_closer_in_hierarchy(spark):
    layout = even_layout(8)
    transitions = count_shard_assignments(
        spark, layout, [replace(layout[0], weight=3), *layout[1:]]
    )

    def levels_shared_with_first(shard_number):
        return (shard_number < 4) + (shard_number < 2) + (shard_number < 1)

    reassignments = [(old, new) for old, new in transitions if old != new]
    assert reassignments
    assert all(
        levels_shared_with_first(new) > levels_shared_with_first(old)
        for old, new in reassignments
    )


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    docs = make_documents(
        spark, [(key, "x") for key in [*range(600), *[7] * 300, None, None]]
    )
    assignments = row_counts(
        assign_shards(docs, UNEVEN_SHARDS).select("doc_id", "shard", "slot")
    )
    shard_sizes = Counter(shard for _, shard, _ in assignments.elements())
    assert sorted(row[1:] for row in assignments.elements()) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_df = assign_shards(docs.repartition(5), UNEVEN_SHARDS)
        assert (
            row_counts(repartitioned_df.select("doc_id", "shard", "slot"))
            == assignments
        )


def test_skewed_key_maps_to_one_shard_but_spreads_across_tasks(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 > 0, 0, id) AS source"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assigned_df = assign_shards(docs, even_layout(8), key="source")
        rows = assigned_df.withColumn("task", F.spark_partition_id()).collect()
    [shard] = {row.shard for row in rows if row.source == 0}
    slots = sorted(row.slot for row in rows if row.shard == shard)
    assert slots == list(range(len(slots)))
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 4


def test_null_ids_spread_across_tasks_when_identity_includes_text(spark):
    docs = spark.range(30_000).selectExpr(
        "bigint(NULL) AS doc_id", "string(id) AS text"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assigned_df = assign_shards(docs, even_layout(8), identity=["doc_id", "text"])
        rows = assigned_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.slot for row in rows) == list(range(30_000))
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 4


def test_write_shards_preserves_all_rows(spark, tmp_path):
    assigned_df = assign_shards(
        make_documents(spark, [(key, f"text {key}") for key in range(50)]),
        UNEVEN_SHARDS,
    )
    write_shards(assigned_df, tmp_path / "shards")
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert row_counts(stored_df.select(*assigned_df.columns)) == row_counts(assigned_df)


@pytest.mark.parametrize(
    "layout", [[], UNEVEN_SHARDS[4:], UNEVEN_SHARDS * 2, [Shard(0, "east", "a", -1)]]
)
def test_rejects_invalid_layout(spark, layout):
    with pytest.raises(ValueError, match="shard"):
        assign_shard(F.col("doc_id"), layout)


def test_sample_is_sharded_by_doc_id(spark):
    assigned_df = shard_assignments(spark, sample_folder())
    assert collect_by_id(
        assigned_df, "size", "text_crc32", "law", "shard", "grown_shard"
    ) == [
        (
            len(row["text"].encode()) + 1,
            zlib.crc32(row["text"].encode()),
            "key",
            *(
                reference_shard(row["doc_id"], even_layout(num_shards))
                for num_shards in (8, 9)
            ),
        )
        for row in sample_rows()
    ]
