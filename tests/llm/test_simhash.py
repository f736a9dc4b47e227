import random
import re
import string

import pytest
import xxhash

from duebell.llm.queries import near_copy_groups
from duebell.llm.simhash import (
    MAX_SLICES,
    drop_near_copies,
    find_near_copies,
    link_fingerprints,
    simhash,
)
from tests.helpers import row_counts, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_by_id,
    documents_from_texts,
    generate_text,
    sample_folder,
    sample_rows,
)

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text, shingle_size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_CASE))
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(1, len(words) - shingle_size + 1))
        if words
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_links(fingerprints, max_distance):
    return [
        (a, b)
        for a, fingerprint_a in fingerprints.items()
        for b, fingerprint_b in fingerprints.items()
        if a < b
        and ((fingerprint_a ^ fingerprint_b) % 2**64).bit_count() <= max_distance
    ]


def flip_bits(rng, value, num_bits, positions=range(64)):
    value ^= sum(1 << bit for bit in rng.sample(positions, num_bits))
    return (value + 2**63) % 2**64 - 2**63


def assert_matches_brute_force(spark, values, max_distance, **options):
    df = spark.createDataFrame([(value,) for value in values], "fingerprint long")
    edges = row_counts(link_fingerprints(df, max_distance, **options))
    expected = reference_components(
        values, brute_force_links({value: value for value in values}, max_distance)
    )
    assert reference_components(values, edges) == expected
    assert 1 < len(set(expected.values())) < len(values)


@pytest.mark.parametrize("size", [1, 4])
def test_simhash_matches_reference_implementation(spark, size):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "A b  c\nd",
        "a b a b a b a b",
        "É é",
        generate_text(0, 70_000),
    ]
    actual = collect_by_id(
        documents_from_texts(spark, texts).withColumn("hash", simhash("text", size)),
        "hash",
    )
    assert [value % 2**64 for value in actual] == [
        reference_fingerprint(text, size) for text in texts
    ]


@pytest.mark.parametrize(
    ("distance", "block_bytes"),
    [(0, 2), (3, 2), (4, 1), (4, 2), (4, 3), (6, 2), (7, 2)],
)
def test_links_pairs_at_max_hamming_distance_but_not_beyond(
    spark, distance, block_bytes
):
    rng, values = random.Random(distance), []
    for _ in range(300):
        base = rng.getrandbits(64) - 2**63
        one_bit_per_byte = [8 * byte + rng.randrange(8) for byte in range(8)]
        values += [base, flip_bits(rng, base, distance, one_bit_per_byte)]
        values.append(flip_bits(rng, base, distance + 1, range(48, 64)))
    assert_matches_brute_force(spark, values, distance, block_bytes=block_bytes)


def test_tiling_skewed_blocks_preserves_components(spark):
    rng = random.Random(0)
    values = [
        flip_bits(rng, 0x0123_4567_89AB_CDEF, 6, range(32, 64)) for _ in range(400)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        assert_matches_brute_force(spark, values, 4, slice_rows=25)


@pytest.mark.parametrize("distance", [3, 4])
def test_blocks_exceeding_max_slices_preserve_components(spark, distance):
    rng = random.Random(1)
    values = [
        flip_bits(rng, 0x0123_4567_89AB_CDEF, 4 + n % 3, range(32, 64))
        for n in range(300)
    ]
    assert len(set(values)) > MAX_SLICES * 3
    assert_matches_brute_force(spark, values, distance, slice_rows=3)


def test_rejects_distance_too_large_to_guarantee_shared_byte(spark):
    with pytest.raises(ValueError, match="shared byte"):
        link_fingerprints(spark.range(1).toDF("fingerprint"), 8)


def test_deduplication_keeps_one_row_per_group_with_null_ids_and_texts(spark):
    long_text = generate_text(1, 3000)
    second_text = generate_text(2, 200)
    third_text = generate_text(3, 200)
    expected_rows = [(4, long_text), (7, second_text), (None, third_text), (1, None)]
    docs = make_documents(
        spark,
        [
            *expected_rows,
            (5, f"{long_text} more"),
            (None, long_text.upper()),
            (7, second_text),
            (2, " "),
        ],
    )
    assert row_counts(drop_near_copies(docs)) == row_counts(
        make_documents(spark, expected_rows)
    )
    assert row_counts(find_near_copies(docs).drop("fingerprint")) == {
        (4, 4): 1,
        (5, 4): 1,
        (None, 4): 1,
        (7, 7): 2,
        (None, None): 1,
        (1, 1): 1,
        (2, 1): 1,
    }


def test_sample_corpus_groups_match_brute_force(spark):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"]) for row in sample_rows()
    }
    components = reference_components(fingerprints, brute_force_links(fingerprints, 4))
    assert collect_by_id(
        near_copy_groups(spark, sample_folder()), "fingerprint", "component_id"
    ) == [
        (f"{value:016x}", components[doc_id]) for doc_id, value in fingerprints.items()
    ]
    assert len(set(components.values())) < len(set(fingerprints.values()))
