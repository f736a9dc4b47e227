"""Near-duplicate detection with SimHash and an inverted index over fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The
index maps each (position, byte) to a posting list. Pairs that share at least that many posting
lists become candidates, and are then verified by their exact Hamming distance.

A single global index would compare a constant fraction of all pairs. Fingerprints are therefore
blocked on the first bytes that a pair can share, and each block indexes only the later positions.
Identical fingerprints are deduplicated first. Large blocks are split into slices, and each pair of
slices is processed as its own tile, so no match is missed. Tasks emit a spanning forest instead of
all matching pairs.

Comparison cost is still quadratic in block size. Blocks with more than ``MAX_SLICES`` slices, which
only arise from huge near-duplicate clusters, are instead joined on the Hamming midpoints between
their fingerprints. This is also exact, and bounds the work per fingerprint.

Null texts and texts without words have fingerprint zero and are matched like any other. Texts are
never truncated.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebell.functions.values import is_true
from duebell.llm.batches import (
    rank_within_runs,
    split_by_size,
    concat_ranges,
    batched_udf,
)
from duebell.llm.documents import select_rows_by_key, document_id, text_hash, text_of
from duebell.operators.components import (
    connected_components,
    with_component_totals,
    with_component_id,
)
from duebell.operators.kernels import local_leaders
from duebell.operators.skew import lookup
from duebell.storage.scratch import materialize, materialize_with_count

SHINGLE_SIZE = 4
MAX_HAMMING_DISTANCE = 4
SEED = 42
FINGERPRINT_BYTES = 8
SLICE_ROWS = 1024
MAX_SLICES = 16
SHINGLE_BATCH_SIZE = 1 << 16
PAIR_BATCH_SIZE = 1 << 20


def find_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component, or null if all its ids are
    null. Duplicate rows get identical results, and empty input gives empty output. Only ``doc_id``
    and ``text`` are read.
    """
    clustered = _cluster_documents(docs, shingle_words, max_distance).drop("text_hash")
    labelled = with_component_totals(clustered, F.min("doc_id").alias("component_id"))
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per near-duplicate cluster, preserving all columns.

    Keeps the smallest id, with nulls last and ties broken by text hash. Identical rows are
    deduplicated too.
    """
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "text_hash")
    clusters = _cluster_documents(docs, shingle_words, max_distance).groupBy("leader")
    return select_rows_by_key(
        docs, clusters.agg(F.min(sort_key).alias("first")).select("first.*")
    )


def simhash(text: Column | str, shingle_words: int = SHINGLE_SIZE) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A-Z is lowercased. Repeated shingles count once per
    occurrence, and a text shorter than ``shingle_words`` words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(doc, shingle_words) for doc in texts.to_pylist()],
            pa.int64(),
        )

    return batched_udf(compute_fingerprints, "long")(text_of(text).cast("binary"))


def link_fingerprints(
    df: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    slice_rows: int = SLICE_ROWS,
    block_bytes: int | None = None,
) -> DataFrame:
    """Return ``fingerprint`` edges ``a``, ``b`` with the same components as all matching pairs.

    ``slice_rows`` and ``block_bytes`` only partition the work and never change the components. The
    blocking key defaults to two bytes, or three if an average block would exceed one slice.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(
            f"only distances from 0 to {FINGERPRINT_BYTES - 1} guarantee a shared byte"
        )
    distinct, count = materialize_with_count(df.select("fingerprint").distinct())
    block_bytes = block_bytes or (2 if count <= slice_rows << 16 else 3)
    leading = min(block_bytes, FINGERPRINT_BYTES - max_distance - 1)
    entries = distinct.select(
        "fingerprint", F.inline(_build_blocking_keys(leading, max_distance))
    )
    large_blocks = (
        entries.groupBy("block").count().filter(F.col("count") > 2 * slice_rows)
    )
    slice_counts = materialize(
        large_blocks.selectExpr("block", f"ceil(count / {slice_rows}) AS slices")
    )
    sized_entries = lookup(entries, slice_counts, "block", "left")

    is_oversized = is_true(F.col("slices") > MAX_SLICES)
    tiles = (
        _assign_tiles(sized_entries.filter(~is_oversized))
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    link_partition = functools.partial(
        _link_tiles, leading=leading, max_distance=max_distance
    )
    edges = tiles.mapInArrow(link_partition, "a long, b long")
    if slice_counts.filter(is_oversized).isEmpty():
        return edges
    return edges.union(
        _link_by_midpoint(sized_entries.filter(is_oversized), max_distance)
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprinted = materialize(docs.select(document_id(), text_hash(), fingerprint))
    components = connected_components(link_fingerprints(fingerprinted, max_distance))
    return with_component_id(fingerprinted, components, "fingerprint")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = [
        itertools.islice(words, i, None) for i in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest,
        map(b" ".join, zip(*shifted_words)),
        itertools.repeat(SEED),
    )
    hash_bytes = (
        np.fromiter(hashes, ">u8").view(np.uint8).reshape(-1, FINGERPRINT_BYTES)
    )
    bit_counts = np.zeros(8 * FINGERPRINT_BYTES, np.int64)
    for start in range(0, len(hash_bytes), SHINGLE_BATCH_SIZE):
        bit_counts += np.unpackbits(
            hash_bytes[start : start + SHINGLE_BATCH_SIZE], axis=1
        ).sum(0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hash_bytes)).tobytes(), signed=True
    )


def _build_blocking_keys(leading: int, max_distance: int) -> Column:
    """Build a blocking key for each possible set of a pair's first ``leading`` matching bytes."""
    blocks = []
    for index, positions in enumerate(
        itertools.combinations(range(max_distance + leading), leading)
    ):
        key_bytes = F.col("fingerprint").bitwiseAND(
            sum(0xFF << 8 * position for position in positions)
        )
        suffix_start = F.lit(max(positions, default=-1) + 1).cast("byte").alias("rest")
        blocks.append(
            F.struct(F.xxhash64(F.lit(index), key_bytes).alias("block"), suffix_start)
        )
    return F.array(*blocks)


def _assign_tiles(entries: DataFrame) -> DataFrame:
    """Assign one ``tile`` per block, or one per pair of slices if the block has ``slices``."""
    slice_id = F.pmod(F.xxhash64("fingerprint"), "slices")
    other_slices = F.array_remove(F.sequence(F.lit(0), F.col("slices") - 1), slice_id)
    paired = entries.withColumn("partner", F.explode_outer(other_slices))
    tile = F.xxhash64(
        "block", F.least(slice_id, "partner"), F.greatest(slice_id, "partner")
    )
    return paired.select(tile.alias("tile"), "rest", "fingerprint")


def _link_by_midpoint(entries: DataFrame, max_distance: int) -> DataFrame:
    """Link each fingerprint to the smallest fingerprint at each of its Hamming midpoints."""
    spark = entries.sparkSession
    radius = max_distance // 2
    bits = np.left_shift(1, np.arange(8 * FINGERPRINT_BYTES)).tolist()
    flip_masks = [
        sum(flipped_bits)
        for num_flips in range(max_distance - radius + 1)
        for flipped_bits in itertools.combinations(bits, num_flips)
    ]
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    midpoints = (
        entries.select("fingerprint")
        .repartition(num_partitions, "fingerprint")
        .distinct()
        .withColumn(
            "flip", F.explode(F.from_json(F.lit(str(flip_masks)), "array<long>"))
        )
        .withColumn("value", F.col("fingerprint").bitwiseXOR(F.col("flip")))
    )
    min_fingerprints = (
        midpoints.filter(F.bit_count("flip") <= radius)
        .groupBy("value")
        .min("fingerprint")
    )
    joined = lookup(midpoints, min_fingerprints.toDF("value", "a"), "value")
    return joined.select("a", F.col("fingerprint").alias("b"))


def _link_tiles(
    batches: Iterable[pa.RecordBatch], leading: int, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for entries in _rebatch_by_tile(batches):
        tiles, suffix_starts, fingerprints = (
            column.to_numpy() for column in entries.columns
        )
        for left, right, shared_counts in _count_shared_bytes(
            tiles, suffix_starts, fingerprints
        ):
            is_candidate = leading + shared_counts >= FINGERPRINT_BYTES - max_distance
            a = fingerprints[left[is_candidate]]
            b = fingerprints[right[is_candidate]]
            is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            if is_match.any():
                edges = {
                    "a": a[is_match],
                    "b": b[is_match],
                    "lot_a": a[is_match],
                    "lot_b": b[is_match],
                }
                for forest in local_leaders([pa.record_batch(edges)]):
                    yield pa.record_batch({"a": forest["node"], "b": forest["leader"]})


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no tile spans two batches."""
    pending = []
    for batch in batches:
        entries = pa.concat_batches([*pending, batch])
        tiles = entries["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_tile_start:
            yield entries.slice(0, last_tile_start)
        pending = [entries.slice(last_tile_start)]
    yield from pending


def _count_shared_bytes(
    tiles: np.ndarray, suffix_starts: np.ndarray, fingerprints: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Count matching bytes per row pair in each tile, from position ``suffix_starts`` onwards.

    Uses an inverted index on (position, byte) and yields row pairs with their shared posting list
    counts. Each row probes only earlier postings, so a pair's count is complete within a single
    size-bounded batch of probe rows.
    """
    rows, positions = np.nonzero(np.arange(FINGERPRINT_BYTES) >= suffix_starts[:, None])
    byte_values = (fingerprints[rows] >> 8 * positions) & 0xFF
    index_keys = (
        np.searchsorted(tiles, tiles)[rows] * FINGERPRINT_BYTES + positions
    ) << 8 | byte_values
    order = np.argsort(index_keys, kind="stable")
    postings, offsets = rows[order], np.argsort(order)
    num_preceding = rank_within_runs(index_keys[order])[offsets]

    probes_per_row = np.bincount(rows, num_preceding).astype(np.int64)
    for probe_rows in split_by_size(probes_per_row, PAIR_BATCH_SIZE):
        chunk = slice(*np.searchsorted(rows, [probe_rows.start, probe_rows.stop]))
        matched_rows = postings[
            concat_ranges(offsets[chunk] - num_preceding[chunk], num_preceding[chunk])
        ]
        pairs = np.repeat(rows[chunk], num_preceding[chunk]) * len(tiles) + matched_rows
        pairs, shared_counts = np.unique(pairs, return_counts=True)
        yield *np.divmod(pairs, len(tiles)), shared_counts
