"""Exact deduplication using Patricia tries, partitioned by text length and content hash.

Texts are duplicates if they are identical after removing ASCII whitespace. The hash is used only
for partitioning; each task compares the full bytes. Duplicates are combined map-side, so even a
text that makes up a third of the corpus is shuffled only once per batch. A trie that exceeds its
memory limit spills whole subtrees to shared scratch storage, and another pass repartitions the
spilled entries across enough tasks to hold them.

The canonical row of each group is the one with the most code points. Ties are broken by smallest
id (nulls last), then by smallest hash of the original text. A null text is treated as empty, so it
matches any whitespace-only text. Texts are compared in full regardless of length.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from duebell.llm.batches import SLICE_BYTES, batched_udf
from duebell.llm.documents import select_rows_by_key, document_id, text_hash, text_of
from duebell.llm.patricia import ENTRY_OVERHEAD_BYTES, DedupEntry, PatriciaTrie
from duebell.operators.skew import lookup
from duebell.storage.scratch import materialize

TRIE_BYTES = 192 << 20
WHITE_SPACE = b" \t\n\v\f\r"

# Pending entries carry ``content``; settled (fully reduced) entries carry ``text_sha256`` instead.
_CLAIMS = pa.schema(
    {
        "content": pa.binary(),
        "text_sha256": pa.string(),
        "code_points": pa.int64(),
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "copies": pa.int64(),
    }
)


def find_exact_copies(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    The digest is computed on the text with whitespace removed. Rows with the same id and text each
    count towards the group size and all get the same result. Empty input produces empty output.
    Only the ``doc_id`` and ``text`` columns are read.
    """
    digest = batched_udf(_digests, "string")(text_of().cast("binary"))
    hashed_df = docs.select(document_id(), text_hash(), digest.alias("text_sha256"))
    canonical_df = find_canonical_documents(docs, trie_bytes).withColumnsRenamed(
        {"doc_id": "keep_id", "text_hash": "keep_hash", "copies": "group_size"}
    )
    is_canonical = F.expr("doc_id <=> keep_id AND text_hash = keep_hash").alias("kept")
    joined_df = lookup(hashed_df, canonical_df, "text_sha256")
    return joined_df.select(
        "doc_id", "keep_id", "group_size", is_canonical, "text_sha256"
    )


def drop_exact_copies(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Keep exactly one row per duplicate group, with all columns, even if rows are identical."""
    return select_rows_by_key(docs, find_canonical_documents(docs, trie_bytes))


def find_canonical_documents(
    docs: DataFrame, trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return each group's ``text_sha256``, ``copies``, and canonical ``doc_id`` and ``text_hash``.

    Each task's trie holds at most ``trie_bytes`` plus one text.
    """
    schema = from_arrow_schema(_CLAIMS)
    texts_df = docs.select(
        text_of().cast("binary"), F.length(text_of()), document_id(), text_hash()
    )
    pending_df = texts_df.toDF("text", "code_points", "doc_id", "text_hash").mapInArrow(
        _combine_duplicates, schema
    )
    # Let Spark choose the number of partitions for the first pass.
    settled_dfs, repartition_args = [], []
    for attempt in itertools.count():
        content_hash = F.xxhash64(F.lit(attempt), "content")
        partitioned_df = pending_df.repartition(
            *repartition_args, F.length("content"), content_hash
        )
        reduced_df = partitioned_df.mapInArrow(
            functools.partial(_reduce_duplicates, trie_bytes=trie_bytes), schema
        )
        spill_metrics = Observation()
        spilled_bytes = F.sum(F.length("content") + ENTRY_OVERHEAD_BYTES).alias("bytes")
        materialized_df = materialize(reduced_df.observe(spill_metrics, spilled_bytes))
        settled_dfs.append(
            materialized_df.where("text_sha256 IS NOT NULL").drop(
                "content", "code_points"
            )
        )
        if not spill_metrics.get["bytes"]:
            return functools.reduce(DataFrame.union, settled_dfs)
        pending_df = materialized_df.where("text_sha256 IS NULL")
        repartition_args = [1 + 2 * spill_metrics.get["bytes"] // trie_bytes]


def _combine_duplicates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries: dict[bytes, DedupEntry] = {}
        rows = zip(batch["text"], *(column.to_pylist() for column in batch.columns[1:]))
        for text, *row in rows:
            content = text.as_py().translate(None, WHITE_SPACE)
            entries[content] = _build_dedup_entry(*row, copies=1).joined(
                entries.get(content)
            )
        yield from _to_record_batches(entries.items(), settled=False)


def _reduce_duplicates(
    batches: Iterable[pa.RecordBatch], trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    trie = PatriciaTrie()

    def insert_and_spill() -> Iterator[tuple[bytes, DedupEntry]]:
        for batch in batches:
            rows = zip(
                batch["content"], *(column.to_pylist() for column in batch.columns[2:])
            )
            for content, *row in rows:
                entry = content.as_py(), _build_dedup_entry(*row)
                if not trie.insert(*entry):
                    yield entry
                elif trie.size > trie_bytes:
                    yield from trie.spill(trie_bytes * 3 // 4)

    yield from _to_record_batches(insert_and_spill(), settled=False)
    yield from _to_record_batches(trie.items(), settled=True)


def _build_dedup_entry(
    code_points: int, doc_id: int | None, original_hash: int, copies: int
) -> DedupEntry:
    """Build an entry whose identifier is a sort key that ranks the canonical row first."""
    return DedupEntry((-code_points, doc_id is None, doc_id, original_hash), copies)


def _to_record_batches(
    entries: Iterable[tuple[bytes, DedupEntry]], settled: bool
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for content, ((neg_code_points, _, doc_id, original_hash), copies) in entries:
        key_fields = (
            (None, hashlib.sha256(content).hexdigest()) if settled else (content, None)
        )
        rows.append((*key_fields, -neg_code_points, doc_id, original_hash, copies))
        batch_bytes += len(content) + ENTRY_OVERHEAD_BYTES
        if batch_bytes > SLICE_BYTES:
            yield pa.record_batch(list(zip(*rows)), schema=_CLAIMS)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_CLAIMS)


def _digests(texts: pa.Array) -> pa.Array:
    contents = (text.translate(None, WHITE_SPACE) for text in texts.to_pylist())
    return pa.array(
        [hashlib.sha256(content).hexdigest() for content in contents], pa.string()
    )
