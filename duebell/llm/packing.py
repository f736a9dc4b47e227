"""Pack documents into fixed-capacity sequences with shortest-pack-first histogram packing.

The packing plan is computed from the histogram of piece lengths, whose size is bounded by the
capacity regardless of corpus size (Krell et al., "Efficient sequence packing without
cross-contamination", 2021). The plan gives the number of sequences for each pattern of lengths.
Pieces are then assigned by their rank among pieces of the same length, so the texts are tokenized
once and the pieces are shuffled once.
"""

from __future__ import annotations

import heapq
import itertools
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebell.llm.batches import (
    SLICE_BYTES,
    Lists,
    sizes_to_offsets,
    rank_within_runs,
    split_by_size,
)
from duebell.llm.bpe import Encoder
from duebell.llm.documents import document_id, unused_column_name, text_of
from duebell.llm.ranks import count_rows_by_group, number_rows_within_groups
from duebell.storage.location import PathLike
from duebell.storage.scratch import materialize

MAX_SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 1
# Token ids are stored as little-endian uint32 so that a data loader can memory-map them.
TOKEN_ID_DTYPE = np.dtype("<u4")


class PackingPattern(NamedTuple):
    """A layout of piece lengths shared by one or more sequences.

    ``filled`` is the number of tokens used per sequence, ``runs`` is the run-length encoded layout
    as ``(length, repeats)`` pairs, and ``sequences`` is the number of sequences with this layout.
    """

    filled: int
    runs: tuple[tuple[int, int], ...]
    sequences: int


def cut_documents(
    docs: DataFrame,
    tokenizer_path: PathLike,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result only if it exceeds ``capacity``.

    Returns one row per piece with ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (``TOKEN_ID_DTYPE`` values as bytes). A null or empty text yields one
    piece containing only ``end_id``. Duplicate rows and rows with a null id are processed like any
    other, and empty input gives empty output. Only ``doc_id`` and ``text`` are read.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one id")
    encoder = Encoder(tokenizer_path)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in split_by_size(
                pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
            ):
                token_ids = encoder.encode(batch["text"][row_slice])
                yield _split_into_pieces(
                    batch["doc_id"][row_slice], token_ids, capacity, end_id
                )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return docs.select(document_id(), text_of().alias("text")).mapInArrow(
        tokenize_and_split, schema
    )


def pack_pieces(pieces_df: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0, and each is filled contiguously from offset 0. Pieces of equal
    length are assigned in order of a hash of ``doc_id`` and ``start``. Duplicate pieces each get
    their own position. Existing ``sequence_id`` and ``offset`` columns are replaced, and all other
    columns pass through. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    materialized_df = materialize(pieces_df.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = count_rows_by_group(
        materialized_df.select(valid_length.alias("length")), "length"
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )

    ranked_df = number_rows_within_groups(
        materialized_df, "length", histogram, ["doc_id", "start"], "offset"
    )
    run_col = unused_column_name(ranked_df)
    runs_df = materialized_df.sparkSession.createDataFrame(
        _build_run_table(plan_packing_patterns(histogram, capacity))
    )
    run = F.col(run_col)
    rank_in_run = F.col("offset") - run["first_rank"]
    join_condition = (
        (F.col("length") == run["length"])
        & (rank_in_run >= 0)
        & (rank_in_run < run["pieces"])
    )
    joined_df = ranked_df.join(
        F.broadcast(runs_df.select(F.struct("*").alias(run_col))), join_condition
    )
    sequence_id = run["first_sequence"] + F.call_function(
        "div", rank_in_run, run["repeats"]
    )
    offset = run["offset"] + rank_in_run % run["repeats"] * run["length"]
    return joined_df.withColumns({"sequence_id": sequence_id, "offset": offset}).drop(
        run_col
    )


def assemble_sequences(
    packed_df: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id`` with ``doc_ids``, ``lengths`` and ``ids``.

    ``ids`` is padded to ``capacity`` unless the sequence length is already a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").cast("int").alias("filled")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = F.when(F.bit_count("filled") == 1, F.col("filled")).otherwise(
        capacity
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return sequences_df.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        F.rpad(token_ids, padded_length * TOKEN_ID_DTYPE.itemsize, padding).alias(
            "ids"
        ),
    )


def plan_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign pieces, longest first, to the shortest pack, opening a new pack if they do not fit.

    All packs that share a pattern are updated in one step. The plan size is bounded: each length
    adds at most two patterns, and each pattern has fewer than ``sqrt(2 * capacity)`` runs.
    """
    heap: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and heap and heap[0].filled + length <= capacity:
            shortest = heapq.heappop(heap)
            num_assigned = min(remaining, shortest.sequences)
            *head_runs, (last_length, repeats) = shortest.runs
            tail_runs = (
                [(last_length, repeats + 1)]
                if last_length == length
                else [(last_length, repeats), (length, 1)]
            )
            heapq.heappush(
                heap,
                PackingPattern(
                    shortest.filled + length, (*head_runs, *tail_runs), num_assigned
                ),
            )
            if num_assigned < shortest.sequences:
                heapq.heappush(
                    heap, shortest._replace(sequences=shortest.sequences - num_assigned)
                )
            remaining -= num_assigned
        # No existing pack has room for this length, so fill each new pack before opening the next.
        num_full_packs, remainder = divmod(remaining, capacity // length)
        for repeats, num_sequences in (
            (capacity // length, num_full_packs),
            (remainder, 1),
        ):
            if repeats and num_sequences:
                heapq.heappush(
                    heap,
                    PackingPattern(
                        repeats * length, ((length, repeats),), num_sequences
                    ),
                )
    return sorted(heap, reverse=True)


def _build_run_table(patterns: Sequence[PackingPattern]) -> pa.Table:
    """Build a lookup table of the rank range each run covers among the pieces of its length."""
    column_names = (
        "length",
        "first_rank",
        "pieces",
        "repeats",
        "first_sequence",
        "offset",
    )
    rows, next_rank = [], Counter()
    first_sequence_ids = itertools.accumulate(
        (pattern.sequences for pattern in patterns), initial=0
    )
    for pattern, first_sequence in zip(patterns, first_sequence_ids):
        offset = 0
        for length, repeats in pattern.runs:
            num_pieces = repeats * pattern.sequences
            rows.append(
                (length, next_rank[length], num_pieces, repeats, first_sequence, offset)
            )
            next_rank[length] += num_pieces
            offset += repeats * length
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: Lists, capacity: int, end_id: int
) -> pa.RecordBatch:
    flat_ids = np.insert(
        token_ids.values.astype(TOKEN_ID_DTYPE), token_ids.bounds[1:], end_id
    )
    doc_lengths = token_ids.sizes + 1
    doc_indices = np.repeat(np.arange(len(doc_lengths)), -(-doc_lengths // capacity))
    starts = rank_within_runs(doc_indices) * capacity
    lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize),
        pa.py_buffer(flat_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
        }
    )
