import itertools
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from duebell.llm.documents import WORD_TOKENIZER, tokenizer_file
from duebell.llm.packing import (
    assemble_sequences,
    cut_documents,
    pack_pieces,
    plan_packing_patterns,
)
from duebell.llm.queries import packed_pieces
from tests.helpers import row_counts, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents_from_texts,
    generate_text,
    sample_folder,
    sample_rows,
)

PIECE_SCHEMA = "doc_id long, start long, length long"


def reference_token_ids(texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(WORD_TOKENIZER)))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def check_contiguous_totals(pieces, group_col, offset_col):
    totals = defaultdict(int)
    for piece in sorted(
        pieces, key=lambda piece: (piece[group_col], piece[offset_col])
    ):
        assert piece[offset_col] == totals[piece[group_col]]
        totals[piece[group_col]] += piece["length"]
    return totals


@given(st.lists(st.integers(1, 24), max_size=80))
def test_packing_plan_matches_worst_fit_decreasing(lengths):
    bin_totals = []
    for length in sorted(lengths, reverse=True):
        if bin_totals and min(bin_totals) + length <= 24:
            bin_totals[bin_totals.index(min(bin_totals))] += length
        else:
            bin_totals.append(length)
    planned_bins = [
        [length for length, repeats in pattern.runs for _ in range(repeats)]
        for pattern in plan_packing_patterns(Counter(lengths), 24)
        for _ in range(pattern.sequences)
    ]
    assert sorted(map(sum, planned_bins)) == sorted(bin_totals)
    assert sorted(itertools.chain(*planned_bins)) == sorted(lengths)


def test_plan_size_is_bounded_regardless_of_corpus_size():
    histogram = {length: 10**12 // length for length in range(1, 2049)}
    assert len(plan_packing_patterns(histogram, 2048)) <= 2 * 2048


def test_skewed_lengths_pack_tightly_regardless_of_partitioning(spark):
    rows = [(i, 0, 10 if i % 2 else 1 + i % 64) for i in range(3000)]
    pieces_df = spark.createDataFrame([*rows, *[(None, 0, 7)] * 3], PIECE_SCHEMA)
    packed_df = pack_pieces(pieces_df, 64)
    sequence_lengths = check_contiguous_totals(
        packed_df.collect(), "sequence_id", "offset"
    )
    assert row_counts(packed_df.select(*pieces_df.columns)) == row_counts(pieces_df)
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values()) == 64
    assert sum(sequence_lengths.values()) > 0.95 * 64 * len(sequence_lengths)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert row_counts(pack_pieces(pieces_df.repartition(5), 64)) == row_counts(
            packed_df
        )


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            spark.createDataFrame([(1, 0, 5), (2, 0, length)], PIECE_SCHEMA), 64
        )


def test_sequences_contain_every_token_once_and_are_padded(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 47,
        "a " * 48,
        "a " * 31,
        generate_text(0, 40_000),
    ]
    pieces_df = cut_documents(
        documents_from_texts(spark, texts), tokenizer_file(WORD_TOKENIZER), capacity=48
    )
    packed_df = pack_pieces(pieces_df, 48)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 48, 9).collect()
    }

    restored = defaultdict(bytes)
    for piece in packed_df.orderBy("doc_id", "start").collect():
        token_bytes = sequences[piece.sequence_id].ids
        restored[piece.doc_id] += token_bytes[
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ]
    assert list(restored.values()) == [
        pack_token_ids(ids) for ids in reference_token_ids(texts)
    ]
    for sequence in sequences.values():
        num_tokens = sum(sequence.lengths)
        padding = [] if num_tokens.bit_count() == 1 else [9] * (48 - num_tokens)
        assert sequence.ids[4 * num_tokens :] == pack_token_ids(padding)


def test_sample_is_fully_packed_with_little_padding(spark):
    rows = sample_rows()
    tokens_by_doc = dict(
        zip(
            (row["doc_id"] for row in rows),
            reference_token_ids(row["text"] for row in rows),
        )
    )
    pieces = packed_pieces(spark, sample_folder()).collect()
    assert check_contiguous_totals(pieces, "doc_id", "start") == {
        doc_id: len(tokens_by_doc[doc_id]) for doc_id in tokens_by_doc
    }
    for piece in pieces:
        token_ids = tokens_by_doc[piece.doc_id]
        checksum = zlib.crc32(
            pack_token_ids(token_ids[piece.start : piece.start + piece.length])
        )
        assert (piece.doc_tokens, piece.ids_crc32) == (len(token_ids), checksum)
    sequence_lengths = check_contiguous_totals(pieces, "sequence_id", "offset")
    assert max(sequence_lengths.values()) <= 2048
    assert sum(sequence_lengths.values()) > 0.98 * 2048 * len(sequence_lengths)
