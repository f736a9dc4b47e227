"""Queries that run each operator with default settings on a directory's ``documents`` table.

Results contain hashes instead of texts and token ids, so they are small enough to store and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebell.llm.bpe import decode_documents, encode_documents
from duebell.llm.documents import (
    PIECE_TOKENIZER,
    WORD_TOKENIZER,
    read_documents,
    text_of,
    tokenizer_file,
)
from duebell.llm.exact_dedup import find_exact_copies
from duebell.llm.language import identify_languages, train_language_model
from duebell.llm.packing import cut_documents, pack_pieces
from duebell.llm.personal_data import find_personal_data
from duebell.llm.secret_examples import starter_forest
from duebell.llm.secret_scan import scan_secrets
from duebell.llm.sharding import assign_shards, even_layout, assign_shard
from duebell.llm.simhash import find_near_copies
from duebell.llm.token_counts import count_tokens, load_unigram_model
from duebell.storage.location import PathLike

NUM_SHARDS = 8
NUM_FOLDS = 5
BASE_PII_KINDS = ("email", "ip", "card", "phone")

# DuckDB SQL equivalent of ``exact_copy_groups``
EXACT_COPY_GROUPS_SQL = r"""
WITH stripped AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM stripped
"""


def document_languages(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Predict each document's language, holding out one of five folds from model training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0
    docs = read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions_df.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.size("segments").alias("n_segments"),
    )


def near_copy_groups(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, linking at Hamming distance <= 4."""
    groups_df = find_near_copies(read_documents(spark, data_dir))
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def shard_assignments(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Return each document's shard and slot among eight shards, and its shard after adding a ninth.

    Adding the ninth shard opens a new region in the layout.
    """
    docs = read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_of()).cast("long") + 1).alias("size"),
        F.crc32(text_of()).alias("text_crc32"),
    )
    grown_shard = assign_shard(F.col("doc_id"), even_layout(NUM_SHARDS + 1)).alias(
        "grown_shard"
    )
    assigned_df = assign_shards(docs, even_layout(NUM_SHARDS))
    return assigned_df.select(
        *docs.columns, F.lit("key").alias("law"), "shard", "slot", grown_shard
    )


def document_token_counts(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Count each document's words and the tokens in its most likely SentencePiece segmentation."""
    model = load_unigram_model(tokenizer_file(PIECE_TOKENIZER))
    counts_df = count_tokens(read_documents(spark, data_dir), model)
    return counts_df.select("doc_id", "n_words", "n_tokens", "log_prob")


def personal_data_report(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Every document's spans of personal data, with counts and a digest of the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def secrets_report(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Summarize each document's candidates and confirmed secrets, giving offsets but never values."""
    secrets = F.filter("findings", lambda finding: finding["is_secret"])
    span_strings = F.transform(
        secrets, lambda secret: F.concat_ws(":", secret["start"], secret["end"])
    )
    return scan_secrets(read_documents(spark, data_dir), starter_forest(spark)).select(
        "doc_id",
        F.size("findings").cast("long").alias("n_candidates"),
        F.size(secrets).cast("long").alias("n_secrets"),
        F.coalesce(F.array_max("findings.probability"), F.lit(0.0)).alias("score"),
        F.array_join(span_strings, ",").alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Return each piece's sequence id and offset after packing into 2,048-token sequences."""
    pieces_df = cut_documents(
        read_documents(spark, data_dir), tokenizer_file(WORD_TOKENIZER)
    ).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(pieces_df).select(*pieces_df.columns, "sequence_id", "offset")


def exact_copy_groups(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Map each document to the one retained from its exact duplicates, ignoring whitespace."""
    return find_exact_copies(read_documents(spark, data_dir))


def token_round_trip(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Encode and decode each document, returning hashes of its token ids and decoded text."""
    tokenizer_path = tokenizer_file(WORD_TOKENIZER)
    encoded_df = encode_documents(read_documents(spark, data_dir), tokenizer_path)
    token_ids_str = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decode_documents(encoded_df, tokenizer_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_str, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
