"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous one and is materialized as Parquet, so an executor
failure never recomputes an earlier stage. Every stage except the last preserves its input columns,
regardless of their names. Texts are never truncated, and empty input produces empty output.

When run from the command line, it writes each stage's output and the padded sequences to an output
directory, and resumes from there after an interruption.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebell.llm.documents import WORD_TOKENIZER, read_documents, tokenizer_file
from duebell.llm.exact_dedup import drop_exact_copies
from duebell.llm.language import drop_unclear_language, train_language_model
from duebell.llm.packing import assemble_sequences, cut_documents, pack_pieces
from duebell.llm.secret_examples import starter_forest
from duebell.llm.secret_scan import mask_secrets
from duebell.llm.simhash import drop_near_copies
from duebell.llm.stages import run_stages
from duebell.session import build_session
from duebell.storage.scratch import clear_scratch, free_materialized, materialize


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or have no language covering half their words.

    The model is trained on rows with a ``lang`` label. Rows with a null label or id are classified
    like any other, and duplicate rows are either all kept or all dropped.
    """
    return drop_unclear_language(docs, train_language_model(docs))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id.

    Null texts are treated as empty, null ids sort last, and identical rows collapse to one.
    """
    return drop_exact_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each SimHash cluster.

    Texts within a Hamming distance of four are clustered transitively. Null texts are treated as
    empty, null ids sort last, and identical rows collapse to one.
    """
    return drop_near_copies(docs, shingle_words=4, max_distance=4)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask detected secrets. No rows are dropped, and rows without secrets are unchanged."""
    return mask_secrets(docs, starter_forest(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their checksum and sequence position.

    All rows are packed, including duplicates and rows with a null id. Null texts are treated as
    empty.
    """
    chunks = cut_documents(docs, tokenizer_file(WORD_TOKENIZER))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_pieces(chunks).select(
        *chunks.columns, checksum, "sequence_id", "offset"
    )


PIPELINE_STAGES = [
    ("language_id", keep_clear_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("secret_scan", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each intermediate table is freed once the next is materialized. The input is not modified.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        result = materialize(stage(spark, docs, sf_dir))
        free_materialized(docs)
        docs = result
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Prepare a corpus for training, and print each stage's rows and folder as it finishes."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--source", required=True, help="the folder with documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="the folder to fill, or to resume from"
    )
    args = parser.parse_args(argv)

    def report_stale(path: str) -> None:
        print("stale", path, sep="\t")

    spark = SparkSession.getActiveSession() or build_session()
    stages = [
        *PIPELINE_STAGES,
        ("sequences", lambda spark, chunks, source: assemble_sequences(chunks)),
    ]
    try:
        for result in run_stages(spark, stages, args.source, args.output, report_stale):
            status = "reused" if result.reused else "written"
            print(result.name, status, result.rows, result.folder, sep="\t", flush=True)
            clear_scratch(spark)
    finally:
        clear_scratch(spark)


if __name__ == "__main__":
    main()
