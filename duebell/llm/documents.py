"""Helpers to read, extend and filter the documents table while preserving its other columns."""

from __future__ import annotations

import itertools
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebell.storage.location import PathLike

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def documents_path(folder: PathLike) -> str:
    return f"{os.fspath(folder)}/documents.parquet"


def read_documents(spark: SparkSession, folder: PathLike) -> DataFrame:
    return spark.read.parquet(documents_path(folder))


def tokenizer_file(name: str, folder: PathLike | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def text_of(column: Column | str = "text") -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    text = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_hash() -> Column:
    """Return a hash of the text, used to distinguish rows with duplicate or null ids."""
    return F.xxhash64(text_of()).alias("text_hash")


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for n in itertools.count() if (name := f"_spare_{n}") not in existing
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any existing column of that name."""
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def select_rows_by_key(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return one full ``docs`` row per ``selected_df`` row, joined on ``doc_id`` and ``text_hash``."""
    # Join key types must match, even in nullability, or Spark adds a cast and reshuffles the texts.
    key_col = unused_column_name(docs)
    key_type = "struct<doc_id: long, text_hash: long>"
    keyed_df = docs.withColumn(
        key_col, F.struct(document_id(), text_hash()).cast(key_type)
    )
    keys_df = selected_df.select(
        F.struct("doc_id", "text_hash").cast(key_type).alias(key_col)
    )
    return keyed_df.dropDuplicates([key_col]).join(keys_df, key_col).drop(key_col)
