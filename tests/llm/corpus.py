"""Small corpora for the tests. All texts are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import sample_source

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "12 345 !?",
    "Two words",
    "one\n\ntwo\nthree\n",
    "ΟΔΟΣ İstanbul Straße ǅ café non breaking line",
    "日本語のテキスト、한국어 и русский 🙂👩\u200d👩\u200d👧 𝒳",
    "it's  THEY'RE   spaced \n \n out\x00\x1c\x85 ",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
]

# Output and intermediate column names used by the operators, plus one that needs quoting
CLASHING_NAMES = (
    "_spare_0 _spare_1 a.b block content copies count decoded excerpt findings fingerprint group "
    "ids kept lang_pred leader length lot masked n_tokens offset part score sequence_id shard slot "
    "spans start text_hash text_sha256 token_ids tree"
).split()

SYLLABLES = {
    "aa": "ka ki ku ta to mo na ne ri shi".split(),
    "bb": "ver sch ung ein keit lich ber äu pf".split(),
    "cc": "жи ло вра сть ны ко ще ду".split(),
}


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    records_with_length = [
        row | {"n_chars": None if row["text"] is None else len(row["text"])}
        for row in records
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records_with_length, SCHEMA))


def documents_from_texts(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_documents(spark, enumerate(texts))


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several, ordered by ``doc_id``."""
    table = df.select("doc_id", *columns).toArrow().sort_by("doc_id")
    values = [column.to_pylist() for column in table.columns[1:]]
    return values[0] if len(values) == 1 else list(zip(*values))


def sample_folder() -> str:
    return sample_source("sf0.01")


def sample_rows() -> list[dict]:
    return (
        pq.read_table(f"{sample_folder()}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "InPandas", "InArrow"))
