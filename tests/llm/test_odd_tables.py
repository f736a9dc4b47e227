"""Test every operator with empty tables, nulls, duplicate rows and column name collisions."""

import pytest
from pyspark.sql import functions as F

from duebell.llm.bpe import decode_documents, encode_documents
from duebell.llm.crf import LinearChainCRF
from duebell.llm.documents import WORD_TOKENIZER, tokenizer_file
from duebell.llm.exact_dedup import find_exact_copies
from duebell.llm.language import identify_languages
from duebell.llm.merkle import fingerprint_documents
from duebell.llm.packing import cut_documents, pack_pieces
from duebell.llm.personal_data import find_personal_data
from duebell.llm.secret_examples import starter_forest
from duebell.llm.secret_scan import scan_secrets
from duebell.llm.sharding import assign_shards, even_layout
from duebell.llm.simhash import find_near_copies
from duebell.llm.token_counts import UnigramModel, count_tokens
from tests.llm.corpus import CLASHING_NAMES, EDGE_CASE_TEXTS, make_documents

# Each operator's output columns, and whether it preserves its input columns
RESULTS = {
    "fingerprints": (["fingerprint", "tree"], True),
    "languages": (["lang_pred", "score", "segments"], True),
    "near copies": (["fingerprint", "component_id"], False),
    "shards": (["shard", "slot"], True),
    "token counts": (["n_words", "n_tokens", "log_prob"], True),
    "personal data": (["spans"], True),
    "secrets": (["findings", "masked"], True),
    "packing": (["start", "length", "doc_tokens", "sequence_id", "offset"], False),
    "exact copies": (["keep_id", "group_size", "kept", "text_sha256"], False),
    "round trip": (["token_ids", "decoded"], True),
}
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, None),
    (None, "no id"),
    *[(50, "again", "en", "web")] * 3,
]


@pytest.fixture(scope="module")
def operators(spark):
    tokenizer_path = tokenizer_file(WORD_TOKENIZER)
    forest = starter_forest(spark)
    return {
        "fingerprints": fingerprint_documents,
        "languages": lambda docs: identify_languages(
            docs, LinearChainCRF(["aa", "bb"], ["x"])
        ),
        "near copies": find_near_copies,
        "shards": lambda docs: assign_shards(docs, even_layout(3)),
        "token counts": lambda docs: count_tokens(docs, UnigramModel({"a": -1.0})),
        "personal data": find_personal_data,
        "secrets": lambda docs: scan_secrets(docs, forest),
        "packing": lambda docs: pack_pieces(cut_documents(docs, tokenizer_path)),
        "exact copies": find_exact_copies,
        "round trip": lambda docs: decode_documents(
            encode_documents(docs, tokenizer_path), tokenizer_path
        ),
    }


@pytest.mark.parametrize("name", RESULTS)
def test_empty_input_returns_empty_output(spark, operators, name):
    result_df = operators[name](make_documents(spark, []))
    assert result_df.select("doc_id", *RESULTS[name][0]).collect() == []


@pytest.mark.parametrize("name", RESULTS)
def test_returns_one_result_per_row_despite_column_name_collisions(
    spark, operators, name
):
    output_columns, preserves_input = RESULTS[name]
    docs = make_documents(spark, ROWS)
    baseline_rows = operators[name](docs).collect()
    collision_df = operators[name](
        docs.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("mine")))
    )
    collision_rows = collision_df.collect()

    def sorted_outputs(rows):
        return sorted(
            repr([row[column] for column in ("doc_id", *output_columns)])
            for row in rows
        )

    assert len(baseline_rows) == len(ROWS)
    assert sorted_outputs(collision_rows) == sorted_outputs(baseline_rows)
    assert len(set(collision_df.columns)) == len(collision_df.columns)
    if preserves_input:
        assert {
            row[column]
            for row in collision_rows
            for column in set(CLASHING_NAMES) - set(output_columns)
        } == {"mine"}
