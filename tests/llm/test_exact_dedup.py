import hashlib
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st

from duebell.llm import exact_dedup
from duebell.llm.exact_dedup import drop_exact_copies, find_exact_copies
from duebell.llm.patricia import DedupEntry, PatriciaTrie
from duebell.llm.queries import EXACT_COPY_GROUPS_SQL, exact_copy_groups
from tests.helpers import row_counts, settings, shuffle_row_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    sample_folder,
)


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id)
        )
    keep_ids = {key: min(group)[1] for key, group in groups.items()}
    return Counter(
        (
            member_id,
            keep_ids[key],
            len(group),
            member_id == keep_ids[key],
            hashlib.sha256(key.encode()).hexdigest(),
        )
        for key, group in groups.items()
        for _, member_id in group
    )


@given(
    st.lists(st.text("ab", max_size=6).map(str.encode), max_size=60),
    st.integers(0, 20_000),
)
def test_each_key_is_fully_in_memory_or_fully_spilled(keys, memory_limit):
    trie, spilled = PatriciaTrie(), []
    for i, key in enumerate(keys):
        entry = DedupEntry((i,), 1)
        if not trie.insert(key, entry):
            spilled.append((key, entry))
        spilled += trie.spill(memory_limit)
        assert trie.size <= memory_limit or len(list(trie.items())) == 1

    entries = dict(trie.items())
    assert bool(entries) == bool(keys)
    assert entries.keys().isdisjoint(key for key, _ in spilled)
    for key, entry in spilled:
        entries[key] = entry.joined(entries.get(key))
    assert entries == {
        key: DedupEntry((keys.index(key),), keys.count(key)) for key in keys
    }


def test_duplicate_groups_match_reference(spark):
    long_text = generate_text(0, 300_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "ab",
        "a  b",
        "a\tb\n",
        "A b",
        "a b",
        long_text,
        f"{long_text} ",
        f"{long_text}.",
    ]
    rows = [*enumerate(texts), *((-i, "one hot text") for i in range(1, 400)), (3, "x")]
    assert row_counts(
        find_exact_copies(make_documents(spark, rows).repartition(5))
    ) == reference_duplicate_groups(rows)


def test_spilled_subtrees_are_deduplicated_in_later_passes(spark, monkeypatch):
    passes = []
    original_materialize = exact_dedup.materialize
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda df: passes.append(df) or original_materialize(df),
    )
    rows = [(i, generate_text(i % 150, 20) + " " * (i % 4)) for i in range(400)]
    result_df = find_exact_copies(
        make_documents(spark, rows).repartition(3), trie_bytes=10_000
    )
    assert row_counts(result_df) == reference_duplicate_groups(rows)
    assert len(passes) > 1


@pytest.mark.parametrize(
    ("rows", "kept"),
    [
        ([(2, "a b"), (1, "ab"), (3, "a\tb")], [(2, "a b")]),
        ([(1, "a"), (1, "a"), (1, "b")], [(1, "a"), (1, "b")]),
        (
            [(None, "a"), (9, "a"), (None, "b"), (None, "c")],
            [(9, "a"), (None, "b"), (None, "c")],
        ),
        ([(1, None), (2, "")], [(1, None)]),
    ],
)
def test_keeps_exactly_one_row_per_duplicate_group(spark, rows, kept):
    assert row_counts(drop_exact_copies(make_documents(spark, rows))) == row_counts(
        make_documents(spark, kept)
    )


def test_deduplication_shuffles_documents_once(spark):
    docs = make_documents(spark, [(i, f"text {i % 50}") for i in range(80)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert sorted(shuffle_row_counts(drop_exact_copies(docs))) == [50, 80]


def test_sample_matches_reference_sql(spark):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_folder()}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(EXACT_COPY_GROUPS_SQL).to_arrow_table()
    result_df = exact_copy_groups(spark, sample_folder())
    assert (result_df.columns, row_counts(result_df)) == (
        expected.column_names,
        row_counts(expected),
    )
