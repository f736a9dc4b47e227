import hashlib

from pyspark.sql import functions as F

from duebell.llm.documents import read_documents
from duebell.llm.merkle import (
    changed_paragraphs,
    fingerprint_documents,
    likeness,
    merkle_tree,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents_from_texts,
    uses_python_workers,
    sample_folder,
)

LINES = [f"paragraph {i}" for i in range(60)]


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_merkle_root(text):
    sections = [""]
    for line in (text or "").split("\n"):
        leaf = sha256_hex(f"paragraph:{line}")
        sections[-1] += leaf
        if not line or leaf[0] in "01":
            sections.append("")
    return sha256_hex(
        "document:"
        + "".join(sha256_hex(f"section:{leaves}") for leaves in sections if leaves)
    )


def compare_text_pairs(spark, *pairs):
    texts = [("\n".join(before), "\n".join(after)) for before, after in pairs]
    trees_df = spark.createDataFrame(texts, "a string, b string").select(
        *map(merkle_tree, "ab")
    )
    a, b = F.col("a"), F.col("b")
    comparison_cols = likeness(a, b), changed_paragraphs(a, b), changed_paragraphs(b, a)
    return [
        tuple(row) for row in trees_df.toDF("a", "b").select(*comparison_cols).collect()
    ]


def test_root_hashes_match_reference_and_differ_for_distinct_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "\n".join(LINES),
        "\n".join(reversed(LINES)),
        "x\n",
        "\nx",
        "x",
    ]
    texts += ["a. b", "a.b", "a.\nb", "a.. b", "...", "?! a.\r", "一。二！"]
    roots = collect_by_id(
        fingerprint_documents(documents_from_texts(spark, texts)), "fingerprint"
    )
    assert roots == [reference_merkle_root(text) for text in texts]
    assert len(set(roots)) == len({text or "" for text in texts})


def test_tree_diff_locates_changed_paragraphs(spark):
    rewritten = [*LINES[:7], "new", *LINES[8:41], "other", *LINES[42:]]
    inserted = [*LINES[:3], "new", *LINES[3:], "new"]
    assert compare_text_pairs(
        spark,
        (LINES, LINES),
        (LINES, rewritten),
        (LINES, inserted),
        (["a"], ["b", "c"]),
    ) == [
        (1.0, [], []),
        (58 / 60, [7, 41], [7, 41]),
        (120 / 121, [3], []),
        (0.0, [0, 1], [0]),
    ]


def test_similarity_counts_unchanged_sentences_in_edited_line(spark):
    long_line = " ".join(f"Sentence {i}." for i in range(100_000))
    assert compare_text_pairs(
        spark,
        (["One. Two! Three? Four."], ["One. Two! Tree? Four."]),
        ([long_line], [f"{long_line}.."]),
    ) == [(0.75, [0], [0]), (0.99999, [0], [0])]


def test_insertion_preserves_later_section_hashes(spark):
    texts = ["\n".join(LINES), "\n".join(["new", *LINES])]
    before, after = collect_by_id(
        fingerprint_documents(documents_from_texts(spark, texts)), "tree.sections.hash"
    )
    assert len(before) > 3
    assert before[1:] == after[1 - len(before) :]


def test_locates_edit_in_large_document(spark):
    lines = [f"line {i}" for i in range(100_000)]
    assert compare_text_pairs(spark, (lines, [*lines[:-1], "end"])) == [
        (0.99999, [99_999], [99_999])
    ]


def test_fingerprinting_uses_no_python_workers(spark):
    assert not uses_python_workers(
        fingerprint_documents(read_documents(spark, sample_folder()))
    )
