"""Merkle tree document fingerprints, computed with built-in Spark functions and no shuffle.

Each line is a paragraph. Sections use content-defined chunking: a section ends at an empty line or
at a paragraph selected by its hash (about one in eight). This splits long runs of lines and keeps
an insertion from shifting later sections. Each node is a SHA-256 of its children, tagged with its
level. Equal roots mean equal texts, and locating an edit only requires inspecting the sections that
differ. Each paragraph also stores short hashes of its sentences, so similarity can be measured even
between single-line texts.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebell.llm.arrays import bind_once
from duebell.llm.documents import text_of

PARAGRAPH_TAG = "paragraph:"
SECTION_TAG = "section:"
ROOT_TAG = "document:"
EMPTY_PARAGRAPH_HASH = hashlib.sha256(PARAGRAPH_TAG.encode()).hexdigest()
SENTENCE_BOUNDARY_PATTERN = "[.!?] |。(?!$)"
# Two of the sixteen possible leading hex digits sort below this, so 1 in 8 hashes is a boundary.
SECTION_BOUNDARY_THRESHOLD = "2"


def fingerprint_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add each text's ``merkle_tree`` as ``tree``, and its root hash as ``fingerprint``.

    A null text is treated as empty, which is one empty paragraph. Texts are never truncated. Every
    input row produces one output row, including duplicates and rows without an id, and empty input
    produces empty output. Other columns pass through, except that existing columns with the two
    output names are replaced.
    """
    return docs.withColumn("tree", merkle_tree(text)).withColumn(
        "fingerprint", F.col("tree.root")
    )


def merkle_tree(text: Column | str) -> Column:
    """Build the Merkle tree of a text as a struct of ``root`` and ``sections``.

    Each section has its ``hash``, the zero-based index of its ``first`` paragraph, and its
    ``paragraphs``. Each paragraph has its ``hash`` and the hashes of its ``sentences``.
    """

    def with_root(sections: Column) -> Column:
        root = _hash_node(ROOT_TAG, F.array_join(sections["hash"], ""))
        return F.struct(root.alias("root"), sections.alias("sections"))

    paragraphs = F.transform(F.split(text_of(text), "\n"), _build_paragraph_node)
    return bind_once(bind_once(paragraphs, _build_sections), with_root)


def likeness(left: Column, right: Column) -> Column:
    """Return the Dice similarity of two trees' distinct sentences, from 0 to 1."""
    left_hashes, right_hashes = (
        F.array_distinct(F.flatten(_flatten_paragraphs(tree["sections"])["sentences"]))
        for tree in (left, right)
    )
    dice = (
        2
        * F.size(F.array_intersect(left_hashes, right_hashes))
        / (F.size(left_hashes) + F.size(right_hashes))
    )
    return F.when(left["root"] == right["root"], 1.0).otherwise(dice)


def changed_paragraphs(before: Column, after: Column) -> Column:
    """Return the sorted indices of the paragraphs added or modified in the tree ``after``.

    A paragraph is reported if it is in a section found only in ``after`` and not in any section
    found only in ``before``. A new paragraph that occurs several times is reported at its first
    position. Swap the arguments to find removed paragraphs.
    """

    def index_paragraphs(section: Column) -> Column:
        return _with_positions(section["paragraphs"]["hash"], section["first"])

    candidates = F.flatten(
        F.transform(_get_unmatched_sections(after, before), index_paragraphs)
    )
    positions = _find_unmatched_entries(
        candidates, _flatten_paragraphs(_get_unmatched_sections(before, after))["hash"]
    )
    return F.when(
        before["root"] == after["root"], F.array().cast("array<int>")
    ).otherwise(positions)


def _hash_node(tag: str, content: Column) -> Column:
    return F.sha2(F.concat(F.lit(tag), content), 256)


def _build_paragraph_node(line: Column) -> Column:
    sentences = F.transform(
        F.split(line, SENTENCE_BOUNDARY_PATTERN), lambda x: F.xxhash64(x)
    )
    return F.struct(
        _hash_node(PARAGRAPH_TAG, line).alias("hash"), sentences.alias("sentences")
    )


def _flatten_paragraphs(sections: Column) -> Column:
    return F.flatten(sections["paragraphs"])


def _build_sections(paragraphs: Column) -> Column:
    num_paragraphs = F.size(paragraphs)

    def is_section_end(end: Column) -> Column:
        digest = F.element_at(paragraphs, end)["hash"]
        return (
            (digest < SECTION_BOUNDARY_THRESHOLD)
            | (digest == EMPTY_PARAGRAPH_HASH)
            | (end == num_paragraphs)
        )

    def build_section(start: Column, end: Column) -> Column:
        children = F.slice(paragraphs, start + 1, end - start)
        digest = _hash_node(SECTION_TAG, F.array_join(children["hash"], ""))
        return F.struct(
            digest.alias("hash"), start.alias("first"), children.alias("paragraphs")
        )

    def split_at(ends: Column) -> Column:
        starts = F.slice(F.array_prepend(ends, 0), 1, F.size(ends))
        return F.zip_with(starts, ends, build_section)

    return bind_once(
        F.filter(F.sequence(F.lit(1), num_paragraphs), is_section_end), split_at
    )


def _get_unmatched_sections(tree: Column, other: Column) -> Column:
    positions = _find_unmatched_entries(
        _with_positions(tree["sections"]["hash"], F.lit(0)), other["sections"]["hash"]
    )
    return bind_once(
        tree["sections"], lambda sections: F.transform(positions, lambda i: sections[i])
    )


def _with_positions(hashes: Column, start: Column) -> Column:
    return F.transform(hashes, lambda digest, i: _build_hash_entry(digest, start + i))


def _build_hash_entry(digest: Column, position: Column) -> Column:
    return F.struct(digest.alias("hash"), position.alias("place"))


def _find_unmatched_entries(entries: Column, known_hashes: Column) -> Column:
    """Return the first position of each hash that is not in ``known_hashes``.

    Sorting the two arrays together avoids a separate search for each entry.
    """

    def get_new_positions(sorted_entries: Column) -> Column:
        def is_new(entry: Column, i: Column) -> Column:
            return (entry["place"] >= 0) & ~entry["hash"].eqNullSafe(
                F.get(sorted_entries, i - 1)["hash"]
            )

        return F.sort_array(F.filter(sorted_entries, is_new)["place"])

    sentinels = F.transform(
        known_hashes, lambda digest: _build_hash_entry(digest, F.lit(-1))
    )
    return bind_once(F.sort_array(F.concat(sentinels, entries)), get_new_positions)
