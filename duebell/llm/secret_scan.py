"""Detect and mask credentials, using a random forest to filter out false positives.

Broad regex patterns generate candidates. The forest is trained with MLlib on labelled findings and
its few thousand nodes are shipped with each task, so a corpus is scanned in one pass, shuffle-free.

Null or empty texts have no candidates, a null or missing path is treated as empty, and texts are
never truncated. Every row is processed, including duplicates and rows without an id, and empty
input gives empty output. The probability threshold for classifying a secret is inclusive.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Set
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from duebell.llm.batches import SLICE_BYTES, split_by_size
from duebell.llm.documents import unused_column_name, text_of, with_struct_fields
from duebell.llm.secret_candidates import (
    CANDIDATE_PREFILTER_PATTERN,
    SHORTEST_WORD,
    Finding,
    find_candidates,
    extract_features,
)
from duebell.storage.location import PathLike
from duebell.storage.scratch import materialize_with_count, scratch_path

TREES, DEPTH = 40, 10
THRESHOLD = 0.5
MASK = "<SECRET>"
TRAINING_TASKS = 8

_FINDING_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32()}
    | dict.fromkeys(Finding._fields, pa.string())
    | {"probability": pa.float64(), "is_secret": pa.bool_()}
)
_SCAN_RESULT_TYPE = pa.struct(
    {"findings": pa.list_(_FINDING_TYPE), "masked": pa.string()}
)


@dataclass(frozen=True)
class SecretForest:
    """A random forest stored as flat node arrays. Both children of a leaf point to the leaf."""

    dictionary: Set[str]
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    secret_share: np.ndarray

    def probabilities(self, findings: list[Finding]) -> np.ndarray:
        """Return each finding's probability of being a secret, averaged over all trees."""
        features = np.array(
            [extract_features(finding, self.dictionary) for finding in findings]
        )
        nodes = np.tile(self.roots, (len(findings), 1))
        while (self.left[nodes] != nodes).any():
            go_left = (
                np.take_along_axis(features, self.feature[nodes], 1)
                <= self.threshold[nodes]
            )
            nodes = np.where(go_left, self.left[nodes], self.right[nodes])
        return self.secret_share[nodes].mean(axis=1)


def load_dictionary(tokenizer_path: PathLike) -> frozenset[str]:
    """Load the whole words from the vocabulary of a tokenizer that uses an end-of-word suffix."""
    model = json.loads(Path(tokenizer_path).read_bytes())["model"]
    pattern = re.compile(
        f"([a-z]{{{SHORTEST_WORD},}}){re.escape(model['end_of_word_suffix'])}"
    )
    return frozenset(
        match[1] for token in model["vocab"] if (match := pattern.fullmatch(token))
    )


def train_secret_forest(
    findings: DataFrame,
    dictionary: Set[str],
    num_trees: int = TREES,
    max_depth: int = DEPTH,
    num_partitions: int = TRAINING_TASKS,
) -> SecretForest:
    """Train a forest on rows of ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    Findings from ``scan_secrets`` have these fields, so they can be relabelled for retraining. Null
    strings are treated as empty. Unlabelled rows are ignored; raises ``ValueError`` if none remain.
    """

    def compute_features(*columns: pa.Array) -> pa.Array:
        rows = map(Finding, *(column.to_pylist() for column in columns))
        return pa.array(
            [extract_features(row, dictionary) for row in rows], pa.list_(pa.float64())
        )

    features = F.arrow_udf(compute_features, "array<double>")(
        *map(text_of, Finding._fields)
    )
    labelled, count = materialize_with_count(
        findings.where("is_secret IS NOT NULL").select(
            features.alias("features"), F.col("is_secret").cast("double").alias("label")
        )
    )
    if not count:
        raise ValueError("there are no labelled findings to learn from")
    # Bootstrap sampling depends on partitioning and row order, so make both deterministic.
    train_df = labelled.repartition(num_partitions, "features").sortWithinPartitions(
        "features", "label"
    )
    # Only a few features are decisive (e.g. an issuer prefix), so sample half of them per split.
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=0
    )
    model = classifier.fit(train_df.withColumn("features", array_to_vector("features")))

    spark = findings.sparkSession
    model_path = scratch_path(spark, "forest")
    model.save(model_path)
    return _flatten_forest(spark.read.parquet(f"{model_path}/data"), dictionary)


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str = "source",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``findings`` and ``masked``, the text with secrets replaced by ``MASK`` (null if none).

    Each finding has ``start`` and ``end`` offsets in code points, the fields of ``Finding``,
    ``probability`` and ``is_secret``. Findings contain plaintext secrets, so the output is as
    sensitive as the corpus. Other columns are preserved unless they clash with the two new names.
    """
    return with_struct_fields(docs, _scan_text(docs, forest, path_col, threshold))


def mask_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str = "source",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Mask the secrets in ``text`` and update ``n_chars``, preserving all rows and columns."""
    masked_col = unused_column_name(docs)
    updates = {"text": F.coalesce(masked_col, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.coalesce(F.length(masked_col), "n_chars")
    scanned = docs.withColumn(
        masked_col, _scan_text(docs, forest, path_col, threshold)["masked"]
    )
    return scanned.withColumns(updates).drop(masked_col)


def _flatten_forest(saved_nodes: DataFrame, dictionary: Set[str]) -> SecretForest:
    nodes = saved_nodes.selectExpr("treeID AS tree", "nodeData.*").selectExpr(
        "tree",
        "id",
        "greatest(split.featureIndex, 0) AS feature",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
        "greatest(leftChild - id, 0) AS to_left",
        "greatest(rightChild - id, 0) AS to_right",
        "1 - impurityStats[0] / aggregate(impurityStats, 0D, (sum, n) -> sum + n) AS secret_share",
    )
    table = nodes.toArrow().sort_by([("tree", "ascending"), ("id", "ascending")])
    _, ids, feature, threshold, left_offset, right_offset, secret_share = map(
        np.array, table.columns
    )
    index = np.arange(len(table))
    roots = np.flatnonzero(ids == 0)
    return SecretForest(
        dictionary,
        roots,
        feature,
        threshold,
        index + left_offset,
        index + right_offset,
        secret_share,
    )


def _scan_text(
    docs: DataFrame, forest: SecretForest, path_col: str, threshold: float
) -> Column:
    def scan_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, paths in batches:
            for chunk in split_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
                yield _scan(texts[chunk], paths[chunk], forest, threshold)

    source_path = text_of(path_col) if path_col in docs.columns else F.lit("")
    return F.arrow_udf(scan_batches, from_arrow_type(_SCAN_RESULT_TYPE))(
        text_of(), source_path
    )


def _scan(
    texts: pa.Array, paths: pa.Array, forest: SecretForest, threshold: float
) -> pa.Array:
    results = [([], None)] * len(texts)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, CANDIDATE_PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row].as_py()
        candidates = list(find_candidates(text, paths[row].as_py()))
        probabilities = forest.probabilities(
            [finding for _, _, finding in candidates]
        ).tolist()
        findings, segments, last_end = [], [], 0
        for (start, end, finding), probability in zip(candidates, probabilities):
            findings.append(
                (start, end, *finding, probability, probability >= threshold)
            )
            if probability >= threshold:
                segments.append(text[last_end:start])
                last_end = end
        results[row] = findings, (
            MASK.join([*segments, text[last_end:]]) if segments else None
        )
    return pa.array(results, _SCAN_RESULT_TYPE)
