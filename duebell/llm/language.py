"""Word- and document-level language identification, with support for code-switched text.

A conditional random field is trained on a bounded sample of labelled documents. Each document has
a single label, so training concatenates runs of their words into synthetic sequences that switch
language at known positions. Inference reads every word of every text in one pass, with no shuffle.

Words are split on ASCII whitespace, stripped to their Unicode letters and marks, and lowercased.
Tokens that contain no letter are ignored.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebell.llm.batches import (
    Lists,
    sizes_to_offsets,
    dictionary_encode_chunks,
    concat_ranges,
    batched_udf,
)
from duebell.llm.crf import LinearChainCRF
from duebell.llm.documents import unused_column_name, text_of, with_struct_fields
from duebell.operators.skew import top_n_per_group

UNDETERMINED = "und"
MIN_SCORE = 0.5
SAMPLE_TEXTS = 4000
EXCERPT_CHARS = 2000
SAMPLE_WIDENING_FACTOR = 64
LEXICON_SIZE = 20_000
LEXICON_MIN_COUNT = 3
TRAINING_STEPS = 120
CHAINS_PER_LANGUAGE = 24
MAX_RUNS_PER_CHAIN = 3
MAX_RUN_LENGTH = 40

_RESULT_SCHEMA = "lang_pred string, score double, segments array<struct<start: long, end: long, lang: string>>"


def train_language_model(
    labelled_df: DataFrame,
    sample_texts: int = SAMPLE_TEXTS,
    excerpt_chars: int = EXCERPT_CHARS,
    steps: int = TRAINING_STEPS,
) -> LinearChainCRF:
    """Train a language identification model using only the ``text`` and ``lang`` columns.

    Samples at most ``sample_texts`` distinct texts, split equally across languages, and takes an
    excerpt of at most ``excerpt_chars`` characters from each. Both are chosen by a hash of the
    text, so the model does not depend on row order or duplicate rows. Rows with a null label or no
    letters are ignored; if no rows remain, the model has no labels.
    """
    sample = _sample_excerpts(labelled_df, sample_texts, excerpt_chars)
    languages = sample["lang"].combine_chunks().dictionary_encode()
    words, sequences, _ = _words(sample["excerpt"].combine_chunks())
    counts = np.bincount(sequences.values, minlength=len(words))
    most_common = np.argsort(-counts, kind="stable")[:LEXICON_SIZE]
    lexicon = words.take(most_common[counts[most_common] >= LEXICON_MIN_COUNT])

    model = LinearChainCRF(languages.dictionary.to_pylist(), lexicon.to_pylist())
    if model.labels:
        lang_offsets = np.searchsorted(
            languages.indices, np.arange(len(model.labels) + 1)
        )
        model.fit(
            _generate_training_batches(
                words, Lists(sequences.values, sequences.bounds[lang_offsets]), steps
            )
        )
    return model


def identify_languages(
    docs: DataFrame, model: LinearChainCRF, text: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its ``score``, and per-language ``segments``.

    The score is the expected fraction of words in the predicted language. Ties are broken by
    language name. Segment offsets are in code points, zero-based and end-exclusive.

    A text that is null or has no letters gets ``und`` with score 0 and no segments, as does every
    text if the model has no labels. Texts are never truncated. Every input row produces one output
    row, including duplicates and rows without an id, and empty input produces empty output. Other
    columns pass through, except that existing columns with the three output names are replaced.
    """
    return with_struct_fields(docs, _predict_language(model, text))


def drop_unclear_language(
    docs: DataFrame,
    model: LinearChainCRF,
    min_score: float = MIN_SCORE,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``.

    Rows are returned unchanged. The default threshold requires half the words to be in one
    language, so a text that quotes another language is kept. If the model has no labels, only
    texts without letters are dropped.
    """
    if not model.labels:
        return docs.filter(_has_letter(text_of()))
    temp_col = unused_column_name(docs)
    is_allowed = F.col(temp_col)["lang_pred"].isin(
        *(model.labels if languages is None else languages)
    )
    scored_df = docs.withColumn(temp_col, _predict_language(model, "text"))
    return scored_df.filter(is_allowed & (F.col(temp_col)["score"] >= min_score)).drop(
        temp_col
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_excerpts(
    labelled_df: DataFrame, sample_texts: int, excerpt_chars: int
) -> pa.Table:
    """Return ``lang`` and ``excerpt`` for the texts with the smallest hashes in each language.

    Results are sorted by language, then hash. Rows are prefiltered by hash so that only likely
    candidates are shuffled. The texts are scanned once, unless a language has so many duplicates
    that the filter must be widened.
    """
    df = labelled_df.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), "text"
    )
    lang_counts = dict(df.groupBy("lang").count().take(sample_texts + 1))
    if len(lang_counts) > sample_texts:
        raise ValueError(f"a sample of {sample_texts} texts cannot hold every language")
    quota = sample_texts // max(1, len(lang_counts))
    lang_count = F.from_json(F.lit(json.dumps(lang_counts)), "map<string, long>")[
        F.col("lang")
    ]

    sample_hash = F.shiftrightunsigned(F.xxhash64("text"), 1)
    start = (
        sample_hash % F.greatest(F.length(text_of()) - excerpt_chars + 1, F.lit(1)) + 1
    )
    excerpt = F.substring(text_of(), start.cast("int"), excerpt_chars)
    oversample_size = 2 * quota + 30
    while True:
        candidates_df = df.filter(
            (sample_hash / float(1 << 63) * lang_count <= oversample_size)
            & _has_letter(excerpt)
        )
        distinct_df = candidates_df.select(
            "lang", sample_hash.alias("lot"), excerpt.alias("excerpt")
        ).distinct()
        sample = top_n_per_group(
            distinct_df, "lang", [F.col("lot")], quota, "place"
        ).toArrow()
        sampled_counts = Counter(sample["lang"].to_pylist())
        if all(
            sampled_counts[lang] == quota or count <= oversample_size
            for lang, count in lang_counts.items()
        ):
            return sample.sort_by([("lang", "ascending"), ("place", "ascending")])
        oversample_size *= SAMPLE_WIDENING_FACTOR


def _generate_training_batches(
    words: pa.Array, words_by_lang: Lists, steps: int
) -> Iterator[tuple[pa.Array, Lists, np.ndarray]]:
    """Yield batches of sequences built from word runs, each with a random language and offset."""
    rng = np.random.default_rng(0)
    languages = np.flatnonzero(words_by_lang.sizes)
    for _ in range(steps):
        run_counts = rng.integers(
            1, MAX_RUNS_PER_CHAIN + 1, CHAINS_PER_LANGUAGE * len(languages)
        )
        labels = rng.choice(languages, run_counts.sum())
        available = words_by_lang.sizes[labels]
        run_lengths = rng.integers(1, np.minimum(available, MAX_RUN_LENGTH) + 1)
        starts = words_by_lang.bounds[labels] + rng.integers(
            0, available - run_lengths + 1
        )
        unique_ids, indices = np.unique(
            words_by_lang.values[concat_ranges(starts, run_lengths)],
            return_inverse=True,
        )
        sequences = Lists(
            indices, sizes_to_offsets(run_lengths)[sizes_to_offsets(run_counts)]
        )
        yield words.take(unique_ids), sequences, labels.repeat(run_lengths)


def _words(texts: pa.Array) -> tuple[pa.Array, Lists, np.ndarray]:
    """Return the distinct words, each text as word indices, and each occurrence's start and end."""
    chunks, chunks_by_text = dictionary_encode_chunks(texts)
    trimmed = pc.ascii_ltrim_whitespace(chunks)
    has_letter = pc.match_substring_regex(trimmed, r"\pL").to_numpy(False)
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(trimmed.filter(has_letter), r"[^\pL\pM]+", "")
    )
    words = normalized.dictionary_encode()
    chunk_to_word = np.zeros(len(chunks), np.int32)
    chunk_to_word[has_letter] = words.indices

    positions = np.flatnonzero(has_letter[chunks_by_text.values])
    chunk_ids = chunks_by_text.values[positions]
    sequences = Lists(
        chunk_to_word[chunk_ids], np.searchsorted(positions, chunks_by_text.bounds)
    )
    char_offsets = sizes_to_offsets(
        pc.utf8_length(chunks).to_numpy()[chunks_by_text.values]
    )
    ends = char_offsets[positions + 1] - char_offsets[
        chunks_by_text.bounds[:-1]
    ].repeat(sequences.sizes)
    return (
        words.dictionary,
        sequences,
        np.stack([ends - pc.utf8_length(trimmed).to_numpy()[chunk_ids], ends]),
    )


def _predict_language(model: LinearChainCRF, text: str) -> Column:
    if not model.labels:
        return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
            f"struct<{_RESULT_SCHEMA}>"
        )
    label_names = pa.array([*model.labels, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> pa.Array:
        words, sequences, (starts, ends) = _words(texts)
        posteriors, _ = model.infer(words, sequences)
        expected_counts = Lists(np.arange(len(posteriors)), sequences.bounds).sums(
            posteriors
        )
        doc_labels = np.where(
            sequences.sizes > 0, expected_counts.argmax(axis=1), len(model.labels)
        )
        scores = np.minimum(
            expected_counts.max(axis=1) / np.maximum(sequences.sizes, 1), 1.0
        )

        word_labels = posteriors.argmax(axis=1)
        boundaries = np.union1d(
            np.flatnonzero(np.diff(word_labels)) + 1, sequences.bounds
        )
        spans = [
            starts[boundaries[:-1]],
            ends[boundaries[1:] - 1],
            label_names.take(word_labels[boundaries[:-1]]),
        ]
        segments = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(boundaries, sequences.bounds), pa.int32()),
            pa.StructArray.from_arrays(spans, ["start", "end", "lang"]),
        )
        results = [label_names.take(doc_labels), scores, segments]
        return pa.StructArray.from_arrays(results, ["lang_pred", "score", "segments"])

    return batched_udf(predict_batch, _RESULT_SCHEMA)(text_of(text))
