"""A linear-chain conditional random field (CRF) for word tagging, vectorized across texts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duebell.llm.batches import Lists, sizes_to_offsets, split_by_size

HASH_BITS = 17
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4
CHAR_BATCH_SIZE = 1 << 16
LEARNING_RATE = 0.2
# Dampens the first updates for rare features
ADAGRAD_INITIAL_ACCUMULATOR = 1.0

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class LinearChainCRF:
    """A CRF with affix, character n-gram and lexicon features, plus label transition weights.

    Affixes and n-grams use feature hashing, so the model size does not depend on the corpus.
    """

    def __init__(self, labels: Sequence[str], lexicon: Sequence[str]) -> None:
        self.labels = list(labels)
        self.lexicon = pa.array(lexicon, pa.string())
        self.weights = np.zeros(
            (len(labels), (1 << HASH_BITS) + len(lexicon) + 1), np.float32
        )
        self.transitions = np.zeros((len(labels), len(labels)))

    def fit(self, batches: Iterable[tuple[pa.Array, Lists, np.ndarray]]) -> None:
        """Maximize the conditional likelihood with AdaGrad, taking one step per batch.

        Each batch holds the words, sequences of word indices, and the true label at each position.
        """
        parameters = (self.weights, self.transitions)
        accumulators = [
            np.full_like(param, ADAGRAD_INITIAL_ACCUMULATOR) for param in parameters
        ]
        for batch in batches:
            for param, accumulator, gradient in zip(
                parameters, accumulators, self.gradients(*batch)
            ):
                accumulator += gradient**2
                param += LEARNING_RATE * gradient / np.sqrt(accumulator)

    def gradients(
        self, words: pa.Array, sequences: Lists, true_labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature and transition gradients (observed minus expected counts)."""
        posteriors, expected = self.infer(words, sequences)
        observed = np.eye(len(self.labels))[true_labels]
        word_ids, features = _extract_features(words, self._entries(words))
        errors = (
            np.bincount(sequences.values, row, len(words))
            for row in (observed - posteriors).T
        )
        feature_grads = [
            np.bincount(features, row[word_ids], self.weights.shape[1])
            for row in errors
        ]
        non_initial = np.setdiff1d(np.arange(len(true_labels)), sequences.bounds)
        return (
            np.array(feature_grads, np.float32),
            observed[non_initial - 1].T @ observed[non_initial] - expected,
        )

    def infer(self, words: pa.Array, sequences: Lists) -> tuple[np.ndarray, np.ndarray]:
        """Run ``forward_backward`` on sequences of word indices. Each word must be non-empty."""
        lexicon_ids = self._entries(words)
        scores = np.empty((len(self.labels), len(words)))
        for batch in split_by_size(pc.binary_length(words).to_numpy(), CHAR_BATCH_SIZE):
            word_ids, features = _extract_features(words[batch], lexicon_ids[batch])
            scores[:, batch] = [
                np.bincount(word_ids, row[features]) for row in self.weights
            ]
        potentials = np.exp(scores - scores.max(axis=0)).T.copy()
        return forward_backward(potentials, sequences, np.exp(self.transitions))

    def _entries(self, words: pa.Array) -> np.ndarray:
        return pc.index_in(words, self.lexicon).fill_null(len(self.lexicon)).to_numpy()


def forward_backward(
    potentials: np.ndarray, sequences: Lists, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label posteriors at each position and the expected transition counts.

    ``sequences`` holds row indices into ``potentials``. Sequences are packed in time-major order,
    longest first, so those still active at a time step form a contiguous block of rows.
    """
    lengths = sequences.sizes
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = sizes_to_offsets(active_counts)
    steps = np.repeat(np.arange(len(active_counts)), active_counts)
    positions = (
        sequences.bounds[np.argsort(-lengths)][
            np.arange(len(steps)) - step_offsets[steps]
        ]
        + steps
    )
    emissions = potentials.take(sequences.values[positions], axis=0)
    ones = np.ones_like(transitions)
    step_pairs = list(
        zip(
            step_offsets.tolist(), step_offsets[1:].tolist(), active_counts[1:].tolist()
        )
    )

    forward = emissions.copy()
    for prev, curr, count in step_pairs:
        message = (
            forward[prev : prev + count] @ transitions * emissions[curr : curr + count]
        )
        forward[curr : curr + count] = message / (message @ ones)

    backward = np.ones_like(emissions)
    for prev, curr, count in reversed(step_pairs):
        message = (
            emissions[curr : curr + count]
            * backward[curr : curr + count]
            @ transitions.T
        )
        backward[prev : prev + count] = message / (message @ ones)

    posteriors = np.multiply(forward, backward, out=backward)
    posteriors /= posteriors @ ones
    non_initial = slice(np.count_nonzero(lengths), None)
    prev_forward = forward.take(
        np.arange(len(steps))[non_initial] - active_counts[steps[non_initial] - 1],
        axis=0,
    )
    expected = transitions * (
        prev_forward.T @ (posteriors[non_initial] / (prev_forward @ transitions))
    )
    emissions[positions] = posteriors
    return emissions, expected


def _extract_features(
    words: pa.Array, lexicon_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word indices and feature indices for all features of ``words``."""
    lengths = pc.utf8_length(words).to_numpy()
    offsets = sizes_to_offsets(lengths)
    concatenated = Lists.of_bytes(words).values.tobytes().decode()
    code_points = np.frombuffer(concatenated.encode("utf-32-le"), "<u4")
    char_to_word = np.repeat(np.arange(len(words)), lengths)
    remaining_chars = offsets[1:][char_to_word] - np.arange(len(code_points))

    word_ids = [np.arange(len(words))]
    features = [lexicon_ids + (1 << HASH_BITS)]
    hashes = np.zeros(len(code_points), np.uint64)
    for size in range(1, max(MAX_NGRAM_LENGTH, MAX_AFFIX_LENGTH) + 1):
        hashes = (hashes + np.roll(code_points, 1 - size)) * _HASH_MULTIPLIER
        has_affix = (lengths >= size) & (size <= MAX_AFFIX_LENGTH)
        prefixes = offsets[:-1][has_affix]
        suffixes = offsets[1:][has_affix] - size
        ngrams = np.flatnonzero((remaining_chars >= size) & (size <= MAX_NGRAM_LENGTH))
        for feature_type, starts in enumerate((prefixes, suffixes, ngrams)):
            word_ids.append(char_to_word[starts])
            features.append(
                (
                    (hashes[starts] + feature_type) * _HASH_MULTIPLIER >> 64 - HASH_BITS
                ).view(np.int64)
            )
    return np.concatenate(word_ids), np.concatenate(features)
