"""Count tokens under a unigram model, using Viterbi scores memoized in a trie of words.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts
the distinct words of a batch into a trie, computes each node's forward score once, and reads a
word's token count from its final node. Tokens are never materialized and no shuffle is needed.
"""

from __future__ import annotations

import itertools
import math
from collections import deque
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from duebell.llm.batches import dictionary_encode_chunks, batched_udf
from duebell.llm.documents import text_of, with_struct_fields
from duebell.storage.location import PathLike

WORD_START = "▁"
# Log-probability penalty for an out-of-vocabulary character, relative to the rarest piece
UNKNOWN_PENALTY = 10.0
# Larger batches have more repeated words and prefixes, which are only scored once.
TEXT_BATCH_BYTES = 12 << 20
# Longer prefixes are scored but not cached, so a text without spaces cannot exhaust memory.
MAX_TRIE_DEPTH = 256


class UnigramModel:
    """A vocabulary of pieces and their log probabilities.

    An out-of-vocabulary character counts as one token, or one per byte with ``byte_fallback``.
    """

    def __init__(
        self, scores: Mapping[str, float], byte_fallback: bool = False
    ) -> None:
        self.byte_fallback = byte_fallback
        self.unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.longest_piece = max(map(len, scores), default=1)
        # Index every suffix of every piece, so a backward search can stop at the first miss.
        self.endings = {
            piece[i:]: -math.inf for piece in scores for i in range(1, len(piece))
        }
        self.endings |= scores

    @staticmethod
    def from_ranks(pieces: list[str], byte_fallback: bool = False) -> UnigramModel:
        """Build a model with Zipf (1/rank) probabilities from pieces, most frequent first."""
        normalizer = math.fsum(1 / rank for rank in range(1, len(pieces) + 1))
        scores = {
            piece: -math.log(rank * normalizer) for rank, piece in enumerate(pieces, 1)
        }
        return UnigramModel(scores, byte_fallback)


def load_unigram_model(model_file: PathLike) -> UnigramModel:
    """Load the pieces and scores from a SentencePiece model file.

    BPE models store ranks instead of probabilities, so these are converted using Zipf's law. Token
    counts then follow the most likely segmentation, and only approximate the true BPE counts.
    """
    processor = sentencepiece.SentencePieceProcessor(
        model_proto=Path(model_file).read_bytes()
    )
    ids = range(processor.get_piece_size())
    reserved_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    scores = {
        processor.id_to_piece(piece_id): processor.get_score(piece_id)
        for piece_id in ids
        if not any(check(piece_id) for check in reserved_checks)
    }
    byte_fallback = any(map(processor.is_byte, ids))
    if all(score.is_integer() for score in scores.values()):
        return UnigramModel.from_ranks(
            sorted(scores, key=scores.get, reverse=True), byte_fallback
        )
    return UnigramModel(scores, byte_fallback)


def count_tokens(
    docs: DataFrame, model: UnigramModel, text_col: str = "text"
) -> DataFrame:
    """Add ``n_words``, plus the ``n_tokens`` and ``log_prob`` of the most likely segmentation.

    Words are split on ASCII whitespace, which adds no tokens, and are prefixed with ``WORD_START``.
    Ties between segmentations go to the one with the fewest tokens.

    Null or empty texts give zeros, and texts and words are never truncated. Every row is processed,
    including duplicates and rows without an id, and empty input gives empty output. Other columns
    are preserved unless they clash with the three new names.
    """

    def compute_token_counts(texts: pa.Array) -> pa.Array:
        chunks, chunks_by_text = dictionary_encode_chunks(texts)
        token_counts, scores = _score_words(model, pc.ascii_ltrim_whitespace(chunks))
        totals = [
            chunks_by_text.sums(values)
            for values in (np.sign(token_counts), token_counts, scores)
        ]
        return pa.StructArray.from_arrays(totals, ["n_words", "n_tokens", "log_prob"])

    schema = "n_words long, n_tokens long, log_prob double"
    return with_struct_fields(
        docs,
        batched_udf(compute_token_counts, schema, TEXT_BATCH_BYTES)(text_of(text_col)),
    )


class ForwardTrie:
    """A trie of words. Each node is a tuple of its prefix's (best score, token count, children)."""

    def __init__(self, model: UnigramModel) -> None:
        self._model = model
        self._root = (0.0, 0, {})

    def insert(self, word: str) -> tuple[float, int]:
        """Insert ``word`` and return its score and token count, scoring only uncached prefixes."""
        node = self._root
        ancestors = deque([node], self._model.longest_piece)
        for end, char in enumerate(word, 1):
            children = node[2]
            node = children.get(char)
            if node is None:
                node = self._extend(word, end, ancestors)
                if end <= MAX_TRIE_DEPTH:
                    children[char] = node
            ancestors.appendleft(node)
        return node[:2]

    def _extend(self, word: str, end: int, ancestors: deque[tuple]) -> tuple:
        """Build the node for ``word[:end]`` from the best-scoring ancestor plus final piece."""
        suffix_scores, start = self._model.endings, end
        best_score, best_count = -math.inf, 0
        for prefix_score, prefix_count, _ in ancestors:
            start -= 1
            score = suffix_scores.get(word[start:end])
            if score is None:
                break
            score += prefix_score
            if score > best_score or (
                score == best_score and prefix_count < best_count
            ):
                best_score, best_count = score, prefix_count + 1
        char = word[end - 1]
        if suffix_scores.get(char, -math.inf) == -math.inf:
            prefix_score, prefix_count, _ = ancestors[0]
            if prefix_score + self._model.unknown_score > best_score:
                best_score = prefix_score + self._model.unknown_score
                best_count = prefix_count + (
                    len(char.encode()) if self._model.byte_fallback else 1
                )
        return best_score, best_count, {}


def _score_words(model: UnigramModel, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's token count and score. Sorting keeps only one trie branch in memory."""
    order = pc.sort_indices(words).to_numpy()
    results = []
    for prefix, group in itertools.groupby(
        words.take(order).to_numpy(False), lambda w: w[:2]
    ):
        trie = ForwardTrie(model)
        for word in group:
            results += trie.insert(WORD_START + word) if prefix else (0.0, 0)
    token_counts = np.zeros(len(words), np.int64)
    scores = np.zeros(len(words))
    scores[order], token_counts[order] = results[::2], results[1::2]
    return token_counts, scores
