"""Pre-tokenization: split texts into the words that a BPE tokenizer encodes independently."""

from __future__ import annotations

import itertools
import json
import re
from collections.abc import Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from duebell.llm.batches import Lists, sizes_to_offsets, dictionary_encode_chunks

# Split patterns for byte-level tokenizers: the first keeps whitespace and the second drops it.
SPACE_PREFIXED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Latin, Cyrillic, common punctuation, kana, Han and Hangul. These characters never combine, and
# their category and lowercase mapping are the same in every Unicode version in use.
NORMALIZATION_STABLE_CHARS = (
    "\t\n\r -~\u00a1-\u024f\u0400-\u045f\u2010-\u2027\u3001\u3002\u3041-\u3096\u30a1-\u30fc"
    "\u4e00-\u9fa5\uac00-\ud7a3\uff01-\uff5e"
)

_COMPOSE = {"type": "NFC"}
_LOWER = {"type": "Lowercase"}
_COLLAPSE_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_WORD_SPLIT_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": BARE_WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}

# Fast path: most chunks are a single lowercase word and need no normalization or splitting.
_LOWERCASE_WORD_PATTERN = "^ [a-zß-öø-ÿа-я]+$"
# Lookup table of the bytes that never start a whitespace character in UTF-8
_IS_WORD_START_BYTE = ~np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class PreTokenizer:
    """Applies the special tokens, normalizer and split pattern defined in a tokenizer file."""

    def __init__(self, description: Mapping[str, Any]) -> None:
        normalizers = _get_component_steps(description["normalizer"], "normalizers")
        self._pattern = regex.compile(
            _resolve_split_pattern(description["pre_tokenizer"], normalizers)
        )
        self._lowers = _LOWER in normalizers

        self.special_ids = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        for token in description["added_tokens"]:
            has_unsupported_flag = any(
                token[flag]
                for flag in ("single_word", "lstrip", "rstrip", "normalized")
            )
            if (
                has_unsupported_flag
                or " " in token["content"]
                or self._pattern.fullmatch(token["content"])
            ):
                raise ValueError(f"unsupported added token: {token['content']}")
        special_patterns = [
            re.escape(token)
            for token in sorted(self.special_ids, key=len, reverse=True)
        ]
        self._special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self._needs_care = "|".join(
            [*special_patterns, f"[^{NORMALIZATION_STABLE_CHARS}]"]
        )

        empty_vocab_config = {
            **description,
            "added_tokens": [],
            "model": {"vocab": {}, "merges": []},
        }
        hf_tokenizer = Tokenizer.from_str(json.dumps(empty_vocab_config))
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer

    def split(self, texts: pa.Array) -> tuple[pa.Array, Lists, Lists]:
        """Return the distinct words, word indices per distinct chunk, and chunk indices per text.

        A chunk extends from a space that precedes a word to the next such space, so no word
        crosses a chunk boundary.
        """
        chunks, chunk_indices = dictionary_encode_chunks(texts, _mark_word_boundaries)
        is_simple = pc.match_substring_regex(chunks, _LOWERCASE_WORD_PATTERN).to_numpy(
            False
        )
        word_counts = np.ones(len(chunks), np.int64)
        split_words, word_counts[~is_simple] = self._split_chunks(
            chunks.filter(~is_simple)
        )
        simple_words = chunks.filter(is_simple)
        if self._pattern.pattern == BARE_WORD_PATTERN:
            simple_words = pc.ascii_ltrim_whitespace(simple_words)

        encoded_words = pa.concat_arrays(
            [simple_words, split_words]
        ).dictionary_encode()
        word_indices = np.empty(len(encoded_words), np.int32)
        word_indices[np.argsort(~is_simple.repeat(word_counts), kind="stable")] = (
            encoded_words.indices
        )
        return (
            encoded_words.dictionary,
            Lists(word_indices, sizes_to_offsets(word_counts)),
            chunk_indices,
        )

    def _split_chunks(self, chunks: pa.Array) -> tuple[pa.Array, list[int]]:
        """Return the flattened words of all chunks and the word count of each chunk."""
        slow_path_mask = pc.match_substring_regex(chunks, self._needs_care).to_numpy(
            False
        )
        words, word_counts = [], []
        for chunk, needs_slow_path in zip(
            chunks.to_numpy(False), slow_path_mask.tolist()
        ):
            if needs_slow_path:
                chunk_words = self._split_carefully(chunk)
            else:
                chunk_words = self._pattern.findall(
                    chunk.lower() if self._lowers else chunk
                )
            words += chunk_words
            word_counts.append(len(chunk_words))
        return pa.array(words, pa.large_string()), word_counts

    def _split_carefully(self, chunk: str) -> list[str]:
        """Isolate special tokens, then split the rest with the ``tokenizers`` Unicode tables."""
        words = []
        for is_special, part in zip(
            itertools.cycle([False, True]), self._special.split(chunk)
        ):
            if is_special:
                words.append(part)
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [
                    normalized[start:end]
                    for _, (start, end) in self._splitter.pre_tokenize_str(normalized)
                ]
        return words


def _get_component_steps(
    component: Mapping[str, Any] | None, steps_key: str
) -> list[Mapping[str, Any]]:
    return component.get(steps_key, [component]) if component else []


def _resolve_split_pattern(
    pre_tokenizer: Mapping[str, Any] | None, normalizers: list[Mapping[str, Any]]
) -> str:
    *split_steps, last_step = _get_component_steps(pre_tokenizer, "pretokenizers") or [
        {}
    ]
    if last_step.get("type") == "ByteLevel" and not last_step["add_prefix_space"]:
        other_normalizers = [
            step for step in normalizers if step != _COLLAPSE_WHITESPACE_NORMALIZER
        ]
        if split_steps == [_WORD_SPLIT_PRE_TOKENIZER] and not last_step["use_regex"]:
            if all(step in (_COMPOSE, _LOWER) for step in other_normalizers):
                return BARE_WORD_PATTERN
        elif not split_steps and not normalizers and last_step["use_regex"]:
            return SPACE_PREFIXED_WORD_PATTERN
    raise ValueError("unsupported normalizer or pre-tokenizer")


def _mark_word_boundaries(content: np.ndarray) -> np.ndarray:
    is_boundary = content == 0x20
    space_indices = np.flatnonzero(is_boundary)
    is_boundary[space_indices] = _IS_WORD_START_BYTE[
        content.take(space_indices + 1, mode="clip")
    ]
    return is_boundary
