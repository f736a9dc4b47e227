"""Byte-pair encoding (BPE) and decoding that match the output of the tokenizers library.

Neither operation shuffles. Encoding runs each distinct word in a batch through the streaming
transducer once. Decoding uses a state machine that buffers only an incomplete UTF-8 character.

Both treat null as empty and never truncate values. Every input row produces one output row,
including duplicates and rows without an id, and empty input produces empty output. Other columns
pass through, except that an existing column with the output column's name is replaced.
"""

from __future__ import annotations

import codecs
import itertools
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebell.llm.batches import Lists, split_by_size, batched_udf
from duebell.llm.documents import text_of
from duebell.llm.pre_tokens import PreTokenizer
from duebell.llm.transducer import Transducer
from duebell.storage.location import PathLike

# Small enough for the working arrays to fit in the CPU cache
SYMBOL_BATCH_SIZE = 1 << 17
ID_BATCH_SIZE = 1 << 18


def encode_documents(
    docs: DataFrame, tokenizer: PathLike, text: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column. If a merge has overlapping matches, the leftmost is applied.

    Special tokens are not added, but any that appear in the text are encoded as their ids.
    """
    encoder = Encoder(tokenizer)

    def encode_batch(texts: pa.Array) -> pa.Array:
        return encoder.encode(texts).to_arrow()

    return docs.withColumn(
        "token_ids", batched_udf(encode_batch, "array<int>")(text_of(text))
    )


def decode_documents(
    df: DataFrame, tokenizer: PathLike, ids: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column, keeping special tokens. Null and unknown ids are skipped."""
    decoder = Decoder(tokenizer)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
        texts = [
            decoder.decode(flat_ids[a:b])
            for a, b in itertools.pairwise(offsets.tolist())
        ]
        return pa.array(texts, pa.string())

    ids_or_empty = F.coalesce(ids, F.array().cast("array<int>"))
    return df.withColumn(
        "decoded", batched_udf(decode_batch, "string", ID_BATCH_SIZE)(ids_or_empty)
    )


class Encoder:
    """Encodes text as token ids using the JSON file of a byte-level BPE tokenizer.

    Supports tokenizers with or without an end-of-word suffix.
    """

    def __init__(self, tokenizer: PathLike) -> None:
        config = json.loads(Path(tokenizer).read_bytes())
        model = config["model"]
        unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(model.get(option) for option in unsupported):
            raise ValueError(f"{tokenizer} is not a plain byte-pair tokenizer")
        self._words = PreTokenizer(config)

        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._inner = np.array([vocab[char] for char in byte_alphabet()], np.int32)
        self._final = np.array(
            [vocab[char + suffix] for char in byte_alphabet()], np.int32
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        vocab_size = 1 + max(*vocab.values(), *self._words.special_ids.values())
        self.transducer = Transducer(merges, vocab_size)

    def encode(self, texts: pa.Array) -> Lists:
        """Return the token ids of each text. Texts must not be null."""
        words, words_by_chunk, chunks_by_text = self._words.split(texts)
        return chunks_by_text.expand(words_by_chunk.expand(self._encode_words(words)))

    def _encode_words(self, words: pa.Array) -> Lists:
        word_bytes = Lists.of_bytes(words)
        starts = word_bytes.bounds[:-1]
        ends = word_bytes.bounds[1:].copy()
        symbols = self._inner[word_bytes.values]
        symbols[ends - 1] = self._final[word_bytes.values[ends - 1]]
        for special_token, special_id in self._words.special_ids.items():
            if (index := pc.index(words, special_token).as_py()) >= 0:
                symbols[starts[index]], ends[index] = special_id, starts[index] + 1

        emitted = np.full(len(symbols), -1, np.int32)
        for batch in split_by_size(
            np.minimum(ends - starts, self.transducer.window), SYMBOL_BATCH_SIZE
        ):
            for tokens, positions in self.transducer.emit(
                symbols, starts[batch], ends[batch]
            ):
                emitted[positions] = tokens
        positions = np.flatnonzero(emitted >= 0)
        return Lists(emitted[positions], np.searchsorted(positions, word_bytes.bounds))


class Decoder:
    """Incrementally decodes token ids to text.

    Tracks whether a token has been emitted yet, and buffers up to three bytes of an incomplete
    UTF-8 character that the next token may complete. Invalid bytes become U+FFFD. If the tokenizer
    file specifies no decoder, the raw vocabulary tokens are joined with spaces.
    """

    def __init__(self, tokenizer: PathLike) -> None:
        config = json.loads(Path(tokenizer).read_bytes())
        decoder_type = (config["decoder"] or {}).get("type")
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"unsupported decoder: {decoder_type}")
        self._separator = b"" if decoder_type else b" "
        char_to_byte = (
            {char: byte for byte, char in enumerate(byte_alphabet())}
            if decoder_type
            else {}
        )
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }

        # The trailing empty entry is the fallback for out-of-range ids.
        self._spellings = np.full(max(id_to_token) + 2, b"", object)
        for token_id, token in id_to_token.items():
            is_byte_level = set(token) <= char_to_byte.keys()
            token_bytes = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
            self._spellings[token_id] = self._separator + token_bytes
        self._started, self._unfinished = False, b""

    def feed(self, ids: np.ndarray) -> str:
        """Decode the next ids, buffering any incomplete trailing character."""
        clipped_ids = np.minimum(np.maximum(ids, -1), len(self._spellings) - 1)
        data = b"".join(self._spellings[clipped_ids].tolist())
        if data and not self._started:
            self._started, data = True, data.removeprefix(self._separator)
        data = self._unfinished + data
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        self._unfinished = data[consumed:]
        return text

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next text."""
        remainder = self._unfinished.decode(errors="replace")
        self._started, self._unfinished = False, b""
        return remainder

    def decode(self, ids: np.ndarray) -> str:
        parts = [
            self.feed(ids[i : i + ID_BATCH_SIZE])
            for i in range(0, len(ids), ID_BATCH_SIZE)
        ]
        return "".join([*parts, self.finish()])


def byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte value.

    Visible characters map to themselves; the rest get consecutive code points from U+0100.
    """
    substitutes = map(chr, itertools.count(0x100))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]
