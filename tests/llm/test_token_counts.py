import re
import tracemalloc

import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers.models import Unigram

from duebell.llm.documents import PIECE_TOKENIZER, tokenizer_file
from duebell.llm.queries import document_token_counts
from duebell.llm.token_counts import (
    ForwardTrie,
    UnigramModel,
    count_tokens,
    load_unigram_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents_from_texts,
    sample_folder,
    sample_rows,
)


def segmentations(word, scores, unknown_score):
    """Yield the score and negated token count of every segmentation of a word."""
    if not word:
        yield 0, 0
    for size in range(1, len(word) + 1):
        if word[:size] in scores or size == 1:
            for score, count in segmentations(word[size:], scores, unknown_score):
                yield score + scores.get(word[:size], unknown_score), count - 1


@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=4), st.integers(-12, -1), max_size=20
    ),
    st.lists(st.text("abcd", max_size=8), max_size=12),
)
def test_trie_finds_highest_scoring_segmentation(scores, words):
    model = UnigramModel(scores)
    trie = ForwardTrie(model)
    for word in words:
        score, count = max(segmentations(word, scores, model.unknown_score))
        assert trie.insert(word) == (score, -count)


def test_each_shared_prefix_is_scored_once(monkeypatch):
    trie = ForwardTrie(UnigramModel({"a": -1.0}))
    scored_prefixes = []
    original_extend = trie._extend

    def spy_extend(word, end, ancestors):
        scored_prefixes.append(word[:end])
        return original_extend(word, end, ancestors)

    monkeypatch.setattr(trie, "_extend", spy_extend)
    for word in ["cart", "car", "care", "cart", "cat"]:
        trie.insert(word)
    assert scored_prefixes == ["c", "ca", "car", "cart", "care", "cat"]


def test_long_word_is_counted_without_truncation_in_bounded_memory():
    trie = ForwardTrie(UnigramModel({"abc": -1.0, "a": -2.0}))
    word = "abc" * 30_000 + "a"
    tracemalloc.start()
    try:
        assert trie.insert(word) == trie.insert(word) == (-30_002.0, 30_001)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1 << 20


def test_count_tokens_aggregates_words_per_document(spark):
    model = UnigramModel(
        {"▁": -3.0, "▁a": -1.0, "a": -2.0, "b": -2.0, "ab": -3.0}, True
    )
    texts = [
        None,
        "",
        " \n",
        "a",
        " ab\taab  a ",
        "é",
        "a " * 7_000_000,
        "ab" * 100_000,
    ]
    counts_df = count_tokens(documents_from_texts(spark, texts), model)
    assert collect_by_id(counts_df, "n_words", "n_tokens", "log_prob") == [
        *[(0, 0, 0.0)] * 3,
        (1, 1, -1.0),
        (3, 5, -8.0),
        (1, 3, -16.0),
        (7_000_000, 7_000_000, -7_000_000.0),
        (1, 100_001, -300_000.0),
    ]


def test_counts_match_reference_unigram_tokenizer(spark):
    model = load_unigram_model(tokenizer_file(PIECE_TOKENIZER))
    pieces = [
        entry for entry in model.endings.items() if entry[1] > model.unknown_score
    ]
    min_score = min(score for _, score in pieces)
    byte_pieces = [(f"<0x{byte:02X}>", min_score) for byte in range(256)]
    reference_tokenizer = Unigram(
        [("<unk>", min_score), *byte_pieces, *pieces], 0, True
    )
    texts = [*EDGE_CASE_TEXTS, *(row["text"] for row in sample_rows()[:200])]
    assert collect_by_id(
        count_tokens(documents_from_texts(spark, texts), model), "n_tokens"
    ) == [
        sum(
            len(reference_tokenizer.tokenize(f"▁{word}"))
            for word in re.findall(r"[^ \t-\r]+", text or "")
        )
        for text in texts
    ]


def test_sample_corpus_counts_approximate_sentencepiece_bpe(spark):
    bpe_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_file(PIECE_TOKENIZER))
    )
    bpe_token_ids = bpe_tokenizer.encode(
        [" ".join(row["text"].split()) for row in sample_rows()]
    )
    counts = collect_by_id(document_token_counts(spark, sample_folder()), "n_tokens")
    assert len(counts) == len(bpe_token_ids)
    assert sum(counts) == pytest.approx(sum(map(len, bpe_token_ids)), rel=0.05)
