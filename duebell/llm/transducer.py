"""Apply BPE merges from left to right with bounded lookahead.

Appending symbols can only change the last tokens of a sequence, within a distance that depends only
on the merge list (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A word of any
length therefore needs only a fixed-size window. Processing is vectorized across words with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from duebell.llm.batches import sizes_to_offsets, rank_within_runs, concat_ranges

# Token ids as (left, right, merged result)
Merge = tuple[int, int, int]

_NO_MERGE = np.iinfo(np.uint32).max


def compute_token_widths(merges: Sequence[Merge], vocab_size: int) -> list[int]:
    """Return the width in symbols of each token id. Merges must define tokens before using them."""
    undefined = {result for _, _, result in merges}
    widths = [1] * vocab_size
    for left, right, result in merges:
        if left in undefined or right in undefined or result not in undefined:
            raise ValueError(
                "each token must be made by one merge, before any merge that uses it"
            )
        undefined.remove(result)
        widths[result] = widths[left] + widths[right]
    return widths


def compute_lookahead(merges: Sequence[Merge], widths: Sequence[int]) -> int:
    """Return how many symbols must follow a token to guarantee that later input cannot change it.

    Process the merges in order, tracking the boundary before which tokens do not depend on unseen
    input. Only a merge across the boundary moves it left, by the width of the merge's left token.
    ``max_shift[token]`` is the farthest the boundary can have moved when that token follows it.
    """
    max_shift = [0] * len(widths)
    for left, right, result in merges:
        max_shift[left] = max_shift[result] = max(
            max_shift[left], max_shift[right] + widths[left]
        )
    return max(max_shift, default=0)


class Transducer:
    """A streaming BPE tokenizer that buffers at most ``window`` symbols per stream."""

    def __init__(self, merges: Sequence[Merge], vocab_size: int) -> None:
        widths = compute_token_widths(merges, vocab_size)
        self.lookahead = compute_lookahead(merges, widths)
        self.window = 3 * self.lookahead + max(widths)
        # An extra sentinel id terminates each window and is never merged.
        self._stop = vocab_size
        self._widths = np.array([*widths, 1], np.int32)
        left, right, results = np.array(merges, np.int32).reshape(-1, 3).T
        self._pairs = pd.Index(self._key(left, right))
        self._results = results.copy()

    def emit(
        self, symbols: np.ndarray, cursors: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Tokenize each stream from its cursor to its end, one window at a time.

        Each step yields the newly finalized tokens and their start positions.
        """
        while len(cursors):
            sizes = np.minimum(ends - cursors, self.window)
            stable_until = np.where(
                cursors + sizes == ends, ends, cursors + sizes - self.lookahead
            )
            offsets = sizes_to_offsets(sizes + 1)
            positions = concat_ranges(cursors, sizes + 1)
            windows = symbols.take(positions, mode="clip")
            windows[offsets[1:] - 1] = self._stop

            tokens = self._merge(windows)
            widths = self._widths[tokens]
            is_stable = (tokens != self._stop) & (
                positions + widths <= stable_until.repeat(sizes + 1)
            )
            yield tokens[is_stable], positions[is_stable]

            cursors = cursors + np.add.reduceat(widths * is_stable, offsets[:-1])
            cursors, ends = cursors[cursors < ends], ends[cursors < ends]

    def _merge(self, symbols: np.ndarray) -> np.ndarray:
        """Apply merges to sentinel-terminated windows.

        Returns the token that starts at each position, or the sentinel where none does.
        """
        tokens = symbols.copy()
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(symbols):
            sizes = np.diff(np.flatnonzero(symbols == self._stop), prepend=-1)
            min_ranks = np.minimum.reduceat(ranks, sizes_to_offsets(sizes)[:-1]).repeat(
                sizes
            )
            is_active = min_ranks != _NO_MERGE
            merge_idx = np.flatnonzero(is_active & (ranks == min_ranks))
            # Pairs overlap in a run of identical symbols, so merge only every other pair.
            merge_idx = merge_idx[
                rank_within_runs(merge_idx - np.arange(len(merge_idx))) & 1 == 0
            ]

            tokens[positions[merge_idx]] = symbols[merge_idx] = self._results[
                ranks[merge_idx]
            ]
            tokens[positions[merge_idx + 1]] = self._stop
            is_active[merge_idx + 1] = False
            is_merged = np.zeros(len(symbols), bool)
            is_merged[merge_idx] = True

            remaining = np.flatnonzero(is_active)
            symbols = symbols[remaining]
            positions = positions[remaining]
            ranks = ranks[remaining]
            merge_idx = np.flatnonzero(is_merged[remaining])
            ranks[merge_idx] = self._rank(symbols[merge_idx], symbols[merge_idx + 1])
            ranks[merge_idx - 1] = self._rank(
                symbols[merge_idx - 1], symbols[merge_idx]
            )
        return tokens

    def _key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self._stop + 1) + right

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank. The -1 for an unknown pair wraps to ``_NO_MERGE``."""
        return self._pairs.get_indexer(self._key(left, right)).astype(np.uint32)
