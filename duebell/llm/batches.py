"""Arrow and NumPy helpers for Python UDFs that process texts in size-bounded batches."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20


def batched_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, limit: int = SLICE_BYTES
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` on batches of about ``limit`` bytes or list items.

    A single value is never split across batches.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            size_fn = (
                pc.list_value_length
                if pa.types.is_nested(values.type)
                else pc.binary_length
            )
            for batch_slice in split_by_size(size_fn(values).to_numpy(), limit):
                yield func(values[batch_slice])

    apply.__name__ = func.__name__
    return F.arrow_udf(apply, return_type)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices of similar total size.

    A slice may exceed ``limit``, but only by less than the size of its last item.
    """
    offsets = sizes_to_offsets(sizes)
    total = max(1, int(offsets[-1]))
    slice_ids = offsets[:-1] * -(-total // limit) // total
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return itertools.starmap(slice, itertools.pairwise([*starts, len(sizes)]))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size into one array."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def rank_within_runs(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each key within its run of consecutive equal keys."""
    indices = np.arange(len(keys))
    return indices - np.maximum.accumulate(
        np.where(keys != np.roll(keys, 1), indices, 0)
    )


@dataclass(frozen=True)
class Lists:
    """Variable-length lists in a flat array: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> Lists:
        """Return a zero-copy view of the bytes of each string."""
        strings = strings.cast(pa.large_binary())
        _, offset_buffer, data = strings.buffers()
        bounds = np.frombuffer(offset_buffer, np.int64)[strings.offset :][
            : len(strings) + 1
        ]
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def expand(self, table: Lists) -> Lists:
        """Replace each value with the items of the list at that index in ``table``."""
        sizes = table.sizes[self.values]
        items = table.values[concat_ranges(table.bounds[self.values], sizes)]
        return Lists(items, sizes_to_offsets(sizes)[self.bounds])

    def sums(self, table: np.ndarray) -> np.ndarray:
        """For each list, sum the rows of ``table`` indexed by its values."""
        non_empty = self.sizes > 0
        sums = np.zeros((len(non_empty), *table.shape[1:]), table.dtype)
        sums[non_empty] = np.add.reduceat(
            table[self.values], self.bounds[:-1][non_empty]
        )
        return sums

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)


def before_white_space(content: np.ndarray) -> np.ndarray:
    return (content == 0x20) | ((content >= 0x09) & (content <= 0x0D))


def dictionary_encode_chunks(
    texts: pa.Array,
    boundary_fn: Callable[[np.ndarray], np.ndarray] = before_white_space,
) -> tuple[pa.Array, Lists]:
    """Split texts before each byte flagged by ``boundary_fn`` and dictionary-encode the chunks.

    This lets callers process each distinct chunk only once. Returns the distinct chunks, and each
    text as a list of indices into them.
    """
    text_bytes = Lists.of_bytes(texts)
    is_boundary = np.append(boundary_fn(text_bytes.values), True)
    is_boundary[text_bytes.bounds] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(chunk_offsets) - 1,
        pa.py_buffer(chunk_offsets),
        pa.py_buffer(text_bytes.values),
    ).dictionary_encode()
    bounds = np.searchsorted(chunk_offsets, text_bytes.bounds)
    return chunks.dictionary, Lists(chunks.indices.to_numpy(), bounds)
