"""Python kernels for graph algorithms. Each processes one bounded partition of a graph."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def local_leaders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the node with the smallest ``lot`` in its local connected component."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    nodes = np.concatenate([edges["a"], edges["b"]])
    priorities, first_indices, endpoints = np.unique(
        np.concatenate([edges["lot_a"], edges["lot_b"]]),
        return_index=True,
        return_inverse=True,
    )
    nodes = nodes[first_indices]
    endpoints = endpoints.reshape(2, -1)

    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch(
        {"node": nodes, "leader": nodes[parent], "lot": priorities[parent]}
    )


def serve_in_turn(holds: pa.Table, offers: pa.Table) -> pa.Table:
    """Assign each hold, in FIFO order, the unallocated item of its bib with the fewest bibs."""
    items_by_bib = defaultdict(list)
    offers = offers.sort_by([("titles", "descending"), ("item_id", "descending")])
    for bib_id, item_id in zip(
        offers["bib_id"].to_pylist(), offers["item_id"].to_pylist()
    ):
        items_by_bib[bib_id].append(item_id)

    holds = holds.sort_by([("placed", "ascending"), ("hold_id", "ascending")])
    allocations: dict[int, int] = {}
    for hold_index, bib_id in enumerate(holds["bib_id"].to_pylist()):
        candidates = items_by_bib[bib_id]
        while candidates and candidates[-1] in allocations:
            candidates.pop()
        if candidates:
            allocations[candidates.pop()] = hold_index
    allocated_holds = holds.take(pa.array(list(allocations.values()), pa.int64()))
    return allocated_holds.append_column(
        "item_id", pa.array(list(allocations), pa.int64())
    )
