"""A compressed radix trie over byte strings that can spill whole subtrees to limit memory use."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

# Estimated Python object overhead per key (nodes and entry), excluding the key's own bytes
ENTRY_OVERHEAD_BYTES = 600


class DedupEntry(NamedTuple):
    """The smallest identifier among a key's duplicates, and the number of occurrences."""

    owner: tuple
    copies: int

    def joined(self, other: DedupEntry | None) -> DedupEntry:
        if other is None:
            return self
        return DedupEntry(min(self.owner, other.owner), self.copies + other.copies)


@dataclass
class _Node:
    label: bytes
    claim: DedupEntry | None = None
    children: dict[int, _Node] = field(default_factory=dict)
    spilled: bool = False


class PatriciaTrie:
    """Maps each key to its merged ``DedupEntry``. ``size`` is the estimated memory use in bytes."""

    def __init__(self) -> None:
        self._root = _Node(b"")
        self.size = 0

    def insert(self, key: bytes, entry: DedupEntry) -> bool:
        """Insert or merge an entry. Return False without storing it if its subtree was spilled."""
        node, pos = self._root, 0
        while pos < len(key):
            child = node.children.get(key[pos])
            if child is None:
                child = node.children[key[pos]] = _Node(key[pos:])
            elif not key.startswith(child.label, pos):
                prefix_length = _common_prefix_length(
                    child.label, key[pos : pos + len(child.label)]
                )
                split_node = _Node(
                    child.label[:prefix_length],
                    children={child.label[prefix_length]: child},
                )
                child.label = child.label[prefix_length:]
                child = node.children[key[pos]] = split_node
            if child.spilled:
                return False
            node, pos = child, pos + len(child.label)
        if node.claim is None:
            self.size += len(key) + ENTRY_OVERHEAD_BYTES
        node.claim = entry.joined(node.claim)
        return True

    def items(self) -> Iterator[tuple[bytes, DedupEntry]]:
        return _iter_items(self._root, b"")

    def spill(self, target_bytes: int) -> Iterator[tuple[bytes, DedupEntry]]:
        """Evict the largest subtrees until at most ``target_bytes`` or only one key remains.

        Yields the evicted items. Later inserts into a spilled subtree are rejected, so a key's
        occurrences are never split between the trie and the spilled output.
        """
        node, prefix = self._root, b""
        while self.size > target_bytes:
            branches = [
                (_estimate_subtree_bytes(child, prefix), byte)
                for byte, child in node.children.items()
            ]
            branches = sorted(branch for branch in branches if branch[0])
            min_branches = 0 if node.claim else 1
            while len(branches) > min_branches and self.size > target_bytes:
                subtree_bytes, byte = branches.pop()
                yield from _iter_items(node.children[byte], prefix)
                node.children[byte] = _Node(bytes([byte]), spilled=True)
                self.size -= subtree_bytes
            if not branches:
                return
            node = node.children[branches[0][1]]
            prefix += node.label


def _iter_items(root: _Node, prefix: bytes) -> Iterator[tuple[bytes, DedupEntry]]:
    stack = [(root, prefix)]
    while stack:
        node, parent_key = stack.pop()
        key = parent_key + node.label
        if node.claim:
            yield key, node.claim
        stack.extend((child, key) for child in node.children.values())


def _estimate_subtree_bytes(root: _Node, prefix: bytes) -> int:
    return sum(len(key) + ENTRY_OVERHEAD_BYTES for key, _ in _iter_items(root, prefix))


def _common_prefix_length(left: bytes, right: bytes) -> int:
    min_length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:min_length]) ^ int.from_bytes(right[:min_length])
    return min_length - (diff_bits.bit_length() + 7) // 8
