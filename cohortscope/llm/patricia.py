"""A compressed radix trie over byte strings that supports spilling whole subtrees."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Any

import numpy as np

# Approximate memory overhead per key (nodes and value), excluding the key's own bytes.
BYTES_PER_KEY = 1024


@dataclass
class _Node:
    label: bytes
    size: int = 0
    children: dict[int, "_Node"] = field(default_factory=dict)
    value: Any = None
    is_spilled: bool = False


class PatriciaTrie:
    """A key-value map in which each edge stores the longest byte run shared by the keys below it."""

    def __init__(self) -> None:
        self.root = _Node(b"")
        self.n_keys = 0

    def setdefault(self, key: bytes, value: Any) -> Any:
        """Return the key's value, inserting ``value`` if absent, or None if its subtree is spilled."""
        path, depth = [self.root], 0
        while depth < len(key):
            siblings = path[-1].children
            child = siblings.get(key[depth])
            if child is None:
                child = siblings[key[depth]] = _Node(key[depth:])
            elif child.is_spilled:
                return None
            elif not key.startswith(child.label, depth):
                prefix_length = _common_prefix_length(
                    child.label, memoryview(key)[depth:]
                )
                split_node = _Node(
                    child.label[:prefix_length],
                    child.size,
                    {child.label[prefix_length]: child},
                )
                child.label = child.label[prefix_length:]
                child = siblings[key[depth]] = split_node
            path.append(child)
            depth += len(child.label)

        if path[-1].value is None:
            path[-1].value = value
            self.n_keys += 1
            for node in path:
                node.size += len(key) + BYTES_PER_KEY
        return path[-1].value

    def spill(self, max_bytes: int, for_good: bool) -> Iterator[tuple[bytes, Any]]:
        """Evict large subtrees and yield their items until at most ``max_bytes`` or one key remains.

        If ``for_good`` is true, an evicted subtree permanently rejects inserts, so no key is ever
        both spilled and in memory.
        """
        while self.root.size > max_bytes and self.n_keys > 1:
            path = self._path_to_large_subtree()
            *ancestors, subtree = path
            siblings = ancestors[-1].children
            del siblings[subtree.label[0]]
            if for_good:
                siblings[subtree.label[0]] = _Node(subtree.label[:1], is_spilled=True)
            for node in ancestors:
                node.size -= subtree.size
            for item in _iter_items(
                subtree, b"".join(node.label for node in ancestors)
            ):
                self.n_keys -= 1
                yield item

    def items(self) -> Iterator[tuple[bytes, Any]]:
        """Iterate over the key-value pairs still in memory."""
        return _iter_items(self.root, b"")

    def _path_to_large_subtree(self) -> list[_Node]:
        """Follow the largest children down to a subtree of at most half the trie, or one key."""
        path = [self.root]
        while 2 * path[-1].size > self.root.size:
            non_empty_children = [
                child for child in path[-1].children.values() if child.size
            ]
            if not non_empty_children:
                break
            path.append(max(non_empty_children, key=lambda child: child.size))
        return path


def _iter_items(subtree: _Node, prefix: bytes) -> Iterator[tuple[bytes, Any]]:
    stack = [(prefix, subtree)]
    while stack:
        parent_key, node = stack.pop()
        key = parent_key + node.label
        if node.value is not None:
            yield key, node.value
        stack += [(key, child) for child in node.children.values()]


def _common_prefix_length(label: bytes, key_suffix: memoryview) -> int:
    length = min(len(label), len(key_suffix))
    mismatches = np.frombuffer(label, np.uint8, length) != np.frombuffer(
        key_suffix, np.uint8, length
    )
    return int(mismatches.argmax()) if mismatches.any() else length
