"""A double-array trie over bytes (Aoe, 1989)."""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Mapping
from itertools import groupby

_FREE = -1
_ROOT = 0


class DoubleArrayTrie:
    """Maps byte strings to non-negative integers.

    The child of ``node`` for ``byte`` is at ``base[node] + byte``, provided that ``check`` at that
    index equals ``node``. ``value`` is -1 for non-terminal nodes.
    """

    def __init__(self, values: Mapping[bytes, int]) -> None:
        self.base, self.check, self.value = (array("i", [_FREE]) for _ in range(3))
        occupied = bytearray(b"\1")
        stack = [(_ROOT, 0, sorted(values))]
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                self.value[node] = values[keys.pop(0)]
            branches = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            base = self.base[node] = _find_free_base(occupied, list(branches))
            # Allocate 256 slots after every base so that lookups need no bounds check.
            padding = base + 256 - len(occupied)
            occupied.extend([0] * padding)
            for arr in (self.base, self.check, self.value):
                arr.extend([_FREE] * padding)
            for byte, child_keys in branches.items():
                occupied[base + byte] = 1
                self.check[base + byte] = node
                stack.append((base + byte, depth + 1, child_keys))

    def prefixes(self, data: bytes, start: int) -> Iterator[tuple[int, int]]:
        """Yield ``(end, value)`` for every key that equals ``data[start:end]``, shortest first."""
        base = self.base
        check = self.check
        value = self.value
        node = _ROOT
        for pos in range(start, len(data)):
            child = base[node] + data[pos]
            if check[child] != node:
                return
            node = child
            if value[node] >= 0:
                yield pos + 1, value[node]


def _find_free_base(occupied: bytearray, labels: list[int]) -> int:
    """Return the smallest base with a free slot for every label. ``labels`` must be ascending."""
    if not labels:
        return 0
    slot = labels[0]
    while (slot := occupied.find(0, slot + 1)) >= 0:
        base = slot - labels[0]
        if not any(
            base + label < len(occupied) and occupied[base + label] for label in labels
        ):
            return base
    return max(len(occupied) - labels[0], 1)
