"""Adaptive radix tree over byte keys, with counts of the keys that pass each node."""

from __future__ import annotations


class RadixNode:
    """A node and what leads to it: ``path``, the bytes from its parent, is as long as all keys below agree.

    Children are found by their first byte.  Up to 16 stand in a short list that
    is searched, up to 48 behind an index of 256 bytes, and more in a table with
    a place for every byte.
    """

    __slots__ = ("path", "count", "first", "ends", "index", "below")

    def __init__(self, path: bytes, count: int, first: int | None):
        self.path, self.count, self.first = path, count, first
        self.ends: list[int] = []
        self.index, self.below = bytearray(), []

    def child(self, byte: int) -> RadixNode | None:
        size = len(self.below)
        if size <= 16:
            at = self.index.find(byte)
            return self.below[at] if at >= 0 else None
        if size <= 48:
            at = self.index[byte]
            return self.below[at - 1] if at else None
        return self.below[byte]

    def children(self) -> list[RadixNode]:
        return [node for node in self.below if node is not None]

    def add(self, byte: int, node: RadixNode) -> None:
        """Add a child under a byte that has none, in the next larger layout if this one is full."""
        size = len(self.below)
        if size == 16:
            places, self.index = self.index, bytearray(256)
            for at, b in enumerate(places, 1):
                self.index[b] = at
        elif size == 48:
            self.below = [self.below[at - 1] if at else None for at in self.index]
            self.index = bytearray()
        if size < 16:
            self.index.append(byte)
            self.below.append(node)
        elif size < 48:
            self.below.append(node)
            self.index[byte] = len(self.below)
        else:
            self.below[byte] = node

    def split(self, at: int) -> None:
        """End this node's path after ``at`` bytes; a new child takes the rest and all that was below."""
        rest = RadixNode(self.path[at:], self.count, self.first)
        rest.ends, rest.index, rest.below = self.ends, self.index, self.below
        self.path, self.ends, self.index, self.below = self.path[:at], [], bytearray(), []
        self.add(rest.path[0], rest)


def insert(root: RadixNode, key: bytes, owner: int, ended: bool) -> None:
    """Count ``key`` on its way down from ``root``; if it ``ended``, its node lists the ``owner``.  Owners must arrive in ascending order."""
    node, at = root, 0
    while True:
        node.count += 1
        if node.first is None:
            node.first = owner
        if at == len(key):
            break
        child = node.child(key[at])
        if child is None:
            child = RadixNode(key[at:], 0, owner)
            node.add(key[at], child)
        elif not key.startswith(child.path, at):
            size = min(len(child.path), len(key) - at)
            differ = int.from_bytes(child.path[:size]) ^ int.from_bytes(key[at : at + size])
            child.split(size - (differ.bit_length() + 7) // 8)
        node, at = child, at + len(child.path)
    if ended:
        node.ends.append(owner)
