"""An adaptive radix tree over byte strings, with path compression and resizable nodes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any


class Node:
    """One node: the bytes that lead to it, what ends there, and its children by next byte.

    The layout follows the number of children. Up to 16 lie beside a short list of their
    first bytes; up to 48 are found through an index of 256 bytes; more have a place each.
    """

    __slots__ = ("path", "value", "sample", "first", "children")
    SMALL, INDEXED = 16, 48

    def __init__(self, path: bytes, value: Any = None, sample: Any = None) -> None:
        self.path, self.value, self.sample = path, value, sample
        self.first: bytearray | None = bytearray()
        self.children: list[Node | None] = []

    def child(self, byte: int) -> Node | None:
        if self.first is None:
            return self.children[byte]
        if len(self.first) == 256:
            at = self.first[byte]
            return self.children[at - 1] if at else None
        at = self.first.find(byte)
        return self.children[at] if at >= 0 else None

    def put(self, node: Node) -> None:
        """Add a child, or replace the one that starts with the same byte."""
        byte = node.path[0]
        if self.first is None:
            self.children[byte] = node
        elif len(self.first) == 256:
            if self.first[byte]:
                self.children[self.first[byte] - 1] = node
            elif len(self.children) < self.INDEXED:
                self.children.append(node)
                self.first[byte] = len(self.children)
            else:
                places: list[Node | None] = [None] * 256
                for known in (*self.children, node):
                    places[known.path[0]] = known
                self.first, self.children = None, places
        elif (at := self.first.find(byte)) >= 0:
            self.children[at] = node
        elif len(self.children) < self.SMALL:
            self.first.append(byte)
            self.children.append(node)
        else:
            index = bytearray(256)
            for at, known in enumerate(self.first):
                index[known] = at + 1
            self.first = index
            self.put(node)

    def __iter__(self) -> Iterator[Node]:
        return (c for c in self.children if c is not None)


class RadixTree:
    """Maps byte strings to values. A string may be the start of another one."""

    def __init__(self) -> None:
        self.root = Node(b"")

    def insert(self, key: bytes, value: Any, sample: Any = None) -> None:
        """Store ``value`` under ``key``; every node keeps the ``sample`` of one key below it."""
        node, at = self.root, 0
        if node.sample is None:
            node.sample = sample
        while at < len(key):
            below = node.child(key[at])
            if below is None:
                node.put(Node(key[at:], value, sample))
                return
            if not key.startswith(below.path, at):
                shared = next(i for i, byte in enumerate(below.path) if at + i == len(key) or key[at + i] != byte)
                fork = Node(below.path[:shared], None, below.sample)
                below.path = below.path[shared:]
                fork.put(below)
                node.put(fork)
                below = fork
            node, at = below, at + len(below.path)
        node.value = value
