"""An adaptive radix tree over byte keys: nodes grow through four layouts and hold compressed paths."""

from __future__ import annotations

from bisect import bisect_left


class Branches:
    """The children of a node by their first byte, in the smallest layout that holds them.

    Up to 4 and up to 16 children lie in parallel sorted lists, up to 48 behind an index of
    256 bytes, and more in a table of 256 places.
    """

    __slots__ = ("index", "nodes", "room")

    def __init__(self):
        self.room, self.index, self.nodes = 4, bytearray(), []

    def get(self, byte: int):
        if self.room == 256:
            return self.nodes[byte]
        if self.room == 48:
            place = self.index[byte]
            return self.nodes[place - 1] if place else None
        place = self.index.find(byte)
        return self.nodes[place] if place >= 0 else None

    def put(self, byte: int, node) -> None:
        """Add the child of a byte that has none yet, or replace the one it has."""
        if self.room <= 16:
            place = bisect_left(self.index, byte)
            if place < len(self.index) and self.index[place] == byte:
                self.nodes[place] = node
                return
            if len(self.nodes) == self.room:
                self._grow()
                self.put(byte, node)
                return
            self.index.insert(place, byte)
            self.nodes.insert(place, node)
        elif self.room == 48:
            if self.index[byte]:
                self.nodes[self.index[byte] - 1] = node
            elif len(self.nodes) == 48:
                self._grow()
                self.nodes[byte] = node
            else:
                self.nodes.append(node)
                self.index[byte] = len(self.nodes)
        else:
            self.nodes[byte] = node

    def _grow(self) -> None:
        if self.room == 4:
            self.room = 16
        elif self.room == 16:
            index = bytearray(256)
            for place, byte in enumerate(self.index):
                index[byte] = place + 1
            self.room, self.index = 48, index
        else:
            table = [None] * 256
            for byte, place in enumerate(self.index):
                if place:
                    table[byte] = self.nodes[place - 1]
            self.room, self.index, self.nodes = 256, bytearray(), table

    def ordered(self) -> list:
        """The children in order of their byte."""
        if self.room == 48:
            return [self.nodes[place - 1] for place in self.index if place]
        return [node for node in self.nodes if node is not None]


class Node:
    """A stretch of bytes without branches: ``path`` leads here from the parent, ``row`` is the key that ends here."""

    __slots__ = ("branches", "path", "row")

    def __init__(self, path: bytes, row: int | None = None):
        self.path, self.row, self.branches = path, row, None

    def children(self) -> list:
        return self.branches.ordered() if self.branches else []

    def attach(self, node: Node) -> None:
        if self.branches is None:
            self.branches = Branches()
        self.branches.put(node.path[0], node)


def shared_length(a: bytes, b: bytes) -> int:
    """How many first bytes two strings share."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    low, high = 0, n  # a[:low] agrees, a[:high] doesn't
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def build_tree(keys: list[bytes]) -> Node:
    """The tree of distinct keys; each key's place in the list is the ``row`` of its node. An empty key ends at the root."""
    root = Node(b"")
    for row, key in enumerate(keys):
        node, at = root, 0
        while at < len(key):
            child = node.branches.get(key[at]) if node.branches else None
            if child is None:
                node.attach(leaf := Node(key[at:], row))
                node = leaf
                break
            same = shared_length(child.path, key[at:at + len(child.path)])
            if same < len(child.path):  # the key leaves the compressed path: split it there
                upper = Node(child.path[:same])
                child.path = child.path[same:]
                upper.attach(child)
                node.attach(upper)
                child = upper
            node, at = child, at + same
        node.row = row
    return root
