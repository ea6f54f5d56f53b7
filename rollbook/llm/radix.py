"""An adaptive radix tree over byte keys of whole fixed-width ids.

Inner nodes grow from 4 to 16, 48 and 256 children. The first two hold sorted
key bytes, the third an index from byte to child, the last a slot for each
byte. Bytes that all keys below a node share are compressed into its path.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

_NONE = 255


class _Node:
    """`path` leads to the node; `value` is set where a key ends."""

    __slots__ = ("children", "keys", "path", "slots", "value")

    def __init__(self, path: bytes, value=None):
        self.path, self.value = path, value
        self.slots, self.keys, self.children = 4, bytearray(), []

    def child(self, byte: int) -> _Node | None:
        if self.slots <= 16:
            at = bisect_left(self.keys, byte)
            return self.children[at] if at < len(self.keys) and self.keys[at] == byte else None
        if self.slots == 48:
            at = self.keys[byte]
            return None if at == _NONE else self.children[at]
        return self.children[byte]

    def put(self, byte: int, node: _Node) -> None:
        """Add or replace a child, in a larger layout if this one is full."""
        if self.slots <= 16:
            at = bisect_left(self.keys, byte)
            if at < len(self.keys) and self.keys[at] == byte:
                self.children[at] = node
                return
            if len(self.keys) < self.slots:
                self.keys.insert(at, byte)
                self.children.insert(at, node)
                return
            self._grow()
            self.put(byte, node)
        elif self.slots == 48:
            at = self.keys[byte]
            if at != _NONE:
                self.children[at] = node
            elif len(self.children) < 48:
                self.keys[byte] = len(self.children)
                self.children.append(node)
            else:
                self._grow()
                self.put(byte, node)
        else:
            self.children[byte] = node

    def _grow(self) -> None:
        if self.slots == 4:
            self.slots = 16
        elif self.slots == 16:
            index = bytearray([_NONE]) * 256
            for at, byte in enumerate(self.keys):
                index[byte] = at
            self.slots, self.keys = 48, index
        else:
            self.children = [None if at == _NONE else self.children[at] for at in self.keys]
            self.slots, self.keys = 256, bytearray()

    def in_order(self) -> Iterator[_Node]:
        """The children by their byte."""
        if self.slots == 48:
            return (self.children[at] for at in self.keys if at != _NONE)
        return (node for node in self.children if node is not None)


class RadixTree:
    """Keys are concatenated big-endian ids of `width` bytes each."""

    def __init__(self, width: int = 4):
        self.width, self.root = width, _Node(b"")

    def insert(self, key: bytes, value) -> None:
        """Set the value, not None, of a key."""
        above, node, at = None, self.root, 0
        while True:
            path = node.path
            shared = 0
            if key.startswith(path, at):
                shared = len(path)
            else:
                while at + shared < len(key) and path[shared] == key[at + shared]:
                    shared += 1
            if shared < len(path):  # the key leaves a compressed path: split it
                fork = _Node(path[:shared])
                node.path = path[shared:]
                fork.put(node.path[0], node)
                above.put(path[0], fork)
                node = fork
            at += shared
            if at == len(key):
                node.value = value
                return
            below = node.child(key[at])
            if below is None:
                node.put(key[at], _Node(key[at:], value))
                return
            above, node = node, below

    def walk(self) -> Iterator[tuple[int, int, object]]:
        """(id, depth in ids, value or None) at each depth of whole ids, children before their parent.

        A compressed path has a depth of whole ids wherever one ends inside it.
        The root comes last, with id -1.
        """
        width, stack = self.width, [(self.root, b"", 0, False)]
        while stack:
            node, rest, depth, below_done = stack.pop()
            # `rest`: bytes of an id that began above this node's path
            spelt = rest + node.path
            whole = len(spelt) // width
            if not below_done:
                stack.append((node, rest, depth, True))
                tail = spelt[whole * width :]
                stack += [(child, tail, depth + whole, False) for child in node.in_order()]
                continue
            for k in reversed(range(whole)):
                ends_here = k == whole - 1 and len(spelt) == whole * width
                yield int.from_bytes(spelt[k * width : (k + 1) * width]), depth + k + 1, node.value if ends_here else None
        yield -1, 0, self.root.value
