"""A radix trie that tracks the minimum id of each distinct byte string.

See Morrison, "PATRICIA: Practical Algorithm to Retrieve Information Coded in Alphanumeric" (1968).
"""

from collections.abc import Iterator


class RadixTrie:
    """A trie node. `edge` is the label of its incoming edge, and `smallest_id` is set if a string ends here."""

    __slots__ = ("edge", "children", "smallest_id")

    def __init__(self, edge: bytes = b""):
        self.edge = edge
        self.children: dict[int, RadixTrie] = {}
        self.smallest_id: int | None = None

    def insert(self, text: bytes, text_id: int) -> int:
        """Insert a string and return the minimum id seen for it so far."""
        node, depth = self, 0
        while depth < len(text):
            child = node.children.get(text[depth])
            if child is None:
                child = node.children[text[depth]] = RadixTrie(text[depth:])
            elif not text.startswith(child.edge, depth):
                child._split(
                    common_prefix_length(
                        child.edge, text[depth : depth + len(child.edge)]
                    )
                )
            node, depth = child, depth + len(child.edge)
        if node.smallest_id is None or text_id < node.smallest_id:
            node.smallest_id = text_id
        return node.smallest_id

    def smallest_ids(self) -> Iterator[int]:
        """Yield the minimum id of each distinct string."""
        stack = [self]
        while stack:
            node = stack.pop()
            stack.extend(node.children.values())
            if node.smallest_id is not None:
                yield node.smallest_id

    def _split(self, length: int) -> None:
        """Split the edge after `length` bytes, moving its suffix and this node's children and id to a new child."""
        child = RadixTrie(self.edge[length:])
        child.children, child.smallest_id = self.children, self.smallest_id
        self.edge, self.children, self.smallest_id = (
            self.edge[:length],
            {child.edge[0]: child},
            None,
        )


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings, using galloping search."""
    length = 0
    step = 1
    max_length = min(len(left), len(right))
    while step := min(step, max_length - length):
        if left[length : length + step] == right[length : length + step]:
            length, step = length + step, 2 * step
        else:
            step //= 2
    return length
