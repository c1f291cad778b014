"""A segment tree of character and token counts over the spans of a single text."""

import numpy as np

CHARS, TOKENS = 0, 1

_NODE_TYPE = np.dtype("<i4")


class SegmentTree:
    """Node 1 is the root, node ``i`` sums nodes ``2i`` and ``2i + 1``, and leaves may be empty."""

    def __init__(self, nodes: np.ndarray):
        self._nodes = nodes

    @classmethod
    def of_leaves(cls, leaves: np.ndarray) -> "SegmentTree":
        """Build a tree from (character count, token count) rows."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = np.zeros((2 * width, 2), _NODE_TYPE)
        nodes[width : width + len(leaves)] = leaves
        while width > 1:
            level = nodes[width : 2 * width]
            nodes[width // 2 : width] = level[::2] + level[1::2]
            width //= 2
        return cls(nodes)

    @classmethod
    def from_bytes(cls, data: bytes) -> "SegmentTree":
        return cls(np.frombuffer(data, _NODE_TYPE).reshape(-1, 2).copy())

    def to_bytes(self) -> bytes:
        return self._nodes.tobytes()

    @property
    def leaves(self) -> np.ndarray:
        return self._nodes[len(self._nodes) // 2 :]

    def total(self, metric: int) -> int:
        return self._nodes.item(1, metric)

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return (index, start, end) of the leaf containing, or nearest to, a character position."""
        position = max(0, min(position, self.total(CHARS) - 1))
        width, node, start = len(self._nodes) // 2, 1, 0
        while node < width:
            node *= 2
            if position >= (left_end := start + self._nodes.item(node, CHARS)):
                node, start = node + 1, left_end
        return node - width, start, start + self._nodes.item(node, CHARS)

    def replace(self, first: int, last: int, leaves: np.ndarray) -> None:
        """Replace leaves ``first`` to ``last`` (inclusive) and update their ancestors' sums.

        If the new leaves do not fit in that range, rebuild the tree from the stored leaf counts.
        """
        if len(leaves) > last - first + 1:
            spliced = np.concatenate(
                [self.leaves[:first], leaves, self.leaves[last + 1 :]]
            )
            self._nodes = SegmentTree.of_leaves(spliced[spliced[:, CHARS] > 0])._nodes
            return
        nodes = self._nodes
        low = first + len(nodes) // 2
        high = last + len(nodes) // 2 + 1
        nodes[low:high] = 0
        nodes[low : low + len(leaves)] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            nodes[low:high] = (
                nodes[2 * low : 2 * high : 2] + nodes[2 * low + 1 : 2 * high : 2]
            )
