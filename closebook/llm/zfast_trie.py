"""A z-fast trie (Belazzougui, Boldi and Vigna, 2010): a compacted trie queried by binary search on depth.

A sequence is represented by its path: the keys of all its prefixes, starting with the empty prefix. A compacted
node covers a range of depths and is indexed by its handle: its key at the 2-fattest depth in that range (the one
with the most trailing zero bits). Fat binary search always probes such a depth, so it hits each visited node at
its handle. It finds the exit node in time logarithmic in the path length, regardless of the number of ancestors.
"""

from bisect import bisect_left
from collections.abc import Hashable, Iterator, Sequence
from typing import NamedTuple

Path = Sequence[Hashable]


class CompactedNode(NamedTuple):
    """A node covering the prefixes of the path at index ``owner`` with lengths in (``top``, ``depth``]."""

    owner: int
    top: int
    depth: int


def two_fattest(low: int, high: int) -> int:
    """Return the integer in (``low``, ``high``] with the most trailing zero bits."""
    return high & -1 << (low ^ high).bit_length() - 1


class ZFastTrie:
    """A trie of paths that share the same root key. Paths are numbered in insertion order."""

    def __init__(self) -> None:
        self.paths: list[Path] = []
        self._by_handle: dict[Hashable, CompactedNode] = {}
        self._by_first_key: dict[Hashable, CompactedNode] = {}

    def locate(self, path: Path) -> tuple[CompactedNode | None, int]:
        """Return the path's exit node (None for the root) and the length of its longest prefix in the trie."""
        node, low, high = None, 0, len(path) - 1
        while low < high:
            depth = two_fattest(low, high)
            if matched_node := self._by_handle.get(path[depth]):
                node, low = matched_node, matched_node.depth
            else:
                high = depth - 1
        # The search ends at the exit node, or at its parent if the path diverges before the exit node's handle.
        if low + 1 < len(path):
            node = self._by_first_key.get(path[low + 1], node)
        if node is None:
            return None, 0
        stored_path = self.paths[node.owner]
        depths = range(node.top + 1, min(node.depth + 1, len(path)))
        return node, node.top + bisect_left(
            depths, True, key=lambda depth: stored_path[depth] != path[depth]
        )

    def insert(self, path: Path) -> None:
        """Insert a path, splitting its exit node where it diverges and adding the remaining suffix as a leaf."""
        node, prefix_length = self.locate(path)
        self.paths.append(path)
        if prefix_length == len(path) - 1:
            return
        if node and prefix_length < node.depth:
            self._file(node._replace(depth=prefix_length))
            self._file(node._replace(top=prefix_length))
        self._file(CompactedNode(len(self.paths) - 1, prefix_length, len(path) - 1))

    def expand(self) -> Iterator[tuple[int, int]]:
        """Yield each distinct prefix as (path index, depth), with descendants before their ancestors."""
        for node in sorted(self._by_first_key.values(), key=lambda node: -node.top):
            yield from (
                (node.owner, depth) for depth in range(node.depth, node.top, -1)
            )

    def _file(self, node: CompactedNode) -> None:
        path = self.paths[node.owner]
        self._by_handle[path[two_fattest(node.top, node.depth)]] = node
        self._by_first_key[path[node.top + 1]] = node
