"""Track the remaining words of a text as spans are incrementally removed."""

import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np

_WORD_BYTE = re.compile(rb"[0-9A-Za-z\x80-\xff]")
# Lowercases A-Z and maps every non-word byte to a space.
NORMALIZATION_TABLE = bytes(
    byte if _WORD_BYTE.match(bytes([byte])) else 32 for byte in range(256)
).lower()


class WordLinkedList:
    """A doubly linked list of a text's words, supporting removal and neighbour lookup without a rescan."""

    def __init__(self, text: bytes):
        self._text = text
        in_word = np.frombuffer(text.translate(NORMALIZATION_TABLE), np.uint8) != ord(
            " "
        )
        self._starts, self._ends = (
            np.flatnonzero(np.diff(in_word, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        # The list is circular, with one sentinel node representing both ends of the text.
        self._edge = len(self._starts)
        self._before, self._after = (
            np.roll(np.arange(self._edge + 1), shift) for shift in (1, -1)
        )
        self._gone = np.zeros(self._edge + 1, bool)

    def cut(self, word_indices: Iterable[int], context_size: int) -> list[list[int]]:
        """Remove the given words and return the indices of up to ``context_size`` words on each side of each gap."""
        predecessors = set()
        for index in word_indices:
            if not self._gone[index]:
                prev_index = self._before[index]
                next_index = self._after[index]
                self._after[prev_index], self._before[next_index], self._gone[index] = (
                    next_index,
                    prev_index,
                    True,
                )
                predecessors.add(prev_index)
        contexts = (
            (
                self._walk(self._before, index, context_size),
                self._walk(self._after, self._after[index], context_size),
            )
            for index in predecessors
            if not self._gone[index]
        )
        return [left[::-1] + right for left, right in contexts if left and right]

    def spelled(self, word_indices: list[int]) -> bytes:
        """Return the words at the given indices, joined by spaces."""
        return b" ".join(
            self._text[start:end]
            for start, end in zip(self._starts[word_indices], self._ends[word_indices])
        )

    def text(self) -> bytes:
        """Return the text with each span of removed words replaced by a newline."""
        span_starts, span_ends = (
            np.flatnonzero(np.diff(self._gone, prepend=False)).reshape(-1, 2).T
        )
        bounds = [
            0,
            *np.column_stack(
                [self._starts[span_starts], self._ends[span_ends - 1]]
            ).ravel(),
            len(self._text),
        ]
        return b"\n".join(
            self._text[start:end] for start, end in list(pairwise(bounds))[::2]
        )

    def _walk(self, links: np.ndarray, index: int, max_steps: int) -> list[int]:
        visited = []
        while index != self._edge and len(visited) < max_steps:
            visited.append(index)
            index = links[index]
        return visited
