"""A generalised suffix automaton over word sequences (Blumer et al., 1987)."""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0
_NO_STATE = -1


class SuffixAutomaton:
    """An index of all word n-grams in a set of sequences, using space linear in their total length.

    Each sequence has a window size: the minimum number of consecutive matching words to report.
    A state represents the n-grams that share the same end positions, the longest of which has
    ``depth`` words. Its suffix link points to the state of their next shorter suffix.
    """

    def __init__(
        self, sequences: Sequence[Sequence[bytes]], window_sizes: Sequence[int]
    ):
        self._moves: list[dict[bytes, int]] = [{}]
        self._link = [_NO_STATE]
        self._depth = [0]
        for words in sequences:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)
        self._mark_windows(sequences, window_sizes)

    def find(self, words: Iterable[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Return the merged (start, end) spans of matching windows and the indices of the matched sequences."""
        spans, seen = [], set()
        for end, state, length in self._long_matches(words):
            windows = list(self._windows_within(state, length))
            seen.update(windows)
            start = end - max(size for _, size in windows)
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, end))
        return spans, {
            seq_index
            for state, size in seen
            for seq_index in self._windows[state][size]
        }

    def _long_matches(self, words: Iterable[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield (end, state, length) for the longest match ending at each word, if it ends in a full window."""
        transitions = self._moves
        link = self._link
        depth = self._depth
        min_window = self._shortest_window
        state = length = 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = link[state]
                length = depth[state]
            if state := transitions[state].get(word, _ROOT):
                length += 1
                if length >= min_window[state]:
                    yield end, state, length

    def _windows_within(self, state: int, length: int) -> Iterator[tuple[int, int]]:
        """Yield (state, window size) for every window that is a suffix of the match."""
        while state := self._nearest_marked[state]:
            yield from (
                (state, size) for size in self._windows[state] if size <= length
            )
            state = self._link[state]

    def _extend(self, last: int, word: bytes) -> int:
        if word in self._moves[last]:
            return self._split(last, word)
        new_state = self._add_state({}, _ROOT, self._depth[last] + 1)
        while last != _NO_STATE and word not in self._moves[last]:
            self._moves[last][word] = new_state
            last = self._link[last]
        if last != _NO_STATE:
            self._link[new_state] = self._split(last, word)
        return new_state

    def _split(self, state: int, word: bytes) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus ``word``, cloning one if needed."""
        target = self._moves[state][word]
        if self._depth[target] == self._depth[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._link[target], self._depth[state] + 1
        )
        self._link[target] = clone
        while state != _NO_STATE and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(self, transitions: dict[bytes, int], link: int, depth: int) -> int:
        self._moves.append(transitions)
        self._link.append(link)
        self._depth.append(depth)
        return len(self._depth) - 1

    def _mark_windows(
        self, sequences: Sequence[Sequence[bytes]], window_sizes: Sequence[int]
    ) -> None:
        self._windows: dict[int, dict[int, list[int]]] = defaultdict(dict)
        for seq_index, (words, window_size) in enumerate(zip(sequences, window_sizes)):
            state = _ROOT
            for end, word in enumerate(words, 1):
                state = self._moves[state][word]
                while self._depth[self._link[state]] >= window_size:
                    state = self._link[state]
                if end >= window_size:
                    self._windows[state].setdefault(window_size, []).append(seq_index)

        self._nearest_marked = [_ROOT] * len(self._depth)
        self._shortest_window = [sys.maxsize] * len(self._depth)
        for state in sorted(range(1, len(self._depth)), key=self._depth.__getitem__):
            suffix_link = self._link[state]
            state_windows = self._windows.get(state, ())
            self._nearest_marked[state] = (
                state if state_windows else self._nearest_marked[suffix_link]
            )
            self._shortest_window[state] = min(
                [self._shortest_window[suffix_link], *state_windows]
            )
