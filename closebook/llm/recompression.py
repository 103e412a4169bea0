"""A run-length grammar built by recompression (Jeż, 2015), with longest common extension queries (I, 2017).

Two steps alternate until one symbol remains. Block compression replaces each maximal block ``a^k`` with a new
symbol. Pair compression partitions the alphabet into left and right sets, and replaces each adjacent left-right
pair with a new symbol. Both steps are local, so equal substrings have the same derivation except for a few
symbols at their boundaries. Comparing them therefore takes a few steps per level, regardless of their length.
"""

from dataclasses import dataclass

import numpy as np

FORWARD, BACKWARD = 1, -1


@dataclass(frozen=True)
class Level:
    """One derivation level: ``symbols[bounds[p]:bounds[p + 1]]`` is the rule for symbol p of the next level."""

    symbols: np.ndarray
    parents: np.ndarray
    bounds: np.ndarray
    has_blocks: bool

    def entry(self, parents: np.ndarray, direction: int) -> np.ndarray:
        """Return the position of each parent's first child when traversing in ``direction``."""
        return (
            self.bounds[parents]
            if direction == FORWARD
            else self.bounds[parents + 1] - 1
        )

    def remaining(self, positions: np.ndarray, direction: int) -> np.ndarray:
        """Count the symbols from each position to the end of its rule in ``direction``, inclusive."""
        return (
            self.entry(self.parents[positions], -direction) - positions
        ) * direction + 1


class Grammar:
    """The grammar of an integer sequence, stored as its derivation levels.

    The first and last symbols must be unique in the sequence. Each pair compression is expected to remove a
    quarter of the symbols, so the total size of all levels is a small multiple of the sequence length.
    """

    def __init__(self, symbols: np.ndarray):
        rng = np.random.default_rng(0)
        self.levels: list[Level] = []
        while len(symbols) > 1:
            symbols = self._compress_pairs(self._compress_blocks(symbols), rng)

    def extensions(
        self, first: np.ndarray, second: np.ndarray, direction: int = FORWARD
    ) -> np.ndarray:
        """Return the exact length of the longest common extension for each pair of distinct positions."""
        positions, stack = np.stack([first, second]), []
        active_queries = np.arange(len(first))
        for level in self.levels:
            if not len(active_queries):
                break
            positions[:, active_queries], ascended = self._climb(
                level, positions[:, active_queries], direction
            )
            active_queries = active_queries[ascended]
            stack.append((level, active_queries))
        for level, active_queries in reversed(stack):
            positions[:, active_queries] = self._descend(
                level, positions[:, active_queries], direction
            )
        return (positions[0] - first) * direction

    @staticmethod
    def _climb(
        level: Level, positions: np.ndarray, direction: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Ascend one level for pairs that match up to a rule boundary, and stop the others at their mismatch."""
        parents = level.parents[positions]
        remaining = level.remaining(positions, direction)
        is_match = np.equal(*level.symbols[positions])
        at_boundary = (positions == level.entry(parents, direction)).all(axis=0)
        ascended = is_match & (at_boundary | np.equal(*remaining))
        mismatch = positions + direction * is_match * remaining.min(axis=0)
        return (
            np.where(ascended, parents + direction * ~at_boundary, mismatch),
            ascended,
        )

    @staticmethod
    def _descend(level: Level, parents: np.ndarray, direction: int) -> np.ndarray:
        """Return the positions of the first mismatching children for each pair of distinct parent symbols."""
        positions = level.entry(parents, direction)
        match_length = (
            level.remaining(positions, direction).min(axis=0) if level.has_blocks else 1
        )
        return (
            positions + direction * np.equal(*level.symbols[positions]) * match_length
        )

    def _compress_blocks(self, symbols: np.ndarray) -> np.ndarray:
        bounds = self._add_level(symbols, symbols[1:] == symbols[:-1], has_blocks=True)
        lengths = np.diff(bounds)
        return _assign_rule_symbols(
            symbols[bounds[:-1]], lengths, lengths > 1, symbols.max() + 1
        )

    def _compress_pairs(
        self, symbols: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        multiplier, shift = rng.integers(1 << 64, size=2, dtype=np.uint64)
        is_left = (symbols.astype(np.uint64) * multiplier + shift).view(np.int64) < 0
        bounds = self._add_level(symbols, is_left[:-1] & ~is_left[1:], has_blocks=False)
        return _assign_rule_symbols(
            symbols[bounds[:-1]],
            symbols[bounds[1:] - 1],
            np.diff(bounds) > 1,
            symbols.max() + 1,
        )

    def _add_level(
        self, symbols: np.ndarray, continues_rule: np.ndarray, has_blocks: bool
    ) -> np.ndarray:
        starts_rule = np.concatenate([[True], ~continues_rule, [True]])
        bounds = np.flatnonzero(starts_rule).astype(np.int32)
        self.levels.append(
            Level(
                symbols,
                np.cumsum(starts_rule[:-1], dtype=np.int32) - 1,
                bounds,
                has_blocks,
            )
        )
        return bounds


def _assign_rule_symbols(
    heads: np.ndarray, tails: np.ndarray, is_rule: np.ndarray, next_symbol: int
) -> np.ndarray:
    """Assign a new symbol to each distinct (head, tail) rule, updating ``heads`` in place and returning it."""
    rules = heads[is_rule].astype(np.int64) << 32 | tails[is_rule]
    heads[is_rule] = next_symbol + np.unique(rules, return_inverse=True)[1]
    return heads
