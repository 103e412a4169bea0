"""Find a tile's candidate pairs by blocking key lookup instead of comparing all pairs.

High-scoring texts have a long common subsequence, so both yield its first few characters after skipping a few
others. A long subsequence can be read from either end, and one end needs at most half of the skips. Each skip-gram
is a key, and unrelated names rarely share a seven-character key, so the cost scales with names rather than pairs.

The caller must handle two kinds of pairs: those that share a hot key, and those that need too many skips.
"""

import math
import sys
from collections.abc import Iterator
from itertools import product

import numpy as np
from pyspark import cloudpickle

from closebook.operators.name_score import (
    PARTIAL_WEIGHT,
    LONG_PARTIAL_WEIGHT,
    LONG_PARTIAL_LENGTH_RATIO,
    PARTIAL_LENGTH_RATIO,
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# These limits control which pairs fall back to the caller. They never affect the result.
MAX_SKIPS = 5
MASTERS_PER_KEY = 200
# One extra skip-gram for a master name costs about as much as comparing it directly with this many query names.
SEEKERS_PER_WAY = 40

_KEY_LENGTH = 7
_MIN_HALF_LENGTH = 5
_KEYS_PER_BATCH = 1 << 17
_FAMILIES = 8
_VOTERS_PER_KEY = 16
_START, _END, _ANYWHERE = range(3)
_HASH_MULTIPLIERS = np.array(
    [pow(0x9E3779B1, position + 1, 1 << 32) for position in range(_KEY_LENGTH)],
    np.uint32,
)

# Packed integers with the key in the high 32 bits and the name index in the low 32 bits.
KeyEntries = np.ndarray
# (key start offsets in the character buffer, name indices, scan direction, number of skips).
KeyScanSpec = tuple[np.ndarray, np.ndarray, int, int]


def quantize_thresholds(thresholds: np.ndarray) -> np.ndarray:
    """Round thresholds down to just below a multiple of 0.5, so that many query names share the same value."""
    return np.floor(2 * (thresholds + 0.001)) / 2 - 0.001


def runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` for each start and count."""
    return np.arange(counts.sum()) + np.repeat(
        starts - np.cumsum(counts) + counts, counts
    )


class BlockingKeySearch:
    """Blocking key search over ``texts``, whose rows are (name index, name length, text length, ``characters`` offset).

    Query names come first, one per entry in ``thresholds``. For each query name, ``unkeyed`` holds the minimum and
    maximum length of the master names that need too many skips.
    """

    def __init__(
        self, characters: np.ndarray, texts: np.ndarray, thresholds: np.ndarray
    ):
        self._characters = characters
        self._own, self._other = query_texts, master_texts = (
            texts[:, texts[0] < len(thresholds)],
            texts[:, texts[0] >= len(thresholds)],
        )
        # A bitmask per name, with one bit per hot key group.
        self._families = np.zeros(texts[0].max() + 1, np.uint8)
        self._seeker_count = len(thresholds)
        levels, level_indices = np.unique(
            quantize_thresholds(thresholds)[query_texts[0]], return_inverse=True
        )
        _, rows, self._own_kind = np.unique(
            query_texts[1] << 36 | query_texts[2] << 8 | level_indices, True, True
        )
        _, columns, self._other_kind = np.unique(
            master_texts[1] << 32 | master_texts[2], True, True
        )
        rules = list(
            _generate_blocking_rules(
                levels[level_indices[rows], None],
                query_texts[1:3, rows, None],
                master_texts[1:3, None, columns],
            )
        )

        skip_limit = sum(
            _count_skip_grams(_KEY_LENGTH, n + 1) * SEEKERS_PER_WAY <= len(thresholds)
            for n in range(MAX_SKIPS)
        )
        exceeds_skip_limit = np.any(
            [total_skips > skip_limit for *_, total_skips in rules], axis=0
        )
        self.unkeyed = np.array([[len(characters)], [0]]).repeat(
            len(thresholds), axis=1
        )
        for bound, reducer in zip(self.unkeyed, (np.minimum, np.maximum)):
            reducer.at(
                bound,
                query_texts[0],
                reducer.reduce(
                    np.where(exceeds_skip_limit, master_texts[1, columns], bound[0]), 1
                )[self._own_kind],
            )

        # Maps (anchors, key length, master skips) to (max skips per kind of query, mask of applicable master kinds).
        self._lookups = {}
        for anchors, sizes, query_skips, master_skips, total_skips in rules:
            applies = (total_skips >= 0) & ~exceeds_skip_limit
            for size, skip_count in product(
                np.unique(sizes[applies]).tolist(), range(MAX_SKIPS + 1)
            ):
                eligible = (
                    applies
                    & (sizes == size)
                    & (np.minimum(master_skips, total_skips) >= skip_count)
                )
                if eligible.any():
                    max_query_skips, master_kinds = self._lookups.get(
                        (anchors, size, skip_count), (-1, False)
                    )
                    max_query_skips = np.maximum(
                        max_query_skips,
                        np.where(
                            eligible,
                            np.minimum(query_skips, total_skips - skip_count),
                            -1,
                        ).max(axis=1),
                    )
                    self._lookups[anchors, size, skip_count] = (
                        max_query_skips,
                        master_kinds | eligible.any(axis=0),
                    )

    @property
    def crowded(self) -> np.ndarray:
        """Boolean mask of the names that have matched on a hot key so far."""
        return self._families != 0

    def crowds(self) -> list[np.ndarray]:
        """Return group masks over the ``crowded`` names. Any two that matched on a hot key share at least one group."""

        def count_pairs(group_mask: np.ndarray) -> int:
            return (
                group_mask[: self._seeker_count].sum()
                * group_mask[self._seeker_count :].sum()
            )

        group_masks = [self._families & 1 << group != 0 for group in range(_FAMILIES)]
        return (
            group_masks
            if sum(map(count_pairs, group_masks)) < count_pairs(self.crowded)
            else [self.crowded]
        )

    def by_characters(self) -> Iterator[np.ndarray]:
        """Yield name indices, shaped (side, pair), of candidates for a full or partial match. May contain duplicates."""
        for ((query_anchor, master_anchor), size, skip_count), (
            max_query_skips,
            master_kinds,
        ) in self._lookups.items():
            query_specs = [
                _build_scan_spec(
                    self._own,
                    (max_query_skips >= n)[self._own_kind],
                    query_anchor,
                    size,
                    n,
                )
                for n in range(max_query_skips.max() + 1)
            ]
            master_specs = [
                _build_scan_spec(
                    self._other,
                    master_kinds[self._other_kind],
                    master_anchor,
                    size,
                    skip_count,
                )
            ]
            build_specs, probe_specs = sorted(
                (query_specs, master_specs),
                key=lambda specs: sum(
                    len(starts) * _count_skip_grams(size, n) for starts, *_, n in specs
                ),
            )
            build_entries = self._entries(build_specs, size, None)
            probe_entries = self._entries(
                probe_specs, size, _build_bloom_filter(build_entries)
            )
            build_entries = build_entries[
                _probe_bloom_filter(
                    (build_entries >> 32).astype(np.uint32),
                    _build_bloom_filter(probe_entries),
                )
            ]
            yield from self.sharing(
                *(
                    (build_entries, probe_entries)
                    if build_specs is query_specs
                    else (probe_entries, build_entries)
                )
            )

    def sharing(
        self, queries: KeyEntries, masters: KeyEntries, founding: bool = False
    ) -> Iterator[np.ndarray]:
        """Yield (query, master) pairs that share a key. Names that share a hot key are added to a group instead.

        ``founding`` keys, such as whole words, seed the groups. Other hot keys go to their names' most common group.
        """
        queries, masters = (
            side[np.diff(side, prepend=~side[:1]) != 0]
            for side in map(np.sort, (queries, masters))
        )
        query_keys, master_keys = (
            (side >> 32).astype(np.uint32) for side in (queries, masters)
        )
        match_starts, match_ends = (
            np.searchsorted(master_keys, query_keys, side) for side in ("left", "right")
        )
        queries, masters = (
            side.astype(np.uint32).astype(np.int64) for side in (queries, masters)
        )
        is_hot_key = match_ends - match_starts > MASTERS_PER_KEY
        hot_starts, first_indices, hot_key_indices = np.unique(
            match_starts[is_hot_key], True, True
        )
        sizes = match_ends[is_hot_key][first_indices] - hot_starts
        group_bits = (
            1
            << (_dealt(sizes) if founding else self._voted(masters, hot_starts, sizes))
        ).astype(np.uint8)
        np.bitwise_or.at(
            self._families, queries[is_hot_key], group_bits[hot_key_indices]
        )
        np.bitwise_or.at(
            self._families, masters[runs(hot_starts, sizes)], group_bits.repeat(sizes)
        )
        counts = np.where(is_hot_key, 0, match_ends - match_starts)
        for batch_rows in np.split(
            np.arange(len(queries)),
            np.flatnonzero(np.diff(np.cumsum(counts) // _KEYS_PER_BATCH)) + 1,
        ):
            yield np.array(
                [
                    queries[batch_rows].repeat(counts[batch_rows]),
                    masters[runs(match_starts[batch_rows], counts[batch_rows])],
                ]
            )

    def _voted(
        self, masters: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the most common group in a sample of each range of ``masters``. Affects performance, not results."""
        sampled_masters = masters[
            starts[:, None]
            + sizes[:, None] * np.arange(_VOTERS_PER_KEY) // _VOTERS_PER_KEY
        ]
        return (
            np.unpackbits(
                self._families[sampled_masters, None], axis=2, bitorder="little"
            )
            .sum(axis=1)
            .argmax(axis=1)
        )

    def _entries(
        self, scan_specs: list[KeyScanSpec], size: int, bloom_filter: np.ndarray | None
    ) -> KeyEntries:
        """Generate key entries that pass the optional Bloom filter, in batches so rejected keys don't accumulate."""
        batches = [np.zeros(0, np.uint64)]
        for starts, name_indices, step, skips in scan_specs:
            batch_size = _KEYS_PER_BATCH // max(_count_skip_grams(size, skips), size)
            for offset in range(0, len(starts), batch_size):
                positions = (
                    starts[offset : offset + batch_size]
                    + step * np.arange(size + skips)[:, None]
                )
                keys = _hash_skip_grams(self._characters.take(positions), skips).ravel()
                hits = (
                    np.arange(len(keys))
                    if bloom_filter is None
                    else _probe_bloom_filter(keys, bloom_filter)
                )
                hit_name_indices = name_indices[offset + hits % positions.shape[1]]
                batches.append(
                    keys[hits].astype(np.uint64) << 32
                    | hit_name_indices.astype(np.uint64)
                )
        return np.concatenate(batches)


def _dealt(sizes: np.ndarray) -> np.ndarray:
    """Assign hot keys to groups by bucket size: large buckets get their own group, and small ones share."""
    order = np.argsort(-sizes)
    groups = np.zeros(len(sizes), np.int64)
    groups[order] = _FAMILIES * (np.cumsum(sizes[order]) - sizes[order]) // sizes.sum()
    return groups


def _generate_blocking_rules(
    thresholds: np.ndarray, query_lengths: np.ndarray, master_lengths: np.ndarray
) -> Iterator[tuple]:
    """Yield rules that give any two texts meeting the threshold a common key. Lengths are (name length, text length).

    Each rule is (anchors, key length, max query skips, max master skips, max total skips).
    The last element is negative where the rule doesn't apply.
    """

    def ceil_length(length: np.ndarray) -> np.ndarray:
        return np.maximum(np.ceil(length), 1).astype(np.int64)

    def build_rule(
        applies: np.ndarray,
        anchors: tuple,
        size: np.ndarray,
        skips: tuple,
        total_skips: np.ndarray | None = None,
    ) -> tuple:
        feasible = applies & (np.minimum(*skips) >= 0)
        return (
            anchors,
            np.minimum(size, _KEY_LENGTH),
            *skips,
            np.where(feasible, sum(skips) if total_skips is None else total_skips, -1),
        )

    min_lcs = ceil_length(thresholds * (query_lengths[1] + master_lengths[1]) / 200)
    skips = (query_lengths[1] - min_lcs, master_lengths[1] - min_lcs)
    use_both_ends = min_lcs >= 2 * _MIN_HALF_LENGTH
    yield build_rule(~use_both_ends, (_START, _START), min_lcs, skips)
    yield build_rule(
        use_both_ends, (_START, _START), min_lcs // 2, skips, sum(skips) // 2
    )
    yield build_rule(
        use_both_ends, (_END, _END), min_lcs // 2, skips, (sum(skips) - 1) // 2
    )

    length_ratio = np.maximum(query_lengths[0], master_lengths[0]) / np.minimum(
        query_lengths[0], master_lengths[0]
    )
    shorter_length = np.minimum(query_lengths[1], master_lengths[1])
    min_partial_ratio = thresholds / np.where(
        length_ratio <= LONG_PARTIAL_LENGTH_RATIO, PARTIAL_WEIGHT, LONG_PARTIAL_WEIGHT
    )
    for lengths, order in ((query_lengths, 1), (master_lengths, -1)):
        use_partial = (length_ratio >= PARTIAL_LENGTH_RATIO) & (
            lengths[1] == shorter_length
        )
        min_lcs = ceil_length(min_partial_ratio * shorter_length / 100)
        yield build_rule(
            use_partial,
            (_START, _ANYWHERE)[::order],
            min_lcs,
            (shorter_length - min_lcs, shorter_length - min_lcs),
        )
        # A truncated window lies at one end of the longer text, and has no more gaps than a full window allows.
        for gaps, anchor in product(range(MAX_SKIPS // 2 + 1), (_START, _END)):
            min_lcs = ceil_length(
                min_partial_ratio * (shorter_length + gaps) / (200 - min_partial_ratio)
            )
            yield build_rule(
                use_partial & (min_lcs + gaps < shorter_length),
                (anchor, anchor),
                min_lcs,
                (shorter_length - min_lcs, gaps)[::order],
            )


def _build_scan_spec(
    texts: np.ndarray, is_selected: np.ndarray, anchor: int, size: int, skips: int
) -> KeyScanSpec:
    name_indices, _, lengths, starts = texts.compress(
        is_selected & (texts[2] >= size + skips), axis=1
    )
    if anchor == _ANYWHERE:
        counts = lengths - (size + skips) + 1
        return runs(starts, counts), name_indices.repeat(counts), 1, skips
    return (
        (starts, name_indices, 1, skips)
        if anchor == _START
        else (starts + lengths - 1, name_indices, -1, skips)
    )


def _count_skip_grams(size: int, skips: int) -> int:
    return math.comb(size - 1 + skips, skips)


def _hash_skip_grams(letters: np.ndarray, skips: int) -> np.ndarray:
    """Hash each skip-gram of ``letters``, shaped (position, text), that omits ``skips`` characters but keeps the last."""
    keys, size = np.zeros((1, letters.shape[1]), np.uint32), len(letters) - skips
    for position in range(size):
        # Skip-grams with fewer skips come first.
        skip_counts = range(skips + 1) if position < size - 1 else [skips]
        keys = np.concatenate(
            [
                keys[: _count_skip_grams(position + 1, n)]
                + letters[position + n] * _HASH_MULTIPLIERS[position]
                for n in skip_counts
            ]
        )
    return keys


def _build_bloom_filter(entries: KeyEntries) -> np.ndarray:
    """Build a Bloom filter. A key's high bits select a word, and ``_bloom_bit_masks`` gives the bits to set in it."""
    index_bits = max(len(entries).bit_length() - 1, 12)
    keys = np.sort((entries >> 32).astype(np.uint32))
    word_indices = (keys >> 32 - index_bits).astype(np.int32)
    bloom_filter = np.zeros(1 << index_bits, np.uint32)
    run_starts = np.flatnonzero(np.diff(word_indices, prepend=np.int32(-1)) != 0)
    bloom_filter[word_indices[run_starts]] = np.bitwise_or.reduceat(
        _bloom_bit_masks(keys), run_starts
    )
    return bloom_filter


def _bloom_bit_masks(keys: np.ndarray) -> np.ndarray:
    return 1 << (keys & 31) | 1 << (keys >> 5 & 31)


def _probe_bloom_filter(keys: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    bit_masks = _bloom_bit_masks(keys)
    return np.flatnonzero(
        bloom_filter.take(keys >> 33 - len(bloom_filter).bit_length(), mode="wrap")
        & bit_masks
        == bit_masks
    )
