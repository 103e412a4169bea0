"""Find the best master name for each unmatched name, tile by tile, without materializing the cross join.

Below a score of about 90, a name needs hundreds of blocking keys to separate matches from non-matches, which is too
many to shuffle. Instead, Spark hash-partitions the query names (``seekers``) and the master names into strips. Each
task processes one tile (one strip from each side): it looks up the blocking keys from ``name_keys``, scores the
candidate pairs, and returns one row per name. Memory per task does not grow with the input size.

Blocking is ineffective for groups of names that share a frequent word, and at low thresholds. For those pairs only,
the task counts shared bigrams using bitmaps with one bit per master name, and scores the pairs whose count is high
enough to be the best match.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.subsequence import (
    aligned_partial_ratio,
    batch_ratio,
    packed_ratios,
)
from closebook.operators.name_keys import BlockingKeySearch, quantize_thresholds, runs
from closebook.operators.name_offers import select_best_candidates
from closebook.operators.name_score import (
    PARTIAL_WEIGHT,
    LONG_PARTIAL_WEIGHT,
    LONG_PARTIAL_LENGTH_RATIO,
    TOKEN_REORDER_WEIGHT,
    SCORE_DECIMALS,
    PARTIAL_LENGTH_RATIO,
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# These limits bound each task's runtime and memory. They do not affect the result.
SEEKERS_PER_TILE = 80_000
MASTERS_PER_TILE = 300_000
PAIRS_AT_ONCE = 300_000
# If a name has more than MANY_CANDIDATES in a tile, score the top GUESSES first, then recount at the raised threshold.
MANY_CANDIDATES = 1000
GUESSES = 32

_MIN_STRIP_SIZE = 2000
_BIGRAM_BINS = 2048
_COUNTER_BYTES = 1 << 15
_CHARACTERS_PER_BATCH = 1 << 16
_SCORE_EPSILON = 10**-SCORE_DECIMALS


def find_best_pairs(
    seekers: DataFrame, masters: DataFrame, seeker_count: int, master_count: int
) -> DataFrame:
    """Pair each query name in ``seekers`` (name, floor) with a name in ``masters`` (name, first_id, last_id).

    The result is the best match if it reaches the ``floor`` threshold, unless that match is left to
    ``find_shared_word_candidates``. Otherwise it is the best candidate that was scored, if any. The output
    has the columns that ``scored`` expects.
    """
    seeker_strips, master_strips = compute_strip_counts(
        seeker_count, master_count, seekers.sparkSession.sparkContext.defaultParallelism
    )

    def partition_by_tile(
        rows: DataFrame, strips: int, other_strips: int, tile_expr: str
    ) -> DataFrame:
        own_expr = f"pmod(xxhash64(name), {strips}) AS own"
        other_expr = f"explode(sequence(0, {other_strips - 1})) AS other"
        tiled_df = rows.selectExpr("*", own_expr, other_expr).selectExpr(
            *rows.columns, f"int({tile_expr}) AS tile"
        )
        return tiled_df.repartitionById(seeker_strips * master_strips, "tile")

    left_df = partition_by_tile(
        seekers.select("name", "floor"),
        seeker_strips,
        master_strips,
        f"own * {master_strips} + other",
    )
    right_df = partition_by_tile(
        masters.select("name", "first_id", "last_id"),
        master_strips,
        seeker_strips,
        f"other * {master_strips} + own",
    )
    tiles = left_df.groupBy("tile").cogroup(
        right_df.toDF("match", "first_id", "match_id", "tile").groupBy("tile")
    )
    id_type = masters.schema["first_id"].dataType.simpleString()
    candidate_schema = f"match string, first_id {id_type}, match_id {id_type}, name string, score double"
    return select_best_candidates(
        tiles.applyInArrow(_search_tile, candidate_schema), 0
    ).selectExpr(
        "name AS left_name",
        "match AS right_name",
        "first_id AS right_first_id",
        "match_id AS right_last_id",
    )


def compute_strip_counts(
    seeker_count: int, master_count: int, cores: int
) -> tuple[int, int]:
    """Return the numbers of query and master strips needed to limit the tile size and use all cores."""
    # A tile's cost is roughly the sum of its dimensions, so square tiles use all cores with the least total work.
    strip_size = max(math.sqrt(seeker_count * master_count / cores), _MIN_STRIP_SIZE)
    seeker_strips = max(
        math.ceil(seeker_count / SEEKERS_PER_TILE),
        min(round(seeker_count / strip_size), cores),
    )
    master_strips = max(
        math.ceil(master_count / MASTERS_PER_TILE),
        min(cores // seeker_strips, master_count // _MIN_STRIP_SIZE),
    )
    return seeker_strips, master_strips


def score_upper_bounds(
    pairs: np.ndarray, letters: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return score upper bounds for names sharing at most ``pairs`` bigrams and ``letters`` letters, counting repeats.

    ``left`` and ``right`` each hold the name length and the span (the length after deduplicating words). Each
    character outside the common subsequence breaks at most one of that subsequence's bigrams, which bounds its
    length. The bound excludes the score for a word shared by names of dissimilar length, which
    ``find_shared_word_candidates`` handles.
    """

    def full_ratio_bound(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (
            200
            * np.minimum(
                np.minimum(letters, np.minimum(a, b)), (pairs + a + b - 1) // 3
            )
            / (a + b)
        )

    def overlap_ratio_bound(
        max_common: np.ndarray, shorter: np.ndarray, extra_chars: int = 0
    ) -> np.ndarray:
        common = np.clip(max_common, 0, np.minimum(letters, shorter))
        return 200 * common / (common + extra_chars + shorter)

    def partial_ratio_bound(shorter: np.ndarray) -> np.ndarray:
        # A truncated window starts or ends with the longer text, so the boundary counts as a common character.
        edge_bounds = (
            overlap_ratio_bound(
                (pairs + shorter + extra_chars) // 2, shorter, extra_chars
            )
            for extra_chars in (0, 1)
        )
        interior_bound = (
            100
            * np.minimum(np.minimum(letters, shorter), (pairs + 2 * shorter + 1) // 3)
            / shorter
        )
        return np.maximum(interior_bound, np.maximum(*edge_bounds))

    length = np.minimum(left[0], right[0])
    span = np.minimum(left[1], right[1])
    length_ratio = np.maximum(left[0], right[0]) / length
    token_bound = TOKEN_REORDER_WEIGHT * np.maximum(
        full_ratio_bound(left[1], right[1]), overlap_ratio_bound(pairs - 1, span)
    )
    window_bound = np.maximum(
        partial_ratio_bound(length), TOKEN_REORDER_WEIGHT * partial_ratio_bound(span)
    )
    long_partial_bound = LONG_PARTIAL_WEIGHT * np.maximum(
        window_bound, 100 * TOKEN_REORDER_WEIGHT * (pairs > 1)
    )
    partial_bound = np.where(
        length_ratio <= LONG_PARTIAL_LENGTH_RATIO,
        PARTIAL_WEIGHT * window_bound,
        long_partial_bound,
    )
    return np.maximum(
        full_ratio_bound(left[0], right[0]),
        np.where(length_ratio < PARTIAL_LENGTH_RATIO, token_bound, partial_bound),
    )


class _NameArrays:
    """A tile's names as arrays in three forms: original, sorted words, and sorted deduplicated words."""

    def __init__(self, names: list[str]):
        sorted_forms = [" ".join(sorted(name.split(" "))) for name in names]
        deduped_forms = [
            " ".join(dict.fromkeys(name.split(" "))) if " " in name else name
            for name in sorted_forms
        ]
        self.forms = forms = np.array([names, sorted_forms, deduped_forms], object)
        self.is_new = forms != np.roll(forms, 1, axis=0)
        self.characters = np.frombuffer(
            f" {' '.join(forms.flat)} ".encode("ascii"), np.uint8
        )
        self.lengths = np.fromiter(map(len, forms.flat), np.int64).reshape(forms.shape)
        self.starts = np.cumsum(self.lengths + 1).reshape(forms.shape) - self.lengths
        self.shapes = self.lengths[::2]

        # Set one bit for each of a letter's first four occurrences, including the name's trailing space.
        name_indices = np.repeat(
            np.arange(len(names), dtype=np.int32), self.lengths[0] + 1
        )
        letter_counts = np.zeros(
            (len(names), 32), np.min_scalar_type(self.lengths.max() + 1)
        )
        np.add.at(
            letter_counts.ravel(),
            name_indices << 5 | self.characters[1 : len(name_indices) + 1] & 31,
            letter_counts.dtype.type(1),
        )
        bits = [
            np.packbits(letter_counts > occurrence).view(np.uint32).astype(np.uint64)
            for occurrence in range(4)
        ]
        self.letter_bits = bits[0] << 32 | bits[1], bits[2] << 32 | bits[3]
        self.further_letters = (
            self.lengths[0] + 1 - sum(map(np.bitwise_count, self.letter_bits))
        )

        word_lists = pc.split_pattern(deduped_forms, " ")
        word_ids = (
            word_lists.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        keys = pc.list_parent_indices(word_lists).to_numpy() << 32 | word_ids
        self.words = np.sort(keys)
        self.word_lengths = pc.binary_length(word_lists.flatten()).to_numpy()[
            np.argsort(keys)
        ]
        self.first_word = word_lists.offsets.to_numpy()
        self.word_bits = np.bitwise_or.reduceat(
            1 << word_ids % 64, self.first_word[:-1]
        )

    def texts(self) -> np.ndarray:
        """Return each name's distinct forms in the layout that ``BlockingKeySearch`` expects."""
        forms, name_indices = np.nonzero(self.is_new | [[True], [False], [False]])
        return np.array(
            [
                name_indices,
                self.lengths[0, name_indices],
                self.lengths[forms, name_indices],
                self.starts[forms, name_indices],
            ]
        )

    def pair_bins(self, name_indices: np.ndarray) -> np.ndarray:
        """Return a bin for each bigram occurrence, grouped by name and including boundary bigrams.

        Bin collisions can only overestimate the number of shared bigrams.
        """
        counts = self.lengths[0, name_indices] + 1
        positions = runs(self.starts[0, name_indices] - 1, counts)
        codes = (
            self.characters[positions].astype(np.int16) << 7
            | self.characters[1:][positions]
        )
        bigrams = np.sort(np.repeat(np.arange(len(name_indices)) << 18, counts) | codes)
        repeats = np.flatnonzero(bigrams[1:] == bigrams[:-1]) + 1
        bigrams[repeats] |= (
            np.minimum(repeats - np.searchsorted(bigrams, bigrams[repeats]), 15) << 14
        )
        bigrams &= (1 << 18) - 1
        return (np.cumsum(np.bincount(bigrams) > 0) % _BIGRAM_BINS).astype(np.int16)[
            bigrams
        ]

    def promising(self, pairs: np.ndarray, floors: np.ndarray) -> np.ndarray:
        """Return the pairs that share enough letters to reach their score threshold."""
        letters, (a, b), spans = (
            self._shared_letters(pairs),
            self.lengths[0].take(pairs),
            self.lengths[2].take(pairs),
        )
        is_partial = np.maximum(a, b) >= PARTIAL_LENGTH_RATIO * np.minimum(a, b)
        can_match_subset = is_partial | (
            np.bitwise_and(*self.word_bits.take(pairs)) != 0
        )
        compared_length = np.where(
            can_match_subset, letters + np.minimum(*spans), np.add(*spans)
        )
        weighted_length = np.minimum(
            a + b,
            compared_length
            / np.where(is_partial, PARTIAL_WEIGHT, TOKEN_REORDER_WEIGHT),
        )
        return pairs.compress(200 * letters >= floors * weighted_length, axis=1)

    def ratios(self, form: int, pairs: np.ndarray, partial: bool) -> np.ndarray:
        """Compute the full or partial ratio for ``pairs``, an array of name indices with axes (side, pair)."""
        lengths = self.lengths[form]
        starts = self.starts[form]
        ratios = np.zeros(pairs.shape[1])
        if not partial:
            unique_left, pattern_indices = np.unique(pairs[0], return_inverse=True)
            patterns = starts[unique_left], lengths[unique_left]
            return packed_ratios(
                self.characters,
                patterns,
                pattern_indices,
                starts[pairs[1]],
                lengths[pairs[1]],
            )
        pairs = np.where(lengths[pairs[0]] <= lengths[pairs[1]], pairs, pairs[::-1])
        shorter, longer = lengths.take(pairs)
        # Batch longer texts by approximate length. Equal-length pairs slide both ways, so batch them separately.
        shapes = shorter << 8 | np.where(shorter == longer, 0, np.frexp(longer)[1])
        order = np.argsort(shapes << 24 | longer)
        batches = np.cumsum(longer[order]) // _CHARACTERS_PER_BATCH
        for rows in filter(
            len,
            np.split(
                order, np.flatnonzero(np.diff(shapes[order]) | np.diff(batches)) + 1
            ),
        ):
            positions = (
                starts[side] + np.arange(lengths[side].max())[:, None]
                for side in pairs[:, rows]
            )
            a, b = (self.characters.take(side, mode="clip") for side in positions)
            reverse_ratios = (
                aligned_partial_ratio(b, a, shorter[rows]) if len(a) == len(b) else 0
            )
            ratios[rows] = np.maximum(
                aligned_partial_ratio(a, b, longer[rows]), reverse_ratios
            )
        return ratios

    def scores(self, pairs: np.ndarray, floors: np.ndarray) -> np.ndarray:
        """Score pairs as ``name_score`` does. Scores below their threshold may be underestimated."""
        lengths = self.lengths[0].take(pairs)
        spans = self.lengths[2].take(pairs)
        length_ratio = np.maximum(*lengths) / np.minimum(*lengths)
        similar_length = length_ratio < PARTIAL_LENGTH_RATIO
        weights = np.select(
            [similar_length, length_ratio <= LONG_PARTIAL_LENGTH_RATIO],
            [1, PARTIAL_WEIGHT],
            LONG_PARTIAL_WEIGHT,
        )
        letters = self._shared_letters(pairs)
        shared_length = self._shared_length(pairs)
        scores = (
            TOKEN_REORDER_WEIGHT
            * weights
            * np.where(
                similar_length,
                200 * shared_length / (shared_length + spans.min(axis=0)),
                100 * (shared_length > 0),
            )
        )

        def update_scores(
            form: int, mask: np.ndarray, weight: np.ndarray, partial: bool
        ) -> None:
            a, b = self.lengths[form].take(pairs)
            upper_bounds = (
                weight
                * 200
                * letters
                / (letters + np.minimum(a, b) if partial else a + b)
            )
            if partial:
                # Partial ratios are expensive, and no window has a longer common subsequence than the full text.
                rows = np.flatnonzero(mask & (upper_bounds >= floors))
                lcs_lengths = (
                    self.ratios(form, pairs[:, rows], False) * (a + b)[rows] / 200
                )
                upper_bounds[rows] = (
                    weight[rows]
                    * 200
                    * lcs_lengths
                    / (lcs_lengths + np.minimum(a, b)[rows])
                )
            rows = np.flatnonzero(mask & (upper_bounds >= floors))
            scores[rows] = np.maximum(
                scores[rows], weight[rows] * self.ratios(form, pairs[:, rows], partial)
            )

        update_scores(0, letters > 0, np.ones(len(scores)), False)
        update_scores(0, ~similar_length, weights, True)
        for form in (1, 2):
            is_new = self.is_new[form].take(pairs).any(axis=0)
            update_scores(
                form,
                is_new & similar_length & ((shared_length == 0) | (form == 1)),
                TOKEN_REORDER_WEIGHT * weights,
                False,
            )
            update_scores(
                form,
                is_new & ~similar_length & (shared_length == 0),
                TOKEN_REORDER_WEIGHT * weights,
                True,
            )
        rows = np.flatnonzero(
            similar_length
            & (shared_length > 0)
            & (TOKEN_REORDER_WEIGHT * 200 * letters / spans.sum(axis=0) >= floors)
        )
        reordered = (
            pa.array(map(self._shared_first, *sides[:, rows]), pa.string())
            for sides in (pairs, pairs[::-1])
        )
        scores[rows] = np.maximum(
            scores[rows], TOKEN_REORDER_WEIGHT * batch_ratio(*reordered).to_numpy()
        )
        return scores

    def _shared_letters(self, pairs: np.ndarray) -> np.ndarray:
        """Return an upper bound on the number of letters each pair shares, counting repeats."""
        shared_bit_counts = sum(
            np.bitwise_count(np.bitwise_and(*bits.take(pairs)))
            for bits in self.letter_bits
        )
        return shared_bit_counts + np.minimum(*self.further_letters.take(pairs)) - 1

    def _shared_length(self, pairs: np.ndarray) -> np.ndarray:
        """Return the length of each pair's shared words when joined with spaces."""
        counts = np.diff(self.first_word)[pairs[0]] * (
            np.bitwise_and(*self.word_bits[pairs]) != 0
        )
        rows = np.repeat(np.arange(len(counts)), counts)
        word_indices = (
            np.arange(len(rows))
            + (self.first_word[pairs[0]] - np.cumsum(counts) + counts)[rows]
        )
        lookup_keys = self.words[word_indices] + (pairs[1, rows] - pairs[0, rows] << 32)
        is_shared = (
            self.words.take(np.searchsorted(self.words, lookup_keys), mode="clip")
            == lookup_keys
        )
        return np.maximum(
            np.bincount(
                rows, is_shared * (self.word_lengths[word_indices] + 1), len(counts)
            )
            - 1,
            0,
        )

    def _shared_first(self, number: int, other_number: int) -> str:
        words = set(self.forms[2, number].split(" "))
        other_words = set(self.forms[2, other_number].split(" "))
        return " ".join(sorted(words & other_words) + sorted(words - other_words))


def _search_tile(seekers: pa.Table, masters: pa.Table) -> pa.Table:
    """Return the best candidate found among a tile's master names for each of its query names."""
    seeker_count = len(seekers)
    masters = masters.drop_columns("tile").combine_chunks().sort_by("first_id")
    best_scores = np.zeros(seeker_count)
    best_indices = np.zeros(seeker_count, np.int64)
    if seeker_count and len(masters):
        names = _NameArrays([*seekers["name"].to_numpy(), *masters["match"].to_numpy()])
        floors = seekers["floor"].to_numpy() - _SCORE_EPSILON
        for pairs in _iter_candidates(names, floors):
            left, right = pairs
            scores = (
                np.floor(names.scores(pairs, floors[left]) * 10**SCORE_DECIMALS + 0.5)
                / 10**SCORE_DECIMALS
            )
            best_indices[left[scores > best_scores[left]]] = len(masters)
            np.maximum.at(best_scores, left, scores)
            np.minimum.at(
                best_indices,
                left,
                np.where(
                    scores == best_scores[left], right - seeker_count, len(masters)
                ),
            )
            np.maximum(floors, best_scores - _SCORE_EPSILON, out=floors)
    rows = np.flatnonzero(best_scores)
    candidates = masters.take(best_indices[rows]).append_column(
        "name", seekers["name"].take(rows)
    )
    return candidates.append_column("score", pa.array(best_scores[rows]))


def _iter_candidates(names: _NameArrays, floors: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of candidate pairs that could reach the query name's threshold.

    Each batch holds name indices with axes (side, pair). The caller may raise ``floors`` between batches.
    """

    def filter_and_deduplicate(found: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        filtered = (
            names.promising(pairs, floors[pairs[0]])
            for pairs in _rebatch(found, PAIRS_AT_ONCE // 8)
        )
        for left, right in _rebatch(filtered, PAIRS_AT_ONCE):
            pair_keys = np.sort(left << 32 | right)
            yield np.array(
                np.divmod(pair_keys[np.diff(pair_keys, prepend=-1) != 0], 1 << 32)
            )

    seeker_count = len(floors)
    key_search = BlockingKeySearch(names.characters, names.texts(), floors)
    word_keys = np.split(
        (names.words << 32 | names.words >> 32).astype(np.uint64),
        [names.first_word[seeker_count]],
    )
    yield from filter_and_deduplicate(
        chain(key_search.sharing(*word_keys, founding=True), key_search.by_characters())
    )

    lengths, (min_length, max_length) = (
        names.lengths[0, seeker_count:],
        key_search.unkeyed,
    )
    is_unkeyed = np.append(
        min_length <= max_length,
        (lengths >= min_length.min()) & (lengths <= max_length.max()),
    )
    any_length = np.broadcast_to([[0], [lengths.max()]], (2, seeker_count))
    for mask, length_range in (
        *((block_mask, any_length) for block_mask in key_search.crowds()),
        (is_unkeyed, key_search.unkeyed),
    ):
        seekers = np.flatnonzero(mask[:seeker_count])
        masters = seeker_count + np.flatnonzero(mask[seeker_count:])
        if len(seekers) and len(masters):
            for candidates in _counted(names, floors, seekers, masters, length_range):
                yield from filter_and_deduplicate(candidates)


def _rebatch(found: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Combine arrays of pairs into batches of at least ``size`` pairs. The last batch may be smaller."""
    batch, pair_count = [], 0
    for pairs in found:
        batch.append(pairs)
        pair_count += pairs.shape[1]
        if pair_count >= size:
            yield np.hstack(batch)
            batch, pair_count = [], 0
    if pair_count:
        yield np.hstack(batch)


def _counted(
    names: _NameArrays,
    floors: np.ndarray,
    seekers: np.ndarray,
    masters: np.ndarray,
    between: np.ndarray,
) -> Iterator[Iterator[np.ndarray]]:
    """Pair each query name with the master names in its length range (``between``) that share enough bigrams.

    Yields two passes. The second uses the updated thresholds to revisit the query names that the first limited
    to their top candidates.
    """
    sorted_masters = masters[np.lexsort(names.shapes[::-1, masters])]
    group_starts = np.flatnonzero(
        np.diff(names.shapes[:, sorted_masters], prepend=0).any(axis=0)
    )
    shapes = names.shapes[:, sorted_masters[group_starts]]
    group_sizes = np.diff(group_starts, append=len(sorted_masters))
    bin_counts = names.lengths[0, seekers] + 1
    bin_offsets = np.zeros(len(floors), np.int64)
    bin_offsets[seekers] = np.cumsum(bin_counts) - bin_counts
    seeker_bins, master_bins = np.split(
        names.pair_bins(np.append(seekers, sorted_masters)), [bin_counts.sum()]
    )
    # Build a bitmap for each bin, with one bit per master name.
    bitmaps = np.zeros((_BIGRAM_BINS, math.ceil(len(sorted_masters) / 8)), np.uint8)
    positions = np.arange(len(sorted_masters), dtype=np.int32).repeat(
        names.lengths[0, sorted_masters] + 1
    )
    np.bitwise_or.at(
        bitmaps,
        (master_bins, positions >> 3),
        (128 >> (positions & 7)).astype(np.uint8),
    )
    deferred = []

    @lru_cache(1)
    def bounds_by_bigram_count(length: int, span: int) -> np.ndarray:
        return score_upper_bounds(
            np.arange(length + 2)[:, None], length, (length, span), shapes
        )

    def filter_by_bigram_count(
        group: np.ndarray, length: int, min_bigrams: np.ndarray, can_defer: bool
    ) -> Iterator[np.ndarray]:
        if not len(
            feasible := np.flatnonzero(min_bigrams <= np.minimum(length, shapes[0]) + 1)
        ):
            return
        begin = group_starts[feasible[0]] // 8
        end = math.ceil((group_starts + group_sizes)[feasible[-1]] / 8)
        # Initialize each bit-sliced counter so that its top bit is set once it reaches the required bigram count.
        top_bit = (length + 2).bit_length()
        digits = (
            ((1 << top_bit) - min_bigrams >> digit & 1).astype(bool)
            for digit in range(top_bit + 1)
        )
        initial_digits = [
            np.packbits(digit.repeat(group_sizes))[None, begin:end] for digit in digits
        ]
        batch_size = max(_COUNTER_BYTES // (end - begin), 1)
        for batch in np.split(group, range(batch_size, len(group), batch_size)):
            bins = seeker_bins[bin_offsets[batch] + np.arange(length + 1)[:, None]]
            counters = [
                np.broadcast_to(digit, (len(batch), end - begin))
                for digit in initial_digits
            ]
            *excess_digits, candidate_bitmap = _add_bits(
                counters, list(bitmaps[bins, begin:end])
            )
            nonzero_bytes = np.flatnonzero(candidate_bitmap != 0)
            bits = np.flatnonzero(
                np.unpackbits(candidate_bitmap.take(nonzero_bytes)).view(bool)
            )
            rows, master_offsets = np.divmod(
                nonzero_bytes[bits >> 3] << 3 | bits & 7, 8 * (end - begin)
            )
            keep_mask = np.ones(len(rows), bool)
            counts = np.bincount(rows)
            for row in np.flatnonzero(can_defer & (counts > MANY_CANDIDATES)):
                deferred.append(batch[row])
                candidates = np.flatnonzero(rows == row)
                order = np.lexsort(
                    [
                        np.unpackbits(digit[row])[master_offsets[candidates]]
                        for digit in excess_digits
                    ]
                )
                keep_mask[candidates[order[:-GUESSES]]] = False
            yield np.array(
                [
                    batch[rows[keep_mask]],
                    sorted_masters[8 * begin + master_offsets[keep_mask]],
                ]
            )

    def run_pass(pending: np.ndarray, can_defer: bool) -> Iterator[np.ndarray]:
        group_keys = zip(
            *names.shapes[:, pending].tolist(),
            quantize_thresholds(floors[pending]).tolist(),
            *between[:, pending].tolist(),
        )
        for (length, span, threshold, min_length, max_length), group in groupby(
            sorted(zip(group_keys, pending)), lambda row: row[0]
        ):
            min_bigrams = (bounds_by_bigram_count(length, span) < threshold).sum(axis=0)
            min_bigrams[(shapes[0] < min_length) | (shapes[0] > max_length)] = (
                length + 2
            )
            yield from filter_by_bigram_count(
                np.array([seeker for _, seeker in group]),
                length,
                min_bigrams,
                can_defer,
            )

    yield run_pass(seekers, True)
    yield run_pass(np.array(deferred, np.int64), False)


def _add_bits(digits: list[np.ndarray], rows: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Add the bitmaps in ``rows`` to bit-sliced counters, passed and yielded least significant digit first."""
    for digit in digits:
        carries = []
        for a, b in zip(rows[::2], rows[1::2]):
            partial_sum = a ^ b
            carries.append(a & b | partial_sum & digit)
            digit = digit ^ partial_sum
        if len(rows) % 2:
            carries.append(digit & rows[-1])
            digit = digit ^ rows[-1]
        rows = carries
        yield digit
