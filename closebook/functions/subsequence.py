"""Longest common subsequence (LCS) similarity for ASCII strings, which Spark has no built-in for.

Scoring is vectorised over each Arrow batch using the bit-parallel recurrence of Hyyrö (2004), with
one machine word per pair and one NumPy step per character position.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from closebook.functions import ColumnOrName

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WORD_BITS = 64
_ALPHABET_SIZE = 128


def lcs_ratio(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return 200 * LCS length / combined length, or 0 if either string is null or empty."""
    return F.arrow_udf(batch_ratio, DoubleType())(left, right)


def partial_ratio(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the best ``lcs_ratio`` of the shorter string against a same-length sliding window over the longer one.

    The window may extend past either end. Strings of equal length are compared in both directions.
    """
    return F.arrow_udf(batch_window_ratio, DoubleType())(left, right)


def batch_ratio(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute ``lcs_ratio`` for one Arrow batch."""
    chars, starts, lengths = _pack_strings(left, right)
    pairs = np.flatnonzero(lengths.min(axis=0))
    scores = np.zeros(len(left))
    patterns = starts[0, pairs], lengths[0, pairs]
    scores[pairs] = packed_ratios(
        chars, patterns, np.arange(len(pairs)), starts[1, pairs], lengths[1, pairs]
    )
    return pa.array(scores)


def batch_window_ratio(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute ``partial_ratio`` for one Arrow batch."""
    chars, starts, lengths = _pack_strings(left, right)
    scores = np.zeros(len(left))
    for shorter, longer in ((0, 1), (1, 0)):
        pairs = np.flatnonzero(
            (lengths[shorter] > 0) & (lengths[shorter] <= lengths[longer])
        )
        pattern_len = lengths[shorter, pairs]
        text_len = lengths[longer, pairs]
        window_counts = pattern_len + text_len - 1
        window_offsets = np.cumsum(window_counts) - window_counts
        pair_ids = np.repeat(np.arange(len(pairs)), window_counts)
        unclipped_end = np.arange(len(pair_ids)) - window_offsets[pair_ids] + 1
        begin = np.maximum(unclipped_end - pattern_len[pair_ids], 0)
        end = np.minimum(unclipped_end, text_len[pair_ids])
        patterns = starts[shorter, pairs], pattern_len
        window_scores = packed_ratios(
            chars,
            patterns,
            pair_ids,
            starts[longer, pairs][pair_ids] + begin,
            end - begin,
        )
        np.maximum.at(scores, pairs[pair_ids], window_scores)
    return pa.array(scores)


def aligned_partial_ratio(
    patterns: np.ndarray, texts: np.ndarray, text_lengths: np.ndarray
) -> np.ndarray:
    """Return each pattern's best LCS ratio against a window of its text, given (position, pair) character matrices.

    This layout lets each step read whole rows without lookups. ``text_lengths`` holds each text's unpadded length.
    """
    pattern_len = len(patterns)
    padded_len = len(texts)
    full_mask = (1 << len(patterns)) - 1
    match_masks = np.zeros(texts.shape, np.min_scalar_type(full_mask))
    for chars in patterns[::-1]:
        match_masks += match_masks + (texts == chars)
    remaining = np.maximum(text_lengths - np.arange(padded_len)[:, None], 0)
    match_masks[remaining == 0] = 0
    # One row per window start position, followed by one row per prefix of the first window.
    unmatched = np.full(
        (padded_len + pattern_len, texts.shape[1]), full_mask, match_masks.dtype
    )
    for step in range(pattern_len):
        state = unmatched[: padded_len - step]
        matches = state & match_masks[step:]
        np.bitwise_or(state + matches, state - matches, out=state)
        unmatched[padded_len + step] = state[0]
    lcs_lengths = np.bitwise_count(~unmatched & full_mask).astype(float)
    window_scores = (
        200
        * lcs_lengths[:padded_len]
        / (pattern_len + np.minimum(pattern_len, remaining))
    )
    prefix_scores = (
        200
        * lcs_lengths[padded_len:]
        / (pattern_len + 1 + np.arange(pattern_len)[:, None])
    )
    return np.maximum(window_scores.max(axis=0), prefix_scores.max(axis=0))


def _pack_strings(
    left: pa.Array, right: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack both columns into one character buffer and return it with starts and lengths indexed by (side, row)."""
    texts = pa.concat_arrays(
        [side.cast(pa.large_string()).fill_null("") for side in (left, right)]
    )
    _, offset_buffer, char_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1)
    chars = np.frombuffer(char_buffer, np.uint8)
    return (
        chars,
        offsets[:-1].reshape(2, len(left)),
        np.diff(offsets).reshape(2, len(left)),
    )


def _iter_positions(lengths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each character position with the indices of the rows that have a character there."""
    rows = np.arange(len(lengths))
    for position in range(lengths.max(initial=0)):
        rows = rows[lengths[rows] > position]
        yield position, rows


def packed_ratios(
    chars: np.ndarray,
    patterns: tuple[np.ndarray, np.ndarray],
    pattern_ids: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return the LCS ratio of each text (start, length) to the pattern (start, length) indexed by ``pattern_ids``."""
    pattern_starts, pattern_lengths = patterns
    lcs_lengths = np.zeros(len(pattern_ids))
    fits_word = pattern_lengths < _WORD_BITS
    # Patterns too long for a machine word use the same recurrence on arbitrary-precision Python integers.
    for selected, dtype in ((fits_word, np.uint64), (~fits_word, object)):
        texts = np.flatnonzero(selected[pattern_ids])
        texts = texts[
            np.argsort(
                lengths[texts].astype(np.min_scalar_type(lengths.max(initial=0))),
                kind="stable",
            )
        ]
        mask_index = (np.cumsum(selected) - 1)[pattern_ids[texts]]
        selected_starts = pattern_starts[selected]
        text_starts = starts[texts]

        match_masks = np.zeros((len(selected_starts), _ALPHABET_SIZE), dtype)
        for position, rows in _iter_positions(pattern_lengths[selected]):
            match_masks[rows, chars[selected_starts[rows] + position]] |= 1 << position

        full_mask = ((1 << pattern_lengths[selected].astype(dtype)) - 1)[mask_index]
        unmatched = full_mask.copy()
        rows = mask_index * _ALPHABET_SIZE
        # Texts are sorted by length, so those already finished at a given position form a prefix.
        finished_counts = np.searchsorted(
            lengths[texts], np.arange(lengths[texts].max(initial=0)), "right"
        )
        for position, first_active in enumerate(finished_counts.tolist()):
            state = unmatched[first_active:]
            matches = state & match_masks.take(
                rows[first_active:] + chars[position:].take(text_starts[first_active:])
            )
            np.bitwise_or(state + matches, state - matches, out=state)
        lcs_lengths[texts] = np.bitwise_count(~unmatched & full_mask)
    return 200 * lcs_lengths / (pattern_lengths[pattern_ids] + lengths)
