"""Detect and collapse periodic repetitions in text, such as those produced by looping generators and spam.

A run with period q and at least L words has L - q consecutive positions whose word recurs q words later. For
each q it is therefore enough to check every (L - q)th position, giving a harmonic grid of about n log n points.
Where the words match, two longest common extension queries on the text's grammar give the run's exact bounds.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.batches import map_arrow_slices
from closebook.llm.columns import to_utf8_bytes, with_struct_fields
from closebook.llm.recompression import BACKWARD, Grammar

Run = tuple[int, int, int]

_GRID_BATCH_SIZE = 1 << 17
_SLICE_BYTES = 1 << 20
_WORD_END = re.compile(rb"(?<=\S)(?=\s)")
_RESULT_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string"


@dataclass(frozen=True)
class RunThresholds:
    """Thresholds for a repetition to count as a run: at least ``min_words`` words and ``min_repeats`` periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError(
                f"A run holds its period at least twice, got min_repeats={self.min_repeats}"
            )

    def shortest(self, periods: np.ndarray) -> np.ndarray:
        """Return the minimum run length, in words, for each period."""
        return np.maximum(self.min_words, self.min_repeats * periods)


def find_runs(
    docs: DataFrame, text_col: str = "text", thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed_text`` to every document, in one scan and without a shuffle.

    Words are split on ASCII whitespace and compared exactly. A run is a span of words that meets ``thresholds``
    and cannot be extended in either direction at its smallest period. ``runs`` lists every run, including nested
    and overlapping ones, as (start, length, period), measured in words with a zero-based start and sorted by
    start and then period. ``collapsed_text`` omits every word after a run's first period, along with the
    whitespace before it.

    Null or blank texts have no words and are left unchanged. Long texts are searched without chunking, using
    memory proportional to their word count. Duplicate rows are processed independently, empty input returns no
    rows, and existing columns with the same names as the output columns are overwritten.
    """
    with_runs = with_struct_fields(docs, _detect_runs(text_col, thresholds))
    return with_runs.withColumn(
        "collapsed_text", F.coalesce("collapsed_text", text_col)
    )


def collapse_runs(
    docs: DataFrame, text_col: str = "text", thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Replace each document's text with the ``collapsed_text`` from ``find_runs``, without adding columns."""
    return docs.withColumn(
        text_col,
        F.coalesce(_detect_runs(text_col, thresholds)["collapsed_text"], text_col),
    )


def examine(
    texts: pa.Array, thresholds: RunThresholds
) -> list[tuple[int, list[Run], bytes | None]]:
    """Return the word count, runs and collapsed text (None if there are no runs) for each UTF-8 text."""
    symbols, text_offsets, word_counts = _encode_words(texts)
    grammar, min_period_by_span = Grammar(symbols), {}
    for positions, periods in _iter_grid_batches(text_offsets, word_counts, thresholds):
        is_match = symbols[positions] == symbols[positions + periods]
        positions = positions[is_match]
        periods = periods[is_match]
        starts = positions - grammar.extensions(
            positions - 1, positions + periods - 1, BACKWARD
        )
        lengths = (
            positions
            + periods
            + grammar.extensions(positions, positions + periods)
            - starts
        )
        batch_runs = np.column_stack([starts, lengths, periods])[
            lengths >= thresholds.shortest(periods)
        ]
        # Deduplicate: a run is detected at consecutive grid points, and again later at multiples of its period.
        for start, length, period in batch_runs[
            np.diff(batch_runs, axis=0, prepend=0).any(axis=1)
        ].tolist():
            min_period_by_span.setdefault((start, length), period)

    runs_by_text = [[] for _ in word_counts]
    for (start, length), period in sorted(
        min_period_by_span.items(), key=lambda run: (run[0][0], run[1])
    ):
        text_index = text_offsets.searchsorted(start, "right") - 1
        runs_by_text[text_index].append(
            (start - int(text_offsets[text_index]), length, period)
        )
    collapsed = (
        _remove_repeats(text.as_py(), runs) if runs else None
        for text, runs in zip(texts, runs_by_text)
    )
    return list(zip(word_counts.tolist(), runs_by_text, collapsed))


def _detect_runs(text_col: str, thresholds: RunThresholds) -> Column:
    return map_arrow_slices(
        lambda texts: examine(texts, thresholds),
        to_utf8_bytes(text_col),
        _RESULT_SCHEMA,
        _SLICE_BYTES,
    )


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one word id sequence with unique sentinels around each text, plus text offsets and word counts."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    word_counts = np.bincount(
        pc.list_parent_indices(tokens).filter(is_word), minlength=len(texts)
    )
    offsets = np.concatenate([[0], word_counts.cumsum()])
    symbols = np.insert(
        words.indices.to_numpy(),
        offsets,
        len(words.dictionary) + np.arange(len(offsets)),
    )
    return symbols, offsets[:-1] + np.arange(1, len(offsets)), word_counts


def _iter_grid_batches(
    text_offsets: np.ndarray, word_counts: np.ndarray, thresholds: RunThresholds
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (positions, periods) to check in bounded batches, ordered by text and then ascending period."""
    for text_indices, period_indices in _iter_index_batches(
        np.where(
            word_counts >= thresholds.min_words,
            word_counts // thresholds.min_repeats,
            0,
        )
    ):
        periods = period_indices + 1
        strides = thresholds.shortest(periods) - periods
        first_positions = text_offsets[text_indices] + strides - 1
        for grid_rows, grid_cols in _iter_index_batches(
            (word_counts[text_indices] - periods) // strides
        ):
            yield first_positions[grid_rows] + grid_cols * strides[grid_rows], periods[
                grid_rows
            ]


def _iter_index_batches(counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every index pair (i, j) with ``j < counts[i]``, in order and in bounded batches."""
    offsets = np.concatenate([[0], counts.cumsum()])
    for batch_start in range(0, offsets[-1], _GRID_BATCH_SIZE):
        batch_end = min(batch_start + _GRID_BATCH_SIZE, offsets[-1])
        start_group = offsets.searchsorted(batch_start, "right") - 1
        end_group = offsets.searchsorted(batch_end)
        group_indices = np.repeat(
            np.arange(start_group, end_group),
            np.diff(offsets[start_group : end_group + 1].clip(batch_start, batch_end)),
        )
        yield group_indices, np.arange(batch_start, batch_end) - offsets[group_indices]


def _remove_repeats(text: bytes, runs: list[Run]) -> bytes:
    """Remove the words that each run repeats after its first period."""
    tokens = _WORD_END.split(text)
    keep_mask = np.ones(len(tokens), bool)
    for start, length, period in runs:
        keep_mask[start + period : start + length] = False
    return b"".join(compress(tokens, keep_mask))
