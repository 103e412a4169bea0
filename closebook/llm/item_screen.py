"""Prefilter a large benchmark to the items that may appear in a set of texts, with no false negatives.

Each item's word n-grams are hashed at a stride small enough that every window contains a complete n-gram. A text
that has none of an item's n-grams cannot contain any of its windows.
"""

import zlib
from array import array
from collections.abc import Collection, Iterable, Iterator, Sequence

import numpy as np

NGRAM_WORDS = 7

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class NgramPrefilter:
    """An n-gram hash index, smaller than the items' text. Lookup cost per word barely grows with the item count."""

    def __init__(self, items: Iterable[tuple[Sequence[bytes], int]]):
        """Index items given as (words, window)."""
        hashes, widths, item_ids = hash_item_ngrams(items)
        order = hashes.argsort()
        self._runs = hashes[order]
        self._owners = item_ids[order]
        self._widths = set(np.unique(widths).tolist())

    def suspects(
        self, texts: Iterable[Iterable[Sequence[bytes]]]
    ) -> tuple[list[int], list[int]]:
        """Return the indices of the texts and of the items that share an n-gram. Texts are given as blocks of words."""
        matched_texts, matched_positions = set(), set()
        for text_id, text in enumerate(texts):
            for hashes in hash_text_ngrams(text, self._widths):
                positions = self._runs.searchsorted(hashes)
                hits = positions[self._runs.take(positions, mode="clip") == hashes]
                if len(hits):
                    matched_texts.add(text_id)
                    matched_positions.update(hits.tolist())
        postings = (
            self._owners[start : self._runs.searchsorted(self._runs[start], "right")]
            for start in matched_positions
        )
        return sorted(matched_texts), sorted(
            {item_id for item_ids in postings for item_id in item_ids.tolist()}
        )


def hash_item_ngrams(
    items: Iterable[tuple[Sequence[bytes], int]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, width and item index of each strided n-gram, for items given as (words, window)."""
    word_hashes = array("I")
    starts = array("I")
    widths = array("B")
    item_ids = array("I")
    for item_id, (words, window) in enumerate(items):
        width = min(window, NGRAM_WORDS)
        positions = (
            range(
                len(word_hashes),
                len(word_hashes) + len(words) - width + 1,
                window - width + 1,
            )
            if words
            else ()
        )
        starts.extend(positions)
        widths.extend([width] * len(positions))
        item_ids.extend([item_id] * len(positions))
        word_hashes.extend(map(zlib.crc32, words))
    word_hashes, starts, widths, item_ids = map(
        np.asarray, (word_hashes, starts, widths, item_ids)
    )
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(NGRAM_WORDS):
        in_ngram = widths > offset
        hashes[in_ngram] = (
            hashes[in_ngram] + word_hashes[starts[in_ngram] + offset]
        ) * _HASH_MULTIPLIER
    return hashes, widths, item_ids


def hash_text_ngrams(
    word_blocks: Iterable[Sequence[bytes]], widths: Collection[int]
) -> Iterator[np.ndarray]:
    """Yield the hashes of all n-grams of the given widths in a text supplied as blocks of words."""
    word_hashes = np.zeros(0, np.uint64)
    for block in word_blocks:
        word_hashes = np.concatenate(
            [
                word_hashes[1 - NGRAM_WORDS :],
                np.fromiter(map(zlib.crc32, block), np.uint64, len(block)),
            ]
        )
        hashes = np.zeros(len(word_hashes) + 1, np.uint64)
        for width in range(1, max(widths, default=0) + 1):
            hashes = (hashes[:-1] + word_hashes[width - 1 :]) * _HASH_MULTIPLIER
            if width in widths:
                yield hashes
