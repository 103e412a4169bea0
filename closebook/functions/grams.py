"""Encode character bigrams, trigrams and letter counts of ASCII strings as tokens and 128-bit masks.

Spark's higher-order functions can express the same logic, but they are interpreted per character
and are about 40 times slower than a single NumPy pass over an Arrow batch.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.functions import ColumnOrName

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CODE_POINT_LIMIT = 1 << 21


def ngram_set(
    text: ColumnOrName, ngram_size: ColumnOrName, vocabulary: Sequence[str]
) -> Column:
    """Return the distinct n-grams (size 2 or 3) as a struct of sorted ``tokens`` and a bitmask (low, high).

    Token IDs follow ``vocabulary``, which is ordered by ascending frequency. Out-of-vocabulary n-grams sort first.
    """
    vocab_bytes = np.frombuffer(
        "".join(ngram.ljust(3, "\0") for ngram in vocabulary).encode(), np.uint8
    )
    vocab_codes = vocab_bytes.reshape(-1, 3) @ [1 << 14, 1 << 7, 1]

    def encode_batch(texts: pa.Array, ngram_sizes: pa.Array) -> pa.Array:
        chars, row_ids, remaining = _characters(texts)
        sizes = ngram_sizes.to_numpy()[row_ids]
        codes = (
            chars << 14 | np.roll(chars, -1) << 7 | np.roll(chars, -2) * (sizes == 3)
        )
        code_to_token = np.arange(_CODE_POINT_LIMIT, dtype=np.int32)
        code_to_token[vocab_codes] = _CODE_POINT_LIMIT + np.arange(len(vocab_codes))
        packed_keys = np.sort(
            (row_ids << 32 | code_to_token[codes])[remaining >= sizes]
        )
        row_ids, tokens = np.divmod(
            packed_keys[np.diff(packed_keys, prepend=-1) != 0], 1 << 32
        )
        bits = np.zeros((len(texts), 128), bool)
        bits[row_ids, tokens % 128] = True
        lists = pa.ListArray.from_arrays(
            np.searchsorted(row_ids, np.arange(len(texts) + 1)), tokens.astype(np.int32)
        )
        return pa.StructArray.from_arrays(
            [lists, *_pack_mask_words(bits)], ["tokens", "low", "high"]
        )

    return F.arrow_udf(encode_batch, "tokens array<int>, low bigint, high bigint")(
        text, ngram_size
    )


def letter_mask(text: ColumnOrName) -> Column:
    """Return a bitmask (low, high) with one bit for each of the first four occurrences of each letter."""

    def encode_batch(texts: pa.Array) -> pa.Array:
        chars, row_ids, _ = _characters(texts)
        counts = np.bincount(
            row_ids * 32 + chars % 32, minlength=32 * len(texts)
        ).reshape(-1, 32)
        return pa.StructArray.from_arrays(
            _pack_mask_words(np.hstack([counts > n for n in range(4)])), ["low", "high"]
        )

    return F.arrow_udf(encode_batch, "low bigint, high bigint")(text)


def _characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each character's code, row index and remaining string length (including that character)."""
    strings = texts.to_pylist()
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    chars = np.frombuffer("".join(strings).encode("ascii"), np.uint8).astype(np.int64)
    row_ids = np.repeat(np.arange(len(strings)), lengths)
    return chars, row_ids, np.cumsum(lengths)[row_ids] - np.arange(len(row_ids))


def _pack_mask_words(bits: np.ndarray) -> list[np.ndarray]:
    return list(np.packbits(bits, axis=1).view(np.int64).T)
