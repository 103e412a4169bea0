"""Weighted MinHash bands over the character bigrams of ASCII strings, with higher weights for rare bigrams."""

import sys
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.functions import ColumnOrName

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HASHES_PER_BAND = 24

_TEXT_BATCH_SIZE = 128


def minhash_bands(
    text: ColumnOrName, num_bands: int, weights: Mapping[str, float]
) -> Column:
    """Return an array of ``num_bands`` binary keys, each holding the band index followed by one byte per hash.

    Each hash samples one of the string's bigrams, including word boundaries, with probability proportional
    to its weight. The collision probability approximates the weighted Jaccard similarity, so more similar
    strings share longer band prefixes. Word order is ignored. Bigrams missing from ``weights`` are sampled
    last, because they can't occur in any string the weights were computed from.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        padded = [f" {s} " for s in texts.to_pylist()]
        vocab = {}
        bigram_ids = [
            vocab.setdefault(s[i : i + 2], len(vocab))
            for s in padded
            for i in range(len(s) - 1)
        ]
        samples = np.array(
            [
                _exponential_samples(bigram, num_bands * HASHES_PER_BAND)
                / weights.get(bigram, 1e-9)
                for bigram in vocab
            ]
        )
        offsets = np.cumsum([0, *(len(s) - 1 for s in padded)])
        keys = np.empty((len(padded), num_bands, 1 + HASHES_PER_BAND), np.uint8)
        keys[:, :, 0] = np.arange(num_bands)
        for start in range(0, len(padded), _TEXT_BATCH_SIZE):
            bounds = offsets[start : start + _TEXT_BATCH_SIZE + 1]
            minima = np.minimum.reduceat(
                samples[bigram_ids[bounds[0] : bounds[-1]]], bounds[:-1] - bounds[0]
            )
            # Use the low byte of the minimum sample as a fingerprint of the selected bigram.
            keys[start : start + _TEXT_BATCH_SIZE, :, 1:] = minima.view(
                np.uint32
            ).reshape(len(minima), num_bands, -1)
        flat = pa.Array.from_buffers(
            pa.binary(keys.shape[2]),
            len(padded) * num_bands,
            [None, pa.py_buffer(keys)],
        )
        return pa.ListArray.from_arrays(
            np.arange(len(padded) + 1) * num_bands, flat.cast(pa.binary())
        )

    # The UDF is deterministic; the flag stops the optimizer from re-evaluating it in the filter inferred from explode.
    return F.arrow_udf(hash_batch, "array<binary>").asNondeterministic()(text)


def _exponential_samples(bigram: str, count: int) -> np.ndarray:
    return np.random.default_rng(int.from_bytes(bigram.encode())).standard_exponential(
        count, np.float32
    )
