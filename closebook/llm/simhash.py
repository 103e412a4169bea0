"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002; Manku, Jain and Das Sarma, 2007)."""

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame

from closebook.functions import ColumnOrName
from closebook.llm.batches import blocks, map_arrow_values
from closebook.llm.columns import to_utf8_bytes
from closebook.llm.groups import select_representatives, materialize_members
from closebook.llm.hamming import find_hamming_edges
from closebook.llm.row_notes import AddressableRows
from closebook.operators.components import connected_components
from closebook.operators.skew import salted_join
from closebook.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHINGLE_SEED = 42


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: each bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words``
    words is treated as a single shingle. A null text or one with no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, got {shingle_words}")
    return map_arrow_values(
        lambda value: _compute_fingerprint(value, shingle_words),
        to_utf8_bytes(text),
        "long",
    )


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    **extra_cols: Column,
) -> DataFrame:
    """Return (id, fingerprint, keep_id, group_size, kept) and any ``extra_cols`` for each row of ``docs``.

    Documents are linked when the Hamming distance between their fingerprints is at most ``max_distance``.
    Each connected component forms a group, and its smallest id is kept. Each distinct fingerprint is
    searched once, regardless of how many documents share it.

    Texts with no words have fingerprint zero and are linked like any other. Null ids rank last. Only one
    of any duplicate rows is kept. Empty input gives empty output, and other columns are ignored.
    """
    members = materialize_members(
        docs, id_col, fingerprint=simhash(text_col, shingle_words), **extra_cols
    )
    components = connected_components(find_hamming_edges(members, max_distance)).toDF(
        "fingerprint", "component"
    )
    grouped = salted_join(members, components, ["fingerprint"], "left").selectExpr(
        *members.columns, "coalesce(component, fingerprint) AS component"
    )
    with_representatives = select_representatives(materialize(grouped), "component")
    return with_representatives.select(
        "id", "fingerprint", "keep_id", "group_size", "kept", *extra_cols
    )


def drop_near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all columns unchanged. No text is shuffled."""
    addressable = AddressableRows(docs)
    dedup_results = find_near_duplicates(
        addressable.rows,
        id_col,
        text_col,
        shingle_words,
        max_distance,
        place=addressable.place,
    )
    return addressable.unplaced(addressable.without(dedup_results.filter("NOT kept")))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for block in blocks(text):
        words = words[max(0, len(words) - shingle_words + 1) :] + block.lower().split()
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(SHINGLE_SEED))), np.uint8
        )
        bit_counts += np.unpackbits(digests).reshape(-1, 64).sum(axis=0, dtype=np.int32)
        n_shingles += len(digests) // 8
    if words and not n_shingles:
        return int.from_bytes(
            xxhash.xxh64_digest(b" ".join(words), SHINGLE_SEED), signed=True
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )
