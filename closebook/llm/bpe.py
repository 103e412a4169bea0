"""BPE encoding and decoding, with token reuse for passages repeated across documents.

Content-defined chunking with a rolling hash splits a passage into the same chunks in every
document that contains it. Shared chunks are encoded once. A chunk boundary may fall inside a
word, so the tokens around each boundary are then re-encoded.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions import ColumnOrName, as_column
from closebook.llm.batches import (
    CHAR_BOUNDARY,
    blocks,
    map_arrow_slices,
    map_arrow_values,
)
from closebook.llm.columns import to_utf8_bytes, with_struct_fields
from closebook.llm.row_notes import AddressableRows
from closebook.llm.tokenizer import ByteBpe
from closebook.operators.skew import salted_join
from closebook.scratch import materialize

MEAN_CHUNK_BYTES = 256

_MIN_CHUNK_BYTES = 64
_UTF8_CONTINUATION_BYTES = range(0x80, 0xC0)
_GEAR_TABLE = np.random.default_rng(0).integers(1 << 32, size=256, dtype=np.uint32)


def encode_texts(
    docs: DataFrame,
    tokenizer: ByteBpe,
    text_col: str = "text",
    packed: bool = False,
    decoded_col: str | None = None,
) -> DataFrame:
    """Add ``ids`` and ``n_tokens`` to every document. The result is identical to encoding each text in one call.

    ``ids`` is an array or, if ``packed``, little-endian 32-bit integers that data loaders can memory-map.
    If ``decoded_col`` is set, the ids are decoded into that column in the same pass.

    The first scan hashes the chunks of all documents, the second encodes each repeated chunk at its first
    occurrence, and the third assembles each document within its partition. There is no limit on the number
    of reused chunks. Only hashes and their tokens are shuffled, and nothing is broadcast.

    Null or empty texts have no tokens, and long texts are not truncated. Duplicate rows are each
    encoded, empty input gives empty output, and existing columns with the output names are replaced.
    """

    def encode(text: bytes, shared_chunks: list[tuple]) -> tuple:
        ids = assemble_token_ids(text, tokenizer, shared_chunks).astype("<i4")
        encoded = ids.tobytes() if packed else ids, len(ids)
        return (*encoded, tokenizer.decode(ids)) if decoded_col else encoded

    result_schema = f"ids {'binary' if packed else 'array<int>'}, n_tokens long"
    if decoded_col:
        result_schema += f", `{decoded_col}` string"
    addressable = AddressableRows(docs)
    encoded = addressable.over_notes(
        encode,
        to_utf8_bytes(text_col),
        encode_shared_chunks(addressable, tokenizer, text_col),
        result_schema,
    )
    return addressable.unplaced(with_struct_fields(addressable.rows, encoded))


def decode_ids(ids: ColumnOrName, tokenizer: ByteBpe) -> Column:
    """Decode an array of ids, including special tokens. A null array gives null; null and unknown ids are skipped."""
    return map_arrow_slices(
        lambda rows: [
            tokenizer.decode(row.values) if row.is_valid else None for row in rows
        ],
        as_column(ids),
        "string",
    )


def split_into_chunks(text: bytes) -> Iterator[bytes]:
    """Split before each character where the Gear hash of the last 32 bytes is below a threshold (Xia et al., 2016)."""
    for block in blocks(text, CHAR_BOUNDARY):
        data = np.frombuffer(block, np.uint8)
        hashes = _GEAR_TABLE.take(data)
        for width in (1, 2, 4, 8, 16):
            hashes[width:] += hashes[:-width] << width
        boundaries = np.flatnonzero(hashes < (1 << 32) // MEAN_CHUNK_BYTES).tolist()
        boundaries = [
            offset
            for offset in boundaries
            if block[offset] not in _UTF8_CONTINUATION_BYTES
        ]
        boundaries = [
            offset
            for previous, offset in pairwise([0, *boundaries])
            if offset - previous >= _MIN_CHUNK_BYTES
        ]
        yield from (
            block[start:end] for start, end in pairwise([0, *boundaries, len(block)])
        )


def list_chunks(text: bytes) -> list[tuple[bytes, int, int]]:
    """Return (128-bit hash, start, end) for each chunk long enough to justify re-encoding its two boundaries."""
    chunks, start = [], 0
    for chunk in split_into_chunks(text):
        if len(chunk) >= _MIN_CHUNK_BYTES:
            chunks.append(
                (hashlib.sha256(chunk).digest()[:16], start, start + len(chunk))
            )
        start += len(chunk)
    return chunks


def encode_shared_chunks(
    addressable: AddressableRows, tokenizer: ByteBpe, text_col: str = "text"
) -> DataFrame:
    """Encode each repeated chunk once and return a (place, start, end, ids) row for every occurrence."""

    def encode(text: bytes, doc_chunks: list[tuple]) -> list[tuple[bytes, bytes]]:
        return [
            (key, tokenizer.encode(text[start:end]).tobytes())
            for key, start, end in doc_chunks
        ]

    chunks = map_arrow_values(
        list_chunks,
        to_utf8_bytes(text_col),
        "array<struct<key: binary, start: int, end: int>>",
    )
    chunks_per_doc = addressable.rows.select(
        addressable.place.alias("place"), chunks.alias("listed")
    )
    occurrences = materialize(chunks_per_doc.select("place", F.inline("listed")))
    duplicate_keys = materialize(
        occurrences.groupBy("key").count().filter("count > 1").select("key")
    )
    shared_chunks = materialize(salted_join(occurrences, duplicate_keys, ["key"]))

    first_occurrences = (
        shared_chunks.groupBy("key")
        .agg(F.min(F.struct("place", "start", "end")).alias("first"))
        .select("key", "first.*")
    )
    encoded = addressable.over_notes(
        encode,
        to_utf8_bytes(text_col),
        first_occurrences,
        "array<struct<key: binary, ids: binary>>",
    )
    tokens = materialize(
        addressable.rows.select(encoded.alias("encoded")).select(F.inline("encoded"))
    )
    return salted_join(shared_chunks, tokens, ["key"]).select(
        "place", "start", "end", "ids"
    )


def assemble_token_ids(
    text: bytes, tokenizer: ByteBpe, shared_chunks: Iterable[tuple[int, int, bytes]]
) -> np.ndarray:
    """Build a text's token ids from its pre-encoded (start, end, ids) chunks, encoding the gaps between them."""
    parts, cursor = [], 0
    for start, end, packed in sorted(shared_chunks):
        if cursor < start:
            parts.append(tokenizer.encode(text[cursor:start]))
        parts.append(np.frombuffer(packed, tokenizer.id_type))
        cursor = end
    if cursor < len(text):
        parts.append(tokenizer.encode(text[cursor:]))
    if len(parts) > 1:
        return _reencode_boundaries(text, parts, tokenizer)
    return parts[0] if parts else np.zeros(0, tokenizer.id_type)


def _reencode_boundaries(
    text: bytes, parts: list[np.ndarray], tokenizer: ByteBpe
) -> np.ndarray:
    """Re-encode a window around each chunk boundary, widening it until its edge words match the existing tokens.

    BPE merges never cross the start of a word. Once a window's first and last words encode to the
    same tokens as in ``parts``, the boundary cannot affect anything outside the window.
    """
    ids = np.concatenate(parts)
    word_starts = np.concatenate(
        [[0], 1 + np.flatnonzero(tokenizer.starts_word.take(ids[1:])), [len(ids)]]
    )
    offsets = np.concatenate([[0], tokenizer.token_bytes.take(ids).cumsum()])[
        word_starts
    ]
    boundaries = np.cumsum([len(part) for part in parts[:-1]])
    word_ranges = np.column_stack(
        [
            word_starts.searchsorted(boundaries) - 1,
            word_starts.searchsorted(boundaries, "right"),
        ]
    ).tolist()
    n_words = len(word_starts) - 1

    def slice_tokens(first_word: int, end_word: int) -> bytes:
        return ids[word_starts[first_word] : word_starts[end_word]].tobytes()

    def try_reencode(margin: int) -> bytes | None:
        pieces, cursor = [], 0
        for start, end in _windows(word_ranges, margin, n_words):
            reencoded = tokenizer.encode(text[offsets[start] : offsets[end]]).tobytes()
            prefix_matches = start == 0 or reencoded.startswith(
                slice_tokens(start, start + 1)
            )
            if not prefix_matches or not (
                end == n_words or reencoded.endswith(slice_tokens(end - 1, end))
            ):
                return None
            pieces += [slice_tokens(cursor, start), reencoded]
            cursor = end
        return b"".join([*pieces, slice_tokens(cursor, n_words)])

    margin = 1
    while (repaired := try_reencode(margin)) is None:
        margin *= 2
    return np.frombuffer(repaired, tokenizer.id_type)


def _windows(
    word_ranges: list[list[int]], margin: int, n_words: int
) -> list[list[int]]:
    """Pad the word range at each chunk boundary by ``margin`` and merge overlapping ranges."""
    windows = []
    for start, end in word_ranges:
        start = max(start - margin, 0)
        end = min(end + margin, n_words)
        if windows and start < windows[-1][1]:
            windows[-1][1] = end
        else:
            windows.append([start, end])
    return windows
