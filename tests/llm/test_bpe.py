"""Tests for BPE encoding with chunk reuse, checked against the tokenizers library on synthetic text."""

import json
import struct
from collections import Counter
from itertools import accumulate, pairwise
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm.bpe import (
    assemble_token_ids,
    split_into_chunks,
    decode_ids,
    encode_shared_chunks,
    encode_texts,
    list_chunks,
)
from closebook.llm.row_notes import AddressableRows
from closebook.llm.tokenizer import ByteBpe
from tests.llm.support import (
    collect_sorted_by_id,
    documents,
    get_executed_plan,
    generate_text,
    table,
    with_colliding_columns,
)

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\u00a0",
    "\u2003",
    "'",
    "ll",
    "'s",
    " the",
    "re",
    "12",
    "é",
    " é",
    "😀",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|"]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"),
    min_size=1,
    max_size=40,
).map("".join)


@settings(max_examples=1500, deadline=None)
@given(TEXT_STRATEGY, st.sets(st.integers(1, 120), max_size=8))
def test_assembled_ids_match_library_for_any_chunk_boundaries(
    tokenizer, library_tokenizer, text, split_offsets
):
    bounds = [
        0,
        *sorted(offset for offset in split_offsets if offset < len(text)),
        len(text),
    ]
    chunks = [text[start:end].encode() for start, end in pairwise(bounds)]
    spans = pairwise(accumulate(map(len, chunks), initial=0))
    encoded_chunks = [
        (*span, tokenizer.encode(chunk).tobytes()) for span, chunk in zip(spans, chunks)
    ]
    for reused_chunks in (encoded_chunks, encoded_chunks[1::2]):
        ids = assemble_token_ids(text.encode(), tokenizer, reused_chunks)
        assert ids.tolist() == library_tokenizer.encode(text).ids
        assert tokenizer.decode(ids) == text


def test_chunking_is_shift_resistant():
    passage = generate_text(3000, 0, "fr").encode()
    chunks = list(split_into_chunks(passage))
    shifted_chunks = list(
        split_into_chunks(b"A new opening. " + passage + b" And an end.")
    )
    assert b"".join(chunks) == passage and len(chunks) > 40
    assert len(set(chunks) - set(shifted_chunks)) <= 3


def test_shared_chunks_are_encoded_once_with_auto_broadcast_disabled(
    spark, tokenizer, session_settings
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = [
        f"{generate_text(80, -seed)} {generate_text(400, seed % 150)}"
        for seed in range(1, 450)
    ]
    chunk_counts = Counter(
        key for text in texts for key, _, _ in list_chunks(text.encode())
    )
    shared_counts = [count for count in chunk_counts.values() if count > 1]
    encode_calls = spark.sparkContext.accumulator(0)
    tokenizer_spy = SimpleNamespace(
        encode=lambda chunk: encode_calls.add(1) or tokenizer.encode(chunk)
    )
    assert encode_shared_chunks(
        AddressableRows(documents(spark, texts)), tokenizer_spy
    ).count() == sum(shared_counts)
    assert encode_calls.value == len(shared_counts) > 1000
    assert "Exchange" not in get_executed_plan(
        encode_texts(documents(spark, texts), tokenizer)
    )


def test_chunk_reuse_reencodes_only_a_small_fraction_of_text(tokenizer):
    text = generate_text(3000).encode()
    reused_chunks = [
        (start, end, tokenizer.encode(text[start:end]).tobytes())
        for _, start, end in list_chunks(text)
    ]
    with patch.object(tokenizer, "encode", wraps=tokenizer.encode) as encode_spy:
        assemble_token_ids(text, tokenizer, reused_chunks)
    assert sum(len(call.args[0]) for call in encode_spy.call_args_list) < len(text) / 5


def test_edge_case_documents_match_library_and_round_trip(
    spark, tokenizer, library_tokenizer
):
    passage = generate_text(2000, 0, "de")
    texts = [
        None,
        "",
        " ",
        passage,
        passage,
        f"x{passage}<|endoftext|>{passage}",
        generate_text(110_000),
        "天気" * 3000,
    ]
    texts += [passage.replace(" ", "")] * 2 + ["\n" * 1_100_000 + "end"]
    encoded_df = encode_texts(
        with_colliding_columns(documents(spark, texts)), tokenizer
    )
    rows = collect_sorted_by_id(
        encoded_df.withColumn("decoded", decode_ids("ids", tokenizer))
    )
    for row, expected in zip(
        rows,
        library_tokenizer.encode_batch([text or "" for text in texts]),
        strict=True,
    ):
        assert (row.ids, row.n_tokens, row.decoded) == (
            expected.ids,
            len(expected),
            row.text or "",
        )


def test_ids_can_be_packed_and_decoded_in_the_same_pass(spark, tokenizer):
    rows = collect_sorted_by_id(
        encode_texts(
            documents(spark, [None, "a<|endoftext|>"]),
            tokenizer,
            packed=True,
            decoded_col="back",
        )
    )
    assert [row[2:] for row in rows] == [
        (b"", 0, ""),
        (struct.pack("<2I", 64, 50256), 2, "a<|endoftext|>"),
    ]


def test_decoding_invalid_utf8_and_unknown_ids_matches_library(
    spark, tokenizer, library_tokenizer
):
    id_arrays = [[], [50256, 64], [172, 253, 64], [127], [64, 99_999, 65]]
    ids_df = table(
        spark,
        enumerate([*id_arrays, [64, None, -1], None]),
        "number long, ids array<int>",
    )
    decoded = [
        row[1]
        for row in collect_sorted_by_id(
            ids_df.select("number", decode_ids("ids", tokenizer))
        )
    ]
    assert decoded == [
        *library_tokenizer.decode_batch(id_arrays, skip_special_tokens=False),
        "a",
        None,
    ]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert encode_texts(documents(spark, []), tokenizer).collect() == []


def test_rejects_incompatible_tokenizer_config(library_tokenizer):
    config = json.loads(library_tokenizer.to_str())
    with pytest.raises(ValueError, match="plain byte-level"):
        ByteBpe(json.dumps(config | {"normalizer": {"type": "Lowercase"}}))
    config["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="order of the merges"):
        ByteBpe(json.dumps(config))
