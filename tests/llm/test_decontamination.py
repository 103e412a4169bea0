"""Tests for benchmark decontamination, checked against a brute-force n-gram search on synthetic items and documents."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm.batches import BLOCK_BYTES
from closebook.llm.decontamination import (
    Benchmark,
    DistributedBenchmark,
    find_contamination,
    remove_contamination,
)
from closebook.llm.item_screen import NgramPrefilter
from tests.llm.support import (
    to_multiset,
    collect_sorted_by_id,
    documents,
    brute_force_contamination,
    generate_text,
    table,
    with_colliding_columns,
    tokenize_words,
)

ITEMS_SCHEMA = "item_id long, text string"
TEXT_STRATEGY = st.lists(
    st.sampled_from(["a ", "A.", "b ", "é\n", "c_"]), max_size=25
).map("".join)
LIMIT_OPTIONS = {"one automaton": {}, "screened": {"automaton_bytes": 20}}


@pytest.mark.parametrize("limits", LIMIT_OPTIONS.values(), ids=LIMIT_OPTIONS)
@settings(max_examples=400, deadline=None)
@given(st.lists(TEXT_STRATEGY, max_size=5), TEXT_STRATEGY, st.integers(1, 6))
def test_automaton_matches_brute_force(limits, items, text, span_words):
    encoded_items = [
        (str(item_id), item.encode()) for item_id, item in enumerate(items)
    ]
    benchmark = Benchmark(encoded_items, span_words, **limits)
    [(n_words, n_hit, spans, ids, clean_text)] = benchmark.examine([text.encode()])
    expected_positions, expected_ids = brute_force_contamination(
        text, enumerate(items), span_words
    )
    assert (n_words, n_hit, ids) == (
        len(tokenize_words(text)),
        len(expected_positions),
        sorted(expected_ids),
    )
    assert {
        position for start, end in spans for position in range(start, end)
    } == expected_positions
    assert (clean_text is None) == (not expected_positions)
    assert not brute_force_contamination(
        (clean_text or b"").decode(), enumerate(items), span_words
    )[0]


def test_flags_partial_match_that_meets_item_coverage_threshold():
    items = [("q", b"one two three four five six")]
    texts = [b"x two three four y", b"x two three y"]
    assert [
        result[1] for result in Benchmark(items, item_coverage=0.5).examine(texts)
    ] == [3, 0]
    assert [result[1] for result in Benchmark(items).examine(texts)] == [0, 0]


@pytest.mark.parametrize("span_words", [7, 8, 10, 13])
def test_prefilter_has_no_false_negatives(span_words):
    words = [b"w%d" % i for i in range(30)]
    texts = [b" ".join(words[start:end]) for end in range(31) for start in range(end)]
    results = Benchmark(
        [("q", b" ".join(words))], span_words, automaton_bytes=20
    ).examine(texts)
    assert all(
        n_hit == (n_words if n_words >= span_words else 0)
        for n_words, n_hit, *_ in results
    )


def test_prefilter_detects_contamination_across_block_boundary():
    item = b"q0 q1 q2 q3 q4 q5 q6 q7 q8 q9"
    texts = [b"x" * (BLOCK_BYTES - shift) + b" " + item for shift in range(len(item))]
    assert {
        result[1]
        for result in Benchmark([("q", item)], automaton_bytes=20).examine(texts)
    } == {10}


def test_prefilter_selects_only_texts_and_items_with_shared_ngrams():
    items = [generate_text(30, seed).encode().split() for seed in range(2000)]
    texts = [[generate_text(200, seed).encode().split()] for seed in range(5000, 5100)]
    texts[40].append(items[1234][9:19])
    assert NgramPrefilter((words, 10) for words in items).suspects(texts) == (
        [40],
        [1234],
    )


@pytest.mark.parametrize("limits", LIMIT_OPTIONS.values(), ids=LIMIT_OPTIONS)
def test_removes_deeply_nested_contamination_in_linear_time(limits):
    prefix = b"q0 q1 q2 q3 q4 "
    suffix = b"q5 q6 q7 q8 q9 "
    start_time = time.process_time()
    [result] = Benchmark([("q", prefix + suffix)], **limits).examine(
        [b"a " + prefix * 20_000 + suffix * 20_000]
    )
    assert (
        result == (200_001, 10, [(99_996, 100_006)], ["q"], b"a \n ")
        and time.process_time() - start_time < 30
    )


@pytest.mark.parametrize(
    "limits",
    [*LIMIT_OPTIONS.values(), {"suite_bytes": 250}],
    ids=[*LIMIT_OPTIONS, "stored"],
)
def test_handles_edge_case_rows_and_contamination_at_end_of_long_text(spark, limits):
    item = generate_text(14, 1)
    long_text = generate_text(200_000)
    items = [
        (10, item),
        (9, item),
        (9, item),
        (None, "Short, SECRET!"),
        (3, None),
        (4, "..."),
    ]
    texts = [
        None,
        "",
        f"{long_text}. {item.upper()}",
        *["a short secret here"] * 2,
        " ".join(item.split()[:9]),
    ]
    benchmark = Benchmark.from_table(table(spark, items, ITEMS_SCHEMA), **limits)
    result_df = find_contamination(
        with_colliding_columns(documents(spark, texts)), benchmark
    )
    assert [
        (r.n_words, r.n_hit, list(map(tuple, r.spans)), r.item_ids, r.clean_text)
        for r in collect_sorted_by_id(result_df)
    ] == [
        (0, 0, [], [], None),
        (0, 0, [], [], ""),
        (200_014, 14, [(200_000, 200_014)], ["10", "9"], f"{long_text}. \n"),
        *[(4, 2, [(1, 3)], [None], "a \n here")] * 2,
        (9, 0, [], [], texts[5]),
    ]


def test_removes_spans_and_drops_mostly_contaminated_documents(spark):
    item = generate_text(12, 1)
    body = generate_text(40)
    rows = [
        (1, body, 7),
        (2, f"{body} {item} end", 7),
        (3, f"{item} end", 7),
        (None, None, None),
    ]
    docs_df = with_colliding_columns(
        table(spark, rows, "doc_id long, text string, n_chars long")
    )
    cleaned_df = remove_contamination(
        docs_df, Benchmark([("1", item.encode())]), length_col="n_chars"
    )
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = [rows[0], (2, f"{body} \n end", len(body) + 6), rows[3]]
    assert to_multiset(cleaned_df.select("doc_id", "text", "n_chars")) == to_multiset(
        expected
    )


def test_handles_empty_input_and_empty_benchmark(spark):
    empty_benchmark = Benchmark.from_table(table(spark, [], ITEMS_SCHEMA))
    assert remove_contamination(documents(spark, []), empty_benchmark).collect() == []
    assert to_multiset(
        remove_contamination(documents(spark, ["some text"]), empty_benchmark)
    ) == to_multiset([(0, "some text")])


def test_benchmark_too_large_to_broadcast_is_indexed_once_and_joined(spark):
    items_df = table(
        spark, [(seed, generate_text(40, seed)) for seed in range(1000)], ITEMS_SCHEMA
    )
    texts = [
        f"{generate_text(30, -seed)} {generate_text(40, 37 * seed)}"
        for seed in range(1, 40)
    ]
    outer_words = generate_text(40, 1).split()
    docs_df = documents(
        spark,
        [
            *texts,
            " ".join(
                ["a", *outer_words[:5], generate_text(40, 2), *outer_words[5:10], "b"]
            ),
        ],
    )
    distributed_benchmark = Benchmark.from_table(items_df, suite_bytes=20_000)
    assert isinstance(distributed_benchmark, DistributedBenchmark)
    *rows, nested_row = collect_sorted_by_id(
        find_contamination(docs_df, distributed_benchmark)
    )
    assert [row.item_ids for row in rows] == [
        [str(37 * seed)] if 37 * seed < 1000 else [] for seed in range(1, 40)
    ]
    assert (nested_row.item_ids, nested_row.clean_text) == (["2"], "a \n b")
    assert [*rows, nested_row] == collect_sorted_by_id(
        find_contamination(docs_df, Benchmark.from_table(items_df))
    )
