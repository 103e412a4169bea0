"""Tests for the recompression grammar and periodic run detection against brute force, using synthetic texts."""

import time
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closebook.llm.periodic_runs import RunThresholds, collapse_runs, examine, find_runs
from closebook.llm.queries import periodic_run_digests
from closebook.llm.recompression import BACKWARD, Grammar
from tests.llm.support import (
    to_multiset,
    collect_sorted_by_id,
    documents,
    get_executed_plan,
    generate_text,
    expected_run_report,
    brute_force_periodic_runs,
    table,
    with_colliding_columns,
    remove_repeats,
)

REPETITIVE_SEQUENCE_STRATEGY = st.recursive(
    st.lists(st.integers(0, 2), max_size=5),
    lambda children: st.lists(st.tuples(children, st.integers(1, 4)), max_size=3).map(
        lambda segments: [
            symbol for pattern, repeats in segments for symbol in pattern * repeats
        ][:120]
    ),
    max_leaves=6,
)


def fibonacci_words(count):
    previous, current = ["a"], ["a", "b"]
    while len(current) < count:
        previous, current = current, current + previous
    return current[:count]


@settings(max_examples=200, deadline=None)
@given(REPETITIVE_SEQUENCE_STRATEGY)
def test_longest_common_extensions_match_brute_force_in_both_directions(sequence):
    symbols = [3, *sequence, 4]
    grammar, (first, second) = Grammar(np.array(symbols, np.int32)), np.triu_indices(
        len(symbols), 1
    )
    pairs = list(zip(first, second))
    expected_forward = [len(commonprefix([symbols[a:], symbols[b:]])) for a, b in pairs]
    assert grammar.extensions(first, second).tolist() == expected_forward
    expected_backward = [
        len(commonprefix([symbols[a::-1], symbols[b::-1]])) for a, b in pairs
    ]
    assert grammar.extensions(first, second, BACKWARD).tolist() == expected_backward


def test_repetitive_text_yields_compact_grammar_with_one_rule_per_symbol():
    grammar = Grammar(
        np.array([2, *(word == "a" for word in fibonacci_words(20_000)), 3], np.int32)
    )
    assert [level.has_blocks for level in grammar.levels[:4]] == [
        True,
        False,
    ] * 2 and len(grammar.levels) < 150
    for level, next_level in zip(grammar.levels, grammar.levels[1:]):
        rules = set(
            zip(
                next_level.symbols.tolist(),
                map(tuple, np.split(level.symbols, level.bounds[1:-1])),
            )
        )
        assert (
            len(rules)
            == len({symbol for symbol, _ in rules})
            == len({body for _, body in rules})
            < 40
        )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(REPETITIVE_SEQUENCE_STRATEGY, min_size=1, max_size=4),
    st.integers(0, 12),
    st.integers(2, 4),
)
def test_runs_match_brute_force_and_respect_document_boundaries(
    sequences, min_words, min_repeats
):
    texts = [[b"w%d" % symbol for symbol in symbols] for symbols in sequences]
    results = examine(
        pa.array(map(b" ".join, texts)), RunThresholds(min_words, min_repeats)
    )
    for words, (n_words, runs, collapsed) in zip(texts, results, strict=True):
        assert (n_words, runs) == (
            len(words),
            brute_force_periodic_runs(words, min_words, min_repeats),
        )
        assert collapsed == (b" ".join(remove_repeats(words, runs)) if runs else None)


@pytest.mark.parametrize("period", [1, 2, 7, 8, 9, 40])
def test_minimum_run_length_is_exact_at_every_offset(period):
    length = max(24, 3 * period)
    run = [f"r{i % period}" for i in range(length)]
    texts = [
        " ".join([*map(str, range(offset)), *words])
        for offset in range(length)
        for words in (run, run[:-1])
    ]
    actual = [
        runs
        for _, runs, _ in examine(pa.array(texts).cast(pa.binary()), RunThresholds())
    ]
    assert actual == [
        runs for offset in range(length) for runs in ([(offset, length, period)], [])
    ]


def test_processes_highly_repetitive_texts_in_near_linear_time():
    texts = [
        b"ha " * 200_000,
        b"tick tock " * 100_000,
        " ".join(fibonacci_words(20_000)).encode(),
    ]
    start_time = time.process_time()
    period_one, period_two, nested = examine(pa.array(texts), RunThresholds())
    assert time.process_time() - start_time < 30
    assert (period_one[1:], period_two[1:]) == (
        ([(0, 200_000, 1)], b"ha "),
        ([(0, 200_000, 2)], b"tick tock "),
    )
    assert (
        nested[1] == brute_force_periodic_runs(texts[2].split())
        and len(nested[1]) > 1000
    )


def test_handles_edge_case_rows_and_trailing_run_in_long_text(spark):
    long_text = " ".join(map(str, range(200_000)))
    texts = [
        None,
        "",
        " \t\n",
        long_text + " so it goes" * 9,
        *[" é\x0b\x0c" * 24 + "\x00 end"] * 2,
        "a " * 50,
    ]
    docs = with_colliding_columns(documents(spark, texts)).selectExpr("*", "1 AS runs")
    runs_df = find_runs(docs)
    assert [
        (row.n_words, list(map(tuple, row.runs)), row.collapsed_text)
        for row in collect_sorted_by_id(runs_df)
    ] == [
        *((0, [], text) for text in texts[:3]),
        (200_027, [(200_000, 27, 3)], f"{long_text} so it goes"),
        *[(26, [(0, 24, 1)], " é\x0b\x0c\x00 end")] * 2,
        (1, [], texts[6]),
    ]
    assert "Exchange" not in get_executed_plan(runs_df)
    collapsed_df = collapse_runs(docs)
    assert collapsed_df.dtypes == docs.dtypes
    assert to_multiset(collapsed_df.select("doc_id", "text")) == to_multiset(
        runs_df.select("doc_id", "collapsed_text")
    )


def test_report_selects_earliest_run_with_most_repeats(spark):
    tied = "a b " * 15 + "x " + "c d e " * 15
    nested = ("ha " * 30 + "ho ") * 3 + generate_text(50)
    rows = [(1, tied), (2, nested), (2, nested), (None, None), (3, generate_text(100))]
    report_df = periodic_run_digests(table(spark, rows, "doc_id long, text string"))
    assert to_multiset(report_df) == to_multiset(
        (doc_id, *expected_run_report((text or "").encode().split()))
        for doc_id, text in rows
    )
    assert report_df.filter("doc_id = 1").first()[1:6] == (2, 0, 30, 2, 15_000)


def test_handles_empty_input_and_rejects_invalid_thresholds(spark):
    assert periodic_run_digests(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least twice"):
        RunThresholds(min_repeats=1)
