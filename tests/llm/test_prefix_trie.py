"""Tests for the z-fast trie and conversation trie against brute-force prefix enumeration, using synthetic turns."""

import random
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from closebook.llm import prefix_trie
from closebook.llm.prefix_trie import TrieLimits, build_trie
from closebook.llm.queries import trie_digests
from closebook.llm.zfast_trie import ZFastTrie, two_fattest
from tests.llm.support import (
    to_multiset,
    generate_text,
    sha256,
    table,
    expected_trie_report,
    with_colliding_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
METRIC_COLUMNS = [
    "conv_id",
    "depth",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
]


def list_prefixes(text):
    return [text[:depth] for depth in range(len(text) + 1)]


def create_turns_df(spark, conversations):
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return table(spark, random.Random(0).sample(rows, len(rows)), TURNS_SCHEMA)


def expected_metrics(conversations):
    return to_multiset(
        (*row[:2], *row[3:7]) for row in expected_trie_report(conversations)
    )


def test_two_fattest_returns_number_with_most_trailing_zeros():
    for high in range(1, 70):
        assert all(
            two_fattest(low, high)
            == max(range(low + 1, high + 1), key=lambda n: n & -n)
            for low in range(high)
        )


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text("aab", max_size=20), max_size=25))
def test_locate_returns_longest_matching_prefix_length(texts):
    trie = ZFastTrie()
    for i, text in enumerate(texts):
        expected_length = max(
            (len(commonprefix([text, inserted])) for inserted in texts[:i]), default=0
        )
        assert trie.locate(list_prefixes(text))[1] == expected_length
        trie.insert(list_prefixes(text))
    expanded = [texts[text_idx][:depth] for text_idx, depth in trie.expand()]
    assert sorted(expanded) == sorted(
        {prefix for text in texts for prefix in list_prefixes(text)[1:]}
    )
    assert all(
        expanded.index(prefix[:-1]) > i
        for i, prefix in enumerate(expanded)
        if len(prefix) > 1
    )


def test_locate_reads_logarithmic_number_of_keys_in_deep_trie():
    class ReadCountingPath(list):
        reads = 0

        def __getitem__(self, depth):
            self.reads += 1
            return super().__getitem__(depth)

    trie = ZFastTrie()
    for depth in range(1000):
        trie.insert(list_prefixes("a" * depth + "b"))
    path = ReadCountingPath(list_prefixes("a" * 777 + "c" * 200))
    assert trie.locate(path)[1] == 777 and path.reads <= 14


@pytest.mark.parametrize(
    "limits",
    [TrieLimits(), TrieLimits(strand_turns=3, task_turns=40)],
    ids=["whole", "cut up"],
)
def test_trie_matches_brute_force_regardless_of_partitioning(spark, limits):
    rng = random.Random(1)
    turns = [
        ("user", "hi"),
        ("user", "hi"),
        ("user", "a b  c"),
        ("assistant", "hi"),
        ("", ""),
    ]
    conversations = {
        conv_id: rng.choices(turns, k=rng.randint(0, 10)) for conv_id in range(-20, 150)
    }
    conversations |= {
        1000 + i: conversations[0][:2] + turns * 2 + turns[:i] for i in range(5)
    }
    conversations |= {i << 40: turns + turns[:1] for i in range(1, 60)}
    ids_df = table(
        spark, [(conv_id,) for conv_id in [*conversations, None]], "conv_id long"
    )
    trie = build_trie(create_turns_df(spark, conversations), ids_df, limits=limits)
    assert to_multiset(trie.nodes.select(METRIC_COLUMNS)) == expected_metrics(
        conversations
    )

    nodes = {row.node: row for row in trie.with_turns().collect()}

    def reconstruct_turns(node):
        return (
            [*reconstruct_turns(nodes[node.parent]), (node.role, node.text)]
            if node.depth
            else []
        )

    assert {
        row.conv_id: reconstruct_turns(nodes[row.node]) for row in trie.ends.collect()
    } == conversations


def test_task_size_is_bounded_for_shared_prefixes_duplicates_and_long_conversations(
    spark, monkeypatch
):
    system_turn = ("system", "be brief")
    limits = TrieLimits(strand_turns=64, task_turns=300)
    conversations = {
        conv_id: [
            system_turn,
            ("user", f"question {conv_id % 700}"),
            ("assistant", "no"),
        ]
        for conv_id in range(1000)
    }
    conversations |= {
        conv_id: [("user", "ping"), ("assistant", "pong")]
        for conv_id in range(1000, 2500)
    }
    conversations[-1] = [("user", "again")] * 700
    max_task_sizes = []
    original_over_rows = prefix_trie.over_rows

    def over_rows_spy(kernel, rows, returns):
        group_cols = [name for name in ("branch", "task") if name in rows.columns]
        max_task_sizes.append(
            rows.groupBy(group_cols)
            .agg(F.expr("sum(size(keys) - 1) AS turns"))
            .agg(F.max("turns"))
            .first()[0]
        )
        return original_over_rows(kernel, rows, returns)

    monkeypatch.setattr(prefix_trie, "over_rows", over_rows_spy)
    trie = build_trie(create_turns_df(spark, conversations), limits=limits)
    assert to_multiset(trie.nodes.select(METRIC_COLUMNS)) == expected_metrics(
        conversations
    )
    assert len(max_task_sizes) > 2 and max(max_task_sizes) < 2 * limits.task_turns


def test_handles_edge_case_rows(spark):
    long_text = generate_text(200_000)
    rows = [
        (1, None, None, None),
        (1, -5, "user", long_text),
        (2, 0, "", ""),
        (2, 7, "user", long_text),
        (2, 7, "user", long_text),
    ]
    rows += [(None, 0, "user", "nobody's"), (3, 0, "a", "1:b"), (4, 0, "a:1", "b")]
    rows += [
        (conv_id, 0, "user", "same") for conv_id in (10, 9, 1 << 62, -3, -(1 << 20))
    ]
    conversations = {
        1: [("", ""), ("user", long_text)],
        2: [("", ""), ("user", long_text), ("user", long_text)],
    }
    conversations |= {conv_id: [(role, text)] for conv_id, _, role, text in rows[6:]}
    report_df = trie_digests(
        with_colliding_columns(table(spark, rows, TURNS_SCHEMA)).selectExpr(
            "*", "'mine' AS depth"
        )
    )
    assert to_multiset(report_df) == to_multiset(expected_trie_report(conversations))
    assert {dtype for _, dtype in report_df.dtypes[:-1]} == {"bigint"}


def test_tied_turn_numbers_are_ordered_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "x"),
        (1, 0, "user", "y"),
        (2, None, "user", "y"),
        (2, None, "user", "x"),
    ]
    nodes_df = build_trie(
        table(spark, rows, TURNS_SCHEMA), count_tokens=lambda text: F.length(text) * 5
    ).nodes
    assert to_multiset(nodes_df.select(METRIC_COLUMNS)) == to_multiset(
        [(1, 0, 2, 1, 1, 10), (1, 1, 2, 1, 1, 10), (1, 2, 2, 0, 1, 5)]
    )


def test_empty_input_returns_only_root_node(spark):
    assert to_multiset(trie_digests(table(spark, [], TURNS_SCHEMA))) == to_multiset(
        [(None, 0, None, 0, 0, 1, 0, sha256(""))]
    )
