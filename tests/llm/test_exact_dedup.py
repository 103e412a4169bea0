"""Tests for exact deduplication on synthetic text."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from closebook.llm.exact_dedup import (
    drop_copies,
    find_exact_duplicates,
    without_white_space,
)
from closebook.llm.row_notes import AddressableRows
from closebook.llm.simhash import drop_near_copies
from closebook.operators import skew
from tests.llm.support import (
    COLLIDING_COLUMN_NAMES,
    to_multiset,
    documents,
    get_executed_plan,
    generate_text,
    table,
    with_colliding_columns,
)

DEDUP_RESULT_COLUMNS = ("id", "keep_id", "group_size", "kept")


@pytest.fixture
def without_broadcasts(monkeypatch, session_settings):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "MAX_PREFILTER_KEYS", 0)


def test_duplicate_groups_match_reference_implementation(spark):
    rng, groups = random.Random(4), defaultdict(list)
    texts = ["".join(rng.choices("aé \n", k=rng.randint(0, 9))) for _ in range(600)]
    for doc_id, text in enumerate(texts):
        groups["".join(text.split())].append(doc_id)
    expected_groups = [
        (min(ids, key=lambda doc_id: -len(texts[doc_id])), ids)
        for ids in groups.values()
    ]
    result_df = find_exact_duplicates(
        documents(spark, texts), normalize=without_white_space, prefix_bytes=2
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, keep_id, len(ids), doc_id == keep_id)
        for keep_id, ids in expected_groups
        for doc_id in ids
    )


def test_keeps_longest_original_and_breaks_ties_by_smallest_id(spark):
    long_text = generate_text(200_000)
    texts = [
        "a b",
        "ab",
        " a\tb\r\n",
        "a \x0b\x0cb ",
        "a\u00a0b",
        "Ab",
        None,
        "",
        " \n",
    ]
    texts += [long_text + "x", long_text + "y", long_text + " x"]
    assert to_multiset(
        find_exact_duplicates(documents(spark, texts)).select(*DEDUP_RESULT_COLUMNS)
    ) == to_multiset(
        [
            (0, 2, 4, False),
            (1, 2, 4, False),
            (2, 2, 4, True),
            (3, 2, 4, False),
            (4, 4, 1, True),
            (5, 5, 1, True),
        ]
        + [
            (6, 8, 3, False),
            (7, 8, 3, False),
            (8, 8, 3, True),
            (9, 11, 2, False),
            (10, 10, 1, True),
            (11, 11, 2, True),
        ]
    )


def test_hashes_full_text_only_when_length_and_prefix_match(
    spark, monkeypatch, without_broadcasts
):
    hashed_texts = []
    original_only = AddressableRows.only

    def only_spy(*args):
        candidates_df = original_only(*args)
        hashed_texts.extend(row.text for row in candidates_df.collect())
        return candidates_df

    monkeypatch.setattr(AddressableRows, "only", only_spy)
    find_exact_duplicates(
        documents(spark, ["alone at its length", "abcdX", "abcdY", "zzzzX"]),
        prefix_bytes=4,
    )
    assert sorted(hashed_texts) == ["abcdX", "abcdY"]


@pytest.mark.parametrize("drop", [drop_copies, drop_near_copies])
def test_filters_duplicates_at_source_scan_without_shuffle(
    spark, tmp_path, without_broadcasts, drop
):
    documents(spark, [generate_text(30, i % 50) for i in range(200)]).write.parquet(
        f"{tmp_path}/docs"
    )
    docs_df = spark.read.parquet(f"{tmp_path}/docs")
    deduped_df = drop(docs_df.filter("doc_id > 0"))
    assert (
        sorted(row.doc_id for row in deduped_df.collect()) == list(range(1, 51))
        and deduped_df.columns == docs_df.columns
    )
    assert "Exchange" not in get_executed_plan(deduped_df) and sorted(
        deduped_df.inputFiles()
    ) == sorted(docs_df.inputFiles())


def test_handles_null_ids_duplicate_rows_and_colliding_columns_without_broadcast(
    spark, without_broadcasts
):
    rows = [
        (1, "twice"),
        (1, "twice"),
        (None, "twice"),
        (1, "other"),
        (None, "lone"),
        (None, None),
        (None, None),
    ]
    docs_df = with_colliding_columns(table(spark, rows, "doc_id long, text string"))
    deduped_df = drop_copies(docs_df)
    assert deduped_df.columns == docs_df.columns
    passthrough_values = ("mine",) * len(COLLIDING_COLUMN_NAMES)
    assert to_multiset(deduped_df) == to_multiset(
        row + passthrough_values
        for row in [(1, "twice"), (1, "other"), (None, "lone"), (None, None)]
    )


def test_deduplicates_skewed_group_with_custom_normalization(spark):
    docs_df = spark.range(3000).selectExpr(
        "id AS number", "decode(id % 6, 0, 'hot', 3, 'HOT', string(id)) AS body"
    )
    deduped_df = drop_copies(docs_df, "number", "body", normalize=F.lower)
    assert {row.number for row in deduped_df.collect()} == {
        doc_id for doc_id in range(3000) if doc_id % 3 or not doc_id
    }


def test_empty_input_returns_no_rows(spark):
    assert drop_copies(documents(spark, [])).collect() == []
