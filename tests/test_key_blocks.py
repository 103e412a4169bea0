"""Tests for primary key checks, which count keys in blocks. All tables are synthetic."""

import random
from collections import Counter

import pytest

from closebook.operators import data_tests, skew
from closebook.operators.data_tests import failing_rows, primary_key_tests, run_tests
from tests.support.datasets import assert_same_rows

SUITE = (primary_key_tests("sales", "id"), primary_key_tests("sales", "code"))


def test_only_blocks_with_duplicates_are_counted_per_key(spark):
    sales = (
        spark.range(50_000)
        .union(spark.range(700, 701))
        .selectExpr("id", "'V' || id AS code")
    )
    counts = data_tests._count_values({"sales": sales}, SUITE).collect()
    assert len(counts) <= 2 * 64
    assert sorted(row.value for row in counts if row.row_count > 1) == ["700", "V700"]


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_counts_are_exact_for_sparse_keys_and_strings_with_bit_collisions(
    spark, monkeypatch, broadcast_keys
):
    for module in (data_tests, skew):
        monkeypatch.setattr(module, "MAX_PREFILTER_KEYS", broadcast_keys)
    rng = random.Random(5)
    ids = [
        None,
        -(2**63),
        2**63 - 1,
        *range(-70, 70),
        *(rng.getrandbits(63) for _ in range(60)),
    ]
    codes = [
        None,
        "",
        "7",
        "07",
        *(a + b + c for a in ("", "é") for b in "01A:" for c in "09:;Da "),
    ]
    rows = [
        (key, codes[index % len(codes)] if index < 80 else str(key))
        for index, key in enumerate(ids)
    ]
    rows += rng.choices(rows, k=40) + rows[:3]
    tables = {"sales": spark.createDataFrame(rows, "id bigint, code string")}
    failures, results = [], []
    for column, counts in zip(("id", "code"), map(Counter, zip(*rows))):
        null_count = counts.pop(None)
        failures += [(column, "not_null", None)] * null_count
        failures += [
            (column, "unique", str(value))
            for value in counts.elements()
            if counts[value] > 1
        ]
        results += [
            (column, "not_null", null_count),
            (column, "unique", sum(count > 1 for count in counts.values())),
        ]
    assert_same_rows(
        run_tests(tables, SUITE).select("column_name", "test", "failures"), results
    )
    assert_same_rows(
        failing_rows(tables, SUITE).select("column_name", "test", "failed_value"),
        failures,
    )
