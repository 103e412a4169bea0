"""Tests that data quality checks aggregate only potentially failing values. All tables are synthetic."""

import random

import pytest

from closebook.operators import data_tests
from closebook.operators.data_tests import ColumnTests, failing_rows, run_tests
from tests.support.datasets import assert_same_rows

FOREIGN_KEY_TESTS = ColumnTests(
    "sales", "customer", not_null=True, parent=("customers", "id")
)


def test_unpivot_keeps_only_orphaned_foreign_keys(spark):
    tables = {
        "sales": spark.range(5003).toDF("customer"),
        "customers": spark.range(5000),
    }
    assert sorted(
        row.number
        for row in data_tests._unpivot_tested_columns(
            tables, [FOREIGN_KEY_TESTS]
        ).collect()
    ) == [5000, 5001, 5002]


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_orphan_detection_is_exact_with_and_without_broadcast(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(data_tests, "MAX_PREFILTER_KEYS", broadcast_keys)
    rng = random.Random(7)
    ids = [
        -(2**63),
        2**63 - 1,
        *range(-130, 130),
        *(rng.getrandbits(63) for _ in range(40)),
    ]
    parent_keys = [None, *rng.choices(ids, k=200)]
    foreign_keys = [None, None, *ids, *rng.choices(ids, k=100)]
    tables = {
        "sales": spark.createDataFrame(zip(foreign_keys), "customer bigint"),
        "customers": spark.createDataFrame(zip(parent_keys), "id bigint"),
    }
    orphans = [
        ("relationships", str(key)) for key in foreign_keys if key not in parent_keys
    ]
    expected_counts = [("not_null", 2), ("relationships", len(orphans))]
    assert_same_rows(
        run_tests(tables, [FOREIGN_KEY_TESTS]).select("test", "failures"),
        expected_counts,
    )
    failures_df = failing_rows(tables, [FOREIGN_KEY_TESTS]).select(
        "test", "failed_value"
    )
    assert_same_rows(failures_df, orphans + [("not_null", None)] * 2)


def test_unpivot_skips_values_passing_accepted_values_and_not_null_checks(spark):
    rows = [("CRM", 1)] * 50 + [("crm", 1), ("crm", None), ("CRM ", 1), (None, 1)]
    tables = {"sales": spark.createDataFrame(rows, "source string, day int")}
    suite = ColumnTests("sales", "source", accepted_values=("CRM",)), ColumnTests(
        "sales", "day", not_null=True
    )
    assert data_tests._unpivot_tested_columns(tables, suite).count() == 5
    assert_same_rows(
        run_tests(tables, suite).select("test", "failures"),
        [("accepted_values", 2), ("not_null", 1)],
    )
