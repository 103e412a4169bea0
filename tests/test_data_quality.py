"""Tests for failing-row reports and value-based foreign key discovery. All data is synthetic."""

import json

from closebook.operators.data_tests import ColumnTests, failing_rows, primary_key_tests
from closebook.operators.inclusion import find_inclusion_dependencies
from tests.support.datasets import assert_same_rows

SUITE = (
    primary_key_tests("orders", "id"),
    primary_key_tests("shops", "id"),
    ColumnTests(
        "orders",
        "shop",
        not_null=True,
        accepted_values=("1", "2"),
        parent=("shops", "id"),
    ),
)


def test_returns_failing_rows_for_each_test_type(spark):
    rows = [(1, 1), (1, 1), (2, 2), (None, 3), (None, None), (3, 1)]
    tables = {
        "orders": spark.createDataFrame(rows, "id int, shop int"),
        "shops": spark.range(2),
    }
    failures_df = failing_rows(tables, SUITE)
    assert_same_rows(
        failures_df.drop("table_name", "record"),
        [
            *[("id", "unique", "1", "1"), ("id", "not_null", None, None)] * 2,
            ("shop", "relationships", "2", "2"),
            ("shop", "relationships", None, "3"),
            ("shop", "accepted_values", None, "3"),
            ("shop", "not_null", None, None),
        ],
    )
    assert json.loads(
        failures_df.filter("test = 'accepted_values'").first().record
    ) == {"id": None, "shop": 3}
    no_failures_df = failing_rows(
        tables | {"orders": tables["orders"].filter("id = 3")}, SUITE
    )
    assert no_failures_df.isEmpty() and no_failures_df.dtypes == failures_df.dtypes


def test_inclusion_dependencies_filter_by_row_containment_and_type_and_rank_by_name_then_coverage(
    spark,
):
    tables = {
        "shops": spark.range(10).selectExpr("id AS shop", "string(id) AS `shop code`"),
        "sizes": spark.range(4).selectExpr(
            "int(id) AS size", "nullif(id, 0) + 100 AS almost_a_key"
        ),
        "orders": spark.range(110).selectExpr(
            "CASE WHEN id < 95 THEN id % 2 WHEN id < 100 THEN -id END AS shop",
            "IF(id < 104, 1, -1) AS just_too_few",
            "'7' AS text",
            "101 AS in_no_key",
            "string(NULL) AS nothing",
            "1.0 AS amount",
        ),
        "empty": spark.range(0),
    }
    assert_same_rows(
        find_inclusion_dependencies(tables),
        [
            ("orders", "shop", "shops", "shop", 100, 95, 0.95, 0.2, 1),
            ("orders", "shop", "sizes", "size", 100, 95, 0.95, 0.5, 2),
            ("orders", "text", "shops", "shop code", 110, 110, 1.0, 0.1, 1),
        ],
    )
