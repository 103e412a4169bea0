"""Tests for multiset comparison of query results."""

from datetime import date
from decimal import Decimal

import pytest

from closebook.operators.comparison import diff_results, score_answers
from tests.support.datasets import assert_same_rows

DAY = date(2025, 1, 31)


@pytest.mark.parametrize(
    ("candidate", "schema", "agrees"),
    [
        (
            [(None, None), (100.001, "2025-01-31"), (99.995, "2025-01-31")],
            "n double, t string",
            True,
        ),
        ([(None, None), (100.01, DAY), (100.0, DAY)], "n double, t date", False),
        ([(None, None), (100.0, DAY)], "n double, t date", False),
        ([(None, None), ("100.00", DAY), ("100.00", DAY)], "n string, t date", False),
        ([(float("nan"), None), (100.0, DAY), (100.0, DAY)], "n double, t date", False),
        (
            [(None, None, None), (100, DAY, None), (100, DAY, None)],
            "n int, t date, extra int",
            False,
        ),
        ([], "n double, t date", False),
    ],
)
def test_diff_compares_only_values_and_row_counts(spark, candidate, schema, agrees):
    expected_df = spark.createDataFrame(
        [(DAY, Decimal(100)), (DAY, Decimal(100)), (None, None)],
        "d date, `a.b` decimal(9,2)",
    )
    assert (
        diff_results(expected_df, spark.createDataFrame(candidate, schema)).isEmpty()
        == agrees
    )


def test_failed_case_lowers_accuracy(spark):
    cases_df = spark.createDataFrame(
        [(1, False), (2, False), (3, True), (4, False)], "case_id int, failed boolean"
    )
    expected_df = spark.createDataFrame(
        [(1, 5), (2, 5), (3, 5)], "case_id int, answer int"
    )
    candidate_df = spark.createDataFrame([(1, 5), (3, 5)], "case_id int, reply int")
    expected_scores = [
        (1, "ok", 0.5),
        (2, "wrong", 0.5),
        (3, "failed", 0.5),
        (4, "ok", 0.5),
    ]
    assert_same_rows(
        score_answers(cases_df, expected_df, candidate_df), expected_scores
    )
