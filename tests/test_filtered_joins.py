"""Tests for salted joins whose input has an expensive filter. All tables are synthetic."""

import pytest
from pyspark.sql import functions as F

from closebook.operators.skew import salted_join
from tests.support.datasets import assert_same_rows


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_detection_does_not_evaluate_filter(spark, how):
    filter_calls = spark.sparkContext.accumulator(0)
    filter_udf = F.udf(lambda key: filter_calls.add(1) or key != 1, "boolean")
    df = spark.range(600).selectExpr("id", "IF(id < 500, nullif(id % 3, 2), id) AS key")
    lookup = spark.range(550).selectExpr("id AS key", "-id AS found")
    joined = salted_join(
        df.filter(filter_udf("key")),
        lookup,
        ["key"],
        how,
        hot_key_rows=50,
        unfiltered=df,
    )
    assert filter_calls.value == 0
    assert_same_rows(
        joined, df.filter("key IS DISTINCT FROM 1").join(lookup, "key", how).collect()
    )


def test_full_outer_join_rejects_unfiltered_argument(spark):
    with pytest.raises(ValueError, match="its own rows"):
        salted_join(
            spark.range(1), spark.range(2), ["id"], "full", unfiltered=spark.range(3)
        )
