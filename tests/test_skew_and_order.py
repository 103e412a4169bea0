"""Tests for salted joins, global ordering and the median split on skewed input."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from closebook.operators.ordering import (
    in_older_half,
    pair_consecutive_values,
    with_exclusive_prefix_sum,
)
from closebook.operators.skew import (
    MAX_PREFILTER_KEYS,
    prefilter,
    salted_join,
    repartition_if_small,
    repartition_if_few_row_groups,
    tiled_join,
)
from closebook.plans.migration.lines import migrate_lines
from closebook.sources.tables import SCHEMAS
from tests.support.awkward import make_legacy_line
from tests.support.datasets import assert_same_rows


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows are identical and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key"
    return spark.range(6000, numPartitions=12).selectExpr(
        key_expr, "'x' AS other", "IF(id % 3 = 0, 0, id) AS value"
    )


@pytest.fixture(scope="module")
def lookup(spark):
    rows = [
        (1, "x", "hot"),
        (1, "x", "again"),
        (1, "y", "no rows"),
        (4, "x", "cold"),
        (None, "x", "null key"),
    ]
    return spark.createDataFrame(rows, "key bigint, other string, label string")


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_salted_join_matches_unsalted_join(lopsided, lookup, how):
    expected_df = lopsided.join(lookup, ["key", "other"], how)
    salted_df = salted_join(lopsided, lookup, ["key", "other"], how, hot_key_rows=50)
    assert salted_df.columns == expected_df.columns
    assert_same_rows(salted_df, expected_df.collect())


def test_salted_join_distributes_duplicates_and_null_keys_across_partitions(
    lopsided, lookup, session_settings
):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    joined_df = salted_join(lopsided, lookup, ["key", "other"], "full", hot_key_rows=50)
    task_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("key")
        .agg(F.count_distinct("task"))
    )
    assert (
        min(count for key, count in task_counts_df.collect() if key in (1, None)) >= 4
    )


def test_tiled_join_distributes_key_skewed_on_both_sides(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    left_df, right_df = (
        spark.range(size).selectExpr(key_expr, f"id AS {name}")
        for size, name in ((600, "a"), (900, "b"))
    )
    tiled_df = tiled_join(left_df, right_df, "key", tile_rows=50)
    assert_same_rows(tiled_df, left_df.join(right_df, "key").collect())
    partition_sizes = [
        count for _, count in tiled_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_migrate_lines_distributes_skewed_customer_code_across_partitions(
    spark, session_settings
):
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    rows = [
        make_legacy_line(numpce=f"V{key:06}", cdcli=f"{key if key % 3 else 1:05}")
        for key in range(3000)
    ]
    crosswalk_df = spark.createDataFrame(
        [("00001", 7, "nom", 90.0)], ["cdcli", "client_id", "methode", "score"]
    )
    migrated_df = migrate_lines(
        spark.createDataFrame(rows, SCHEMAS["erp_ligne"]), crosswalk_df, hot_key_rows=50
    )
    assignments = migrated_df.select("client_id", F.spark_partition_id()).collect()
    hot_key_counts = Counter(
        partition_id for client_id, partition_id in assignments if client_id == 7
    )
    assert (len(assignments), hot_key_counts.total()) == (3000, 1001) and max(
        hot_key_counts.values()
    ) < 400


def test_prefilter_applies_only_within_broadcast_limit(lopsided, lookup):
    assert_same_rows(
        prefilter(lopsided, lookup.select("key"), key_count=5),
        lopsided.filter("key IN (1, 4)").collect(),
    )
    assert (
        prefilter(lopsided, lookup.select("key"), key_count=MAX_PREFILTER_KEYS + 1)
        is lopsided
    )


def test_only_small_inputs_are_repartitioned(spark):
    small_df = spark.range(100_000, numPartitions=1)
    large_df = spark.range(10**10)
    assert repartition_if_small(large_df) is large_df
    assert (
        repartition_if_small(small_df).rdd.getNumPartitions() > 1
        or spark.sparkContext.defaultParallelism <= 2
    )


def test_only_tables_with_few_row_groups_are_repartitioned(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for name, num_files in (("one", 1), ("many", cores)):
        spark.range(20_000, numPartitions=num_files).write.parquet(f"{tmp_path}/{name}")
    single_file_df, multi_file_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("one", "many")
    )
    assert (
        repartition_if_few_row_groups(multi_file_df, bytes_per_task=1) is multi_file_df
        and repartition_if_few_row_groups(single_file_df) is single_file_df
    )
    repartitioned_df = repartition_if_few_row_groups(single_file_df, bytes_per_task=1)
    assert (
        repartitioned_df.select(F.spark_partition_id()).distinct().count() == cores
        or cores <= 2
    )
    assert_same_rows(repartitioned_df, single_file_df.collect())


def test_prefix_sum_accumulates_across_range_partitions(spark, session_settings):
    session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1000).selectExpr("id", "id % 4 AS weight")
    expected = [
        (key, key % 4, sum(higher_key % 4 for higher_key in range(key + 1, 1000)))
        for key in range(1000)
    ]
    assert_same_rows(
        with_exclusive_prefix_sum(df, F.desc("id"), "ahead", "weight"), expected
    )


def test_pair_consecutive_values_ignores_gaps_duplicates_and_nulls(spark):
    days_df = spark.createDataFrame([(5,), (1,), (5,), (9,), (None,)], "day int")
    assert_same_rows(pair_consecutive_values(days_df, "day"), [(1, 5), (5, 9)])


@pytest.mark.parametrize("count", [0, 1, 2, 3, 1001])
def test_median_split_is_exact_with_skewed_dates_and_sparse_ids(spark, count):
    rng = random.Random(count)
    ids = [
        -(2**63),
        2**63 - 1,
        *(2**40 + offset for offset in rng.sample(range(5000), 999)),
    ][:count]
    rows = [
        (date(2025, 1, 2 if index < 2 else rng.choice([1, 2, 2, 2, 3])), key)
        for index, key in enumerate(ids)
    ]
    df = spark.createDataFrame(rows, "day date, id bigint").checkpoint()
    assert_same_rows(
        df.filter(in_older_half(df, "day", "id")), sorted(rows)[: count // 2]
    )
