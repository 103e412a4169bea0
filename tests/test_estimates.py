"""Tests that sketch-based reports match the exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from closebook.operators import drift
from closebook.plans.controlling.revenue import active_customers_approx
from closebook.plans.monitoring.drift import (
    QUANTILES,
    amount_quantiles_approx,
    drift_by_centre_approx,
)


def test_approx_active_customers_are_within_five_percent(spark, dataset):
    exact = {row[:3]: row[3] for row in dataset.expected("active_customers")[1]}
    estimated = {
        row[:3]: row[3]
        for row in active_customers_approx(spark, dataset.folder).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_drift_by_centre_is_within_tolerance(spark, dataset):
    exact = {row[:3]: row[3] for row in dataset.expected("drift_by_centre")[1]}
    estimated = {
        row[:3]: row[3]
        for row in drift_by_centre_approx(spark, dataset.folder).collect()
    }
    assert estimated == pytest.approx(exact, abs=0.02)


def test_approx_ks_statistic_is_accurate_on_large_groups_with_many_ties(spark):
    df = spark.range(400_000).selectExpr(
        "id % 3 AS grp",
        "id < 150000 AS early",
        "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN id div 90000 ELSE hash(id) + id * 999 END AS x",
    )
    exact = drift.kolmogorov_smirnov(
        drift.count_values_by_sample(df, F.col("early"), ["x"], by=["grp"]), ["grp"]
    )
    estimated = drift.approximate_kolmogorov_smirnov(df, F.col("early"), "x", ["grp"])
    expected = dict(exact.select("grp", "statistic").collect())
    assert dict(estimated.select("grp", "statistic").collect()) == pytest.approx(
        expected, abs=0.02
    )


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, dataset):
    amounts = defaultdict(list)
    for _, day, _, account, _, _, amount, _ in dataset.expected("accepted_sales")[1]:
        amounts[day.replace(day=1), account].append(amount)
    rows = amount_quantiles_approx(spark, dataset.folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(amounts)
    for row in rows:
        values = sorted(amounts[row.periode, row.compte_id])
        assert (row.sale_count, row.min_montant, row.max_montant) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, level in QUANTILES.items():
            lower = bisect_left(values, row[name])
            upper = bisect_right(values, row[name])
            assert (
                lower < upper
                and lower / len(values) <= level + 0.005
                and upper / len(values) >= level - 0.005
            )
