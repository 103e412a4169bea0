"""Tests for drift detection on samples with known results."""

import math

import pytest
from pyspark.sql import functions as F

from closebook.operators import drift
from closebook.plans.monitoring.drift import drift_by_centre_report
from closebook.scratch import materialize


@pytest.fixture(scope="module")
def verdicts(spark):
    """Return drift results for stable and drifted columns, in a small and a large sample."""
    df = (
        spark.createDataFrame([(300,), (3000,)], "size int")
        .selectExpr("size", "explode(sequence(0, 2 * size - 1)) AS id")
        .selectExpr("size", "id % size AS i", "id div size AS late")
        .selectExpr(
            "*",
            "i * 7 AS steady",
            "(i + late * size / 3) * 7 AS shifted",
            "4 AS constant",
            "i % 3 AS steady_kind",
            "i % (3 + late) AS new_kind",
            "i % (2 + late) = 0 AS flag",
        )
    )
    counts = drift.count_values_by_sample(
        df,
        F.expr("late = 0"),
        ["steady", "shifted", "constant"],
        ["steady_kind", "new_kind", "flag"],
        by=["size"],
    )
    return {
        (row.size, row.column_name): row
        for row in drift.detect_drift(counts, ["size", "column_name"]).collect()
    }


def test_drift_methods_depend_only_on_column_type(verdicts):
    for (_, column), row in verdicts.items():
        is_numeric = column in ("steady", "shifted", "constant")
        assert row.test == ("kolmogorov_smirnov" if is_numeric else "chi_square")
        assert row.measure == ("wasserstein" if is_numeric else "jensen_shannon")


def test_false_positive_rate_is_low_across_sample_sizes(spark):
    def uniform_sql(salt: int) -> str:
        return f"pmod(xxhash64(trial, id, {salt}), 100000) / 100000"

    trials = spark.range(1200).selectExpr(
        "id AS trial", "element_at(array(40, 200, 1100), int(id % 3 + 1)) AS size"
    )
    df = trials.selectExpr("*", "explode(sequence(1, 3 * size)) AS id").selectExpr(
        "*", f"{uniform_sql(1)} AS amount", f"int(4 * sqrt({uniform_sql(2)})) AS kind"
    )
    counts = drift.count_values_by_sample(
        df, F.expr("id <= size"), ["amount"], ["kind"], by=["trial", "size"]
    )
    results = drift.detect_drift(materialize(counts), ["trial", "size", "column_name"])
    rates = results.groupBy("size", "column_name").agg(
        F.expr("avg(int(p_value < 0.05))"), F.expr("avg(int(drifted))")
    )
    for _, _, false_positive_rate, drift_rate in rates.collect():
        assert 0.015 < false_positive_rate < 0.085 and drift_rate <= false_positive_rate


def test_flags_drift_only_for_changed_distributions(verdicts):
    for (_, column), row in verdicts.items():
        assert row.drifted == (column in ("shifted", "new_kind", "flag"))
        assert row.drifted or row.statistic == pytest.approx(0, abs=1e-12)


def test_statistics_match_hand_computed_values(verdicts):
    assert verdicts[300, "shifted"].statistic == pytest.approx(1 / 3)
    assert verdicts[3000, "shifted"].distance == pytest.approx(
        1000 / math.sqrt((3000**2 - 1) / 12)
    )
    assert verdicts[300, "new_kind"].statistic == pytest.approx(3 * 25**2 / 175 + 75)
    assert verdicts[300, "flag"].statistic == pytest.approx(50**2 / 250 + 50**2 / 350)


def test_report_covers_each_column_for_centres_with_both_samples(spark, dataset):
    exact = {
        centre: statistic
        for centre, _, _, statistic in dataset.expected("drift_by_centre")[1]
    }
    rows = drift_by_centre_report(spark, dataset.folder).collect()
    columns = ("compte_id", "montant_reel", "quantite")
    assert sorted(row[:2] for row in rows) == [
        (centre, column) for centre in sorted(exact) for column in columns
    ]
    for row in rows:
        if row.column_name == "montant_reel":
            assert row.statistic == pytest.approx(exact[row.centre_cout_id])
