"""Tests for the customer matching model, including its accuracy on held-out customer codes."""

import random

import pytest
from pyspark.sql import functions as F

from closebook.plans.migration.learned import (
    TRAIN_TEST_SPLIT_SQL,
    train_and_predict_matches,
    learned_customer_match,
    write_learned_matches,
)
from closebook.plans.migration.matching import (
    load_customer_tables,
    evaluate_matching,
    with_business_id_match,
)
from closebook.sources.lake import Lake
from closebook.sources.tables import SCHEMAS
from tests.support.datasets import assert_same_rows


@pytest.fixture(scope="module")
def trained(spark, data_dir):
    legacy_df, master_df = load_customer_tables(spark, str(data_dir / "sf0.1"))
    lake = Lake.temporary(spark)
    return legacy_df, master_df, write_learned_matches(lake, legacy_df, master_df), lake


def test_model_outperforms_business_id_baseline_on_test_split(trained):
    legacy_df, master_df, _, lake = trained
    test_df = with_business_id_match(
        legacy_df.filter(f"{TRAIN_TEST_SPLIT_SQL} = 'test'"), master_df
    )
    baseline_metrics = evaluate_matching(test_df, {"siret": "by_siret"}).first()
    model_metrics = lake.reports.read("learned_match_quality").first()
    assert model_metrics.match_precision > 0.9
    assert model_metrics.f1 > baseline_metrics.f1


def test_predictions_are_independent_of_test_labels_and_row_order(trained):
    legacy_df, master_df, matches_df, _ = trained
    relabelled_df = legacy_df.withColumn(
        "client_crm_id",
        F.expr(f"IF({TRAIN_TEST_SPLIT_SQL} = 'train', client_crm_id, 1)"),
    )
    assert_same_rows(
        train_and_predict_matches(
            relabelled_df.repartition(3), master_df.repartition(5)
        ),
        matches_df.collect(),
    )


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_returns_one_row_per_code_with_few_or_no_labels(spark, request, tables):
    dataset = request.getfixturevalue(tables)
    rows = learned_customer_match(spark, dataset.folder).collect()
    assert sorted((row.cdcli,) for row in rows) == sorted(
        dataset.rows("SELECT cdcli FROM erp_client")
    )
    assert all(
        0 <= row.confidence <= 1 and (row.client_id is None) == (row.confidence < 0.5)
        for row in rows
    )


def test_matches_middle_customer_among_those_sharing_a_business_id(spark):
    # Names are synthetic. Each business ID has three customers, and the legacy record misspells the middle one's name.
    rng = random.Random(4)
    names = ["".join(rng.choices("BCDFGKLMNPRTVAEIOU", k=14)) for _ in range(180)]
    master_rows = [
        (key, None, name, None, f"{key // 3 + 1:014}") for key, name in enumerate(names)
    ]
    legacy_rows = [
        (f"{key // 3:05}", names[key][:-1] + "Z", f"{key // 3 + 1:014}", True, key)
        for key in range(1, 180, 3)
    ]
    # Add a closer name under another business ID so that name search alone cannot find the true customer.
    master_rows += [
        (1000 + key, None, name.lower(), None, "9" * 14)
        for _, name, _, _, key in legacy_rows
    ]
    legacy_df = spark.createDataFrame(legacy_rows, SCHEMAS["erp_client"])
    matches_df = train_and_predict_matches(
        legacy_df, spark.createDataFrame(master_rows, SCHEMAS["crm_client"])
    )
    assert_same_rows(
        matches_df.select("cdcli", "client_id"),
        [(row[0], row[4]) for row in legacy_rows],
    )
