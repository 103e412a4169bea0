"""Tests for the matching model when many customers share a name. All names and business IDs are synthetic."""

import random

from pyspark.sql import functions as F

from closebook.plans.migration import learned
from closebook.sources.tables import SCHEMAS


def create_customer_dfs(spark, master_rows, legacy_rows):
    return spark.createDataFrame(
        legacy_rows, SCHEMAS["erp_client"]
    ), spark.createDataFrame(master_rows, SCHEMAS["crm_client"])


def test_candidate_pairs_per_code_are_bounded_when_many_customers_share_a_name(spark):
    rng = random.Random(1)
    master_rows = [
        (key, None, "Dorval", None, str(rng.randrange(10**13, 10**14)))
        for key in range(400)
    ]
    legacy_rows = [
        (f"{key:05}", name, siret, False, None)
        for key, _, name, _, siret in master_rows[:100]
    ]
    pairs = learned.generate_candidate_pairs(
        *create_customer_dfs(spark, master_rows, legacy_rows)
    ).collect()
    assert len(pairs) < 4 * len(legacy_rows)
    assert sum(pair.weight for pair in pairs) == len(master_rows) * len(legacy_rows)


def test_grouping_same_name_customers_preserves_training_examples_and_best_matches(
    spark, monkeypatch
):
    rng = random.Random(2)
    name_variants = ["Dorval", "Dorval SA", "DORVAL", "Brelac", "S.A.", ".", None]
    business_ids = [str(rng.randrange(10**13, 10**14)) for _ in range(25)]

    def generate_business_id():
        digits = list(rng.choice(business_ids))
        for _ in range(rng.choice([0, 0, 1, 5, 6])):
            pos = rng.randrange(len(digits))
            digits[pos : pos + rng.randint(0, 1)] = rng.choice(["", "7", "X"])
        return rng.choice([None, "", "12", *["".join(digits)] * 9])

    master_rows = [
        (key, None, rng.choice(name_variants), None, generate_business_id())
        for key in [*range(150), 7, 149, None]
    ]
    legacy_rows = [
        (
            f"{key:05}",
            rng.choice([*name_variants, "Dorvall"]),
            generate_business_id(),
            True,
            rng.choice([None, *range(150)]),
        )
        for key in [*range(80), 3]
    ]
    legacy_df, master_df = create_customer_dfs(
        spark, master_rows + master_rows[:9], legacy_rows + legacy_rows[:9]
    )
    labels_df = legacy_df.select("cdcli", "client_crm_id")

    def summarize_pairs(max_namesakes):
        monkeypatch.setattr(learned, "MAX_LISTED_NAMESAKES", max_namesakes)
        pairs_df = learned.generate_candidate_pairs(
            legacy_df, master_df, labels_df.toDF("cdcli", "client_id")
        ).join(labels_df, "cdcli")
        grouped = pairs_df.groupBy(
            "cdcli", "features", "score", F.expr("client_id <=> client_crm_id")
        )
        return sorted(
            map(str, grouped.agg(F.sum("weight"), F.max("client_id")).collect())
        )

    assert summarize_pairs(max_namesakes=2) == summarize_pairs(max_namesakes=1000)
