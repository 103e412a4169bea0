"""Tests for nearest-name search (no threshold), against brute force. Names are synthetic or from the sample data."""

import random
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest

from closebook.operators import nearest_names as search
from closebook.operators.nearest_names import ceiling, nearest_names
from closebook.plans.migration.matching import unmatched_nearest_customer
from tests.support import brute_force
from tests.support.datasets import assert_same_rows
from tests.support.names import (
    ALPHABETS,
    generate_company_names,
    perturb_name,
    generate_name,
    generate_near_threshold_names,
)

MIN_POSITIVE_SCORE = 1e-6


def test_score_never_exceeds_upper_bound(spark):
    rng, rows = random.Random(29), []
    for _ in range(20_000):
        letters = rng.choice(ALPHABETS)
        left = generate_name(rng, letters)
        right = perturb_name(
            rng, left if rng.random() < 0.6 else generate_name(rng, letters), letters
        )
        row = {
            "score": brute_force.score(left, right),
            "letters": (Counter(left) & Counter(right)).total(),
        }
        row["pairs"] = (
            Counter(pairwise(f" {left} ")) & Counter(pairwise(f" {right} "))
        ).total()
        for side, name in (("left", left), ("right", right)):
            row |= {
                side: name,
                f"{side}_length": len(name),
                f"{side}_span": len(" ".join(set(name.split()))),
            }
        if not (
            round(row["score"], 6) == 85.5 and set(left.split()) & set(right.split())
        ):
            rows.append(row)
    bounds_df = spark.createDataFrame(pa.Table.from_pylist(rows)).withColumn(
        "ceiling", ceiling("pairs", "letters")
    )
    assert bounds_df.filter("NOT ceiling >= score - 1e-9").take(3) == []


@pytest.mark.parametrize("letters", ALPHABETS)
def test_nearest_name_matches_brute_force_even_at_low_similarity(spark, letters):
    rng, (queries, master) = random.Random(31), generate_near_threshold_names(
        letters, masters=60, wanted=80
    )
    queries += [generate_name(rng, f"{letters}#") for _ in range(150)] + [
        "#",
        "#" * 90 + "A",
        "A#" * 50,
        "",
        None,
    ]
    master += [(900, ""), (901, None)]
    matches_df = nearest_names(
        spark.createDataFrame(zip(queries), "name string"),
        spark.createDataFrame(master, "id bigint, name string"),
    )
    expected = brute_force.best_matches(queries, master, MIN_POSITIVE_SCORE)
    assert "#" not in expected
    assert_same_rows(
        matches_df.drop("match"), [(name, *match) for name, match in expected.items()]
    )


def test_close_match_prunes_most_candidates(spark, monkeypatch):
    pair_counts, original_scored = [], search.scored
    monkeypatch.setattr(
        search,
        "scored",
        lambda df: pair_counts.append(df.count()) or original_scored(df),
    )
    nearest_names(*generate_company_names(spark, 3000, 60)[2:])
    assert 0 < sum(pair_counts) < 0.1 * 3000 * 60, pair_counts


def test_returns_nearest_customer_for_every_unmatched_code(spark, dataset):
    unmatched_codes = [
        code
        for code, customer_id, *_ in dataset.expected("reconcile_customers")[1]
        if customer_id is None
    ]
    erp_names = dict(dataset.rows("SELECT cdcli, rscli FROM erp_client"))
    crm_names = dict(dataset.rows("SELECT client_id, libelle FROM crm_client"))
    normalized_names = {
        code: brute_force.normalize(erp_names[code]) for code in unmatched_codes
    }
    master = [(key, brute_force.normalize(name)) for key, name in crm_names.items()]
    matches = brute_force.best_matches(
        normalized_names.values(), master, MIN_POSITIVE_SCORE
    )
    nearest = (
        (code, *matches.get(normalized_names[code], (None, 0.0)))
        for code in unmatched_codes
    )
    expected = [
        (code, erp_names[code], key, crm_names.get(key), score)
        for code, key, score in nearest
    ]
    assert_same_rows(unmatched_nearest_customer(spark, dataset.folder), expected)
