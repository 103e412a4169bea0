"""Tests for exact name search on large inputs. All names are synthetic."""

import pytest

from closebook.operators import name_search
from tests.support import brute_force
from tests.support.datasets import assert_same_rows
from tests.support.names import (
    ALPHABETS,
    generate_company_names,
    generate_near_threshold_names,
)


@pytest.mark.parametrize(
    ("letters", "threshold"),
    [(ALPHABETS[0], 85), (ALPHABETS[1], 85), (ALPHABETS[1], 90)],
)
def test_tiled_search_matches_brute_force(spark, monkeypatch, letters, threshold):
    monkeypatch.setattr(name_search, "TILED_FROM_PAIRS", 0)
    queries, master = generate_near_threshold_names(letters, masters=60, wanted=300)
    queries = [*queries, "", None]
    master = [*master, (900, ""), (901, None)]
    dfs = spark.createDataFrame(zip(queries), "name string"), spark.createDataFrame(
        master, "id bigint, name string"
    )
    expected = brute_force.best_matches(queries, master, threshold)
    matches_df = name_search.best_matches(*dfs, threshold)
    assert_same_rows(
        matches_df.drop("match"), [(name, *match) for name, match in expected.items()]
    )


def test_large_search_scores_at_most_one_pair_per_query(spark, monkeypatch):
    pair_counts = []
    original_scored = name_search.scored
    monkeypatch.setattr(
        name_search,
        "scored",
        lambda df, *_: pair_counts.append(df.count()) or original_scored(df),
    )
    assert (
        name_search.best_matches(
            *generate_company_names(spark, 40_000, 1400)[2:]
        ).count()
        > 1000
    )
    assert 0 < sum(pair_counts) <= 1400, pair_counts
