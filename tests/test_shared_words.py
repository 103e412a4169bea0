"""Tests for shared-word candidates between names of different lengths. All names are synthetic."""

import pytest

from closebook.operators import name_offers, name_search, skew
from tests.support import brute_force
from tests.support.datasets import assert_same_rows


@pytest.mark.parametrize(("broadcast_keys", "sorted_words"), [(1000, 3), (0, 8)])
def test_large_search_prefilters_by_query_words_within_broadcast_limit(
    spark, monkeypatch, broadcast_keys, sorted_words
):
    filtered_dfs = []
    monkeypatch.setattr(name_search, "TILED_FROM_PAIRS", 0)
    monkeypatch.setattr(skew, "MAX_PREFILTER_KEYS", broadcast_keys)
    monkeypatch.setattr(
        name_offers,
        "prefilter",
        lambda *args: filtered_dfs.append(skew.prefilter(*args)) or filtered_dfs[-1],
    )
    queries = ["DORVAL KU", "PLUMIX ZANTEBROGUE", "HYW"]
    master = [
        (4, "DORVAL TRIMENACHOIS"),
        (2, "GRABOUTINESSE DORVAL"),
        (3, "PLUMIX OF"),
        (1, "VESTA NORD"),
    ]
    dfs = spark.createDataFrame(zip(queries), "name string"), spark.createDataFrame(
        master, "id bigint, name string"
    )
    expected = [
        (name, *match)
        for name, match in brute_force.best_matches(queries, master).items()
    ]
    assert_same_rows(name_search.best_matches(*dfs).drop("match"), expected)
    assert len(expected) == 2 and [words_df.count() for words_df in filtered_dfs] == [
        sorted_words
    ]
