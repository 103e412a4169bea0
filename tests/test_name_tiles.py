"""Tests for tiled name search, against brute force. All names are synthetic."""

import random

import pytest

from closebook.operators import name_tiles
from closebook.operators import nearest_names as search
from tests.support import brute_force
from tests.support.datasets import assert_same_rows
from tests.support.names import (
    ALPHABETS,
    generate_company_names,
    generate_name,
    generate_near_threshold_names,
)


@pytest.mark.parametrize("letters", ALPHABETS)
def test_small_tile_batch_and_candidate_limits_do_not_change_nearest_name(
    spark, monkeypatch, letters
):
    sizes = {
        "SEEKERS_PER_TILE": 50,
        "MASTERS_PER_TILE": 30,
        "PAIRS_AT_ONCE": 200,
        "MANY_CANDIDATES": 5,
        "GUESSES": 2,
    }
    for setting, size in sizes.items():
        monkeypatch.setattr(name_tiles, setting, size)
    rng, (queries, master) = random.Random(37), generate_near_threshold_names(
        letters, masters=40, wanted=70
    )
    long_names = [
        " ".join(generate_name(rng, letters) for _ in range(num_parts))
        for num_parts in (4, 6, 24) * 2
    ]
    queries = queries + long_names[:3]
    master = master + list(enumerate(long_names[3:], 500))
    matches_df = search.nearest_names(
        spark.createDataFrame(zip(queries), "name string"),
        spark.createDataFrame(master, "id bigint, name string"),
    )
    expected = brute_force.best_matches(queries, master, 1e-6)
    assert_same_rows(
        matches_df.drop("match"), [(name, *match) for name, match in expected.items()]
    )


def test_query_without_close_match_yields_at_most_one_pair_per_pass(spark, monkeypatch):
    pair_counts, original_scored = [], search.scored
    monkeypatch.setattr(
        search,
        "scored",
        lambda df: pair_counts.append(df.count()) or original_scored(df),
    )
    unrelated_df = generate_company_names(spark, 40, 1)[3]
    master_df = generate_company_names(spark, 2000, 1)[3]
    assert search.nearest_names(unrelated_df, master_df).count() == 40
    assert 0 < max(pair_counts) <= 40, pair_counts


@pytest.mark.parametrize(
    ("seekers", "masters"),
    [(1, 1), (40_000, 560_000), (300_000, 3_400_000), (10**7, 50)],
)
def test_tile_size_is_bounded_with_minimal_master_replication(seekers, masters):
    query_strips, master_strips = name_tiles.compute_strip_counts(
        seekers, masters, cores=12
    )
    assert (
        (query_strips - 1) * name_tiles.SEEKERS_PER_TILE
        < seekers
        <= query_strips * name_tiles.SEEKERS_PER_TILE
    )
    assert masters <= master_strips * name_tiles.MASTERS_PER_TILE
