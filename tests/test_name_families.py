"""Tests for exact search on name families (groups of names sharing a common word). All names are synthetic."""

import random

import pyarrow as pa
import pytest

from closebook.operators import name_keys, name_tiles
from tests.support import brute_force

NAME_PREFIXES = ("COMPTOIR", "ATELIERS", "FONDERIE", "BRASSEUR")


def generate_name_families(prefixes):
    rng = random.Random(13)
    master = [
        f"{prefix} {''.join(rng.choices('BCDFGHJKLMNPQVWXZ', k=7))}"
        for prefix in prefixes
        for _ in range(30)
    ]
    typo_positions = [rng.randrange(len(name)) for name in master]
    queries = [
        f"{name[:pos]}Y{name[pos + 1 :]}" for name, pos in zip(master, typo_positions)
    ]
    return queries[::3] + [f"{name[:-2]}YY" for name in master[1::5]], master


@pytest.mark.parametrize(
    ("prefixes", "counted_share"),
    [
        (NAME_PREFIXES, 0.3),
        (["SOC CIV IMM"], 1),
        (["AB CDE", "CDE FGH", "FGH AB", "ABCDE"], 1),
    ],
)
def test_blocking_by_family_limits_comparisons_without_losing_matches(
    monkeypatch, prefixes, counted_share
):
    monkeypatch.setattr(name_keys, "MASTERS_PER_KEY", 10)
    monkeypatch.setattr(name_keys, "SEEKERS_PER_WAY", 0)
    (queries, master), pair_counts, original_counted = (
        generate_name_families(prefixes),
        [],
        name_tiles._counted,
    )

    def record_pair_count(names, thresholds, query_indices, master_indices, between):
        pair_counts.append(len(query_indices) * len(master_indices))
        return original_counted(
            names, thresholds, query_indices, master_indices, between
        )

    monkeypatch.setattr(name_tiles, "_counted", record_pair_count)
    ids = list(range(len(master)))
    candidates = name_tiles._search_tile(
        pa.table({"name": queries, "floor": [85.0] * len(queries)}),
        pa.table(
            {"match": master, "first_id": ids, "match_id": ids, "tile": [0] * len(ids)}
        ),
    )
    matches = {
        row["name"]: row["match_id"]
        for row in candidates.to_pylist()
        if row["score"] >= 85
    }
    assert matches == {
        name: key
        for name, (key, _) in brute_force.best_matches(
            queries, list(zip(ids, master))
        ).items()
    }
    assert 0 < sum(pair_counts) <= counted_share * len(queries) * len(master)
