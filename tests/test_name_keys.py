"""Tests for blocking-key candidate lookup within a tile, against brute force. All names are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from closebook.operators import name_keys, name_tiles
from tests.support import brute_force
from tests.support.names import (
    ALPHABETS,
    perturb_name,
    generate_name,
    generate_near_threshold_names,
)


def search_tile(
    queries: list[str], master_names: list[str], threshold: float
) -> dict[str, tuple[int, float]]:
    query_table = pa.table(
        {"name": queries, "floor": [float(threshold)] * len(queries)}
    )
    master_table = pa.table(
        {
            "match": master_names,
            "first_id": range(len(master_names)),
            "tile": [0] * len(master_names),
        }
    )
    candidates = name_tiles._search_tile(query_table, master_table).to_pylist()
    return {
        row["name"]: (row["first_id"], row["score"])
        for row in candidates
        if row["score"] >= threshold
    }


@pytest.mark.parametrize("floor", [55, 72, 80, 85, 93])
def test_pair_meeting_threshold_shares_word_or_blocking_key_or_is_unkeyed(
    monkeypatch, floor
):
    monkeypatch.setattr(name_keys, "SEEKERS_PER_WAY", 0)
    monkeypatch.setattr(name_keys, "MASTERS_PER_KEY", 10_000)
    rng = random.Random(floor)
    originals = [generate_name(rng, ALPHABETS[0]) for _ in range(1500)]
    queries, master_names = zip(
        *(
            rng.sample([name, perturb_name(rng, name, ALPHABETS[0])], 2)
            for name in originals
        )
    )
    names = name_tiles._NameArrays([*queries, *master_names])
    key_search = name_keys.BlockingKeySearch(
        names.characters, names.texts(), np.full(len(queries), floor - 1e-6)
    )
    candidate_ids = {
        i
        for left, right in key_search.by_characters()
        for i in left[right - left == len(queries)].tolist()
    }
    for i, (a, b, (min_length, max_length)) in enumerate(
        zip(queries, master_names, key_search.unkeyed.T)
    ):
        if (
            i not in candidate_ids
            and not min_length <= len(b) <= max_length
            and not set(a.split()) & set(b.split())
        ):
            assert round(brute_force.score(a, b), 6) < floor, (a, b)


@pytest.mark.parametrize("letters", ALPHABETS)
def test_oversized_blocks_and_fewer_skips_do_not_change_best_match(
    monkeypatch, letters
):
    monkeypatch.setattr(name_keys, "SEEKERS_PER_WAY", 0)
    queries, master = generate_near_threshold_names(letters, masters=50, wanted=200)
    master_names = list(dict.fromkeys(name for _, name in master))
    queries = sorted(set(queries) - set(master_names))
    expected = brute_force.best_matches(queries, enumerate(master_names), 1e-6)
    # Shared-word candidates for names of different lengths are generated outside the tiled search.
    expected = {
        name: (key, round(score, 6))
        for name, (key, score) in expected.items()
        if round(score, 6) != 85.5
    }
    for max_skips, max_block_size, threshold in [
        (5, 200, 85),
        (5, 1, 80),
        (1, 3, 76),
        (3, 200, 60),
    ]:
        monkeypatch.setattr(name_keys, "MAX_SKIPS", max_skips)
        monkeypatch.setattr(name_keys, "MASTERS_PER_KEY", max_block_size)
        assert search_tile(list(expected), master_names, threshold) == {
            name: match for name, match in expected.items() if match[1] >= threshold
        }


def test_blocking_avoids_comparing_unrelated_names(monkeypatch):
    rng = random.Random(41)
    pair_counts = []
    add_bits = name_tiles._add_bits
    monkeypatch.setattr(
        name_tiles,
        "_add_bits",
        lambda acc, rows: pair_counts.append(8 * acc[0].size) or add_bits(acc, rows),
    )
    master_names = [
        " ".join("".join(rng.choices(ALPHABETS[0], k=rng.randint(6, 9))) for _ in "12")
        for _ in range(8000)
    ]
    matches = search_tile(
        [name[:3] + name[4:] for name in master_names], master_names, 85
    )
    assert sorted(key for key, _ in matches.values()) == list(range(8000))
    assert sum(pair_counts) < 0.01 * 8000**2
