"""Tests for sorted-neighbour pairing in approximate search, against a global sort. All keys and names are synthetic."""

import random

import pytest

from closebook.operators import name_forest
from closebook.operators.name_offers import distinct_names
from tests.support.datasets import assert_same_rows
from tests.support.names import generate_company_names


@pytest.mark.parametrize(
    ("count", "tasks", "unknown_share"), [(8, 5, 0.2), (4, 3, 0.9)]
)
def test_neighbours_are_found_across_batches_and_partitions(
    spark, session_settings, count, tasks, unknown_share
):
    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng, block_size = random.Random(41), count // 2
    rows = [
        (
            key,
            key,
            rng.random() < unknown_share,
            rng.getrandbits(16),
            0,
            rng.randbytes(4),
        )
        for key in range(600)
    ]
    master, queries = [], []
    for key, _, on_left, mask, *_ in sorted(rows, key=lambda row: row[-1]):
        (queries if on_left else master).append(
            (key, mask, (len(master) + block_size // 2) // block_size)
        )
    expected = [
        (left_id, right_id)
        for left_id, left_mask, next_block in queries
        for right_id, right_mask, _ in master[
            max(next_block - 1, 0) * block_size : (next_block + 1) * block_size
        ]
        if 2 * (left_mask & right_mask).bit_count()
        >= min(left_mask.bit_count(), right_mask.bit_count()) - 1
    ]
    keyed_df = spark.createDataFrame(
        rows, "id long, first_id long, on_left boolean, low long, high long, key binary"
    )
    assert_same_rows(
        name_forest._pair_sorted_neighbours(keyed_df, count, tasks).distinct(), expected
    )


def test_approx_search_materializes_far_fewer_rows_than_it_sorts(spark, monkeypatch):
    stored_dfs = []
    materialize = name_forest.materialize
    monkeypatch.setattr(
        name_forest,
        "materialize",
        lambda df: stored_dfs.append(materialize(df)) or stored_dfs[-1],
    )
    name_forest.generate_candidates(
        distinct_names(*generate_company_names(spark, 2000, 20)[2:])[0]
    )
    assert (
        0
        < sum(df.count() for df in stored_dfs)
        < 2000 * name_forest.LshForestConfig().bands / 4
    )
