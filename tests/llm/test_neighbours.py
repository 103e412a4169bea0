"""Tests for multi-probe LSH and nearest-neighbour search against brute force, using synthetic and sample vectors."""

import math
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from closebook.llm.neighbours import IndexSettings, NeighbourIndex
from closebook.llm.queries import nearest_embeddings
from closebook.llm.stable_hashing import HashFamily
from tests.llm.support import (
    to_multiset,
    get_executed_plan,
    table,
    with_colliding_columns,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def inner_product(left, right):
    total = 0.0
    for a, b in zip(left, right):
        total += float(a) * float(b)
    return total


def brute_force_neighbours(vectors, query_ids, k=20):
    """Return the exact top-k neighbours by inner product as (query_id, rank, vec_id, score) rows."""
    rows = []
    for query_id in query_ids:
        scored = sorted(
            (-inner_product(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return rows


def compute_recall(result_df, vectors, query_ids):
    """Assert that the result has all ranks, exact scores and the correct order, then return recall@20."""
    rows = sorted(map(tuple, result_df.collect()))
    assert [row[:2] for row in rows] == list(product(sorted(query_ids), range(1, 21)))
    assert all(
        score == inner_product(vectors[query_id], vectors[vec_id])
        for query_id, _, vec_id, score in rows
    )
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(vectors, query_ids)
    }
    return len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in rows}
    ) / len(ground_truth)


def embeddings(spark, matrix):
    vectors = dict(enumerate(np.float32(matrix).tolist()))
    return vectors, table(spark, vectors.items(), EMBEDDINGS_SCHEMA)


def test_probes_buckets_in_order_of_squared_boundary_distance():
    family = replace(
        HashFamily.draw(dimensions=5, longest=1.0, tables=2, hashes=4),
        width=1.5,
        probes=30,
    )
    query = np.array([0.6, 0, 0, 0.8, 0])
    [sequences] = family.probe_sequences(query[None])
    assert sequences[:, 0].tolist() == family.buckets(query[None])[0].tolist()
    for table_idx, sequence in enumerate(sequences):
        slots, fractions = np.divmod(
            family.directions[:, table_idx, :-1] @ query / 1.5
            + family.offsets[:, table_idx],
            1,
        )
        perturbations = np.array(list(product((-1, 0, 1), repeat=4)))
        scores = np.square(
            np.where(perturbations < 0, fractions, (1 - fractions) * perturbations)
        ).sum(axis=1)
        buckets = (
            table_idx
            + (slots.astype(int) + perturbations) @ family.multipliers[:, table_idx]
        )
        assert sequence.tolist() == buckets[scores.argsort()[:30]].tolist()


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_recall_on_sample_data(spark, data_dir, size):
    arrow_table = pq.read_table(data_dir / size / "embeddings.parquet")
    vectors = dict(
        zip(arrow_table["vec_id"].to_pylist(), arrow_table["embedding"].to_pylist())
    )
    result_df = nearest_embeddings(spark, str(data_dir / size))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        compute_recall(
            result_df, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0]
        )
        >= 0.93
    )


def test_saved_index_has_high_recall_with_few_candidates_on_clustered_vectors(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(150, 16)).repeat(40, axis=0) + rng.normal(
        0, 0.12, (6000, 16)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors, embeddings_df = embeddings(spark, matrix)
    NeighbourIndex.build(embeddings_df).save(str(tmp_path))
    index = NeighbourIndex.load(spark, str(tmp_path))
    queries_df = embeddings_df.filter("vec_id % 100 = 0")
    recall = compute_recall(index.search(queries_df), vectors, range(0, 6000, 100))
    assert recall >= 0.9 and index.recall(queries_df) == pytest.approx(recall)
    buckets = index.family.buckets(matrix)
    sequences = index.family.probe_sequences(matrix[::100])
    assert (
        np.mean([np.isin(buckets, probes).any(axis=1).mean() for probes in sequences])
        < 0.1
    )


def test_tiled_search_handles_varying_norms_duplicates_and_bucket_skew(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(1500, 12)) * rng.lognormal(0, 0.5, (1500, 1))
    matrix[:500] = 3 * matrix[0]
    matrix[500:1000] = 3 * matrix[500] + rng.normal(0, 1e-3, (500, 12))
    vectors, embeddings_df = embeddings(spark, matrix)
    index = NeighbourIndex.build(embeddings_df)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    baseline_df = index.search(queries_df)
    assert (
        compute_recall(baseline_df, vectors, range(0, 1500, 20)) >= 0.9
        and index.size == 1000 + 21
    )
    tiled_df = replace(index, settings=IndexSettings(tile_components=12 * 160)).search(
        queries_df
    )
    assert to_multiset(tiled_df) == to_multiset(
        baseline_df
    ) and "Cartesian" not in get_executed_plan(tiled_df)


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    vectors = {
        0: [1.0, 0.0],
        7: [1.0, 0.0],
        3: [1.0, 0.0],
        -20: [-2.0, 0.5],
        5: [0.0, 0.0, 4.0],
        1 << 62: [0.5],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *vectors.items(),
        (7, vectors[7]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 100),
    ]
    df = with_colliding_columns(table(spark, rows, EMBEDDINGS_SCHEMA)).selectExpr(
        "*", "'mine' AS id", "1 AS vector"
    )
    assert to_multiset(NeighbourIndex.build(df).search(df)) == to_multiset(
        brute_force_neighbours(vectors, vectors)
    )


def test_empty_and_single_row_inputs_return_no_neighbours(spark):
    empty_df = table(spark, [], EMBEDDINGS_SCHEMA)
    single_row_df = table(spark, [(0, [1.0])], EMBEDDINGS_SCHEMA)
    assert NeighbourIndex.build(empty_df).search(single_row_df).collect() == []
    index = NeighbourIndex.build(single_row_df)
    assert (
        index.search(single_row_df).collect() == index.search(empty_df).collect() == []
    )
