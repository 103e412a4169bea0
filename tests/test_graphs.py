"""Tests for graph operators against breadth-first search on random graphs with cycles, hubs and long chains."""

import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from closebook.operators.components import connected_components
from closebook.operators.graphs import (
    count_dependants,
    propagate_labels,
    shortest_paths,
)
from closebook.operators.hierarchy import roll_up
from tests.support.datasets import assert_same_rows


def tangle() -> list[tuple[int, int]]:
    rng = random.Random(5)
    return [(rng.randrange(60), rng.randrange(60)) for _ in range(80)]


GRAPHS = {
    "tangle": tangle(),
    "chain": [(node + 1, node) for node in range(130)],
    "hub": [edge for node in range(1, 40) for edge in ((50 + node, 50), (50, node))]
    + [(1, 0), (91, 51), (92, 91)],
}


def shortest_path_lengths(edges, start) -> dict[int, int]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for dst in adjacency[node] - distances.keys():
            distances[dst] = distances[node] + 1
            queue.append(dst)
    return distances


@pytest.mark.parametrize("shape", GRAPHS)
def test_shortest_paths(spark, shape):
    edges = GRAPHS[shape]
    expected = [
        (node, *entry)
        for node in dict(edges)
        for entry in shortest_path_lengths(edges, node).items()
        if entry[1]
    ]
    assert_same_rows(
        shortest_paths(spark.createDataFrame(edges, "node int, upstream int")), expected
    )


@pytest.mark.parametrize("nearest_only", [False, True])
@pytest.mark.parametrize("shape", GRAPHS)
def test_labels_propagate_downstream(spark, shape, nearest_only):
    edges, seeds = GRAPHS[shape], [0, 7, 8, 21]
    candidates_by_node = defaultdict(list)
    for seed in seeds:
        for node, distance in shortest_path_lengths(
            [edge[::-1] for edge in edges], seed
        ).items():
            candidates_by_node[node].append((distance, seed))
    expected = [
        (node, seed, distance)
        for node, candidates in candidates_by_node.items()
        for distance, seed in ([min(candidates)] if nearest_only else candidates)
    ]
    seeds_df = spark.createDataFrame(
        [(seed, seed) for seed in seeds], "node int, label int"
    )
    assert_same_rows(
        propagate_labels(
            seeds_df,
            spark.createDataFrame(edges, "node int, upstream int"),
            nearest_only,
        ),
        expected,
    )


@pytest.mark.parametrize("shape", [*GRAPHS, "trees on loops"])
def test_dependants_are_counted_by_kind(spark, shape):
    rng = random.Random(2)
    edges = GRAPHS.get(shape) or [
        (node, rng.randrange(min(node + 4, 90))) for node in range(3, 90)
    ] + [(80, 999)]
    distances_by_key = defaultdict(list)
    for dependant in dict(edges):
        for node, distance in shortest_path_lengths(edges, dependant).items():
            distances_by_key[node, dependant % 3] += [distance] * (node != dependant)
    nodes = spark.range(200).selectExpr("int(id) AS node", "id % 3 AS kind")
    counts = count_dependants(
        nodes, spark.createDataFrame(edges, "node int, upstream int")
    )
    assert_same_rows(
        counts,
        [
            (*key, len(hops), max(hops))
            for key, hops in distances_by_key.items()
            if hops
        ],
    )


def test_count_dependants_does_not_materialize_all_pairs_of_long_chain(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing = set(checkpoint_dir.rglob("part-*.parquet"))
    chain = spark.range(2000).selectExpr(
        "id AS node", "id - 1 AS upstream", "'table' AS kind"
    )
    counts = count_dependants(chain, chain)
    assert_same_rows(
        counts, [(node, "table", 1999 - node, 1999 - node) for node in range(-1, 1999)]
    )
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in set(checkpoint_dir.rglob("part-*.parquet")) - existing
        )
        < 30 * 2000
    )


def test_connected_components_by_contraction(spark):
    edges = GRAPHS["tangle"][:40] + [(100 + node, 101 + node) for node in range(30)]
    edges += [(200, 200 + node) for node in range(50)]
    undirected = [
        edge for src, dst in edges if src != dst for edge in ((src, dst), (dst, src))
    ]
    members = defaultdict(set)
    for node, component in connected_components(
        spark.createDataFrame(edges, "a int, b int")
    ).collect():
        members[component].add(node)
    assert set(map(frozenset, members.values())) == {
        frozenset(shortest_path_lengths(undirected, node)) for node, _ in undirected
    }


@pytest.mark.parametrize("shape", ["random", "deep", "long loop with a long tail"])
def test_hierarchies_roll_up(spark, shape):
    rng = random.Random(9)
    parents = {
        "random": {
            node: rng.choice([None, 999, *range(node // 20 * 20, node // 20 * 20 + 20)])
            for node in range(200)
        },
        "deep": {node: node - 1 for node in range(300)},
        "long loop with a long tail": {
            node: (node + 1) % 37 if node < 37 else node - 1 for node in range(60)
        },
    }[shape]
    ancestors = {
        node: shortest_path_lengths(
            [edge for edge in parents.items() if edge[1] in parents], node
        )
        for node in parents
    }
    expected = []
    for node in parents:
        root, depth = next(
            (
                entry
                for entry in ancestors[node].items()
                if parents[entry[0]] not in parents
            ),
            (None, None),
        )
        subtree = [member for member in parents if node in ancestors[member]]
        expected.append(
            (
                node,
                root,
                depth,
                len(subtree),
                sum(member for member in subtree if member % 2),
            )
        )
    nodes = spark.createDataFrame(list(parents.items()), "id bigint, parent bigint")
    amounts = spark.range(1, 2000, 2).selectExpr("id", "id AS amount")
    assert_same_rows(roll_up(nodes, "id", "parent", [amounts]), expected)
