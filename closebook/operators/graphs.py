"""Reachability in large directed graphs with cycles, high-degree nodes and arbitrary depth.

Edges are rows of (node, upstream). Each iteration writes its new rows to shared storage, so losing
an executor costs only one iteration. Joins are salted to handle skew from high-degree nodes.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.skew import salted_join
from closebook.scratch import AppendOnlyTable, materialize, materialize_measured
from closebook.session import run_in_parallel

# The stride doubles only while the number of jumps stays within this multiple of the edge count.
MAX_JUMP_GROWTH = 4


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return one (node, upstream, distance) row per reachable pair, excluding self-pairs.

    Uses path doubling: a new shortest path of up to twice the current span is a prefix of exactly
    that span followed by a known path, so depth d takes log2(d) iterations.
    """
    direct_paths = (
        edges.filter("node != upstream")
        .selectExpr("node", "upstream", "1 AS distance")
        .distinct()
    )
    path_table = AppendOnlyTable(edges.sparkSession)
    span = 1
    metrics = path_table.add(direct_paths, longest="max(distance)")
    while metrics["longest"] == span:
        paths = path_table.read()
        prefixes = paths.filter(f"distance = {span}").selectExpr(
            "node", "upstream AS via"
        )
        suffixes = paths.selectExpr(
            "node AS via", "upstream", f"distance + {span} AS distance"
        )
        extended_paths = (
            salted_join(prefixes, suffixes, ["via"])
            .filter("node != upstream")
            .drop("via")
        )
        min_distances = (
            paths.unionByName(extended_paths)
            .groupBy("node", "upstream")
            .agg(F.expr("min(distance) AS distance"))
        )
        metrics = path_table.add(
            min_distances.filter(f"distance > {span}"), longest="max(distance)"
        )
        span *= 2
    return path_table.read()


def count_dependants(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Count each node's transitive dependants in ``nodes`` (node, kind), along with their maximum distance.

    Returns rows of (node, kind, dependants, farthest). Pendant trees, which attach to the graph by
    a single edge, are counted by summing their subtrees, using one row per node and kind. Reachable
    pairs are enumerated only for the remaining nodes, where paths can reconverge.
    """
    edges = materialize(
        edges.filter("node != upstream").select("node", "upstream").distinct()
    )
    initial_counts = nodes.selectExpr(
        "node", "kind", "1L AS dependants", "0 AS farthest"
    )
    tree_edges, subtree_counts = _aggregate_pendant_trees(initial_counts, edges)
    child_counts = tree_edges.join(subtree_counts, "node").selectExpr(
        "upstream AS node", "kind", "dependants", "farthest + 1 AS farthest"
    )
    pendant_counts, paths = run_in_parallel(
        edges.sparkSession,
        [
            partial(materialize, _merge_dependant_counts(child_counts)),
            partial(shortest_paths, edges.join(tree_edges, "node", "anti")),
        ],
    )
    paths_with_counts = salted_join(
        paths, initial_counts.union(pendant_counts), ["node"]
    )
    return _merge_dependant_counts(
        pendant_counts.union(
            paths_with_counts.selectExpr(
                "upstream", "kind", "dependants", "farthest + distance"
            )
        )
    )


def propagate_labels(
    seeds: DataFrame, edges: DataFrame, nearest_only: bool = False
) -> DataFrame:
    """Propagate labels downstream from ``seeds`` (node, label), returning rows of (node, label, distance).

    A node gets every label that reaches it or, with ``nearest_only``, the closest one, with ties
    broken by smallest label. Unlike ``shortest_paths`` this never enumerates all node pairs: labels
    advance by a uniform stride, which doubles until high-degree nodes make that too expensive.
    """
    spark = seeds.sparkSession
    jumps, metrics = materialize_measured(
        edges.select("node", "upstream").distinct(), edges="count(*)"
    )
    jump_budget = MAX_JUMP_GROWTH * metrics["edges"]
    label_table = AppendOnlyTable(spark)
    visited = seeds.selectExpr("node", "label", "0 AS distance")
    is_new = "true"
    next_distance, stride, can_double = 1, 1, True
    while True:
        frontier = visited.filter(f"distance >= {next_distance - stride}")
        messages = frontier.selectExpr(
            "node AS upstream", "label", f"distance + {stride} AS distance"
        )
        candidates = visited.unionByName(
            salted_join(jumps, messages, ["upstream"]).drop("upstream")
        )
        jobs = [
            partial(
                label_table.add,
                _select_min_distances(candidates, nearest_only).filter(is_new),
                longest="max(distance)",
            )
        ]
        if can_double:
            jobs.append(partial(_double_jumps, jumps, jump_budget))
        metrics, *doubled_jumps = run_in_parallel(spark, jobs)
        next_distance += stride
        visited = label_table.read()
        is_new = f"distance >= {next_distance}"
        if metrics["longest"] != next_distance - 1:
            return visited
        can_double = can_double and doubled_jumps[0] is not None
        if can_double:
            jumps, stride = doubled_jumps[0], 2 * stride


def _aggregate_pendant_trees(
    initial_counts: DataFrame, edges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the edges (node, upstream) that attach pendant trees, and ``initial_counts`` summed over each tree.

    Nodes with a single upstream form a forest, whose counts are propagated up by pointer doubling.
    A null kind is also propagated as a sentinel from each upstream of a node with multiple upstreams:
    any node it reaches is not part of a pendant tree.
    """
    out_degrees = materialize(
        edges.groupBy("node").agg(
            F.expr("min(upstream) AS upstream"), F.expr("count(*) AS reads")
        )
    )
    forest = out_degrees.filter("reads = 1").drop("reads")
    sentinels = edges.join(forest, "node", "anti").selectExpr(
        "upstream", "NULL", "0L", "0"
    )
    counts = initial_counts.union(sentinels)
    jumps = forest
    span = 1
    previous_jump_count = None
    while True:
        propagated_counts = counts.join(jumps, "node").selectExpr(
            "upstream", "kind", "dependants", f"farthest + {span}"
        )
        doubled_jumps = salted_join(
            jumps.toDF("node", "via"), jumps.toDF("via", "upstream"), ["via"]
        ).drop("via")
        merged_counts = _merge_dependant_counts(counts.union(propagated_counts))
        jobs = partial(materialize, merged_counts), partial(
            materialize_measured, doubled_jumps, jumps="count(*)"
        )
        counts, (jumps, metrics) = run_in_parallel(edges.sparkSession, jobs)
        # In a tree, each doubling drops at least one jump past the root. An unchanged count means only cycles remain.
        if metrics["jumps"] in (0, previous_jump_count):
            non_tree_nodes = (
                counts.filter("kind IS NULL").select("node").union(jumps.select("node"))
            )
            return materialize(forest.join(non_tree_nodes, "node", "anti")), counts
        span = 2 * span
        previous_jump_count = metrics["jumps"]


def _merge_dependant_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("node", "kind").agg(
        F.expr("sum(dependants) AS dependants"), F.expr("max(farthest) AS farthest")
    )


def _select_min_distances(candidates: DataFrame, nearest_only: bool) -> DataFrame:
    if nearest_only:
        nearest = candidates.groupBy("node").agg(
            F.expr("min(struct(distance, label)) AS best")
        )
        return nearest.select("node", "best.label", "best.distance")
    return candidates.groupBy("node", "label").agg(F.expr("min(distance) AS distance"))


def _double_jumps(jumps: DataFrame, budget: int) -> DataFrame | None:
    """Self-join ``jumps`` to double the stride. Return None if node degrees imply more than ``budget`` rows."""
    endpoints = jumps.selectExpr(
        "stack(2, node, 1D, 0D, upstream, 0D, 1D) AS (via, leaving, arriving)"
    )
    pair_counts = endpoints.groupBy("via").agg(
        F.expr("sum(leaving) * sum(arriving) AS pairs")
    )
    if (pair_counts.agg(F.sum("pairs")).first()[0] or 0) > budget:
        return None
    doubled_jumps = salted_join(
        jumps.toDF("node", "via"), jumps.toDF("via", "upstream"), ["via"]
    )
    return materialize(doubled_jumps.select("node", "upstream").distinct())
