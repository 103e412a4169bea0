"""Subtree totals over a parent-child table of arbitrary depth, with cycle handling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.skew import salted_join
from closebook.scratch import materialize, materialize_measured


def roll_up(
    nodes: DataFrame,
    key: str,
    parent_key: str,
    measure_tables: Sequence[DataFrame] = (),
) -> DataFrame:
    """Compute each node's ``root_id``, ``depth``, ``subtree_size`` and subtree sums of ``measure_tables``.

    ``nodes`` and each measure table must have at most one row per key. A node with a null or unknown
    parent is a root. A node whose ancestors include a cycle has a null root and depth; the subtree
    of a node on a cycle is the entire cycle and all its descendants.

    Pointer doubling needs one row per node and about log2(depth) iterations. Each node tracks its
    ancestor 2^i levels up (``jump``) and the totals of its descendants fewer than 2^i levels down.
    Each iteration adds those totals to the ancestor and copies its pointer, doubling the distance.
    """
    measures = [
        name for table in measure_tables for name in table.columns if name != key
    ]
    sum_columns = ["subtree_size", *measures]
    parents = nodes.selectExpr(f"{key} AS {parent_key}", f"{key} AS jump")
    joined = salted_join(nodes.select(key, parent_key), parents, [parent_key], "left")
    for table in measure_tables:
        joined = joined.join(table, key, "left")
    initial_state = materialize(
        joined.fillna(0, measures).selectExpr(
            f"{key} AS node",
            "jump",
            f"IF(jump IS NULL, {key}, NULL) AS root_id",
            "IF(jump IS NULL, 0, 1) AS depth",
            f"{key} AS lowest",
            "1L AS subtree_size",
            *measures,
        )
    )
    state, previous_target_count = initial_state, None
    while True:
        state, metrics = materialize_measured(
            _pointer_jump_step(state, sum_columns),
            open="count(jump)",
            targets="count_if(targeted)",
            moved="count_if(moved)",
        )
        if not metrics["open"]:
            return state.selectExpr(f"node AS {key}", "root_id", "depth", *sum_columns)
        # Once the set of pointer targets stops shrinking, it contains exactly the nodes on cycles.
        if metrics["targets"] == previous_target_count and not metrics["moved"]:
            return _resolve_cycles(state, initial_state, sum_columns).withColumnRenamed(
                "node", key
            )
        previous_target_count = metrics["targets"]


def _pointer_jump_step(state: DataFrame, sum_columns: Sequence[str]) -> DataFrame:
    types = dict(state.dtypes)
    ancestors = state.selectExpr(
        "node AS jump", "struct(jump, root_id, depth, lowest) AS above"
    )
    active_nodes = state.filter("jump IS NOT NULL")
    descendant_totals = active_nodes.groupBy(F.col("jump").alias("node")).agg(
        F.expr(
            f"struct({', '.join(f'sum({name}) AS {name}' for name in sum_columns)}) AS below"
        )
    )
    return (
        salted_join(active_nodes, ancestors, ["jump"])
        .unionByName(state.filter("jump IS NULL"), allowMissingColumns=True)
        .join(descendant_totals, "node", "left")
        .selectExpr(
            "node",
            "above.jump",
            "coalesce(root_id, above.root_id) AS root_id",
            "try_add(depth, coalesce(above.depth, 0)) AS depth",
            "least(lowest, above.lowest) AS lowest",
            "above.lowest < lowest AS moved",
            "below IS NOT NULL AS targeted",
            *(
                f"try_cast(try_add({name}, coalesce(below.{name}, 0)) AS {types[name]}) AS {name}"
                for name in sum_columns
            ),
        )
    )


def _resolve_cycles(
    state: DataFrame, initial_state: DataFrame, sum_columns: Sequence[str]
) -> DataFrame:
    """Replace the overcounted totals on each cycle with the sum over all nodes that reach the cycle."""
    types = dict(initial_state.dtypes)
    cycle_ids = state.filter("targeted").selectExpr("node AS jump", "lowest AS loop")
    members = (
        state.select("node", "jump")
        .join(cycle_ids, "jump")
        .join(initial_state.select("node", *sum_columns), "node")
    )
    totals = members.groupBy("loop").agg(
        *(F.expr(f"sum({name}) AS loop_{name}") for name in sum_columns)
    )
    cycle_nodes = salted_join(
        state.filter("targeted").withColumnRenamed("lowest", "loop"), totals, ["loop"]
    )
    columns = ["node", "root_id", "IF(root_id IS NULL, NULL, depth) AS depth"]
    resolved = cycle_nodes.selectExpr(
        *columns,
        *(f"CAST(loop_{name} AS {types[name]}) AS {name}" for name in sum_columns),
    )
    return (
        state.filter("NOT targeted")
        .selectExpr(*columns, *sum_columns)
        .unionByName(resolved)
    )
