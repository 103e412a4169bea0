"""Connected components by repeated contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.scratch import materialize, materialize_measured


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (node, component) for each node in ``edges_df`` (a, b) that has an edge to another node.

    ``component`` is an arbitrary representative node. Each iteration maps every node to the node with the
    smallest hash among itself and its neighbours, then relabels the edges, until no edges remain. The graph
    shrinks by a roughly constant factor per iteration regardless of its shape, and high-degree nodes only
    pass through aggregations or joins that can be split to handle skew.
    """
    edges_df, metrics = _materialize_edges(edges_df)
    contractions = []
    while metrics["links"]:
        neighbours_df = edges_df.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        representative = F.expr(
            f"min(struct(xxhash64(neighbour, {len(contractions)}), neighbour)).neighbour AS component"
        )
        mapping_df = materialize(neighbours_df.groupBy("node").agg(representative))
        contractions.append(mapping_df)
        relabelled_df = edges_df.join(mapping_df.toDF("a", "group_a"), "a").join(
            mapping_df.toDF("b", "group_b"), "b"
        )
        edges_df, metrics = _materialize_edges(
            relabelled_df.selectExpr("group_a AS a", "group_b AS b")
        )
    if not contractions:
        return edges_df.toDF("node", "component")

    labels_df = contractions.pop()
    for mapping_df in reversed(contractions):
        joined_df = mapping_df.join(
            labels_df.toDF("component", "merged"), "component", "left"
        )
        labels_df = joined_df.selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return materialize(labels_df) if contractions else labels_df


def _materialize_edges(edges_df: DataFrame) -> tuple[DataFrame, dict]:
    undirected_df = (
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    return materialize_measured(undirected_df, links="count(*)")
