"""Table and column lineage within one catalog snapshot: upstream dependencies and downstream impact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators.graphs import (
    count_dependants,
    propagate_labels,
    shortest_paths,
)
from closebook.operators.skew import salted_join
from closebook.plans.governance.catalog import PII_COLUMN_PATTERN, get_latest_snapshot
from closebook.scratch import materialize
from closebook.sources.tables import Sources


def build_table_edges(nodes: DataFrame) -> DataFrame:
    """Return a (node, upstream) edge for each direct table dependency, excluding self-references."""
    return nodes.selectExpr(
        "node_id AS node", "explode(array_distinct(deps)) AS upstream"
    ).filter("node != upstream")


def find_upstream_tables(nodes: DataFrame) -> DataFrame:
    """Return each table's transitive dependencies. Those missing from the snapshot have a null layer."""
    layers = nodes.selectExpr("node_id AS upstream", "layer AS upstream_layer")
    paths = salted_join(
        shortest_paths(build_table_edges(nodes)), layers, ["upstream"], "left"
    )
    return paths.selectExpr(
        "node AS node_id", "upstream AS upstream_id", "distance", "upstream_layer"
    )


def compute_downstream_impact(nodes: DataFrame) -> DataFrame:
    """Count the tables, marts and systems downstream of each table, and report the maximum distance."""
    nodes = materialize(
        nodes.selectExpr(
            "node_id", "deps", "struct(system_name, layer = 'mart' AS is_mart) AS kind"
        )
    )
    edges = build_table_edges(nodes)
    direct_counts = edges.groupBy(F.col("upstream").alias("node_id")).agg(
        F.expr("count(*) AS direct_dependants")
    )
    transitive_counts = (
        count_dependants(nodes.selectExpr("node_id AS node", "kind"), edges)
        .groupBy(F.col("node").alias("node_id"))
        .agg(
            F.expr("sum(dependants) AS all_dependants"),
            F.expr("sum(IF(kind.is_mart, dependants, 0)) AS mart_dependants"),
            F.expr("count(DISTINCT kind.system_name) AS systems_reached"),
            F.expr("max(farthest) AS max_distance"),
        )
    )
    return (
        nodes.select("node_id")
        .join(direct_counts, "node_id", "left")
        .join(transitive_counts, "node_id", "left")
        .fillna(0)
    )


def find_column_origins(nodes: DataFrame) -> DataFrame:
    """Trace each column to its origins: the ancestor columns with no upstream dependencies."""
    columns_df, edges = _build_column_graph(nodes)
    column_refs = columns_df.selectExpr(
        "node", "true AS listed", "size(upstream) > 0 AS derived"
    ).union(edges.selectExpr("upstream", "false", "false"))
    origins = (
        column_refs.groupBy("node")
        .agg(F.expr("bool_or(listed) AS listed"), F.expr("bool_or(derived) AS derived"))
        .filter("NOT derived")
        .selectExpr("node", "struct(node.node_id, node.col_name, listed) AS label")
    )
    lineage_df = propagate_labels(materialize(origins), edges).filter("distance > 0")
    return lineage_df.selectExpr(
        "node.*",
        "label.node_id AS origin_node_id",
        "label.col_name AS origin_col_name",
        "distance",
        "label.listed AS origin_listed",
    )


def find_pii_columns(nodes: DataFrame) -> DataFrame:
    """Return PII columns and the columns derived from them, each with its nearest PII source table."""
    columns_df, edges = _build_column_graph(nodes)
    seeds = columns_df.filter(
        F.col("node.col_name").rlike(PII_COLUMN_PATTERN)
    ).selectExpr("node", "node.node_id AS label")
    pii_df = propagate_labels(seeds, edges, nearest_only=True).selectExpr(
        "node.*", "distance", "label AS nearest_node_id"
    )
    pii_with_layer_df = pii_df.join(nodes.select("node_id", "layer"), "node_id")
    return pii_with_layer_df.select(
        "node_id", "col_name", "layer", "distance", "nearest_node_id"
    )


def lineage_upstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the direct and transitive upstream dependencies of every table."""
    return find_upstream_tables(get_latest_snapshot(Sources(spark, data_dir).catalog()))


def lineage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the downstream impact of a change or failure in each table."""
    return compute_downstream_impact(
        get_latest_snapshot(Sources(spark, data_dir).catalog())
    )


def column_lineage_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every column back to its origin columns."""
    return find_column_origins(get_latest_snapshot(Sources(spark, data_dir).catalog()))


def personal_data_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every column derived from an email column, including renamed ones."""
    return find_pii_columns(get_latest_snapshot(Sources(spark, data_dir).catalog()))


def _build_column_graph(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the catalog columns and their lineage edges, dropping upstream references with a null table or column."""
    valid_upstream_expr = "filter(upstream, origin -> origin.node_id IS NOT NULL AND origin.col_name IS NOT NULL)"
    columns_df = (
        nodes.selectExpr("node_id", "inline(arrays_zip(cols.col_name, cols.upstream))")
        .filter("col_name IS NOT NULL")
        .selectExpr(
            "struct(node_id, col_name) AS node",
            f"coalesce({valid_upstream_expr}, array()) AS upstream",
        )
    )
    return columns_df, columns_df.selectExpr("node", "explode(upstream) AS upstream")
