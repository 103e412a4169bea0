"""Warehouse catalog history, schema change detection, test outcomes, foreign key inference and PII tagging.

A catalog has one row per table (node) and snapshot, with the table's columns nested in ``cols``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators.inclusion import find_inclusion_dependencies
from closebook.operators.ordering import pair_consecutive_values
from closebook.operators.skew import salted_join, repartition_if_small
from closebook.scratch import materialize_measured
from closebook.sources.flows import FLOWS, LEGACY_CUSTOMERS
from closebook.sources.store import read_parquet_or_empty
from closebook.sources.tables import Sources

# Matches PII column names (ASCII case-insensitive).
PII_COLUMN_PATTERN = r"(?i)^email\z"
# Test runner statuses for each outcome. Any other status is treated as unknown.
TEST_OUTCOMES = {
    "ok": ("pass", "success"),
    "warn": ("warn",),
    "fail": ("fail", "error"),
}
# Schema change notification template, formatted with the table and the change type.
CHANGE_MESSAGE = "Changement de schema detecte — modele: %s, type: %s"


def get_latest_snapshot(catalog: DataFrame) -> DataFrame:
    """Return the nodes in the latest snapshot."""
    return catalog.filter(
        F.col("snapshot_at") == catalog.agg(F.max("snapshot_at")).scalar()
    )


class CatalogHistory:
    """Column-level catalog history under ``root``, with idempotent snapshot appends.

    Each snapshot's columns are written to a separate partition. A snapshot is committed only once it
    is listed in ``snapshots``, so an interrupted ``offer`` is invisible to readers and is redone on retry.
    """

    SCHEMA = """snapshot_at timestamp_ntz, node_id string, position int, layer string,
        col_name string, col_type string, upstream_count int, test_count int, snapshot string"""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._columns = f"{root}/columns"
        self._snapshots = f"{root}/snapshots"

    def offer(self, catalog: DataFrame) -> DataFrame:
        """Append snapshots not yet in the history and return an ``added`` flag for each input snapshot."""
        committed_snapshots = self._present().withColumn("added", F.lit(False))
        incoming_snapshots = (
            catalog.select("snapshot_at")
            .distinct()
            .join(committed_snapshots, "snapshot_at", "left")
            .fillna(True)
        )
        report, metrics = materialize_measured(
            incoming_snapshots, new="count_if(added)"
        )
        if metrics["new"]:
            new_snapshots = report.filter("added").select("snapshot_at")
            writer = _explode_columns(
                repartition_if_small(catalog).join(new_snapshots, "snapshot_at", "semi")
            ).write.partitionBy("snapshot")
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self._columns)
            new_snapshots.write.mode("append").parquet(self._snapshots)
        return report

    def read(self) -> DataFrame:
        """Return one row per committed snapshot, table and column position."""
        columns_df = read_parquet_or_empty(self.spark, self._columns, self.SCHEMA)
        return columns_df.join(self._present(), "snapshot_at", "semi").drop("snapshot")

    def _present(self) -> DataFrame:
        return read_parquet_or_empty(
            self.spark, self._snapshots, "snapshot_at timestamp_ntz"
        )


def _explode_columns(catalog: DataFrame) -> DataFrame:
    valid_upstream_expr = "filter(col.upstream, origin -> origin.node_id IS NOT NULL AND origin.col_name IS NOT NULL)"
    return catalog.selectExpr(
        "snapshot_at", "node_id", "layer", "posexplode(cols) AS (index, col)"
    ).selectExpr(
        "snapshot_at",
        "node_id",
        "index + 1 AS position",
        "layer",
        "col.col_name",
        "col.col_type",
        f"coalesce(array_size(array_distinct({valid_upstream_expr})), 0) AS upstream_count",
        "coalesce(array_size(col.tests), 0) AS test_count",
        "translate(string(snapshot_at), ' :-', 'T') AS snapshot",
    )


def detect_schema_changes(catalog: DataFrame) -> DataFrame:
    """Return a notification for each column added, removed or retyped between consecutive snapshots.

    Whole schemas are compared first, so only the few tables that changed are exploded by column.
    """
    snapshot_pairs = pair_consecutive_values(catalog, "snapshot_at").selectExpr(
        "later", "stack(2, earlier, false, later, true) AS (snapshot_at, is_later)"
    )
    table_schemas = catalog.selectExpr(
        "snapshot_at", "node_id", "arrays_zip(cols.col_name, cols.col_type) AS layout"
    )
    # Safe to broadcast: at most two rows per snapshot, regardless of the number of tables.
    changed_tables = (
        table_schemas.join(F.broadcast(snapshot_pairs), "snapshot_at")
        .groupBy(F.col("later").alias("snapshot_at"), "node_id")
        .agg(
            F.expr("max(IF(is_later, NULL, layout)) AS old"),
            F.expr("max(IF(is_later, layout, NULL)) AS new"),
        )
        .filter("old IS DISTINCT FROM new")
    )
    schema_versions = changed_tables.selectExpr(
        "snapshot_at", "node_id", "stack(2, 'old', old, 'new', new) AS (side, layout)"
    )
    # Deduplicate column names within a table, keeping the first occurrence.
    first_entry_exprs = (
        f"min_by(entry, index) FILTER (WHERE side = '{side}') AS {side}"
        for side in ("old", "new")
    )
    column_versions = (
        schema_versions.selectExpr(
            "* EXCEPT (layout)", "posexplode(layout) AS (index, entry)"
        )
        .filter("entry.col_name IS NOT NULL")
        .groupBy("snapshot_at", "node_id", "entry.col_name")
        .agg(*map(F.expr, first_entry_exprs))
    )
    changes = column_versions.filter("old IS DISTINCT FROM new").selectExpr(
        "* EXCEPT (old, new)",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'retyped' END AS change_type",
        "old.col_type AS old_type",
        "new.col_type AS new_type",
    )
    return changes.withColumn(
        "message", F.format_string(CHANGE_MESSAGE, "node_id", "change_type")
    )


def summarize_test_outcomes(nodes: DataFrame) -> DataFrame:
    """Count test outcomes per table and column, with the most severe as ``status``, and add overall totals."""
    tests = (
        nodes.selectExpr("node_id", "inline(arrays_zip(cols.col_name, cols.tests))")
        .filter("col_name IS NOT NULL")
        .selectExpr("node_id", "col_name", "explode(tests.status) AS word")
    )
    count_exprs = [
        F.count_if(F.col("word").isin(*statuses)).alias(outcome)
        for outcome, statuses in TEST_OUTCOMES.items()
    ]
    count_exprs.append(F.count("*").alias("tests"))
    status_expr = "CASE WHEN fail > 0 THEN 'fail' WHEN warn > 0 THEN 'warn' WHEN ok < tests THEN 'unknown' ELSE 'ok' END"
    counts_by_column = tests.groupBy("node_id", "col_name").agg(*count_exprs)
    return counts_by_column.withColumn(
        "overall", tests.agg(F.struct(*count_exprs)).scalar()
    ).selectExpr(
        "node_id",
        "col_name",
        f"{status_expr} AS status",
        *(f"{outcome} AS {outcome}_count" for outcome in TEST_OUTCOMES),
        "tests - ok - warn - fail AS unknown_count",
        "overall.ok AS tests_ok",
        "overall.tests AS tests_total",
    )


def infer_foreign_keys_by_name(nodes: DataFrame) -> DataFrame:
    """Map each raw column ``x_id`` to the ``id`` of raw table ``x`` in the same system, falling back to ``xs``."""
    raw_tables = nodes.filter("layer = 'raw'").selectExpr(
        "node_id",
        "system_name",
        "lower(node_name) AS name",
        "array_distinct(cols.col_name) AS columns",
    )
    stems_expr = "stack(2, name, true, IF(endswith(name, 's'), left(name, length(name) - 1), NULL), false) AS (stem, exact)"
    target_tables = (
        raw_tables.selectExpr("*", stems_expr)
        .groupBy("system_name", "stem")
        .agg(
            F.expr(
                "max(struct(exact, node_id, array_contains(columns, 'id') AS has_id)) AS target"
            )
        )
    )
    fk_candidates = (
        raw_tables.selectExpr("node_id", "system_name", "explode(columns) AS col_name")
        .filter("endswith(col_name, '_id')")
        .selectExpr("*", "lower(left(col_name, length(col_name) - 3)) AS stem")
    )
    foreign_keys = salted_join(
        fk_candidates, target_tables, ["system_name", "stem"]
    ).filter("target.has_id AND target.node_id != node_id")
    return foreign_keys.selectExpr(
        "node_id", "col_name", "target.node_id AS ref_node_id", "'id' AS ref_col_name"
    )


def build_pii_tags(catalog: DataFrame) -> DataFrame:
    """Flag the tables in the latest snapshot that contain PII, with the time each was first tagged."""
    has_pii_expr = f"exists(cols.col_name, name -> name RLIKE r'{PII_COLUMN_PATTERN}') IS TRUE AS personal_data"
    tagged_df = catalog.selectExpr(
        "snapshot_at", "node_id", "system_name", "layer", has_pii_expr
    )
    first_tagged_df = (
        tagged_df.filter("personal_data")
        .groupBy("node_id")
        .agg(F.expr("min(snapshot_at) AS first_tagged_at"))
    )
    return (
        get_latest_snapshot(tagged_df)
        .join(first_tagged_df, "node_id", "left")
        .drop("snapshot_at")
    )


def schema_change_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare consecutive catalog snapshots and build a notification for each changed column."""
    return detect_schema_changes(Sources(spark, data_dir).catalog())


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latest test outcomes per table and column, with overall passed and total counts."""
    return summarize_test_outcomes(
        get_latest_snapshot(Sources(spark, data_dir).catalog())
    )


def infer_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer foreign keys between the raw tables of each system from their column names."""
    return infer_foreign_keys_by_name(
        get_latest_snapshot(Sources(spark, data_dir).catalog())
    )


def discover_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover foreign keys between the source tables from inclusion dependencies in their values."""
    sources = Sources(spark, data_dir)
    tabular_flows = [flow for flow in (*FLOWS, LEGACY_CUSTOMERS) if not flow.document]
    return find_inclusion_dependencies(
        {flow.table: sources.table(flow.table) for flow in tabular_flows}
    )


def tag_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag catalog tables that have an email column as containing PII."""
    return build_pii_tags(Sources(spark, data_dir).catalog())
