"""Capture warehouse metadata and column-level lineage in the catalog schema.

Columns, types and row counts come from the built tables, and test outcomes from the stored
results. Only the column lineage of the marts is declared manually, in this module.
"""

from collections import defaultdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.plans.governance.catalog import CatalogHistory, detect_schema_changes
from closebook.plans.migration.customers import RECONCILIATION_TABLE
from closebook.plans.migration.lines import MIGRATED_LINES_TABLE
from closebook.plans.warehouse.build import (
    LANDED_FLOWS,
    PASSTHROUGH_MARTS,
    SHARED_VIEWS,
    load_without_bronze,
    build_staging_views,
)
from closebook.plans.warehouse.suites import build_and_check, read_test_results
from closebook.session import run_in_parallel
from closebook.sources.bronze import utc_now
from closebook.sources.lake import Lake
from closebook.sources.store import create_literal_df
from closebook.sources.tables import SCHEMAS, TEST_SALT, Sources

SYSTEM_NAME = "warehouse"

# Upstream tables from which each table inherits columns of the same name.
PASSTHROUGH_LINEAGE = {
    "staging.erp_ligne": [f"raw.{MIGRATED_LINES_TABLE}"],
    "mart.dim_client": ["staging.crm_client"],
    "mart.dim_centre_cout": ["staging.fin_centre"],
    "mart.fct_ventes_reel": [
        "staging.crm_vente",
        "staging.erp_ligne",
        "staging.fin_centre",
        "staging.fin_compte",
    ],
    "mart.fct_ecarts_reel_budget": ["mart.fct_ventes_reel", "mart.fct_budget"],
    "mart.fct_allocation_couts": ["mart.fct_ventes_reel"],
    **{f"mart.{mart}": [f"staging.{view}"] for mart, view in PASSTHROUGH_MARTS.items()},
}
_ACTUAL = "mart.fct_ventes_reel.montant_reel"
_BUDGET = "mart.fct_budget.montant_budget"
# Upstream columns of each renamed or computed column.
DERIVED_COLUMN_LINEAGE = {
    "mart.dim_client.client_id": [
        f"raw.{RECONCILIATION_TABLE}.cdcli",
        f"raw.{RECONCILIATION_TABLE}.last_crm_id",
    ],
    "mart.dim_client.code": [f"raw.{RECONCILIATION_TABLE}.cdcli"],
    "mart.dim_client.libelle": [f"raw.{RECONCILIATION_TABLE}.rscli"],
    "mart.fct_ventes_reel.id_ligne": [
        "staging.crm_vente.vente_id",
        "staging.erp_ligne.numpce",
    ],
    "mart.fct_ventes_reel.date_vente": ["staging.erp_ligne.date_piece"],
    "mart.fct_ventes_reel.centre_cout_id": ["staging.erp_ligne.centre_libelle"],
    "mart.fct_ventes_reel.montant_reel": ["staging.erp_ligne.montant_ht"],
    "mart.fct_ecarts_reel_budget.periode": ["mart.fct_ventes_reel.date_vente"],
    "mart.fct_ecarts_reel_budget.ecart": [_ACTUAL, _BUDGET],
    "mart.fct_ecarts_reel_budget.ecart_pct": [_ACTUAL, _BUDGET],
    "mart.fct_allocation_couts.centre": ["mart.dim_centre_cout.libelle"],
    "mart.fct_allocation_couts.ca_propre": [_ACTUAL],
    "mart.fct_allocation_couts.cle_repartition": [_ACTUAL],
    "mart.fct_allocation_couts.montant_alloue": [_ACTUAL],
}
# Each landed staging view parses all its columns, except the constant ``source``, from one JSON payload column.
PAYLOAD_COLUMNS = {
    f"staging.{flow.table}": f"raw.{flow.raw_table}.data" for flow in LANDED_FLOWS
}

_SNAPSHOT_NAME_FORMAT = "at_%Y%m%dT%H%M%S_%f"
_CHANGE_TYPES = ("added", "removed", "retyped")


def describe_warehouse(lake: Lake, snapshot_at: datetime) -> DataFrame:
    """Return one catalog row per raw table, staging view and mart, including its ``row_count``."""
    layers = {
        "raw": lake.raw.read_all() | lake.migration.read_all(),
        "staging": build_staging_views(lake),
        "mart": lake.marts.read_all(),
    }
    tables = {
        f"{layer}.{name}": table
        for layer, layer_tables in layers.items()
        for name, table in layer_tables.items()
    }
    row_counts = run_in_parallel(lake.spark, (table.count for table in tables.values()))
    tests_by_column = defaultdict(list)
    for layer, results in read_test_results(lake).items():
        for test in results.collect():
            tests_by_column[f"{layer}.{test.table_name}", test.column_name].append(
                {"kind": test.test, "status": test.status}
            )

    def get_upstream_columns(node_id: str, column: str) -> list[dict[str, str]]:
        upstream_refs = [
            f"{table}.{column}"
            for table in PASSTHROUGH_LINEAGE.get(node_id, ())
            if column in tables[table].columns
        ]
        upstream_refs += DERIVED_COLUMN_LINEAGE.get(f"{node_id}.{column}", ())
        if node_id in PAYLOAD_COLUMNS and column != "source":
            upstream_refs.append(PAYLOAD_COLUMNS[node_id])
        return [
            dict(zip(("node_id", "col_name"), ref.rsplit(".", 1)))
            for ref in upstream_refs
        ]

    nodes = []
    for (node_id, table), row_count in zip(tables.items(), row_counts):
        columns = [
            {
                "col_name": name,
                "col_type": dtype,
                "upstream": get_upstream_columns(node_id, name),
                "tests": tests_by_column[node_id, name],
            }
            for name, dtype in table.dtypes
        ]
        layer, node_name = node_id.split(".")
        nodes.append(
            {
                "node_id": node_id,
                "snapshot_at": snapshot_at.isoformat(),
                "system_name": SYSTEM_NAME,
                "layer": layer,
                "node_name": node_name,
                "deps": sorted(
                    {ref["node_id"] for column in columns for ref in column["upstream"]}
                ),
                "cols": columns,
                "row_count": row_count,
            }
        )
    return create_literal_df(
        lake.spark, nodes, f"{SCHEMAS['catalog_node']}, row_count bigint"
    )


def capture_lineage(lake: Lake, snapshot_at: datetime | None = None) -> DataFrame:
    """Add a full snapshot for ``snapshot_at`` (UTC, defaults to now) to the history and return it.

    Snapshots are immutable: if one already exists for that timestamp, it is returned unchanged.
    """
    snapshot_at = snapshot_at or utc_now().replace(microsecond=0)
    if not lake.captures.exists(name := snapshot_at.strftime(_SNAPSHOT_NAME_FORMAT)):
        lake.captures.replace(name, describe_warehouse(lake, snapshot_at))
    snapshot = read_snapshot(lake, snapshot_at)
    CatalogHistory(lake.spark, f"{lake.root}/catalog_history").offer(snapshot)
    return snapshot


def list_snapshot_times(lake: Lake) -> list[datetime]:
    """Return the timestamps of the stored snapshots in ascending order."""
    return [
        datetime.strptime(name, _SNAPSHOT_NAME_FORMAT) for name in lake.captures.names()
    ]


def read_snapshot(lake: Lake, snapshot_at: datetime) -> DataFrame:
    """Read the snapshot stored for ``snapshot_at``."""
    return lake.captures.read(snapshot_at.strftime(_SNAPSHOT_NAME_FORMAT))


def compare_snapshots(lake: Lake, earlier: datetime, later: datetime) -> DataFrame:
    """Compare row counts, failed test counts and schemas for every table in either snapshot."""
    if earlier >= later:
        raise ValueError(
            f"The earlier capture must come first, got {earlier} and {later}"
        )
    before = read_snapshot(lake, earlier)
    after = read_snapshot(lake, later)
    failed_count_expr = (
        "bigint(size(filter(flatten(cols.tests), test -> test.status = 'fail')))"
    )
    before_stats, after_stats = (
        nodes.selectExpr(
            "node_id",
            "layer",
            f"row_count AS rows_{suffix}",
            f"{failed_count_expr} AS failed_{suffix}",
        )
        for suffix, nodes in (("before", before), ("after", after))
    )
    change_exprs = (
        f"array_join(sort_array(collect_list(col_name) FILTER (WHERE change_type = '{change_type}')), ',') AS {change_type}"
        for change_type in _CHANGE_TYPES
    )
    schema_changes = (
        detect_schema_changes(before.union(after))
        .groupBy("node_id")
        .agg(*map(F.expr, change_exprs))
    )
    comparison = before_stats.join(after_stats, ["node_id", "layer"], "full").join(
        schema_changes, "node_id", "left"
    )
    changed_expr = "NOT rows_before <=> rows_after OR failed_before != failed_after OR added || removed || retyped != ''"
    filled = comparison.fillna(0, ["failed_before", "failed_after"]).fillna(
        "", list(_CHANGE_TYPES)
    )
    count_columns = ("rows_before", "rows_after", "failed_before", "failed_after")
    return filled.selectExpr(
        "node_id", "layer", *count_columns, *_CHANGE_TYPES, f"{changed_expr} AS changed"
    )


def warehouse_lineage_capture(
    spark: SparkSession, data_dir: str, salt: str = TEST_SALT
) -> DataFrame:
    """Build and test the warehouse, capture a catalog snapshot, and return one row per table column."""
    lake = Lake.temporary(spark)
    landed = load_without_bronze(Sources(spark, data_dir), lake, salt, SHARED_VIEWS)
    build_and_check(lake, landed=landed)
    columns = capture_lineage(lake).selectExpr("*", "posexplode(cols) AS (index, col)")
    return columns.selectExpr(
        "node_id",
        "layer",
        "row_count",
        "index + 1 AS position",
        "col.col_name",
        "col.col_type",
        "array_join(transform(col.upstream, origin -> origin.node_id || '.' || origin.col_name), ', ') AS upstream",
        "size(filter(col.tests, test -> test.status = 'pass')) AS tests_passed",
        "size(col.tests) AS test_count",
    )
