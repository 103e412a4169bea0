"""Data test suites for the staging views and the marts."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from closebook.operators.data_tests import (
    ColumnTests,
    failing_rows,
    primary_key_tests,
    run_tests,
)
from closebook.operators.reshape import union_all
from closebook.plans.warehouse.build import (
    Tables,
    build_marts,
    build_warehouse,
    materialize_landed_views,
    stage_sources,
    build_staging_views,
)
from closebook.scratch import materialize
from closebook.session import run_in_parallel
from closebook.sources.bronze import utc_now
from closebook.sources.flows import LEGACY_LINES, ACCOUNT_TYPES, SEGMENTS
from closebook.sources.lake import Lake
from closebook.sources.tables import TEST_SALT, Sources

STAGING_RESULTS_TABLE = "staging_tests"
MART_RESULTS_TABLE = "mart_tests"
RESULT_TABLES = {"staging": STAGING_RESULTS_TABLE, "mart": MART_RESULTS_TABLE}
FAILING_ROWS_TABLE = "data_test_failures"
# Row identifier expression for the only tested table without a primary key.
ROW_ID_EXPRS = {"fct_ecarts_reel_budget": "concat(centre_cout_id, '|', compte_id)"}

STAGING_SUITE = (
    primary_key_tests("crm_client", "client_id"),
    primary_key_tests("crm_produit", "produit_id"),
    primary_key_tests("crm_vente", "vente_id"),
    primary_key_tests("fin_centre", "centre_cout_id"),
    primary_key_tests("fin_compte", "compte_id"),
    primary_key_tests("fin_budget", "budget_id"),
    primary_key_tests("fin_forecast", "forecast_id"),
    primary_key_tests("erp_ligne", "numpce"),
    ColumnTests("crm_client", "segment", accepted_values=SEGMENTS),
    ColumnTests("fin_compte", "nature", accepted_values=ACCOUNT_TYPES),
    ColumnTests(
        "crm_vente", "client_id", not_null=True, parent=("crm_client", "client_id")
    ),
    ColumnTests(
        "crm_vente", "produit_id", not_null=True, parent=("crm_produit", "produit_id")
    ),
    ColumnTests("erp_ligne", "client_id", parent=("crm_client", "client_id")),
    ColumnTests(
        "fin_budget", "centre_cout_id", parent=("fin_centre", "centre_cout_id")
    ),
    ColumnTests("fin_budget", "compte_id", parent=("fin_compte", "compte_id")),
)
MART_SUITE = (
    primary_key_tests("dim_date", "date"),
    primary_key_tests("dim_client", "client_id"),
    primary_key_tests("dim_produit", "produit_id"),
    primary_key_tests("dim_centre_cout", "centre_cout_id"),
    primary_key_tests("dim_compte", "compte_id"),
    primary_key_tests("fct_ventes_reel", "id_ligne"),
    primary_key_tests("fct_allocation_couts", "centre_cout_id"),
    ColumnTests("dim_client", "source", accepted_values=("CRM", "ERP_LEGACY_ONLY")),
    ColumnTests("fct_ventes_reel", "source", accepted_values=("CRM", "ERP_LEGACY")),
    ColumnTests(
        "fct_ventes_reel",
        "centre_cout_id",
        not_null=True,
        parent=("dim_centre_cout", "centre_cout_id"),
    ),
    ColumnTests(
        "fct_ventes_reel",
        "compte_id",
        not_null=True,
        parent=("dim_compte", "compte_id"),
    ),
    ColumnTests("fct_ecarts_reel_budget", "periode", not_null=True),
    ColumnTests("fct_allocation_couts", "cle_repartition", not_null=True),
)


def run_staging_suite(
    staging: Tables, lake: Lake, built_at: datetime | None = None
) -> DataFrame:
    """Run the staging suite and write its results, with the view names and the UTC build time."""
    return _run_suite_and_write_results(
        STAGING_RESULTS_TABLE, staging, STAGING_SUITE, lake, built_at
    )


def run_mart_suite(
    marts: Tables, lake: Lake, built_at: datetime | None = None
) -> DataFrame:
    """Run the mart suite and write its results, with the mart names and the UTC build time."""
    return _run_suite_and_write_results(
        MART_RESULTS_TABLE, marts, MART_SUITE, lake, built_at
    )


def build_and_check(
    lake: Lake, built_at: datetime | None = None, landed: Tables | None = None
) -> None:
    """Build the marts from the lake's stored tables, and run both suites.

    Each payload is parsed once: here, unless the caller passes the result of ``materialize_landed_views``.
    """
    staging, built_at = (
        build_staging_views(lake, landed or materialize_landed_views(lake)),
        built_at or utc_now(),
    )
    run_in_parallel(
        lake.spark,
        [
            lambda: run_mart_suite(
                build_warehouse(lake, staging, parsed=True), lake, built_at
            ),
            lambda: run_staging_suite(staging, lake, built_at),
        ],
    )


def write_failing_rows(staging: Tables, marts: Tables, lake: Lake) -> DataFrame:
    """Run both suites and overwrite the table of failing rows."""
    layers = {"staging": (staging, STAGING_SUITE), "mart": (marts, MART_SUITE)}
    failures = run_in_parallel(
        lake.spark,
        (partial(failing_rows, *args, ROW_ID_EXPRS) for args in layers.values()),
    )
    labelled = (
        df.selectExpr(f"'{layer}' AS layer", "*") for layer, df in zip(layers, failures)
    )
    return lake.reports.replace(FAILING_ROWS_TABLE, union_all(labelled))


def read_test_results(lake: Lake) -> dict[str, DataFrame]:
    """Read the latest results of each suite that has run, keyed by layer."""
    return {
        layer: lake.reports.read(name)
        for layer, name in RESULT_TABLES.items()
        if lake.reports.exists(name)
    }


def get_last_build_summary(lake: Lake) -> dict[str, Any] | None:
    """Return the test counts, model count and earliest build time of the stored results, or None if there are none."""
    results = read_test_results(lake)
    if not results:
        return None
    builds = [lake.reports.properties(RESULT_TABLES[layer]) for layer in results]
    counts = union_all(results.values()).selectExpr(
        "count_if(status = 'pass') AS passed", "count(*) AS total"
    )
    return counts.first().asDict() | {
        "models": sum(len(build["models"]) for build in builds),
        "built_at": min(build["built_at"] for build in builds),
    }


def staging_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 25 tests of the staging layer and report each outcome."""
    lake = Lake.temporary(spark)
    staging, _ = stage_sources(Sources(spark, data_dir), lake, TEST_SALT)
    return run_staging_suite(_with_materialized_legacy_sales(staging), lake)


def mart_tests(spark: SparkSession, data_dir: str, salt: str = TEST_SALT) -> DataFrame:
    """Build the marts, run their 22 tests and report each outcome."""
    lake = Lake.temporary(spark)
    return run_mart_suite(
        build_marts(*stage_sources(Sources(spark, data_dir), lake, salt), lake.marts),
        lake,
    )


def data_test_failures(
    spark: SparkSession, data_dir: str, salt: str = TEST_SALT
) -> DataFrame:
    """List the rows that fail each staging and mart test, so that data owners can fix them."""
    lake = Lake.temporary(spark)
    staging, reconciliation = stage_sources(Sources(spark, data_dir), lake, salt)
    staging = _with_materialized_legacy_sales(staging)
    return write_failing_rows(
        staging, build_marts(staging, reconciliation, lake.marts), lake
    )


def _with_materialized_legacy_sales(staging: Tables) -> Tables:
    """Materialize legacy sales: tests reread a failing view, which would repeat its validation and matching."""
    return {**staging, LEGACY_LINES.table: materialize(staging[LEGACY_LINES.table])}


def _run_suite_and_write_results(
    results_table: str,
    tables: Tables,
    suite: Sequence[ColumnTests],
    lake: Lake,
    built_at: datetime | None,
) -> DataFrame:
    timestamp = (built_at or utc_now()).isoformat(timespec="seconds")
    return lake.reports.replace(
        results_table,
        run_tests(tables, suite),
        built_at=timestamp,
        models=sorted(tables),
    )
