"""Export dashboard data as JSON documents: one for business metrics, one for costs and audit."""

from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.dates import month_start
from closebook.functions.money import TOTAL_TYPE
from closebook.operators.reshape import union_all
from closebook.plans.controlling.revenue import (
    aggregate_centre_revenue,
    aggregate_manager_revenue,
    aggregate_monthly_revenue,
)
from closebook.plans.controlling.variance import get_top_variances, totals_by_nature
from closebook.plans.governance.access import audit_access
from closebook.plans.governance.publishing import (
    PUBLISHED_VARIANCE,
    collect_storage_stats,
    publish_from_marts,
)
from closebook.plans.warehouse.build import (
    SHARED_VIEWS,
    Tables,
    build_marts,
    load_without_bronze,
    stage_sources,
)
from closebook.plans.warehouse.marts import sort_allocations_desc
from closebook.plans.warehouse.suites import build_and_check, get_last_build_summary
from closebook.scratch import materialize, materialize_all
from closebook.session import run_in_parallel
from closebook.sources.json_document import write_document
from closebook.sources.lake import Lake
from closebook.sources.store import create_literal_df
from closebook.sources.tables import TEST_SALT, Sources

# Metric name -> (table, aggregate, type). ``customer_months`` is the sales mart aggregated by month and customer.
KPI_METRICS = {
    "ca_total": ("customer_months", "sum(montant_reel)", TOTAL_TYPE),
    "clients_actifs": ("customer_months", "count(DISTINCT client_id)", "bigint"),
    "nb_centres": ("dim_centre_cout", "count(*)", "bigint"),
    "budget_total": ("fct_budget", "sum(montant_budget)", TOTAL_TYPE),
    "forecast_total": ("fct_forecast", "sum(montant_forecast)", TOTAL_TYPE),
    "ecart_total": ("fct_ecarts_reel_budget", "sum(ecart)", TOTAL_TYPE),
}
ROW_COUNT_METRICS = {
    "crm_lignes": ("customer_months", "coalesce(sum(crm_lignes), 0)", "bigint"),
    "erp_valides": ("customer_months", "coalesce(sum(erp_valides), 0)", "bigint"),
    "logs_events": ("app_log", "count(*)", "bigint"),
    "budget_lignes": ("fct_budget", "count(*)", "bigint"),
    "forecast_lignes": ("fct_forecast", "count(*)", "bigint"),
}
DASHBOARD_METRICS = KPI_METRICS | ROW_COUNT_METRICS
# Default build timestamp for the standalone audit report.
DEFAULT_AUDIT_BUILD_TIME = datetime(2026, 9, 1, 2)


def export_dashboards(staging: Tables, marts: Tables, lake: Lake) -> DataFrame:
    """Replace ``dashboard.json`` in the lake, and return its headline figures and row counts as one row.

    The sales mart is read once, into sums by centre and by month and customer.
    """
    variances = marts["fct_ecarts_reel_budget"]
    centres = marts["dim_centre_cout"]
    accounts = marts["dim_compte"]
    sales_by_centre, customer_months = _summarize_sales(marts["fct_ventes_reel"])
    tables = {**staging, **marts, "customer_months": customer_months}
    centre_revenue, metrics = run_in_parallel(
        lake.spark,
        [
            lambda: materialize(aggregate_centre_revenue(sales_by_centre, centres)),
            lambda: _compute_metrics(tables),
        ],
    )
    # The sales mart has all loadable legacy lines, or none if their account is missing. Rescan only if it has none.
    metrics["erp_valides"] = metrics["erp_valides"] or staging["erp_ligne"].count()

    document = {
        "executive": {
            **{name: metrics[name] for name in KPI_METRICS},
            "revenue_by_centre": lambda: _sort_by_revenue_desc(centre_revenue),
            "revenue_by_month": lambda: aggregate_monthly_revenue(
                customer_months, summed=True
            ).orderBy("mois"),
        },
        "controlling": {
            "top_variances": lambda: get_top_variances(variances, centres, accounts),
            "totals_by_nature": lambda: totals_by_nature(variances, accounts).orderBy(
                "nature"
            ),
            "allocations": lambda: sort_allocations_desc(marts["fct_allocation_couts"]),
        },
        "operations": {
            "revenue_by_manager": lambda: _sort_by_revenue_desc(
                aggregate_manager_revenue(centre_revenue)
            ),
            "row_counts": {name: metrics[name] for name in ROW_COUNT_METRICS},
        },
        "tests": get_last_build_summary(lake),
    }
    write_document(lake.spark, f"{lake.root}/dashboard.json", document)
    return create_literal_df(
        lake.spark,
        [metrics],
        ", ".join(
            f"{name} {dtype}" for name, (_, _, dtype) in DASHBOARD_METRICS.items()
        ),
    )


def export_audit_dashboard(lake: Lake) -> DataFrame:
    """Overwrite ``audit.json`` in the lake with the last build summary, published table storage and profile access.

    Returns one row per table and per profile. ``generated_at`` is the build time rather than the export time,
    so consumers can detect stale results.
    """
    if not (build_summary := get_last_build_summary(lake)):
        raise FileNotFoundError(
            f"No test results under {lake.reports.root}; build the warehouse first"
        )
    access = audit_access(lake.published.read(PUBLISHED_VARIANCE))
    storage, access = materialize_all(collect_storage_stats(lake.published), access)
    document = {
        "build": build_summary,
        "storage": lambda: storage.orderBy("table_name"),
        "access": lambda: access.orderBy("profile"),
    }
    write_document(lake.spark, f"{lake.root}/audit.json", document)
    tables = storage.selectExpr(
        "'table' AS section",
        "table_name AS name",
        "row_count",
        "size_mib",
        "partitioned_by",
        "retention_days",
    )
    profiles = access.selectExpr(
        "'profile' AS section",
        "profile AS name",
        "lignes_visibles AS row_count",
        "montant_visible",
    )
    return union_all([tables, profiles]).withColumns(
        {
            "tests_total": F.lit(build_summary["total"]).cast("bigint"),
            "tests_ok": F.lit(build_summary["passed"]).cast("bigint"),
            "models_total": F.lit(build_summary["models"]).cast("bigint"),
            "generated_at": F.lit(build_summary["built_at"]).cast("timestamp_ntz"),
        }
    )


def dashboard_export(
    spark: SparkSession, data_dir: str, salt: str = TEST_SALT
) -> DataFrame:
    """Build the marts, export the dashboard data and return the summary metrics."""
    lake = Lake.temporary(spark)
    staging, reconciliation = stage_sources(Sources(spark, data_dir), lake, salt)
    return export_dashboards(
        staging, build_marts(staging, reconciliation, lake.marts), lake
    )


def audit_dashboard_export(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = DEFAULT_AUDIT_BUILD_TIME,
    salt: str = TEST_SALT,
) -> DataFrame:
    """Build and test the warehouse, publish it as of the next day, and export the cost and access audit."""
    lake = Lake.temporary(spark)
    landed = load_without_bronze(Sources(spark, data_dir), lake, salt, SHARED_VIEWS)
    build_and_check(lake, built_at, landed)
    publish_from_marts(lake.marts, lake.published, built_at.date() + timedelta(days=1))
    return export_audit_dashboard(lake)


def _summarize_sales(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return sales totals by cost centre and by month and customer, keeping the mart's column names."""
    group_keys = ["centre_cout_id", "date_vente", "client_id"]
    totals = materialize(
        sales.withColumn("date_vente", month_start("date_vente"))
        .groupingSets([group_keys[:1], group_keys[1:]], *group_keys)
        .agg(
            F.expr("grouping(centre_cout_id) = 0 AS by_centre"),
            F.expr("sum(montant_reel) AS montant_reel"),
            F.expr("count_if(source = 'CRM') AS crm_lignes"),
            F.expr("count_if(source = 'ERP_LEGACY') AS erp_valides"),
        )
    )
    return totals.filter("by_centre"), totals.filter("NOT by_centre")


def _compute_metrics(tables: Tables) -> dict[str, Any]:
    """Compute all dashboard metrics in a single query, with one aggregation per table."""
    exprs_by_table = {table: [] for table, _, _ in DASHBOARD_METRICS.values()}
    for name, (table, aggregate, _) in DASHBOARD_METRICS.items():
        exprs_by_table[table].append(f"{aggregate} AS {name}")
    table_metrics = union_all(
        tables[table].selectExpr(*exprs) for table, exprs in exprs_by_table.items()
    )
    return (
        table_metrics.agg(*(F.max(name).alias(name) for name in DASHBOARD_METRICS))
        .first()
        .asDict()
    )


def _sort_by_revenue_desc(revenue: DataFrame) -> DataFrame:
    return revenue.orderBy(revenue.ca.desc(), "centre", "responsable")
