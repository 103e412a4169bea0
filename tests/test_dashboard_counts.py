"""Tests for the legacy line count in dashboard exports. All data is synthetic."""

from closebook.plans.warehouse.build import build_marts, stage_sources
from closebook.plans.warehouse.dashboard import export_dashboards
from closebook.sources.lake import Lake
from closebook.sources.tables import TEST_SALT, Sources
from tests.support.scans import counted_scans


def test_legacy_lines_are_revalidated_only_when_missing_from_sales_mart(spark, awkward):
    lake = Lake.temporary(spark)
    staging, reconciliation = stage_sources(
        Sources(spark, awkward.folder), lake, TEST_SALT
    )
    marts = build_marts(staging, reconciliation, lake.marts)
    with counted_scans(spark) as count_scans:
        metrics_df = export_dashboards(staging, marts, lake)
    assert count_scans("erp_ligne.parquet") == 0 < count_scans("app_log.parquet")
    awkward.assert_agrees(metrics_df, "dashboard_export")

    marts_without_legacy = marts | {
        "fct_ventes_reel": marts["fct_ventes_reel"].filter("source = 'CRM'")
    }
    assert (
        export_dashboards(staging, marts_without_legacy, lake).first().erp_valides
        == metrics_df.first().erp_valides
        > 0
    )
