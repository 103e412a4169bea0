"""Tests for the scheduled jobs, run through the CLI on a lake whose first run was interrupted at every stage."""

import csv
import json
import shutil
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from closebook import cli
from closebook.operators.policies import AccessDenied, AccessPolicy, Grant
from closebook.plans.controlling import deliveries
from closebook.plans.controlling.variance import budget_alerts, export_close
from closebook.plans.governance.access import (
    AMOUNT_COLUMNS,
    VARIANCE_POLICY,
    audit_access,
)
from closebook.plans.governance.lineage import find_column_origins
from closebook.plans.governance.publishing import oldest_retained_month
from closebook.plans.migration import lines
from closebook.plans.migration.archive import FIELDS
from closebook.plans.migration.audit import look_up_lines
from closebook.plans.warehouse import build, run
from closebook.plans.warehouse.dashboard import audit_dashboard_export
from closebook.plans.warehouse.lineage import (
    capture_lineage,
    list_snapshot_times,
    compare_snapshots,
    read_snapshot,
    warehouse_lineage_capture,
)
from closebook.scratch import materialize
from closebook.sources import bronze, flows
from closebook.sources.lake import Lake
from closebook.sources.tables import Sources
from tests.support.datasets import assert_same_rows
from tests.support.faults import stopped_at
from tests.support.scans import counted_scans

RUN_TS = "20260901T020000Z"
SALT = "made-up salt"


@pytest.fixture(scope="module")
def lake(spark, awkward, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lake"))
    command = ["run", "--source", awkward.folder, "--lake", root, "--run-ts", RUN_TS]
    with mock.patch.dict("os.environ", {cli.SALT_VARIABLE: SALT}):
        for failure_point in (
            (bronze, "Run"),
            (lines, "migrate_lines"),
            (build, "variance"),
        ):
            with stopped_at(*failure_point):
                cli.main(command)
        cli.main(command)
    return Lake(spark, root)


def job(lake, name, *options):
    cli.main([name, "--lake", lake.root, *options])


def test_resumed_run_matches_uninterrupted_run(awkward, lake):
    awkward.assert_agrees(
        lake.marts.read("fct_ecarts_reel_budget"), "source_to_variance_run"
    )
    awkward.assert_agrees(lake.marts.read("dim_client"), "golden_customers")
    awkward.assert_agrees(
        build.compute_control_totals(lake.marts.read_all()), "warehouse_build"
    )
    for suite in ("staging_tests", "mart_tests"):
        awkward.assert_agrees(lake.reports.read(suite), suite)


def test_completed_run_is_not_recomputed(awkward, lake):
    files = sorted(lake.marts.read("fct_ecarts_reel_budget").inputFiles())
    assert (
        sorted(
            run.run_pipeline(
                run.parquet_sources(awkward.folder), lake, SALT, RUN_TS
            ).inputFiles()
        )
        == files
    )


def test_migration_writes_line_count_and_match_quality_reports(awkward, lake):
    validity_counts = Counter(line[-2] for line in awkward.expected("erp_migration")[1])
    assert_same_rows(
        lake.reports.read("migrated_line_counts"),
        [(validity_counts[True], validity_counts[False])],
    )
    combined = [
        row
        for row in awkward.expected("match_quality")[1]
        if row[0] == "siret_puis_nom"
    ]
    assert_same_rows(lake.reports.read("match_quality"), combined)


def test_rebuild_parses_each_payload_once_and_produces_same_marts(spark, awkward, lake):
    with counted_scans(spark) as scans:
        job(lake, "rebuild")
    assert [
        scans(f"raw/{flow.raw_table}/")
        for flow in (flows.SALES, flows.BUDGET, flows.FORECAST)
    ] == [1, 1, 1]
    awkward.assert_agrees(
        build.compute_control_totals(lake.marts.read_all()), "warehouse_build"
    )


def test_lookup_scans_erp_lines_once(spark, awkward):
    requests = spark.createDataFrame(
        [("cdcli", "00001"), ("numpce", "none")], "kind string, search_value string"
    )
    with counted_scans(spark) as scans:
        results = look_up_lines(
            Sources(spark, awkward.folder).table("erp_ligne"), requests
        ).collect()
    assert scans("erp_ligne.parquet") == 1
    [(line_count,)] = awkward.rows(
        "SELECT count(*) FROM erp_ligne WHERE cdcli = '00001'"
    )
    assert Counter(row[:3] for row in results) == {
        ("cdcli", "00001", True): line_count,
        ("numpce", "none", False): 1,
    }


def test_run_exits_when_salt_is_missing(monkeypatch, tmp_path):
    monkeypatch.delenv(cli.SALT_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=cli.SALT_VARIABLE):
        cli.main(["run", "--source", str(tmp_path), "--lake", str(tmp_path)])


def test_close_export_is_sorted_and_overwrites_only_target_month(lake):
    def read_close_export(month):
        part_files = sorted(
            Path(lake.root, f"cloture/liasse_ecarts_{month}").glob("part-*")
        )
        rows = [
            row
            for part_file in part_files
            for row in csv.DictReader(part_file.read_text().splitlines())
        ]
        return part_files, [
            (row["periode"], int(row["centre_cout_id"])) for row in rows
        ]

    job(lake, "close", "--month", "2026-07")
    july_export = read_close_export("2026-07")
    for _ in range(2):
        job(lake, "close", "--month", "2026-08")
    assert read_close_export("2026-07") == july_export
    assert read_close_export("2026-08")[1] == sorted(july_export[1])
    assert (
        len(july_export[1])
        == lake.marts.read("fct_ecarts_reel_budget").filter("ecart IS NOT NULL").count()
    )
    assert len(list(Path(lake.root, "cloture/anciennes").iterdir())) == 1

    failing_df = lake.marts.read("fct_ecarts_reel_budget").withColumn(
        "ecart", F.expr("string(raise_error('made up'))")
    )
    with pytest.raises(Exception, match="made up"):
        export_close(failing_df, lake.root, "2026-07")
    assert read_close_export("2026-07") == july_export


@pytest.mark.parametrize(
    ("as_of", "oldest"),
    [
        (date(2026, 8, 21), date(2024, 8, 1)),
        (date(2026, 8, 31), date(2024, 8, 1)),
        (date(2026, 9, 1), date(2024, 9, 1)),
    ],
)
def test_retention_expires_730_days_after_month_end(as_of, oldest):
    assert oldest_retained_month(as_of, 730) == oldest


def test_republishing_removes_expired_partitions(lake, session_settings):
    def get_oldest_partition():
        return min(
            partition.name for partition in Path(lake.published.root).rglob("mois=*")
        )

    session_settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    job(lake, "publish", "--as-of", "2026-08-21")
    assert get_oldest_partition() == "mois=2025-01"
    job(lake, "publish", "--as-of", "2027-06-15")
    assert get_oldest_partition() == "mois=2025-06"
    assert lake.published.properties("fct_ecarts_reel_budget") == {
        "partitioned_by": "periode",
        "retention_days": 730,
    }
    assert (
        lake.published.read("dim_centre_cout")
        .filter("responsable NOT LIKE 'Salarie%'")
        .isEmpty()
    )
    assert AMOUNT_COLUMNS.isdisjoint(lake.profiles.read("audit_viewer").columns)
    assert lake.profiles.read("rh_viewer").isEmpty()


def test_access_is_denied_by_default_and_data_leak_fails_audit(lake):
    variance_df = lake.marts.read("fct_ecarts_reel_budget")
    assert VARIANCE_POLICY.view(variance_df, "stranger").isEmpty()
    assert not VARIANCE_POLICY.select(
        variance_df, "audit-viewer", "ecart_pct"
    ).isEmpty()
    with pytest.raises(AccessDenied):
        VARIANCE_POLICY.select(variance_df, "audit-viewer", "periode", "ECART")
    with pytest.raises(RuntimeError, match="rh-viewer"):
        audit_access(
            variance_df,
            AccessPolicy(
                AMOUNT_COLUMNS, {"rh-viewer": Grant(columns=frozenset({"ecart"}))}
            ),
        )


def test_dashboard_json_matches_mart_metrics(spark, awkward, lake):
    with counted_scans(spark) as scans:
        job(lake, "dashboard")
    assert [
        scans(f"marts/{mart}/")
        for mart in ("fct_ventes_reel", "fct_budget", "fct_forecast")
    ] == [1, 1, 1]
    document = json.loads(
        Path(lake.root, "dashboard.json").read_text("utf-8"), parse_float=Decimal
    )
    executive, controlling, operations = (
        document[name] for name in ("executive", "controlling", "operations")
    )
    names, [expected_metrics] = awkward.expected("dashboard_export")
    assert (
        tuple((executive | operations["row_counts"])[name] for name in names)
        == expected_metrics
    )
    assert (
        sum(month["ca"] for month in executive["revenue_by_month"])
        == executive["ca_total"]
    )
    for rows, amount_key in (
        (executive["revenue_by_centre"], "ca"),
        (operations["revenue_by_manager"], "ca"),
        (controlling["allocations"], "montant_alloue"),
    ):
        assert rows and rows == sorted(rows, key=lambda row: -row[amount_key])
    assert (document["tests"]["total"], document["tests"]["models"]) == (47, 21)


def test_audit_json_describes_build_and_published_tables(lake):
    job(lake, "publish", "--as-of", "2027-06-15")
    job(lake, "audit")
    document = json.loads(Path(lake.root, "audit.json").read_text("utf-8"))
    assert (
        document["build"]["built_at"]
        == lake.reports.properties("mart_tests")["built_at"]
    )
    assert [table["retention_days"] for table in document["storage"]] == [None, 730]
    assert len(document["access"]) == 5


def test_audit_report_includes_build_metadata_and_per_profile_metrics(spark, awkward):
    rows = {
        row.name: row for row in audit_dashboard_export(spark, awkward.folder).collect()
    }
    variances = [
        row
        for row in awkward.expected("source_to_variance_run")[1]
        if row[0] and row[0] >= date(2024, 9, 1)
    ]
    passed = sum(
        test[-1] == "pass"
        for suite in ("staging_tests", "mart_tests")
        for test in awkward.expected(suite)[1]
    )
    assert len(rows) == 7 and {row[7:] for row in rows.values()} == {
        (47, passed, 21, datetime(2026, 9, 1, 2))
    }
    assert (
        rows["fct_ecarts_reel_budget"].row_count
        == rows["pdg-viewer"].row_count
        == len(variances)
    )
    size_mib, *layout = rows["fct_ecarts_reel_budget"][3:6]
    assert size_mib > 0 and layout == ["periode", 730]
    assert rows["pdg-viewer"].montant_visible == sum(row[3] or 0 for row in variances)
    assert rows["audit-viewer"][2:7] == (
        sum(row[0].year == 2026 for row in variances),
        None,
        None,
        None,
        None,
    )


def test_declared_upstream_columns_exist_and_trace_to_raw_tables(lake):
    job(lake, "lineage")
    origins = find_column_origins(
        read_snapshot(lake, list_snapshot_times(lake)[-1])
    ).collect()
    assert all(row.origin_listed for row in origins)
    assert {row.origin_node_id for row in origins if row.col_name == "ecart_pct"} == {
        "raw.crm_fact_ventes_reel",
        "raw.fact_ventes_erp_migre",
        "raw.finance_fact_budget",
    }


def test_lineage_snapshots_are_immutable_and_any_two_can_be_compared(lake):
    times = [datetime(2020, month, 1) for month in (1, 2, 3)]
    first_snapshot = capture_lineage(lake, times[0]).collect()
    accounts = materialize(lake.marts.read("dim_compte"))
    lake.marts.replace(
        "dim_compte", accounts.limit(1).withColumnRenamed("nature", "sens")
    )
    assert capture_lineage(lake, times[0]).collect() == first_snapshot
    capture_lineage(lake, times[1])
    lake.marts.replace("dim_compte", accounts)
    capture_lineage(lake, times[2])
    job(lake, "changes", "--between", "2020-01-01", "2020-02-01")
    [changed] = lake.reports.read("capture_diff").filter("changed").collect()
    assert changed == (
        "mart.dim_compte",
        "mart",
        accounts.count(),
        1,
        0,
        0,
        "sens",
        "nature",
        "",
        True,
    )
    assert compare_snapshots(lake, times[0], times[2]).filter("changed").isEmpty()


def test_lineage_snapshot_includes_row_counts_and_all_test_results(spark, awkward):
    columns = warehouse_lineage_capture(spark, awkward.folder).collect()
    mart_row_counts = {
        f"mart.{mart}": count
        for mart, count, _ in awkward.expected("warehouse_build")[1]
    }
    assert {
        row.node_id: row.row_count for row in columns if row.layer == "mart"
    } == mart_row_counts
    assert sum(row.test_count for row in columns) == 47


def test_monitoring_jobs_store_their_results(awkward, lake):
    for name in ("alert", "forecast", "drift"):
        job(lake, name)
    report = lake.reports.read("drift_report")
    awkward.assert_agrees(report.select(report.columns[:8]), "drift_report")
    split = awkward.expected("chronological_split")[1]
    baseline, current = (
        [day for _, day, label in split if label == period]
        for period in ("baseline", "current")
    )
    assert report.first()[8:] == (
        min(baseline),
        max(baseline),
        min(current),
        max(current),
    )
    assert (
        lake.reports.exists("budget_alerts")
        and not lake.published.read("ml_forecast_reel").isEmpty()
    )


def test_interrupted_delivery_resumes_from_marts_only(spark, awkward, lake, tmp_path):
    options = ["--target", str(tmp_path), "--month", "2026-08", "--as-of", "2026-09-02"]
    target = Lake(spark, str(tmp_path))
    with stopped_at(deliveries, "store_monthly_forecast"):
        job(lake, "deliver", *options)
    published_files = sorted(
        target.published.read("fct_ecarts_reel_budget").inputFiles()
    )
    with counted_scans(spark) as scans:
        job(lake, "deliver", *options)
    assert scans(lake.root) == scans(lake.marts.root) > 0 == scans(awkward.folder)
    assert (
        sorted(target.published.read("fct_ecarts_reel_budget").inputFiles())
        == published_files
    )
    awkward.assert_agrees(target.reports.read("deliveries"), "marts_to_deliveries_run")


def test_failure_and_near_miss_reports_use_stored_tables(awkward, lake):
    job(lake, "failures")
    awkward.assert_agrees(
        lake.reports.read("data_test_failures").drop("record"), "failing_test_rows"
    )
    job(lake, "review")
    unmatched = [
        row[:1] for row in awkward.expected("reconcile_customers")[1] if row[1] is None
    ]
    assert_same_rows(
        lake.reports.read("near_misses").filter("score < 85").select("cdcli"), unmatched
    )


def test_manual_decision_applies_to_migrated_lines_and_persists_after_rematching(
    spark, awkward, lake, tmp_path
):
    lake_copy = Lake(spark, shutil.copytree(lake.root, str(tmp_path / "lake")))
    csv_path = tmp_path / "decisions.csv"
    migrated = awkward.expected("erp_migration")[1]
    unmatched_code = min(line[2] for line in migrated if line[3] is None)
    code, original_id = min(line[2:4] for line in migrated if line[3] is not None)
    [(corrected_id,)] = awkward.rows(
        f"SELECT max(client_id) FROM crm_client WHERE client_id <> {original_id}"
    )
    # Synthetic match decisions.
    csv_path.write_text(f"cdcli,client_id\n{code},{corrected_id}\nunlisted,\n")
    job(lake_copy, "decide", "--decisions", str(csv_path))
    outcomes = [
        (code, corrected_id, original_id, "corrected"),
        ("unlisted", None, None, "unknown_code"),
    ]
    assert_same_rows(lake_copy.reports.read("decisions"), outcomes)

    lines.store_reconciliation(
        lake_copy, *lines.load_customer_tables(spark, awkward.folder)
    )
    customer_ids = dict(lines.migrate(lake_copy).select("cdcli", "client_id").collect())
    assert (customer_ids[code], customer_ids[unmatched_code]) == (corrected_id, None)
    assert_same_rows(
        lake_copy.reports.read("match_quality"),
        lake.reports.read("match_quality").collect(),
    )


def test_archived_export_is_searchable(lake, tmp_path, capsys):
    # Synthetic line in the legacy export format.
    (tmp_path / "LIGNES.CSV").write_text(
        ";".join(FIELDS) + "\n0010;V000001;00007;Cœur" + ";" * 8, "cp1252"
    )
    job(lake, "archive", "--export", str(tmp_path / "LIGNES.CSV"))
    job(lake, "search", "cdcli", "00007")
    assert "Cœur" in capsys.readouterr().out


def test_alerts_are_sorted_by_absolute_variance_percentage_descending(spark, sample):
    percentages = [
        abs(row.ecart_pct) for row in budget_alerts(spark, sample.folder).collect()
    ]
    assert percentages and percentages == sorted(percentages, reverse=True)


def test_report_is_listed_and_written_to_new_directory(
    spark, awkward, tmp_path, capsys
):
    cli.main(["reports"])
    assert "monthly_revenue" in capsys.readouterr().out
    cli.main(
        [
            "report",
            "monthly_revenue",
            "--source",
            awkward.folder,
            "--output",
            str(tmp_path / "curve"),
        ]
    )
    awkward.assert_agrees(
        spark.read.parquet(str(tmp_path / "curve")), "monthly_revenue"
    )
