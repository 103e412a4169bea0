"""Restartable entry point for the end-to-end pipeline, from sources to tested marts."""

import logging
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from closebook.files import HadoopFileSystem
from closebook.operators.reshape import union_all
from closebook.plans.ingestion.bronze import load_raw
from closebook.plans.ingestion.exports import Source, ingest_source, stored_rows
from closebook.plans.migration.customers import store_reconciliation
from closebook.plans.migration.lines import migrate
from closebook.plans.warehouse.build import (
    LANDED_FLOWS,
    Tables,
    compute_control_totals,
    materialize_landed_views,
)
from closebook.plans.warehouse.suites import build_and_check, read_test_results
from closebook.session import run_in_parallel
from closebook.sources.bronze import RUN_TIMESTAMP_FORMAT, new_run_timestamp
from closebook.sources.flows import (
    CUSTOMERS,
    FLOWS,
    LEGACY_CUSTOMERS,
    LEGACY_LINES,
    Flow,
)
from closebook.sources.lake import Lake
from closebook.sources.store import create_literal_df
from closebook.sources.tables import TEST_SALT

log = logging.getLogger(__name__)

SOURCE_TABLES = tuple(flow.table for flow in (*FLOWS, LEGACY_CUSTOMERS))


def parquet_sources(data_dir: str) -> dict[str, Source]:
    """Map each source table to ``<table>.parquet`` under ``data_dir``."""
    return {table: Source(f"{data_dir}/{table}.parquet") for table in SOURCE_TABLES}


def read_bronze_customers(lake: Lake, flow: Flow, run_ts: str) -> DataFrame:
    """Read a bronze run's customers for matching, including rejected records with a non-null key."""
    return (
        stored_rows(lake.bronze, flow, run_ts)
        .drop("motif_rejet")
        .dropna(subset=flow.contract.fields[0].name)
    )


def run_pipeline(
    sources: Mapping[str, Source], lake: Lake, salt: str, run_ts: str
) -> DataFrame:
    """Ingest, migrate, land, build and test; return the stored variance mart.

    ``sources`` gives the location and format of each of the ``SOURCE_TABLES``. Each is read once, and
    all later stages read from bronze. The legacy ERP is migrated while the other flows are landed.

    Each stage overwrites its output and is recorded on completion. To resume an interrupted run, call
    this again with the same ``run_ts``: completed stages are skipped and the interrupted one is rerun.
    Data test failures are stored and logged, but don't fail the run.
    """
    if missing := [table for table in SOURCE_TABLES if table not in sources]:
        raise ValueError(f"No source is given for {missing}")
    spark = lake.spark
    fs = HadoopFileSystem(lake.spark)
    built_at = datetime.strptime(run_ts, RUN_TIMESTAMP_FORMAT)
    progress_file = f"{lake.root}/_progress.json"
    progress_lock = Lock()
    progress = fs.read_json(progress_file)
    if progress is None or progress["run_ts"] != run_ts:
        # Reset progress immediately: this run is about to overwrite the output of any earlier run.
        progress = {"run_ts": run_ts, "finished": []}
        fs.write_json(progress_file, progress)

    def run_stage(name: str, *jobs: Callable[[], object]) -> None:
        if name in progress["finished"]:
            log.info("Run %s: %s is already done", run_ts, name)
            return
        run_in_parallel(spark, jobs)
        with progress_lock:
            progress["finished"].append(name)
            fs.write_json(progress_file, progress)

    def build_ingest_jobs(*flows: Flow) -> list[Callable[[], object]]:
        return [
            partial(ingest_source, sources[flow.table], flow, lake.bronze, salt, run_ts)
            for flow in flows
        ]

    def run_legacy_branch() -> None:
        legacy, master = (
            read_bronze_customers(lake, flow, run_ts)
            for flow in (LEGACY_CUSTOMERS, CUSTOMERS)
        )
        run_stage(
            "reconcile",
            partial(store_reconciliation, lake, legacy, master),
            *build_ingest_jobs(LEGACY_LINES),
        )
        run_stage(
            "migrate", partial(migrate, lake), partial(load_raw, lake, [LEGACY_LINES])
        )

    def run_landing_branch() -> Tables | None:
        run_stage(
            "ingest",
            *build_ingest_jobs(
                *(flow for flow in LANDED_FLOWS if flow is not CUSTOMERS)
            ),
        )
        run_stage("land", partial(load_raw, lake, LANDED_FLOWS))
        return (
            None if "build" in progress["finished"] else materialize_landed_views(lake)
        )

    run_stage("customers", *build_ingest_jobs(CUSTOMERS, LEGACY_CUSTOMERS))
    _, landed = run_in_parallel(spark, [run_legacy_branch, run_landing_branch])
    run_stage("build", partial(build_and_check, lake, built_at, landed))

    for results in read_test_results(lake).values():
        for row in results.filter("status = 'fail'").collect():
            log.warning(
                "%s on %s.%s fails %d times",
                row.test,
                row.table_name,
                row.column_name,
                row.failures,
            )
    return lake.marts.read("fct_ecarts_reel_budget")


def summarize_run(lake: Lake, run_ts: str) -> DataFrame:
    """Summarize a completed run: accepted and rejected counts per flow, row count and control total per mart."""
    runs = (lake.bronze.run(flow, run_ts) for flow in FLOWS)
    counts = (
        {
            "kind": "flow",
            "name": run.flow,
            "row_count": run.accepted,
            "rejected": run.rejected,
        }
        for run in runs
    )
    marts = compute_control_totals(lake.marts.read_all()).selectExpr(
        "'mart' AS kind", "mart AS name", "row_count", "total"
    )
    schema = "kind string, name string, row_count bigint, rejected bigint"
    return union_all([create_literal_df(lake.spark, counts, schema), marts])


def source_to_variance_run(
    spark: SparkSession, data_dir: str, salt: str = TEST_SALT
) -> DataFrame:
    """Run the end-to-end pipeline from the raw sources to the actual-versus-budget mart."""
    return run_pipeline(
        parquet_sources(data_dir), Lake.temporary(spark), salt, new_run_timestamp()
    )
