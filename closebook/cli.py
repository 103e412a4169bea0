"""Command-line interface with one subcommand per scheduled job, plus ad hoc reports on source tables."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from closebook.plans.controlling.deliveries import deliver, store_alerts
from closebook.plans.controlling.variance import export_close
from closebook.plans.governance.access import audit_access, write_profile_datasets
from closebook.plans.governance.publishing import PUBLISHED_VARIANCE, publish_from_marts
from closebook.plans.ingestion.bronze import load_raw
from closebook.plans.ingestion.exports import Source
from closebook.plans.ingestion.replay import replay_rejects
from closebook.plans.migration.archive import RecordArchive
from closebook.plans.migration.audit import SEARCH_KINDS
from closebook.plans.migration.customers import (
    RECONCILIATION_TABLE,
    store_reconciliation,
)
from closebook.plans.migration.database_load import TARGET_SCHEMA, load_migration
from closebook.plans.migration.lines import MIGRATED_LINES_TABLE, migrate
from closebook.plans.migration.matching import near_misses
from closebook.plans.migration.review import DECISIONS_TABLE, read_decisions
from closebook.plans.monitoring.drift import write_drift_report
from closebook.plans.monitoring.forecast import write_backtest, write_forecast
from closebook.plans.warehouse.build import build_staging_views
from closebook.plans.warehouse.dashboard import (
    export_audit_dashboard,
    export_dashboards,
)
from closebook.plans.warehouse.lineage import (
    capture_lineage,
    list_snapshot_times,
    compare_snapshots,
)
from closebook.plans.warehouse.run import (
    parquet_sources,
    run_pipeline,
    read_bronze_customers,
)
from closebook.plans.warehouse.suites import build_and_check, write_failing_rows
from closebook.reports import available_reports
from closebook.scratch import materialize
from closebook.session import build_session
from closebook.sources.bronze import new_run_timestamp
from closebook.sources.database import Database
from closebook.sources.delimited import WINDOWS_CSV_OPTIONS
from closebook.sources.flows import CUSTOMERS, LEGACY_CUSTOMERS, Flow
from closebook.sources.lake import Lake
from closebook.sources.mirror import sync_month_partitions

log = logging.getLogger(__name__)

# The salt is a secret, so read it from the environment instead of exposing it on the command line.
SALT_VARIABLE = "CLOSEBOOK_SALT"


def run(arguments: argparse.Namespace) -> None:
    """Ingest the sources, migrate the legacy ERP, then build and test the marts."""
    salt = _salt()
    log.info(
        "Starting run %s; pass it as --run-ts to resume after a stop", arguments.run_ts
    )
    sources = parquet_sources(arguments.source) if arguments.source else {}
    if arguments.exports:
        sources |= {
            table: Source(**entry)
            for table, entry in json.loads(arguments.exports.read_text("utf-8")).items()
        }
    run_pipeline(
        sources,
        Lake(_get_spark_session(), arguments.lake, arguments.compression),
        salt,
        arguments.run_ts,
    )


def replay(arguments: argparse.Namespace) -> None:
    """Replay a run's malformed legacy lines into a new bronze run and list them in reports/replayed_lines."""
    lake = _open_lake(arguments)
    log.info(
        "Starting replay %s; pass it as --replay-ts to resume after a stop",
        arguments.replay_ts,
    )
    lake.reports.replace(
        "replayed_lines",
        replay_rejects(lake.bronze, arguments.run_ts, arguments.replay_ts),
    )


def rebuild(arguments: argparse.Namespace) -> None:
    """Migrate and load the latest bronze runs, then build and test the marts, without reading the sources."""
    lake = _open_lake(arguments)
    migrate(lake)
    load_raw(lake)
    build_and_check(lake)


def failures(arguments: argparse.Namespace) -> None:
    """Write the rows that fail data tests to reports/data_test_failures."""
    lake = _open_lake(arguments)
    write_failing_rows(build_staging_views(lake), lake.marts.read_all(), lake)


def review(arguments: argparse.Namespace) -> None:
    """Write the closest CRM name for each unmatched legacy customer to reports/near_misses."""
    lake = _open_lake(arguments)
    master_df = _read_latest_customers(lake, CUSTOMERS)
    lake.reports.replace(
        "near_misses", near_misses(lake.migration.read(RECONCILIATION_TABLE), master_df)
    )


def decide(arguments: argparse.Namespace) -> None:
    """Replace the manual overrides for customer matching and write their outcomes to reports/decisions."""
    lake = _open_lake(arguments)
    legacy_df = _read_latest_customers(lake, LEGACY_CUSTOMERS)
    master_df = _read_latest_customers(lake, CUSTOMERS)
    decisions = lake.migration.replace(
        DECISIONS_TABLE, read_decisions(lake.spark, arguments.decisions)
    )
    outcomes = store_reconciliation(lake, legacy_df, master_df).select(
        "cdcli", "proposed_id", "decision"
    )
    lake.reports.replace(
        "decisions",
        decisions.join(outcomes, "cdcli", "left").fillna({"decision": "unknown_code"}),
    )
    log.info(
        "The crosswalk is corrected; the rebuild command carries it into the marts"
    )


def load(arguments: argparse.Namespace) -> None:
    """Atomically load the two migration tables, or the selected marts, into a database."""
    lake = _open_lake(arguments)
    database = _load_database(arguments)
    if arguments.marts:
        tables = {
            f"{arguments.schema or 'marts'}.{name}": lake.marts.read(name)
            for name in arguments.marts
        }
        database.replace_all(tables, keep_definitions=arguments.keep_definitions)
    else:
        lines, reconciliation = map(
            lake.migration.read, (MIGRATED_LINES_TABLE, RECONCILIATION_TABLE)
        )
        load_migration(
            lines,
            reconciliation,
            database,
            arguments.schema or TARGET_SCHEMA,
            arguments.keep_definitions,
        )


def sync(arguments: argparse.Namespace) -> None:
    """Incrementally sync the published variances to a database, writing only the months that changed."""
    table = f"{arguments.schema}.{PUBLISHED_VARIANCE}"
    sync_month_partitions(
        _open_lake(arguments).published,
        PUBLISHED_VARIANCE,
        _load_database(arguments),
        table,
    )


def archive(arguments: argparse.Namespace) -> None:
    """Overwrite the searchable archive of raw legacy lines under archive/ with an export."""
    csv_options = WINDOWS_CSV_OPTIONS | {"encoding": arguments.encoding}
    RecordArchive(_get_spark_session(), f"{arguments.lake}/archive").store(
        arguments.export, csv_options
    )


def search(arguments: argparse.Namespace) -> None:
    """Find raw legacy lines in the archive by document number or customer code."""
    _present(
        RecordArchive(_get_spark_session(), f"{arguments.lake}/archive").search(
            arguments.kind, arguments.values
        ),
        arguments,
    )


def deliveries(arguments: argparse.Namespace) -> None:
    """Deliver the closing pack, alerts, published variances and forecast from the marts."""
    marts_root = _open_lake(arguments).marts.root
    target = arguments.target or arguments.lake
    deliver(_get_spark_session(), marts_root, target, arguments.month, arguments.as_of)


def dashboard(arguments: argparse.Namespace) -> None:
    """Export the dashboards' data to dashboard.json."""
    lake = _open_lake(arguments)
    export_dashboards(build_staging_views(lake), lake.marts.read_all(), lake)


def audit(arguments: argparse.Namespace) -> None:
    """Export the latest build results, published table storage and per-profile access to audit.json."""
    export_audit_dashboard(_open_lake(arguments))


def alert(arguments: argparse.Namespace) -> None:
    """Write an alert message for each variance exceeding 20 percent to reports/budget_alerts."""
    lake = _open_lake(arguments)
    store_alerts(lake.marts, lake.reports)


def close(arguments: argparse.Namespace) -> None:
    """Write a month's closing pack as CSV under cloture/."""
    lake = _open_lake(arguments)
    export_close(lake.marts.read("fct_ecarts_reel_budget"), lake.root, arguments.month)


def publish_variances(arguments: argparse.Namespace) -> None:
    """Publish the unexpired variances, audit the access policy, and write each profile's dataset."""
    lake = _open_lake(arguments)
    published_df = publish_from_marts(lake.marts, lake.published, arguments.as_of)
    lake.reports.replace("access_audit", audit_access(published_df))
    write_profile_datasets(published_df, lake.profiles)


def forecast(arguments: argparse.Namespace) -> None:
    """Publish the three-month trend forecast and write its backtest results."""
    lake = _open_lake(arguments)
    sales_df = lake.marts.read("fct_ventes_reel")
    write_forecast(sales_df, lake)
    write_backtest(sales_df, lake)


def drift(arguments: argparse.Namespace) -> None:
    """Test the CRM sales for drift and write the results to reports/drift_report."""
    lake = _open_lake(arguments)
    write_drift_report(materialize(build_staging_views(lake)["crm_vente"]), lake)


def lineage(arguments: argparse.Namespace) -> None:
    """Capture a new catalog snapshot of the warehouse."""
    capture_lineage(_open_lake(arguments))


def changes(arguments: argparse.Namespace) -> None:
    """Write the diff of two catalog snapshots (the latest two by default) to reports/capture_diff."""
    lake = _open_lake(arguments)
    timestamps = arguments.between or list_snapshot_times(lake)[-2:]
    if len(timestamps) < 2:
        raise SystemExit(
            "The warehouse needs two captures to compare; take them with the lineage command"
        )
    lake.reports.replace("capture_diff", compare_snapshots(lake, *timestamps)).filter(
        "changed"
    ).show(100, truncate=False)


def report(arguments: argparse.Namespace) -> None:
    """Run a report on the sources and show its first rows, or write the full result to a new directory."""
    report_fn = available_reports()[arguments.name]
    secrets = (
        {"salt": _salt()} if "salt" in inspect.signature(report_fn).parameters else {}
    )
    _present(report_fn(_get_spark_session(), arguments.source, **secrets), arguments)


def list_reports(_: argparse.Namespace) -> None:
    """List the available reports."""
    for name, report_fn in available_reports().items():
        print(f"{name:31} {report_fn.__doc__.splitlines()[0]}")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``command`` to its handler function."""
    parser = argparse.ArgumentParser(
        prog="closebook", description="Management accounting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, requires_lake: bool = True
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(command=handler)
        if requires_lake:
            command_parser.add_argument(
                "--lake",
                required=True,
                help="the folder that holds everything the jobs store",
            )
        return command_parser

    run_cmd = add_command("run", run)
    run_cmd.add_argument(
        "--source",
        help="a folder with a Parquet table for each source that --exports leaves out",
    )
    run_cmd.add_argument(
        "--exports",
        type=Path,
        help="a JSON file with the place and format of sources, by table",
    )
    run_cmd.add_argument(
        "--compression",
        default="none",
        help="a codec for bronze, such as bzip2 or gzip",
    )
    run_cmd.add_argument(
        "--run-ts", default=new_run_timestamp(), help="a UTC run stamp; default now"
    )
    replay_cmd = add_command("replay", replay)
    replay_cmd.add_argument(
        "--run-ts",
        required=True,
        help="the stamp of the run whose rejects are replayed",
    )
    replay_cmd.add_argument(
        "--replay-ts",
        default=new_run_timestamp(),
        help="the new run's UTC stamp; default now",
    )
    add_command("rebuild", rebuild)
    add_command("failures", failures)
    add_command("review", review)
    add_command("decide", decide).add_argument(
        "--decisions", required=True, help="a CSV file or folder of cdcli,client_id"
    )
    load_cmd = add_command("load", load)
    sync_cmd = add_command("sync", sync)
    for cmd in (load_cmd, sync_cmd):
        cmd.add_argument(
            "--database",
            type=Path,
            required=True,
            help="a JSON file with the JDBC url and properties",
        )
    sync_cmd.add_argument("--schema", default="published")
    load_cmd.add_argument(
        "--marts", nargs="+", help="the marts to load in place of the migration tables"
    )
    load_cmd.add_argument(
        "--schema", help=f"default {TARGET_SCHEMA}, or marts for marts"
    )
    load_cmd.add_argument(
        "--keep-definitions",
        action="store_true",
        help="keep the tables' grants, indexes and views",
    )
    archive_cmd = add_command("archive", archive)
    archive_cmd.add_argument(
        "--export",
        required=True,
        help="the semicolon-separated file, or a folder of them",
    )
    archive_cmd.add_argument("--encoding", default=WINDOWS_CSV_OPTIONS["encoding"])
    search_cmd = add_command("search", search)
    search_cmd.add_argument("kind", choices=SEARCH_KINDS)
    search_cmd.add_argument("values", nargs="+")
    deliver_cmd = add_command("deliver", deliveries)
    deliver_cmd.add_argument(
        "--target", help="the folder to deliver to; default the lake"
    )
    add_command("dashboard", dashboard)
    add_command("audit", audit)
    add_command("alert", alert)
    for cmd in (add_command("close", close), deliver_cmd):
        cmd.add_argument("--month", required=True, help="the closing month, as YYYY-MM")
    for cmd in (add_command("publish", publish_variances), deliver_cmd):
        cmd.add_argument("--as-of", type=date.fromisoformat, default=date.today())
    add_command("forecast", forecast)
    add_command("drift", drift)
    add_command("lineage", lineage)
    add_command("changes", changes).add_argument(
        "--between", nargs=2, type=datetime.fromisoformat, metavar="UTC_TIME"
    )
    add_command("reports", list_reports, requires_lake=False)
    report_cmd = add_command("report", report, requires_lake=False)
    report_cmd.add_argument(
        "--source", required=True, help="the folder of source tables"
    )
    report_cmd.add_argument("name", choices=available_reports(), metavar="name")
    for cmd in (search_cmd, report_cmd):
        cmd.add_argument(
            "--output", help="a folder that doesn't exist yet, for the rows as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("closebook").setLevel(logging.INFO)
    arguments.command(arguments)


def _present(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(truncate=False)


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_lake(arguments: argparse.Namespace) -> Lake:
    return Lake(_get_spark_session(), arguments.lake)


def _load_database(arguments: argparse.Namespace) -> Database:
    return Database(**json.loads(arguments.database.read_text("utf-8")))


def _read_latest_customers(lake: Lake, flow: Flow) -> DataFrame:
    """Read the customers from a flow's latest run, in the form that run used for matching."""
    if (latest_run := lake.bronze.latest_run(flow)) is None:
        raise SystemExit(
            f"The lake holds no {flow.table}; fill it with the run command"
        )
    return read_bronze_customers(lake, flow, latest_run.run_ts)


def _salt() -> str:
    if not (salt := os.environ.get(SALT_VARIABLE)):
        raise SystemExit(
            f"Set {SALT_VARIABLE} to the secret with which managers' names are pseudonymised"
        )
    return salt
