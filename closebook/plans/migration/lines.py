"""Clean the legacy sales lines and load them alongside the customer crosswalk."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.functions import ColumnOrName
from closebook.functions.dates import parse_day_first_date
from closebook.functions.money import parse_decimal_comma, sum_or_zero
from closebook.functions.text import strip
from closebook.operators.skew import HOT_KEY_ROWS, salted_join, repartition_if_small
from closebook.plans.ingestion.bronze import ingest_flow
from closebook.plans.ingestion.staging import parse_payloads
from closebook.plans.migration.customers import (
    RECONCILIATION_TABLE,
    store_reconciliation,
)
from closebook.plans.migration.matching import (
    load_customer_tables,
    evaluate_matching,
    reconcile,
    reconcile_customers,
)
from closebook.plans.migration.review import PROPOSED_ID
from closebook.scratch import materialize
from closebook.session import run_in_parallel
from closebook.sources.bronze import new_run_timestamp
from closebook.sources.flows import LEGACY_LINES
from closebook.sources.lake import Lake
from closebook.sources.tables import TEST_SALT, Sources

log = logging.getLogger(__name__)

MIGRATED_LINES_TABLE = "fact_ventes_erp_migre"
UNASSIGNED_LABEL = "Non affecté"
UNKNOWN_CENTRE = "centre_cout_inconnu"
# Legacy ERP code variants for each cost centre.
CENTRE_CODE_ALIASES = {
    "Ventes": ("CC01", "CC1", "01"),
    "Marketing": ("CC02", "CC2"),
    "Production": ("CC03", "CC3", "03"),
    UNASSIGNED_LABEL: ("",),
}


def centre_label(code: ColumnOrName) -> Column:
    """Map a legacy code to its cost centre label, ignoring padding. Unknown codes map to null."""
    entries = ", ".join(
        f"'{alias}', '{label}'"
        for label, aliases in CENTRE_CODE_ALIASES.items()
        for alias in aliases
    )
    labels = F.expr(f"map({entries})")
    # Try the raw code first: stripping costs far more than a lookup, and few codes need it.
    return F.coalesce(
        F.try_element_at(labels, code), F.try_element_at(labels, strip(code))
    )


def parse_lines(lines: DataFrame, accepted: bool = False) -> DataFrame:
    """Add typed date, cost centre and amount columns to raw lines. Unparseable values become null.

    Set ``accepted`` to skip format validation for lines that have already passed the data contract.
    """
    return lines.withColumns(
        {
            "date_piece": parse_day_first_date("dtpce", accepted),
            "centre_libelle": centre_label("cdcc"),
            "montant_ht": parse_decimal_comma("mtht", accepted),
            "montant_tva": parse_decimal_comma("mttva", accepted),
            "montant_ttc": parse_decimal_comma("mtttc", accepted),
        }
    )


def migrate_lines(
    accepted: DataFrame,
    reconciliation: DataFrame,
    hot_key_rows: int = HOT_KEY_ROWS,
    line_count: int | None = None,
    unchecked: DataFrame | None = None,
) -> DataFrame:
    """Parse the accepted lines and join each to its customer. Only an unknown cost centre makes a line invalid.

    Customer codes with more than ``hot_key_rows`` lines are salted across tasks. Pass ``line_count``, if
    known, to skip hot key detection on small inputs. If ``accepted`` is a filter over unvalidated lines,
    pass those as ``unchecked`` so that hot key detection does not also have to validate every line.
    """
    # The inner round removes floating-point error, which could make a score ending in 5 round the wrong way.
    crosswalk = reconciliation.selectExpr(
        "cdcli", "client_id", "methode", "round(round(score, 9), 1) AS score"
    )
    matched = salted_join(
        accepted, crosswalk, ["cdcli"], "left", hot_key_rows, line_count, unchecked
    )
    return parse_lines(matched, accepted=True).selectExpr(
        "cdsoc",
        "numpce",
        "cdcli",
        "client_id",
        "coalesce(score, 0) AS score",
        "methode",
        "centre_libelle",
        "cdcpt AS compte_code",
        "date_piece",
        "montant_ht",
        "montant_tva",
        "montant_ttc",
        "centre_libelle IS NOT NULL AS ligne_valide",
        f"IF(centre_libelle IS NULL, '{UNKNOWN_CENTRE}', NULL) AS motif_rejet",
    )


def filter_loadable_lines(migrated: DataFrame) -> DataFrame:
    """Return the migrated lines to load into the sales fact table: valid and matched to a CRM customer."""
    loadable = migrated.filter("ligne_valide AND client_id IS NOT NULL")
    return loadable.drop("ligne_valide", "motif_rejet").withColumn(
        "source", F.lit("ERP_LEGACY")
    )


def migrate(lake: Lake) -> DataFrame:
    """Overwrite the migrated lines with the latest bronze run, joined to the stored reconciliation.

    Also reports match quality on the reviewed codes, and the valid and invalid line counts.
    """
    run = lake.bronze.latest_run(LEGACY_LINES)
    if run is None:
        raise FileNotFoundError(
            f"{LEGACY_LINES.name} has no bronze run under {lake.bronze.root}; ingest it first"
        )
    if not run.accepted and lake.migration.exists(MIGRATED_LINES_TABLE):
        log.warning(
            "%s has only empty bronze runs; the migrated lines stay as they are",
            LEGACY_LINES.name,
        )
        return lake.migration.read(MIGRATED_LINES_TABLE)
    reconciliation = lake.migration.read(RECONCILIATION_TABLE)

    def load_lines() -> DataFrame:
        accepted = parse_payloads(
            lake.bronze.records(LEGACY_LINES, run.run_ts), LEGACY_LINES
        )
        migrated = migrate_lines(accepted, reconciliation, line_count=run.accepted)
        stored = lake.migration.replace(MIGRATED_LINES_TABLE, migrated)
        counts = stored.selectExpr(
            "count_if(ligne_valide) AS valid", "count_if(NOT ligne_valide) AS invalid"
        )
        lake.reports.replace("migrated_line_counts", counts)
        return stored

    # Evaluate the automatic matches so that manual corrections do not inflate the metrics.
    prediction_col = (
        PROPOSED_ID if PROPOSED_ID in reconciliation.columns else "client_id"
    )
    quality = evaluate_matching(
        reconciliation.filter("revu"), {"siret_puis_nom": prediction_col}
    )
    migrated, _ = run_in_parallel(
        lake.spark,
        [load_lines, partial(lake.reports.replace, "match_quality", quality)],
    )
    log.info("Migrated run %s; see the reports under %s", run.run_ts, lake.reports.root)
    return migrated


def erp_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the legacy lines, reconcile their customers and migrate them, flagging invalid lines."""
    lake = Lake.temporary(spark)
    lines = Sources(spark, data_dir).table("erp_ligne")
    ingest = partial(
        ingest_flow, lines, LEGACY_LINES, lake.bronze, TEST_SALT, new_run_timestamp()
    )
    run_in_parallel(
        spark,
        [
            partial(store_reconciliation, lake, *load_customer_tables(spark, data_dir)),
            ingest,
        ],
    )
    return migrate(lake)


def erp_parse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse decimal-comma amounts, day-first dates and centre codes on all raw lines. Invalid values become null."""
    parsed = parse_lines(
        repartition_if_small(Sources(spark, data_dir).table("erp_ligne"))
    )
    return parsed.select(
        "cdsoc",
        "numpce",
        "date_piece",
        "centre_libelle",
        "montant_ht",
        "montant_tva",
        "montant_ttc",
    )


def migration_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line counts and net amounts per company and outcome: rejected, invalid, unmatched or loaded."""
    failure_status = F.when(~LEGACY_LINES.conforms(), "rejected").when(
        centre_label("cdcc").isNull(), "invalid"
    )
    net_amount = F.when(
        F.col("mtht").rlike(r"^-?\d{1,16},\d\d\z"), parse_decimal_comma("mtht")
    )
    per_customer = (
        Sources(spark, data_dir)
        .table("erp_ligne")
        .groupBy("cdsoc", "cdcli", failure_status.alias("fault"))
        .agg(F.expr("count(*) AS line_count"), F.sum(net_amount).alias("montant_ht"))
    )
    # The join reads the totals twice, so materialize them, in parallel with customer matching.
    jobs = partial(materialize, per_customer), partial(
        reconcile_customers, spark, data_dir
    )
    totals, crosswalk = run_in_parallel(spark, jobs)
    outcomes = (
        salted_join(totals, crosswalk.select("cdcli", "client_id"), ["cdcli"], "left")
        .groupBy(
            "cdsoc",
            F.expr(
                "coalesce(fault, IF(client_id IS NULL, 'unmatched', 'loaded')) AS outcome"
            ),
        )
        .agg(
            F.expr("sum(line_count) AS line_count"),
            sum_or_zero("montant_ht").alias("montant_ht"),
        )
    )
    share = F.col("line_count") / F.sum("line_count").over(Window.partitionBy("cdsoc"))
    return outcomes.select(
        "cdsoc", "outcome", "line_count", share.alias("line_share"), "montant_ht"
    )


def unmatched_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customer codes with no CRM match, whose valid lines are excluded from the sales fact table.

    The excluded net amount helps prioritise codes for manual matching.
    """
    legacy, master = load_customer_tables(spark, data_dir)
    lines = parse_lines(Sources(spark, data_dir).accepted(LEGACY_LINES), accepted=True)
    per_code = (
        lines.filter("centre_libelle IS NOT NULL")
        .groupBy("cdcli")
        .agg(
            F.expr("count(*) AS line_count"),
            sum_or_zero("montant_ht").alias("montant_ht"),
            F.expr("max(date_piece) AS last_date"),
        )
    )
    # Customer matching runs as a sequence of small jobs, so aggregate the lines in parallel with it.
    totals, matched = run_in_parallel(
        spark, [partial(materialize, per_code), partial(reconcile, legacy, master)]
    )
    crosswalk = matched.selectExpr("cdcli", "rscli", "client_id", "true AS listed")
    unmatched = (
        totals.join(crosswalk, "cdcli", "left")
        .filter("client_id IS NULL")
        .fillna(False)
    )
    return unmatched.select(
        "cdcli", "listed", "rscli", "line_count", "montant_ht", "last_date"
    )
