"""Marts that need transformations beyond persisting a staging view."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators.variance import allocate_pro_rata
from closebook.plans.migration.lines import (
    CENTRE_CODE_ALIASES,
    UNASSIGNED_LABEL,
    filter_loadable_lines,
    migrate_lines,
)
from closebook.plans.migration.matching import reconcile_customers
from closebook.scratch import materialize
from closebook.sources import flows
from closebook.sources.lake import Lake
from closebook.sources.store import create_literal_df
from closebook.sources.tables import TEST_SALT, Sources

DATE_DIM_START = date(2023, 1, 1)
DATE_DIM_END = date(2027, 12, 31)
# The default dimension member for amounts without a cost centre, and the account for all legacy sales.
UNASSIGNED_ID = 0
UNASSIGNED_CODE = "CC000"
LEGACY_SALES_ACCOUNT = "Ventes produits"


def build_date_dimension(
    spark: SparkSession, start: date = DATE_DIM_START, end: date = DATE_DIM_END
) -> DataFrame:
    """Build one row per day from ``start`` to ``end`` inclusive, with year, month, quarter and month start."""
    dates = spark.range((end - start).days + 1, numPartitions=1).selectExpr(
        f"DATE '{start}' + int(id) AS date"
    )
    return dates.selectExpr(
        "date",
        "year(date) AS annee",
        "month(date) AS mois",
        "quarter(date) AS trimestre",
        "trunc(date, 'month') AS premier_jour_mois",
    )


def with_unassigned_member(centres: DataFrame) -> DataFrame:
    """Add the unassigned member (centre 0), so that amounts without a centre still join to the dimension."""
    member = {
        "centre_cout_id": UNASSIGNED_ID,
        "code": UNASSIGNED_CODE,
        "libelle": UNASSIGNED_LABEL,
    }
    member_df = create_literal_df(
        centres.sparkSession,
        [member],
        "centre_cout_id bigint, code string, libelle string",
    )
    return centres.unionByName(member_df, allowMissingColumns=True)


def unify_sales(
    crm_sales: DataFrame,
    legacy_sales: DataFrame,
    centres: DataFrame,
    accounts: DataFrame,
) -> DataFrame:
    """Union CRM sales and loadable legacy lines into the sales fact table, tagged by source.

    Legacy lines are joined to a cost centre by label, defaulting to centre 0, and all use one revenue account.
    Duplicate labels resolve to the smallest id. If that account is missing, legacy lines are dropped.
    """
    labels = [label for label in CENTRE_CODE_ALIASES if label != UNASSIGNED_LABEL]
    # Safe to broadcast: at most one row per listed label, regardless of the dimension's size.
    centre_ids = F.broadcast(
        centres.filter(F.col("libelle").isin(labels))
        .groupBy(F.col("libelle").alias("centre_libelle"))
        .agg(F.expr("min(centre_cout_id) AS centre_cout_id"))
    )
    account_id = (
        accounts.filter(F.col("libelle") == LEGACY_SALES_ACCOUNT)
        .agg(F.min("compte_id"))
        .scalar()
    )
    legacy_df = (
        legacy_sales.join(centre_ids, "centre_libelle", "left")
        .withColumn("compte_id", account_id)
        .filter("compte_id IS NOT NULL")
        .selectExpr(
            "numpce AS id_ligne",
            "date_piece AS date_vente",
            f"coalesce(centre_cout_id, {UNASSIGNED_ID}) AS centre_cout_id",
            "compte_id",
            "client_id",
            "montant_ht AS montant_reel",
            "source",
        )
    )
    crm_df = crm_sales.selectExpr(
        "string(vente_id) AS id_ligne",
        "date_vente",
        "centre_cout_id",
        "compte_id",
        "produit_id",
        "client_id",
        "montant_reel",
        "'CRM' AS source",
    )
    return crm_df.unionByName(legacy_df, allowMissingColumns=True)


def allocate_unassigned(sales: DataFrame, centres: DataFrame) -> DataFrame:
    """Allocate centre 0's revenue to the other centres pro rata to their own revenue, and add centre labels."""
    shares = allocate_pro_rata(sales, "centre_cout_id", "montant_reel", UNASSIGNED_ID)
    labelled = shares.join(
        centres.selectExpr("centre_cout_id", "libelle AS centre"),
        "centre_cout_id",
        "left",
    )
    return labelled.select(
        "centre_cout_id", "centre", "ca_propre", "cle_repartition", "montant_alloue"
    )


def sort_allocations_desc(allocations: DataFrame) -> DataFrame:
    """Sort allocations for output: by amount descending with nulls last, then by cost centre id."""
    return allocations.orderBy(F.desc_nulls_last("montant_alloue"), "centre_cout_id")


def centre_dimension(
    spark: SparkSession, data_dir: str, salt: str = TEST_SALT
) -> DataFrame:
    """Build the cost centre dimension, with pseudonymised managers and a member for unassigned amounts."""
    return with_unassigned_member(
        flows.CENTRES.pseudonymize(
            Sources(spark, data_dir).accepted(flows.CENTRES), salt
        )
    )


def unified_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the sales fact table from CRM sales and migrated legacy lines."""
    return Lake.temporary(spark).marts.replace(
        "fct_ventes_reel", _build_sales_fact(Sources(spark, data_dir))
    )


def allocate_unassigned_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate unassigned legacy revenue across the cost centres, sorted by allocated amount descending."""
    sources = Sources(spark, data_dir)
    return sort_allocations_desc(
        allocate_unassigned(_build_sales_fact(sources), sources.accepted(flows.CENTRES))
    )


def _build_sales_fact(sources: Sources) -> DataFrame:
    reconciliation = materialize(reconcile_customers(sources.spark, sources.folder))
    valid_lines = sources.accepted(flows.LEGACY_LINES)
    raw_lines = sources.table(flows.LEGACY_LINES.table)
    legacy_sales = filter_loadable_lines(
        migrate_lines(valid_lines, reconciliation, unchecked=raw_lines)
    )
    return unify_sales(
        sources.sales(),
        legacy_sales,
        sources.accepted(flows.CENTRES),
        sources.accepted(flows.ACCOUNTS),
    )
