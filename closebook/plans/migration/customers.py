"""Master data management: golden customer records and duplicate detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators.components import connected_components
from closebook.operators.ordering import with_exclusive_prefix_sum
from closebook.operators.skew import salted_join
from closebook.plans.migration.matching import (
    union_customer_records,
    load_customer_tables,
    reconcile,
)
from closebook.plans.migration.review import DECISIONS_TABLE, apply_decisions
from closebook.scratch import materialize
from closebook.sources import flows
from closebook.sources.lake import Lake
from closebook.sources.tables import Sources

RECONCILIATION_TABLE = "client_reconciliation"
MIN_ID_OFFSET = 10_000


def store_reconciliation(lake: Lake, legacy: DataFrame, master: DataFrame) -> DataFrame:
    """Overwrite the reconciliation table with each legacy customer and its CRM match.

    Also records ``last_crm_id``, because the warehouse sees only accepted CRM customers and must not
    reuse the id of a rejected one. Review decisions stored in the lake override the automatic matches.
    """
    matched = reconcile(legacy, master)
    if lake.migration.exists(DECISIONS_TABLE):
        matched = apply_decisions(matched, lake.migration.read(DECISIONS_TABLE), master)
    last_crm_id = master.agg(F.max("client_id")).scalar()
    return lake.migration.replace(
        RECONCILIATION_TABLE, matched.withColumn("last_crm_id", last_crm_id)
    )


def build_golden_records(customers: DataFrame, reconciliation: DataFrame) -> DataFrame:
    """Return the CRM customers plus one new customer per distinct name among the unmatched legacy codes.

    New ids are assigned in code order, starting after the greater of 10,000 and the last CRM id.
    """
    unmatched = (
        reconciliation.filter("client_id IS NULL")
        .groupBy(F.col("rscli").alias("libelle"))
        .agg(
            F.expr("min(cdcli) AS code"),
            F.expr(f"greatest(max(last_crm_id), {MIN_ID_OFFSET}) AS id_offset"),
        )
    )
    new_customers = with_exclusive_prefix_sum(
        unmatched, F.col("code"), "earlier"
    ).selectExpr(
        "id_offset + earlier + 1 AS client_id",
        "code",
        "libelle",
        "'ERP_LEGACY_ONLY' AS source",
    )
    return customers.withColumn("source", F.lit("CRM")).unionByName(
        new_customers, allowMissingColumns=True
    )


def golden_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the customer dimension: CRM customers, plus unmatched legacy customers with new ids."""
    legacy, master = load_customer_tables(spark, data_dir)
    lake = Lake.temporary(spark)
    reconciliation = store_reconciliation(lake, legacy, master)
    return lake.marts.replace(
        "dim_client",
        build_golden_records(master.filter(flows.CUSTOMERS.conforms()), reconciliation),
    )


def cluster_duplicates(legacy: DataFrame, master: DataFrame) -> DataFrame:
    """Cluster records that share a business id or a normalised name, directly or transitively.

    Records with the same name share a graph node, and each node with a given business id is linked to
    the smallest such node. A large group therefore adds one edge per member instead of one per pair.
    """
    keyed = union_customer_records(legacy, master).selectExpr(
        "*", "origin || ':' || record_id AS record_key"
    )
    records = materialize(
        keyed.selectExpr(
            "record_key",
            "origin",
            "siret",
            "IF(normalized != '', '=' || normalized, record_key) AS node",
        )
    )
    nodes_with_siret = records.filter("siret != ''").selectExpr("siret", "node AS a")
    edges = salted_join(
        nodes_with_siret,
        nodes_with_siret.groupBy("siret").agg(F.expr("min(a) AS b")),
        ["siret"],
    )
    members = salted_join(
        records, connected_components(edges), ["node"], "left"
    ).selectExpr("record_key", "origin", "coalesce(component, node) AS component")
    clusters = members.groupBy("component").agg(
        F.expr("min(record_key) AS cluster_key"),
        F.expr("count(*) AS cluster_size"),
        F.expr("count_if(origin = 'CRM') AS crm_records"),
    )
    return salted_join(members, clusters, ["component"]).drop("component", "origin")


def customer_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the CRM and legacy records linked by business id or name, for manual merging."""
    return cluster_duplicates(*load_customer_tables(spark, data_dir))


def customer_homonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names shared by multiple CRM customers, which name matching cannot disambiguate."""
    customers = (
        Sources(spark, data_dir).table("crm_client").filter("libelle IS NOT NULL")
    )
    name_stats = customers.groupBy("libelle").agg(
        F.expr("count(*) AS customer_count"),
        F.expr("count(DISTINCT nullif(siret, '')) AS siret_count"),
        F.expr("min(client_id) AS first_client_id"),
        F.expr("max(client_id) AS last_client_id"),
    )
    return name_stats.filter("customer_count > 1")
