"""Match legacy customers (cdcli, rscli, siret) to CRM customers (client_id, libelle, siret)."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.text import normalize_name
from closebook.operators.name_forest import quick_matches
from closebook.operators.name_score import with_name_score
from closebook.operators.name_search import best_matches
from closebook.operators.nearest_names import nearest_names
from closebook.operators.reshape import aggregate_rows
from closebook.operators.skew import salted_join, repartition_if_small, tiled_join
from closebook.scratch import materialize_all
from closebook.sources.tables import Sources

MINIMUM_PRECISION = 0.75

# Takes query names and master names and returns matches: ``best_matches``, ``quick_matches`` or ``nearest_names``.
NameSearch = Callable[[DataFrame, DataFrame], DataFrame]


def with_business_id_match(legacy: DataFrame, master: DataFrame) -> DataFrame:
    """Add ``by_siret``, the highest CRM id with an identical business id, and the match count ``candidates``."""
    siret_lookup = (
        master.filter("siret != ''")
        .groupBy("siret")
        .agg(F.expr("max(client_id) AS by_siret"), F.expr("count(*) AS candidates"))
    )
    return salted_join(legacy, siret_lookup, ["siret"], "left")


def with_name_match(
    legacy: DataFrame,
    master: DataFrame,
    condition: str = "true",
    search: NameSearch = best_matches,
) -> DataFrame:
    """Add ``by_name``, its normalised name ``match`` and ``name_score`` to the rows that satisfy ``condition``."""
    legacy_names, master_names = materialize_all(
        legacy.withColumn(
            "name", normalize_name(F.expr(f"IF({condition}, rscli, NULL)"))
        ),
        repartition_if_small(master).select(
            normalize_name("libelle").alias("name"), F.expr("client_id AS id")
        ),
    )
    matches = search(legacy_names, master_names).withColumnsRenamed(
        {"match_id": "by_name", "score": "name_score"}
    )
    return salted_join(legacy_names, matches, ["name"], "left").drop("name")


def reconcile(
    legacy: DataFrame, master: DataFrame, search: NameSearch = best_matches
) -> DataFrame:
    """Add ``client_id``, ``methode`` and ``score`` by matching on business id, falling back to name."""
    matched = with_name_match(
        with_business_id_match(legacy, master), master, "by_siret IS NULL", search
    )
    return matched.selectExpr(
        *legacy.columns,
        "coalesce(by_siret, by_name) AS client_id",
        "CASE WHEN by_siret IS NOT NULL THEN 'siret' WHEN by_name IS NOT NULL THEN 'nom' END AS methode",
        "IF(by_siret IS NOT NULL, 100, coalesce(name_score, 0)) AS score",
    )


def near_misses(reconciliation: DataFrame, master: DataFrame) -> DataFrame:
    """Return the CRM customer with the best name score for each unmatched code, with no threshold.

    A code whose name scores 0 against every customer, such as an empty name, gets score 0 and a null customer.
    """
    unmatched = reconciliation.filter("client_id IS NULL").select("cdcli", "rscli")
    master_names = master.selectExpr(
        "client_id AS by_name", "libelle AS nearest_libelle"
    )
    nearest = with_name_match(unmatched, master, search=nearest_names)
    return salted_join(nearest, master_names, ["by_name"], "left").selectExpr(
        "cdcli",
        "rscli",
        "by_name AS nearest_client_id",
        "nearest_libelle",
        "coalesce(name_score, 0) AS score",
    )


def evaluate_matching(reviewed: DataFrame, strategies: dict[str, str]) -> DataFrame:
    """Compute precision, recall and F1 of each strategy's prediction (SQL) against ground truth ``client_crm_id``.

    An incorrect prediction counts only as a false positive, not also as a false negative.
    """
    count_exprs = {
        strategy: {
            "tp": f"count_if({prediction} = client_crm_id)",
            "fp": f"count_if({prediction} IS NOT NULL AND {prediction} IS DISTINCT FROM client_crm_id)",
            "fn": f"count_if({prediction} IS NULL AND client_crm_id IS NOT NULL)",
        }
        for strategy, prediction in strategies.items()
    }
    return with_match_metrics(aggregate_rows(reviewed, "strategy", count_exprs))


def with_match_metrics(confusion_counts: DataFrame) -> DataFrame:
    """Add precision, recall, F1 and the precision check ``passed`` to rows of ``tp``, ``fp`` and ``fn``."""
    metrics = confusion_counts.selectExpr(
        "*",
        "coalesce(try_divide(tp, tp + fp), 0) AS match_precision",
        "coalesce(try_divide(tp, tp + fn), 0) AS match_recall",
        "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0) AS f1",
    )
    return metrics.selectExpr("*", f"match_precision > {MINIMUM_PRECISION} AS passed")


def load_customer_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the legacy and CRM customers without validation, since an invalid row is still a customer to match."""
    sources = Sources(spark, data_dir)
    return sources.table("erp_client"), sources.table("crm_client")


def union_customer_records(legacy: DataFrame, master: DataFrame) -> DataFrame:
    """Union the customers of both systems as (origin, record_id, siret, normalized)."""
    records = master.selectExpr(
        "'CRM' AS origin", "string(client_id) AS record_id", "siret", "libelle"
    ).union(legacy.selectExpr("'ERP'", "cdcli", "siret", "rscli"))
    return records.withColumn("normalized", normalize_name("libelle")).drop("libelle")


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the company names of both systems for comparison."""
    return union_customer_records(*load_customer_tables(spark, data_dir)).drop("siret")


def name_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score name similarity for each pair of legacy and CRM customers that share a business id."""
    legacy, master = load_customer_tables(spark, data_dir)
    codes = legacy.filter("siret != ''").select(
        "siret", "cdcli", normalize_name("rscli").alias("legacy_name")
    )
    customers = master.filter("siret != ''").select(
        "siret", "client_id", normalize_name("libelle").alias("crm_name")
    )
    pairs = tiled_join(*materialize_all(codes, customers), "siret")
    return with_name_score(pairs, "legacy_name", "crm_name").select(
        "cdcli", "client_id", "score"
    )


def match_by_business_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match legacy customers on business id, with a candidate count to identify ambiguous ids."""
    return with_business_id_match(*load_customer_tables(spark, data_dir)).selectExpr(
        "cdcli",
        "by_siret AS client_id",
        "IF(by_siret IS NULL, NULL, 100D) AS score",
        "coalesce(candidates, 0) AS candidates",
    )


def match_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each legacy customer's most similar CRM name. No match scoring 85 or more is missed."""
    return _select_matched_codes(
        with_name_match(*load_customer_tables(spark, data_dir))
    )


def match_by_name_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match names in near-linear time. Misses matches scoring below 86 and a few of the weakest above that."""
    return _select_matched_codes(
        with_name_match(*load_customer_tables(spark, data_dir), search=quick_matches)
    )


def reconcile_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the crosswalk from legacy codes to CRM customers. An unmatched code scores 0."""
    return reconcile(*load_customer_tables(spark, data_dir)).select(
        "cdcli", "client_id", "methode", "score"
    )


def unmatched_nearest_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest CRM name for each unmatched legacy code, to separate near misses from true non-matches."""
    legacy, master = load_customer_tables(spark, data_dir)
    return near_misses(reconcile(legacy, master), master)


def match_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate matching by business id, by name and by both against the manually reviewed codes."""
    legacy, master = load_customer_tables(spark, data_dir)
    predictions = with_business_id_match(
        with_name_match(legacy.filter("revu"), master), master
    )
    strategies = {
        "siret": "by_siret",
        "nom": "by_name",
        "siret_puis_nom": "coalesce(by_siret, by_name)",
    }
    return evaluate_matching(predictions, strategies)


def _select_matched_codes(matched: DataFrame) -> DataFrame:
    return matched.filter("by_name IS NOT NULL").selectExpr(
        "cdcli", "by_name AS client_id", "name_score AS score"
    )
