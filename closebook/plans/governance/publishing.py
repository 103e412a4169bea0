"""Publish tables for consumers, with monthly partitions and a retention period."""

import logging
from collections import Counter
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebook.functions.dates import format_year_month
from closebook.functions.money import AMOUNT_TYPE, TOTAL_TYPE, total
from closebook.operators.reshape import union_all
from closebook.plans.controlling.variance import budget_variance
from closebook.plans.warehouse.marts import centre_dimension
from closebook.scratch import materialize
from closebook.session import run_in_parallel
from closebook.sources.lake import Lake
from closebook.sources.store import MONTH_PARTITION, TableStore, create_literal_df
from closebook.sources.tables import TEST_SALT, Sources

log = logging.getLogger(__name__)

RETENTION_DAYS = 730
PUBLISHED_VARIANCE = "fct_ecarts_reel_budget"
PUBLISHED_VARIANCE_SCHEMA = f"""periode date, centre_cout_id bigint, compte_id bigint,
    montant_reel {TOTAL_TYPE}, montant_budget {AMOUNT_TYPE}, ecart {TOTAL_TYPE}, ecart_pct decimal(28,1)"""
# Default as-of publication dates for the ad hoc reports.
PUBLICATION_DAYS = (date(2026, 8, 21), date(2027, 6, 15))


def oldest_retained_month(as_of: date, retention_days: int) -> date:
    """Return the start of the oldest unexpired month. A month expires ``retention_days`` after it ends."""
    return (as_of - timedelta(days=retention_days)).replace(day=1)


def publish_by_month(
    store: TableStore,
    name: str,
    rows: DataFrame,
    day: str,
    as_of: date,
    retention_days: int = RETENTION_DAYS,
) -> dict[str, str]:
    """Publish the unexpired ``rows``, partitioned by the month of column ``day``, and return the action per month.

    Only new and restated partitions are written, and expired partitions are dropped from the table.
    ``rows`` is read twice, so it should come from storage.
    """
    retained_df = rows.filter(
        F.col(day) >= oldest_retained_month(as_of, retention_days)
    )
    monthly_df = retained_df.select(format_year_month(day).alias(MONTH_PARTITION), "*")
    actions = store.replace_months(
        name,
        monthly_df,
        by_month=day,
        partitioned_by=day,
        retention_days=retention_days,
    )
    log.info(
        "Published %s as of %s; months: %s",
        name,
        as_of,
        dict(Counter(actions.values())),
    )
    if unused_folders := store.unused_folders(name):
        log.warning(
            "No longer part of %s, and yours to delete: %s",
            name,
            ", ".join(unused_folders),
        )
    return actions


def publish_variance(store: TableStore, gaps: DataFrame, as_of: date) -> dict[str, str]:
    """Publish the variance mart with its fixed schema and return the action taken for each month."""
    conformed_df = gaps.to(StructType.fromDDL(PUBLISHED_VARIANCE_SCHEMA))
    return publish_by_month(store, PUBLISHED_VARIANCE, conformed_df, "periode", as_of)


def publish(
    store: TableStore, gaps: DataFrame, centres: DataFrame, as_of: date
) -> DataFrame:
    """Publish the variance mart and the cost centre dimension, and return the published variance mart."""
    jobs = [
        partial(publish_variance, store, gaps, as_of),
        partial(store.replace, "dim_centre_cout", centres),
    ]
    run_in_parallel(store.spark, jobs)
    return store.read(PUBLISHED_VARIANCE)


def publish_from_marts(
    mart_store: TableStore, published_store: TableStore, as_of: date
) -> DataFrame:
    """Publish from stored marts, reading only the partitions within the retention period."""
    retention_filter = F.col(MONTH_PARTITION) >= oldest_retained_month(
        as_of, RETENTION_DAYS
    ).strftime("%Y-%m")
    return publish(
        published_store,
        mart_store.read("fct_ecarts_reel_budget", retention_filter),
        mart_store.read("dim_centre_cout"),
        as_of,
    )


def republish(store: TableStore, gaps: DataFrame, as_of: date) -> DataFrame:
    """Refresh the published variance mart and return a change report for its consumers.

    The report has one row per previous or current month, with the action taken and the stored
    row count and total variance before and after.
    """

    def compute_monthly_totals(suffix: str) -> DataFrame:
        agg_exprs = F.count("*").alias(f"rows_{suffix}"), total("ecart").alias(
            f"ecart_{suffix}"
        )
        published_df = (
            store.read(PUBLISHED_VARIANCE)
            if store.exists(PUBLISHED_VARIANCE)
            else gaps.limit(0)
        )
        return materialize(
            published_df.groupBy(format_year_month("periode").alias("mois")).agg(
                *agg_exprs
            )
        )

    totals_before = compute_monthly_totals("before")
    actions = (
        {"mois": month, "action": action}
        for month, action in publish_variance(store, gaps, as_of).items()
    )
    actions_df = create_literal_df(store.spark, actions, "mois string, action string")
    report = actions_df.join(totals_before, "mois", "left").join(
        compute_monthly_totals("after"), "mois", "left"
    )
    count_columns = ["rows_before", "rows_after"]
    return report.fillna(0, count_columns).select(
        "mois", "action", *count_columns, "ecart_before", "ecart_after"
    )


def collect_storage_stats(store: TableStore) -> DataFrame:
    """Return the row count, partitioning, retention and data file size of each stored table."""

    def get_table_stats(name: str) -> DataFrame:
        properties = store.properties(name)
        files_df = (
            store.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(store.folders(name))
        )
        partition_count = (
            F.count_distinct(MONTH_PARTITION)
            if "partitioned_by" in properties
            else F.lit(None).cast("bigint")
        )
        counts_df = store.read(name).agg(
            F.count("*").alias("row_count"), partition_count.alias("partition_count")
        )
        return counts_df.select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(properties.get("partitioned_by"))
            .cast("string")
            .alias("partitioned_by"),
            "partition_count",
            F.lit(properties.get("retention_days")).cast("int").alias("retention_days"),
            files_df.selectExpr(f"round(coalesce(sum(length), 0) / {1 << 20}, 4)")
            .scalar()
            .alias("size_mib"),
        )

    return union_all(map(get_table_stats, store.names()))


def publish_marts(
    spark: SparkSession,
    data_dir: str,
    as_of_dates: tuple[date, ...] = PUBLICATION_DAYS,
    salt: str = TEST_SALT,
) -> DataFrame:
    """Publish the variance mart by month with 730-day retention, once per as-of date, to the same store."""
    store = Lake.temporary(spark).published
    variance_df = materialize(budget_variance(spark, data_dir))
    centres = centre_dimension(spark, data_dir, salt)
    for as_of in as_of_dates:
        publish(store, variance_df, centres, as_of)
    return store.read(PUBLISHED_VARIANCE)


def storage_report(
    spark: SparkSession, data_dir: str, as_of: date = PUBLICATION_DAYS[-1]
) -> DataFrame:
    """Publish sales, budget and forecast, and report each table's row count, size, partitioning and retention."""
    sources = Sources(spark, data_dir)
    store = Lake.temporary(spark).published
    jobs = [
        partial(
            publish_by_month,
            store,
            "crm_vente",
            sources.table("crm_vente"),
            "date_vente",
            as_of,
        )
    ]
    jobs += [
        partial(store.replace, name, sources.table(name))
        for name in ("fin_budget", "fin_forecast")
    ]
    run_in_parallel(spark, jobs)
    return collect_storage_stats(store)
