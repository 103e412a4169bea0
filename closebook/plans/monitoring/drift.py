"""Drift detection for sales: older half (baseline) against newer half (current), and day over day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.dates import month_start
from closebook.functions.money import AMOUNT_TYPE
from closebook.operators import drift
from closebook.operators.ordering import in_older_half, pair_consecutive_values
from closebook.plans.ingestion.staging import stage_accepted
from closebook.scratch import materialize, materialize_measured
from closebook.sources.flows import SALES
from closebook.sources.lake import Lake
from closebook.sources.tables import Sources

NUMERIC_COLUMNS = ("montant_reel", "quantite")
CATEGORICAL_COLUMNS = ("centre_cout_id", "produit_id")
FLAGS = {
    "multi_unit": "quantite > 1",
    "large_amount": "montant_reel > 1000",
    "weekend": "weekday(date_vente) >= 5",
}
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

_DATE_RANGES = {
    f"{sample}_{bound}": f"{agg_func}(IF(column_name = 'date_vente' AND {sample} > 0, label, NULL))"
    for sample in ("baseline", "current")
    for bound, agg_func in (("from", "min"), ("to", "max"))
}


def write_drift_report(staged_sales: DataFrame, lake: Lake) -> DataFrame:
    """Compare the baseline and current halves per column, and write the report with each half's date range.

    The dataset is flagged as drifted when at least half of the compared columns have drifted.
    """
    is_baseline = in_older_half(staged_sales, "date_vente", "vente_id")
    counts, date_ranges = materialize_measured(
        drift.count_values_by_sample(
            staged_sales,
            is_baseline,
            NUMERIC_COLUMNS,
            (*CATEGORICAL_COLUMNS, "source", "date_vente"),
        ),
        **_DATE_RANGES,
    )
    numeric = drift.wasserstein(counts, ["column_name"]).withColumn(
        "method", F.lit("wasserstein")
    )
    categorical = drift.jensen_shannon(
        counts.filter("label IS NOT NULL AND column_name != 'date_vente'"),
        ["column_name"],
    )
    column_drift = numeric.unionByName(
        categorical.withColumn("method", F.lit("jensen_shannon"))
    ).selectExpr(
        "*",
        f"{drift.DISTANCE_THRESHOLD}D AS threshold",
        f"distance >= {drift.DISTANCE_THRESHOLD}D AS drifted",
    )
    dataset_drift = column_drift.selectExpr(
        "collect_list(struct(*)) AS columns",
        "avg(int(drifted)) >= 0.5 AS dataset_drifted",
    )
    report = dataset_drift.selectExpr("inline(columns)", "dataset_drifted").select(
        "column_name",
        "method",
        "distance",
        "threshold",
        "drifted",
        "dataset_drifted",
        "baseline_rows",
        "current_rows",
    )
    report_with_dates = report.withColumns(
        {name: F.lit(day).cast("date") for name, day in date_ranges.items()}
    )
    return lake.reports.replace("drift_report", report_with_dates)


def compute_daily_drift(sales: DataFrame) -> DataFrame:
    """Compute per-column drift between each day with sales and the previous day with sales."""
    daily_counts = materialize(
        drift.count_values(
            sales,
            NUMERIC_COLUMNS,
            CATEGORICAL_COLUMNS,
            [F.expr("count(*) AS n")],
            by=["date_vente"],
        )
    )
    # Each day is used twice: as the current sample for its own comparison and as the baseline for the next.
    day_pairs = pair_consecutive_values(daily_counts, "date_vente").selectExpr(
        "later AS jour",
        "earlier AS baseline_jour",
        "stack(2, earlier, true, later, false) AS (date_vente, older)",
    )
    keys = ["jour", "column_name", "baseline_jour"]
    # Safe to broadcast: there are at most two rows per calendar day.
    sample_counts = daily_counts.join(
        F.broadcast(materialize(day_pairs)), "date_vente"
    ).selectExpr(
        *keys,
        "number",
        "label",
        "IF(older, n, 0) AS baseline",
        "IF(older, 0, n) AS current",
    )
    category_counts = (
        sample_counts.filter("label IS NOT NULL")
        .groupBy(*keys, "label")
        .agg(F.expr("sum(baseline) AS baseline"), F.expr("sum(current) AS current"))
    )
    distances = drift.wasserstein(sample_counts, keys).unionByName(
        drift.jensen_shannon(category_counts, keys)
    )
    return distances.selectExpr(
        *keys,
        "distance",
        f"round(distance, 9) >= {drift.DISTANCE_THRESHOLD}D AS drifted",
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the sales exactly in half chronologically, into a baseline and a current set."""
    sales, is_baseline = _load_sales_with_baseline_split(spark, data_dir)
    return sales.select(
        "vente_id",
        "date_vente",
        F.when(is_baseline, "baseline").otherwise("current").alias("half"),
    )


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column-level and dataset-level drift between the older and newer halves of the sales."""
    sales = stage_accepted(Sources(spark, data_dir).sales(), SALES)
    return write_drift_report(sales, Lake.temporary(spark)).drop(*_DATE_RANGES)


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test amounts and quantities for drift with the exact two-sample Kolmogorov-Smirnov statistic."""
    counts = drift.count_values_by_sample(
        *_load_sales_with_baseline_split(spark, data_dir), numeric=NUMERIC_COLUMNS
    )
    return drift.kolmogorov_smirnov(materialize(counts), ["column_name"])


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the cost centre, account and product distributions for drift with a chi-square test."""
    counts = drift.count_values_by_sample(
        *_load_sales_with_baseline_split(spark, data_dir),
        categorical=(*CATEGORICAL_COLUMNS, "compte_id"),
    )
    return drift.chi_square(materialize(counts), ["column_name"])


def drift_z_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the proportions of multi-unit, large and weekend sales for drift with the two-proportion Z test."""
    sales, is_baseline = _load_sales_with_baseline_split(spark, data_dir)
    flagged = sales.selectExpr(
        "*", *(f"{condition} AS {flag}" for flag, condition in FLAGS.items())
    )
    return drift.two_proportion_z_test(flagged, is_baseline, list(FLAGS))


def drift_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift by comparing each day's sales with the previous day that has sales."""
    return compute_daily_drift(Sources(spark, data_dir).sales())


def drift_by_centre_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each centre's amounts, quantities and accounts for drift that is both statistically significant and large."""
    counts = drift.count_values_by_sample(
        *_load_sales_with_baseline_split(spark, data_dir),
        NUMERIC_COLUMNS,
        ["compte_id"],
        by=["centre_cout_id"],
    )
    return drift.detect_drift(materialize(counts), ["centre_cout_id", "column_name"])


def drift_by_centre_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the Kolmogorov-Smirnov statistic of sale amounts per cost centre, to within 0.02."""
    return drift.approximate_kolmogorov_smirnov(
        *_load_sales_with_baseline_split(spark, data_dir),
        "montant_reel",
        ["centre_cout_id"],
    )


def amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile sale amounts per month and account with approximate quantiles, to help locate drift."""
    probabilities = ", ".join(map(str, QUANTILES.values()))
    amount_stats = (
        Sources(spark, data_dir)
        .sales()
        .groupBy(month_start("date_vente").alias("periode"), "compte_id")
        .agg(
            F.expr("count(*) AS sale_count"),
            F.expr(f"CAST(min(montant_reel) AS {AMOUNT_TYPE}) AS min_montant"),
            F.expr(f"CAST(max(montant_reel) AS {AMOUNT_TYPE}) AS max_montant"),
            F.expr(
                f"percentile_approx(montant_reel, array({probabilities}), {QUANTILE_ACCURACY}) AS quantiles"
            ),
        )
    )
    quantile_exprs = (
        f"CAST(quantiles[{index}] AS {AMOUNT_TYPE}) AS {name}"
        for index, name in enumerate(QUANTILES)
    )
    return amount_stats.selectExpr("* EXCEPT (quantiles)", *quantile_exprs)


def _load_sales_with_baseline_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Column]:
    sales = Sources(spark, data_dir).sales()
    return sales, in_older_half(sales, "date_vente", "vente_id")
