"""Actual vs. budget variance and the controller reports derived from it."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.files import HadoopFileSystem
from closebook.functions.dates import month_start
from closebook.functions.money import TOTAL_TYPE, total
from closebook.operators.skew import prefilter, salted_join
from closebook.operators.variance import (
    ALERT_THRESHOLD_PCT,
    GRAIN,
    exceeds_threshold,
    monthly_actuals,
    variance,
    with_variance,
)
from closebook.scratch import materialize, materialize_measured, scratch_path
from closebook.sources.bronze import new_run_timestamp
from closebook.sources.tables import Sources

MEASURE_COLUMNS = ("montant_reel", "montant_budget", "ecart", "ecart_pct")
# Alert message template. Arguments: centre, account, period, actual, budget and percentage.
ALERT_MESSAGE = (
    "Dépassement budgétaire — %s / %s (%s) : réel %s€ vs budget %s€, écart %s%%"
)


def with_labels(gaps: DataFrame, centres: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the ``centre`` and ``compte`` labels. Rows with no matching centre or account are dropped."""
    labelled = gaps.join(
        centres.selectExpr("centre_cout_id", "libelle AS centre"), "centre_cout_id"
    ).join(accounts.selectExpr("compte_id", "libelle AS compte"), "compte_id")
    return labelled.select(*GRAIN, "centre", "compte", *MEASURE_COLUMNS)


def alerts(
    gaps: DataFrame,
    centres: DataFrame,
    accounts: DataFrame,
    threshold_pct: float = ALERT_THRESHOLD_PCT,
) -> DataFrame:
    """Return each variance that exceeds the threshold with an alert message, largest absolute percentage first."""
    message_columns = (
        "centre",
        "compte",
        "periode",
        "montant_reel",
        "montant_budget",
        "ecart_pct",
    )
    message = F.format_string(
        ALERT_MESSAGE,
        *(F.expr(f"coalesce(string({name}), '')") for name in message_columns),
    )
    flagged = with_labels(
        gaps.filter(exceeds_threshold(threshold_pct)), centres, accounts
    )
    return flagged.orderBy(F.abs("ecart_pct").desc(), *GRAIN).withColumn(
        "message", message
    )


def get_top_variances(
    gaps: DataFrame, centres: DataFrame, accounts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` variances by absolute amount, labelled and numbered from 1."""
    sort_columns = ("smallness", *GRAIN, "montant_budget")
    labelled = with_labels(gaps.filter("ecart IS NOT NULL"), centres, accounts)
    top_rows = (
        labelled.withColumn("smallness", -F.abs("ecart"))
        .orderBy(*sort_columns)
        .limit(top_n)
    )
    other_columns = [name for name in labelled.columns if name not in sort_columns]
    collected = top_rows.agg(
        F.sort_array(F.collect_list(F.struct(*sort_columns, *other_columns))).alias(
            "rows"
        )
    )
    return collected.selectExpr("posexplode(rows) AS (index, gap)").selectExpr(
        "index + 1 AS position",
        "date_format(gap.periode, 'yyyy-MM') AS mois",
        *(f"gap.{name}" for name in labelled.columns if name != "periode"),
    )


def totals_by_nature(gaps: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the variance row count, total actuals and total budget per account type (``nature``)."""
    per_account = gaps.groupBy("compte_id").agg(
        F.expr("count(*) AS nb_lignes"),
        F.expr("sum(montant_reel) AS reel"),
        F.expr("sum(montant_budget) AS budget"),
    )
    return (
        per_account.join(accounts, "compte_id")
        .groupBy("nature")
        .agg(
            F.expr("sum(nb_lignes) AS nb_lignes"),
            total("reel").alias("reel"),
            total("budget").alias("budget"),
        )
    )


def answer_questions(gaps: DataFrame, centres: DataFrame) -> DataFrame:
    """Return the ten standard metrics as one row. ``centres`` excludes member 0, so the centre count adds one."""
    per_centre_account = gaps.groupBy("centre_cout_id", "compte_id").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in MEASURE_COLUMNS),
        F.expr("count(*) AS lines"),
        F.expr("count(ecart_pct) AS paired"),
        F.expr("min(periode) AS first_period"),
        F.expr("max(periode) AS last_period"),
    )
    metrics_expr = f"""struct(
        CAST(sum(montant_reel) AS {TOTAL_TYPE}) AS total_reel,
        CAST(sum(montant_budget) AS {TOTAL_TYPE}) AS total_budget,
        sum(lines) AS nb_lignes,
        count(DISTINCT compte_id) AS nb_comptes,
        min(first_period) AS premiere_periode,
        max(last_period) AS derniere_periode,
        try_divide(double(sum(ecart_pct)), sum(paired)) AS ecart_moyen_pct) AS answers"""
    # A single rollup produces both the grand totals and the sum per label, so the variance is computed once.
    rolled_up = (
        per_centre_account.join(
            centres.select("centre_cout_id", "libelle"), "centre_cout_id", "left"
        )
        .rollup("libelle")
        .agg(
            F.expr("grouping(libelle) = 1 AS overall"),
            F.expr("sum(ecart) AS ecart"),
            F.expr(metrics_expr),
        )
    )
    variance_metrics = rolled_up.selectExpr(
        "max(answers) FILTER (WHERE overall) AS answers",
        "min_by(libelle, struct(-ecart, libelle))"
        " FILTER (WHERE libelle IS NOT NULL AND ecart IS NOT NULL) AS top_centre",
    )
    centre_metrics = centres.selectExpr(
        "struct(max(IF(centre_cout_id = 1, libelle, NULL)) AS libelle_centre_1, count(*) + 1 AS nb_centres)"
    )
    summary = variance_metrics.withColumn("centres", centre_metrics.scalar()).select(
        "centres.*", "answers.*", "top_centre"
    )
    return summary.fillna(0, ["nb_lignes", "nb_comptes"])


def drill_through(
    sales: DataFrame, budget: DataFrame, customers: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` customers by revenue for each month, centre and account with an alert."""
    # The percentage falls as the budget rises, so only each key's minimum and maximum budget need checking.
    budget_bounds = budget.groupBy(*GRAIN).agg(
        F.expr("array(min(montant_budget), max(montant_budget)) AS extremes")
    )
    joined = monthly_actuals(sales).join(budget_bounds, list(GRAIN))
    variances = with_variance(
        joined.selectExpr("*", "explode(array_distinct(extremes)) AS montant_budget")
    )
    flagged, metrics = materialize_measured(
        variances.filter(exceeds_threshold())
        .groupBy(*GRAIN)
        .agg(F.expr("max(montant_reel) AS actual")),
        keys="count(*)",
    )

    candidate_sales = prefilter(
        sales.withColumn("periode", month_start("date_vente")),
        flagged.select(*GRAIN),
        metrics["keys"],
    )
    per_customer = monthly_actuals(
        candidate_sales, also_by=["client_id"]
    ).withColumnRenamed("montant_reel", "montant")
    # Spark applies the top-N limit within each task before the shuffle, so few rows are shuffled for a hot key.
    position = F.row_number().over(
        Window.partitionBy(*GRAIN).orderBy(F.desc("montant"), "client_id")
    )
    top_customers = (
        per_customer.withColumn("position", position)
        .filter(f"position <= {top_n}")
        .join(flagged, list(GRAIN))
    )
    customer_names = customers.selectExpr("client_id", "libelle AS client")
    return salted_join(
        materialize(top_customers), customer_names, ["client_id"], "left"
    ).selectExpr(
        *GRAIN,
        "position",
        "client_id",
        "client",
        "montant",
        "sale_count",
        "double(montant) / actual AS actual_share",
    )


def export_close(gaps: DataFrame, root: str, month: str) -> DataFrame:
    """Export rows with both an actual and a budget as the closing pack for ``month``, then read them back.

    The pack covers all periods: ``month`` is used only in its name. Its CSV part files, read in
    filename order, are sorted by period and centre. Packs for other months are not modified.

    The pack is staged and renamed only once complete, so a failed write leaves the previous one in place.
    When a pack is reissued, the previous version is archived under ``cloture/anciennes`` for auditing.
    """
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month):
        raise ValueError(f"The closing month is written YYYY-MM, got {month!r}")
    closing_pack = gaps.filter(
        "montant_reel IS NOT NULL AND montant_budget IS NOT NULL"
    ).select(*GRAIN, *MEASURE_COLUMNS)
    fs = HadoopFileSystem(gaps.sparkSession)
    name = f"liasse_ecarts_{month}"
    export_id = f"{new_run_timestamp()}-{uuid.uuid4().hex[:8]}"
    path = f"{root}/cloture/{name}"
    staging_path = f"{root}/cloture/_draft-{export_id}"
    fs.require_replaceable(path)
    closing_pack.orderBy(*GRAIN, "montant_budget").write.csv(staging_path, header=True)
    if fs.exists(path):
        fs.rename(path, f"{root}/cloture/anciennes/{name}-{export_id}")
    fs.rename(staging_path, path)
    return gaps.sparkSession.read.csv(path, schema=closing_pack.schema, header=True)


def budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly actuals with the budget for every centre and account, keeping unmatched rows."""
    sources = Sources(spark, data_dir)
    return variance(sources.sales(), sources.budget())


def budget_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an alert message for every variance more than 20 percent over or under budget."""
    sources = Sources(spark, data_dir)
    return alerts(
        _load_matched_variances(sources),
        sources.table("fin_centre"),
        sources.table("fin_compte"),
    )


def top_variances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest budget variances by absolute amount, with labels."""
    sources = Sources(spark, data_dir)
    return get_top_variances(
        _load_matched_variances(sources),
        sources.table("fin_centre"),
        sources.table("fin_compte"),
    )


def variance_by_nature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum actuals and budget by account type."""
    return totals_by_nature(
        budget_variance(spark, data_dir), Sources(spark, data_dir).table("fin_compte")
    )


def business_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten standard business metrics on variances and cost centres."""
    return answer_questions(
        budget_variance(spark, data_dir), Sources(spark, data_dir).table("fin_centre")
    )


def variance_drill_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill through from each budget alert to the three customers who contribute most to its actual."""
    sources = Sources(spark, data_dir)
    return drill_through(sources.sales(), sources.budget(), sources.table("crm_client"))


def month_end_close(
    spark: SparkSession, data_dir: str, month: str = "2026-08"
) -> DataFrame:
    """Export the month-end closing pack: every variance with both an actual and a budget, as sorted CSV."""
    return export_close(
        _load_matched_variances(Sources(spark, data_dir)),
        scratch_path(spark, "lake"),
        month,
    )


def _load_matched_variances(sources: Sources) -> DataFrame:
    return variance(sources.sales(), sources.budget(), both_sides_only=True)
