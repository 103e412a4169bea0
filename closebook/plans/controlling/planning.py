"""Budgets and forecasts: preparation, selection of the effective versions and comparison with actuals."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.dates import month_start, parse_iso_date
from closebook.functions.money import AMOUNT_TYPE, TOTAL_TYPE, rounded_ratio, total
from closebook.operators.reshape import union_all
from closebook.operators.skew import salted_join
from closebook.operators.variance import GRAIN, latest_per_key, monthly_actuals
from closebook.sources.tables import Sources

FORECAST_GRAIN = ("periode_cible", "centre_cout_id", "compte_id")
BUDGET_YEARS = (2025, 2026)
REVISIONS = (date(2026, 6, 1), date(2026, 7, 1), date(2026, 8, 1))
FORECAST_HORIZON_MONTHS = 6
# The seasonal factor is 1 + 0.1 * ((month mod 4) - 1.5) / 1.5: from 0.9 in April to 1.1 in March.
SEASONAL_AMPLITUDE = Decimal("0.1")
SEASON_MONTHS = 4
SEASON_MIDPOINT = Decimal("1.5")


def compute_mean_budgets(budget: DataFrame) -> DataFrame:
    """Return the mean budget amount per centre and account as ``base``, rounded to the cent."""
    grouped = budget.groupBy("centre_cout_id", "compte_id")
    return grouped.agg(
        rounded_ratio(F.sum("montant_budget"), F.count("*"), 2)
        .cast(AMOUNT_TYPE)
        .alias("base")
    )


def phase_budget(
    base_amounts: DataFrame, years: Sequence[int] = BUDGET_YEARS
) -> DataFrame:
    """Expand each ``base`` to every month of ``years``, applying the seasonal factor, with one version per year."""
    seasons = base_amounts.selectExpr(
        "*", f"explode(sequence(1, {SEASON_MONTHS})) AS first_month"
    )
    # Divide last so that the amount is rounded from its exact value.
    numerator = F.expr(
        f"base * ({SEASON_MIDPOINT} + {SEASONAL_AMPLITUDE} * (first_month % {SEASON_MONTHS} - {SEASON_MIDPOINT}))"
    )
    amounts = seasons.withColumn(
        "montant_budget",
        rounded_ratio(numerator, F.lit(SEASON_MIDPOINT), 2).cast(AMOUNT_TYPE),
    )
    return (
        amounts.selectExpr(
            "*", f"explode(sequence(first_month, 12, {SEASON_MONTHS})) AS month"
        )
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(map(str, years))})) AS (earlier_years, year)",
        )
        .selectExpr(
            "make_date(year, month, 1) AS periode",
            "centre_cout_id",
            "compte_id",
            "earlier_years + 1L AS version_id",
            "montant_budget",
        )
    )


def project_forecast(
    base_amounts: DataFrame,
    revisions: Sequence[date] = REVISIONS,
    horizon: int = FORECAST_HORIZON_MONTHS,
) -> DataFrame:
    """Project each ``base`` unchanged over the ``horizon`` months after each revision."""
    date_literals = ", ".join(f"DATE '{revision}'" for revision in revisions)
    return (
        base_amounts.selectExpr(
            "*", f"explode(array({date_literals})) AS date_revision"
        )
        .selectExpr("*", f"explode(sequence(1, {horizon})) AS lead")
        .selectExpr(
            "add_months(trunc(date_revision, 'month'), lead) AS periode_cible",
            "date_revision",
            "centre_cout_id",
            "compte_id",
            "base AS montant_forecast",
        )
    )


def filter_approved_versions(versions: DataFrame) -> DataFrame:
    """Return (version_id, date_validation) for budget versions with a valid approval date."""
    return versions.select(
        "version_id", parse_iso_date("date_validation").alias("date_validation")
    ).dropna()


def budget_in_force(approved_lines: DataFrame) -> DataFrame:
    """Return the most recently approved budget line per key. A version supersedes only the keys it contains."""
    return latest_per_key(
        approved_lines,
        GRAIN,
        ["date_validation", "version_id", "budget_id", "montant_budget"],
    )


def current_forecast(lines: DataFrame) -> DataFrame:
    """Return the forecast line from the latest revision for each key."""
    return latest_per_key(
        lines, FORECAST_GRAIN, ["date_revision", "forecast_id", "montant_forecast"]
    )


def budget_phasing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase each centre and account's mean budget over two budget years with the seasonal pattern."""
    return phase_budget(compute_mean_budgets(Sources(spark, data_dir).budget()))


def rolling_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a rolling forecast by projecting each mean budget over the six months after each revision."""
    return project_forecast(compute_mean_budgets(Sources(spark, data_dir).budget()))


def actual_budget_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actuals, the effective budget and the latest forecast. Missing amounts are null."""
    sources = Sources(spark, data_dir)
    dfs_by_measure = {
        "montant_reel": monthly_actuals(sources.sales()),
        "montant_budget": _load_effective_budget(sources),
        "montant_forecast": current_forecast(sources.forecast()).withColumnRenamed(
            "periode_cible", "periode"
        ),
    }
    combined = union_all(
        df.select(*GRAIN, measure) for measure, df in dfs_by_measure.items()
    )
    aligned = combined.groupBy(*GRAIN).agg(
        *(F.expr(f"max({measure}) AS {measure}") for measure in dfs_by_measure)
    )
    return aligned.selectExpr(
        *GRAIN,
        *dfs_by_measure,
        f"CAST(montant_reel - montant_budget AS {TOTAL_TYPE}) AS ecart_budget",
        f"CAST(montant_reel - montant_forecast AS {TOTAL_TYPE}) AS ecart_forecast",
        f"CAST(montant_forecast - montant_budget AS {TOTAL_TYPE}) AS revision_gap",
    )


def forecast_accuracy_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error and bias of the finance forecasts per account and lead time in months."""
    sources = Sources(spark, data_dir)
    forecasts = sources.forecast().selectExpr(
        "periode_cible AS periode",
        "centre_cout_id",
        "compte_id",
        "12 * (year(periode_cible) - year(date_revision)) + month(periode_cible) - month(date_revision) AS lead_months",
        "montant_forecast",
    )
    error = F.expr("montant_forecast - montant_reel")
    totals = (
        salted_join(forecasts, monthly_actuals(sources.sales()), GRAIN)
        .groupBy("compte_id", "lead_months")
        .agg(
            F.expr("count(*) AS pair_count"),
            total("montant_reel").alias("actual_total"),
            total(error).alias("bias"),
            total(F.abs(error)).alias("abs_error"),
        )
    )
    return totals.selectExpr("*", "double(abs_error) / actual_total AS wape")


def profit_and_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly actual vs. budget profit and loss statement per centre, with year-to-date results."""
    sources = Sources(spark, data_dir)
    actuals = monthly_actuals(sources.sales()).selectExpr(
        *GRAIN, "montant_reel AS reel"
    )
    budget = _load_effective_budget(sources).selectExpr(
        *GRAIN, "montant_budget AS budget"
    )
    pnl_accounts = sources.table("fin_compte").filter("nature IN ('produit', 'charge')")
    aggregations = (
        F.expr(
            f"CAST(coalesce(sum({measure}) FILTER (WHERE nature = '{nature}'), 0) AS {TOTAL_TYPE}) AS {nature}s_{measure}"
        )
        for measure in ("reel", "budget")
        for nature in ("produit", "charge")
    )
    statements = (
        actuals.unionByName(budget, allowMissingColumns=True)
        .join(pnl_accounts, "compte_id")
        .groupBy("centre_cout_id", month_start("periode").alias("periode"))
        .agg(*aggregations)
    )
    ytd_window = "OVER (PARTITION BY centre_cout_id, year(periode) ORDER BY periode)"
    ytd_exprs = (
        f"CAST(sum(produits_{measure} - charges_{measure}) {ytd_window} AS {TOTAL_TYPE}) AS resultat_{measure}_cumule"
        for measure in ("reel", "budget")
    )
    return statements.selectExpr("*", *ytd_exprs)


def _load_effective_budget(sources: Sources) -> DataFrame:
    return budget_in_force(
        sources.budget().join(
            filter_approved_versions(sources.table("fin_version")), "version_id"
        )
    )
