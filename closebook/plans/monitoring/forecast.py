"""Holt linear trend forecasts of monthly actuals, with one model per cost centre and account.

A series has one point per month with sales, so its length is bounded by the number of months
regardless of sales volume. Missing months are skipped, not imputed.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.money import TOTAL_TYPE, total
from closebook.operators.holt import holt_fit
from closebook.operators.variance import monthly_actuals
from closebook.scratch import materialize_measured
from closebook.sources.lake import Lake
from closebook.sources.tables import Sources

log = logging.getLogger(__name__)

SERIES_KEY = ("centre_cout_id", "compte_id")
MIN_SERIES_POINTS = 6
HORIZON_MONTHS = 3
METHOD = "holt_tendance_additive"
FORECAST_TABLE = "ml_forecast_reel"

_FIT_PARAMETER_COLUMNS = ("fit.alpha", "fit.beta", "fit.level0", "fit.trend0")
_PREDICTION_EXPR = f"CAST(fit.level + horizon * fit.trend AS {TOTAL_TYPE})"


def collect_series(actuals: DataFrame) -> DataFrame:
    """Return one row per series, with its ``points`` (periode, montant_reel) in chronological order."""
    non_null_actuals = actuals.filter(
        "periode IS NOT NULL AND montant_reel IS NOT NULL"
    )
    return non_null_actuals.groupBy(*SERIES_KEY).agg(
        F.expr("sort_array(collect_list(struct(periode, montant_reel))) AS points")
    )


def forecast_series(series: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Forecast ``horizon`` months past the last observation of each series with enough history."""
    fitted = _fit_holt_model(
        series.filter(f"size(points) >= {MIN_SERIES_POINTS}"), "points", horizon
    )
    return fitted.selectExpr(
        *SERIES_KEY,
        "add_months(element_at(points, -1).periode, horizon) AS periode",
        f"{_PREDICTION_EXPR} AS montant_reel_prevu",
        f"'{METHOD}' AS methode",
        *_FIT_PARAMETER_COLUMNS,
    )


def backtest_series(series: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Hold out the last ``horizon`` points of each series and predict them from the earlier points only."""
    eligible_series = series.filter(f"size(points) >= {MIN_SERIES_POINTS + horizon}")
    fitted = _fit_holt_model(
        eligible_series.selectExpr(
            "*", f"slice(points, 1, size(points) - {horizon}) AS known"
        ),
        "known",
        horizon,
    )
    holdout_expr = "element_at(points, size(known) + horizon)"
    return fitted.selectExpr(
        *SERIES_KEY,
        "horizon",
        f"{holdout_expr}.periode AS periode",
        f"{holdout_expr}.montant_reel AS montant_reel",
        "element_at(known, -1).montant_reel AS montant_naif",
        f"{_PREDICTION_EXPR} AS montant_prevu",
        *_FIT_PARAMETER_COLUMNS,
    )


def write_forecast(sales: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the published forecast table, recording forecast and skipped series counts as table properties."""
    return store_monthly_forecast(monthly_actuals(sales), lake)


def store_monthly_forecast(actuals: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite the published forecast table from actuals pre-aggregated by month, cost centre and account."""
    series, counts = materialize_measured(
        collect_series(actuals),
        series_forecast=f"count_if(size(points) >= {MIN_SERIES_POINTS})",
        series_skipped=f"count_if(size(points) < {MIN_SERIES_POINTS})",
    )
    log.info(
        "Forecasting %(series_forecast)d series; %(series_skipped)d are too short",
        counts,
    )
    forecasts = forecast_series(series).withColumn("genere_le", F.current_timestamp())
    return lake.published.replace(FORECAST_TABLE, forecasts, **counts)


def write_backtest(sales: DataFrame, lake: Lake) -> DataFrame:
    """Write the backtest results and the total absolute error of the trend and naive forecasts per horizon."""
    backtest = lake.reports.replace(
        "holt_backtest", backtest_series(collect_series(monthly_actuals(sales)))
    )
    errors = backtest.groupBy("horizon").agg(
        total(F.expr("abs(montant_prevu - montant_reel)")).alias("trend_abs_error"),
        total(F.expr("abs(montant_naif - montant_reel)")).alias("no_change_abs_error"),
    )
    lake.reports.replace("holt_backtest_errors", errors)
    return backtest


def holt_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next three months of actuals for every cost centre and account with a fitted trend."""
    return write_forecast(Sources(spark, data_dir).sales(), Lake.temporary(spark)).drop(
        "genere_le"
    )


def holt_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the trend forecast against a naive baseline on the last three observed months of each series."""
    return write_backtest(Sources(spark, data_dir).sales(), Lake.temporary(spark))


def series_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each monthly series has enough history to forecast and how many months it is missing."""
    return (
        monthly_actuals(Sources(spark, data_dir).sales())
        .groupBy(*SERIES_KEY)
        .agg(
            F.expr("int(count(*)) AS point_count"),
            F.expr("min(periode) AS first_periode"),
            F.expr("max(periode) AS last_periode"),
            F.expr(
                "int(months_between(max(periode), min(periode)) + 1 - count(*)) AS missing_months"
            ),
            F.expr("max_by(montant_reel, periode) AS last_montant"),
            F.expr(f"count(*) >= {MIN_SERIES_POINTS} AS eligible"),
        )
    )


def _fit_holt_model(series: DataFrame, points_column: str, horizon: int) -> DataFrame:
    fitted = series.withColumn(
        "fit", holt_fit(F.expr(f"CAST({points_column}.montant_reel AS array<double>)"))
    )
    return fitted.selectExpr("*", f"explode(sequence(1, {horizon})) AS horizon")
