"""Tests for trend forecasts against a pure Python reference implementation of Holt smoothing."""

from collections import defaultdict
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from closebook.operators.holt import fit_batch
from closebook.plans.monitoring.forecast import (
    FORECAST_TABLE,
    holt_backtest,
    holt_forecast,
    write_backtest,
    write_forecast,
)
from closebook.sources.lake import Lake
from closebook.sources.tables import Sources
from tests.support import brute_force
from tests.support.datasets import assert_same_rows


def monthly_series(dataset) -> dict[tuple, list[tuple]]:
    series = defaultdict(list)
    for month, centre, account, amount, _ in sorted(
        dataset.expected("monthly_actuals")[1]
    ):
        series[centre, account].append((month, amount))
    return series


def group_by_series(df) -> dict[tuple, list]:
    rows_by_series = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: row.periode):
        rows_by_series[row.centre_cout_id, row.compte_id].append(row)
    return rows_by_series


def verify_fit_and_forecast(points: list[float], fit) -> list[float]:
    """Assert that the fit's squared error is no worse than a grid search's, and return its three-step forecast."""
    errors, level, trend = brute_force.run_holt_smoothing(
        points, fit["alpha"], fit["beta"], fit["level0"], fit["trend0"]
    )
    assert (
        np.square(errors).sum()
        <= brute_force.grid_search_holt_sse(points) * (1 + 1e-6) + 1e-3
    )
    return [level + step * trend for step in (1, 2, 3)]


@settings(deadline=None, max_examples=25)
@given(
    st.lists(st.lists(st.integers(0, 10**6), min_size=2, max_size=30), max_size=4),
    st.sampled_from([0, 10**11]),
)
def test_fit_minimizes_squared_error_even_for_large_amounts(batch, offset):
    series = [[offset + cents / 100 for cents in points] for points in batch]
    for points, fit in zip(
        series,
        fit_batch(pa.array(series, pa.list_(pa.float64()))).to_pylist(),
        strict=True,
    ):
        assert verify_fit_and_forecast(points, fit)[0] == pytest.approx(
            fit["level"] + fit["trend"], abs=0.005
        )


def test_forecasts_each_series_with_enough_history(spark, dataset):
    series = {
        key: points
        for key, points in monthly_series(dataset).items()
        if len(points) >= 6
    }
    forecasts = group_by_series(holt_forecast(spark, dataset.folder))
    assert forecasts.keys() == series.keys()
    for key, rows in forecasts.items():
        last = series[key][-1][0]
        months = [
            date(last.year + (last.month + step) // 12, (last.month + step) % 12 + 1, 1)
            for step in range(3)
        ]
        expected = verify_fit_and_forecast(
            [float(amount) for _, amount in series[key]], rows[0]
        )
        assert [row.periode for row in rows] == months
        assert [float(row.montant_reel_prevu) for row in rows] == pytest.approx(
            expected, abs=0.01
        )


def test_backtest_holds_out_and_forecasts_last_three_points(spark, dataset):
    series = {
        key: points
        for key, points in monthly_series(dataset).items()
        if len(points) >= 9
    }
    backtests = group_by_series(holt_backtest(spark, dataset.folder))
    assert backtests.keys() == series.keys()
    for key, rows in backtests.items():
        train, holdout = series[key][:-3], series[key][-3:]
        assert [(row.horizon, (row.periode, row.montant_reel)) for row in rows] == list(
            enumerate(holdout, start=1)
        )
        assert {row.montant_naif for row in rows} == {train[-1][1]}
        expected = verify_fit_and_forecast(
            [float(amount) for _, amount in train], rows[0]
        )
        assert [float(row.montant_prevu) for row in rows] == pytest.approx(
            expected, abs=0.01
        )


def test_extrapolates_linear_trend_and_counts_skipped_series(spark, awkward):
    lake = Lake.temporary(spark)
    forecast_df = write_forecast(Sources(spark, awkward.folder).sales(), lake)
    assert [row.montant_reel_prevu for row in group_by_series(forecast_df)[3, 1]] == [
        220,
        230,
        240,
    ]
    counts = {"series_forecast": 2, "series_skipped": len(monthly_series(awkward)) - 2}
    assert lake.published.properties(FORECAST_TABLE) == counts


def test_holdout_amounts_do_not_leak_into_training(spark, awkward):
    sales = Sources(spark, awkward.folder).sales()
    lake = Lake.temporary(spark)
    baseline = write_backtest(sales, lake).drop("montant_reel").collect()
    inflated = sales.withColumn(
        "montant_reel", F.expr("montant_reel * IF(month(date_vente) >= 10, 7, 1)")
    )
    assert_same_rows(write_backtest(inflated, lake).drop("montant_reel"), baseline)
    assert lake.reports.read("holt_backtest_errors").count() == 3
