"""Holt's additive trend (Holt, 1957), fitted to many series at once.

    level = alpha * y + (1 - alpha) * (previous level + previous trend)
    trend = beta * (change in level) + (1 - beta) * previous trend

Spark distributes the series across tasks; each task vectorizes the recurrence over its batch and
the full parameter grid. For given alpha and beta the one-step errors are linear in the initial
state, so the optimal initial state comes from a two-by-two least-squares solve, not from a search.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.functions import ColumnOrName

# Serialize this module with the tasks so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIT_FIELDS = ("alpha", "beta", "level0", "trend0", "level", "trend")

# Parameter grid in steps of 0.1 with beta <= alpha, ordered from most to least smoothing.
_ALPHA, _BETA = (
    np.array([(alpha, beta) for alpha in range(11) for beta in range(alpha + 1)]).T / 10
)
# Each batch stores one error per data point and grid value, so this limits its arrays to a few megabytes.
_POINTS_PER_BATCH = 10_000


def holt_fit(points: ColumnOrName) -> Column:
    """Fit a time-ordered array of at least two doubles by minimizing the squared one-step error.

    Returns a struct of ``FIT_FIELDS``: the parameters, the state before the first point and the
    state after the last. The forecast ``h`` steps ahead is ``level + h * trend``.
    """
    return F.arrow_udf(fit_batch, ", ".join(f"{name} double" for name in FIT_FIELDS))(
        points
    )


def fit_batch(series: pa.Array) -> pa.Array:
    """Fit every series in one Arrow batch. See ``holt_fit``."""
    lengths = series.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    points = series.flatten().to_numpy()
    fits = np.empty((len(FIT_FIELDS), len(series)))
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        for chunk in np.array_split(
            indices,
            min(len(indices), len(indices) * int(length) // _POINTS_PER_BATCH + 1),
        ):
            fits[:, chunk] = _fit(points[offsets[chunk] + np.arange(length)[:, None]])
    return pa.StructArray.from_arrays(list(fits), FIT_FIELDS)


def _fit(points: np.ndarray) -> tuple[np.ndarray, ...]:
    """Fit each column of a (time, series) matrix."""
    # The model reproduces a linear trend exactly. Detrend first so that large amounts don't
    # cause precision loss in the small errors that determine the fit.
    slope = (points[-1] - points[0]) / (len(points) - 1)
    intercept = points[0] - slope
    residuals = points - intercept - slope * np.arange(1, len(points) + 1)[:, None]

    # errors(initial_state) = errors(zero state) + jacobian @ initial_state, indexed by (grid point, time, series).
    errors, _, _ = _smooth(residuals, _ALPHA[:, None], _BETA[:, None], 0.0, 0.0)
    jacobian, _, _ = _smooth(
        np.zeros((len(points), 2)), _ALPHA[:, None], _BETA[:, None], *np.eye(2)
    )
    initial_state = -np.linalg.pinv(jacobian) @ errors
    squared_error = np.square(errors + jacobian @ initial_state).sum(axis=1)

    # Treat fits within floating-point tolerance as tied and select the one with the most smoothing.
    best_index = np.argmax(
        squared_error <= squared_error.min(axis=0) * (1 + 1e-9) + 1e-9, axis=0
    )
    level0, trend0 = initial_state[best_index, :, np.arange(len(best_index))].T + (
        intercept,
        slope,
    )
    _, level, trend = _smooth(
        points, _ALPHA[best_index], _BETA[best_index], level0, trend0
    )
    return _ALPHA[best_index], _BETA[best_index], level0, trend0, level, trend


def _smooth(
    points: np.ndarray,
    alpha: np.ndarray,
    beta: np.ndarray,
    level: np.ndarray | float,
    trend: np.ndarray | float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the recurrence; return the one-step errors and the final level and trend."""
    level = level + np.zeros_like(alpha)
    errors = []
    for observed in points:
        error = observed - (level + trend)
        level = level + trend + alpha * error
        trend = trend + alpha * beta * error
        errors.append(error)
    return np.stack(errors, axis=-2), level, trend
