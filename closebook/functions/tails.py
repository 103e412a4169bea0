"""Tail probabilities for the drift tests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.functions import ColumnOrName, as_column

# Below this threshold the Kolmogorov tail is 1 to double precision; above it the series converges within 64 terms.
_KOLMOGOROV_MIN_STATISTIC = 0.15
_KOLMOGOROV_TERMS = 64


def chi_square_tail(
    statistic: ColumnOrName, degrees_of_freedom: ColumnOrName
) -> Column:
    """Return the chi-square upper-tail probability, using the Commons Math library bundled with Spark."""
    return F.java_method(
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        as_column(degrees_of_freedom) / 2.0,
        as_column(statistic) / 2.0,
    ).cast("double")


def two_sided_normal_tail(z: ColumnOrName) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return chi_square_tail(F.pow(z, 2), F.lit(1))


def kolmogorov_tail(scaled_statistic: ColumnOrName) -> Column:
    """Return the upper-tail probability of the Kolmogorov distribution."""
    x = as_column(scaled_statistic)
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(_KOLMOGOROV_TERMS)),
        F.lit(0.0),
        lambda acc, k: acc - 2 * F.pow(-1.0, k) * F.exp(-2 * F.pow(k * x, 2)),
    )
    return F.when(x < _KOLMOGOROV_MIN_STATISTIC, 1.0).otherwise(
        F.least(series, F.lit(1.0))
    )
