"""Exact two-sample statistics between a baseline and a current sample.

Rows are first aggregated to one count per distinct value, in a single scan for all columns. Every
statistic then uses those counts: rows of (*keys, baseline, current), plus ``number`` for numeric
statistics, where ``keys`` identify the comparison. Comparisons with an empty sample are omitted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.functions.tails import (
    chi_square_tail,
    kolmogorov_tail,
    two_sided_normal_tail,
)
from closebook.operators.reshape import aggregate_rows, union_all
from closebook.operators.skew import salted_join

DISTANCE_THRESHOLD = 0.1
SIGNIFICANCE_LEVEL = 0.05
MIN_P_VALUE = 1e-9
MIN_STDDEV = 0.001
# Cumulative sums are partitioned into bands of this width: at most 100,000 distinct amounts in cents.
BAND_WIDTH = 1000

_SAMPLE_SIZE_COLUMNS = ("baseline_rows", "current_rows")
_BOTH_SAMPLES_NONEMPTY = "baseline_rows > 0 AND current_rows > 0"


def count_values(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    count_exprs: Sequence[Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``count_exprs`` per ``by`` group, ``column_name`` and value (``number`` or ``label``)."""
    columns = [*numeric, *categorical]
    name_cases = " ".join(
        f"WHEN grouping({column}) = 0 THEN '{column}'" for column in columns
    )
    counts = df.groupingSets([[*by, column] for column in columns], *by, *columns).agg(
        F.expr(f"CASE {name_cases} END AS column_name"), *count_exprs
    )
    number_casts = ", ".join(
        f"CAST({column} AS double)" for column in (*numeric, "NULL")
    )
    label_casts = ", ".join(
        f"CAST({column} AS string)" for column in (*categorical, "NULL")
    )
    return counts.selectExpr(
        "*", f"coalesce({number_casts}) AS number", f"coalesce({label_casts}) AS label"
    ).drop(*columns)


def count_values_by_sample(
    df: DataFrame,
    in_baseline: Column,
    numeric: Sequence[str] = (),
    categorical: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Count each value in the baseline and current samples, keyed by ``by`` and ``column_name``."""
    count_exprs = [
        F.expr("count_if(older) AS baseline"),
        F.expr("count_if(NOT older) AS current"),
    ]
    return count_values(
        df.withColumn("older", in_baseline), numeric, categorical, count_exprs, by
    )


def kolmogorov_smirnov(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the maximum difference between the two empirical CDFs and its asymptotic p-value."""
    return _compare_numeric(counts, keys).drop("distance")


def wasserstein(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the area between the two empirical CDFs, in baseline standard deviations.

    A value may appear in multiple rows, since the interval between duplicates has zero width.
    """
    return _compare_numeric(counts, keys).select(
        *keys, *_SAMPLE_SIZE_COLUMNS, "distance"
    )


def jensen_shannon(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the square root of the Jensen-Shannon divergence, in nats, between the value distributions."""
    return _compare_categorical(counts, keys).select(
        *keys, *_SAMPLE_SIZE_COLUMNS, "distance"
    )


def chi_square(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Test current counts for goodness of fit to baseline proportions. A value not in the baseline gives p = 0."""
    expected = _with_sample_sizes(counts, keys).selectExpr(
        "*", "baseline / baseline_rows * current_rows AS expected"
    )
    stats = expected.groupBy(*keys).agg(
        F.expr("count_if(baseline > 0) AS categories"),
        F.expr("count_if(baseline = 0) AS new_categories"),
        F.expr("sum(try_divide(pow(current - expected, 2), expected)) AS statistic"),
    )
    edge_case_p_value = F.expr(
        "CASE WHEN new_categories > 0 THEN 0D WHEN categories = 1 THEN 1D END"
    )
    return _with_drift_flag(
        stats,
        F.coalesce(
            edge_case_p_value, chi_square_tail("statistic", F.expr("categories - 1"))
        ),
    )


def two_proportion_z_test(
    df: DataFrame, in_baseline: Column, flags: Sequence[str]
) -> DataFrame:
    """Run a pooled Z test on each boolean column in a single aggregation."""
    count_exprs = {
        flag: {
            "baseline_rows": "count_if(older)",
            "current_rows": "count_if(NOT older)",
            "baseline": f"count_if({flag} AND older)",
            "current": f"count_if({flag} AND NOT older)",
        }
        for flag in flags
    }
    return _z_test(
        aggregate_rows(df.withColumn("older", in_baseline), "column_name", count_exprs),
        ["column_name"],
    )


def detect_drift(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flag drift for each comparison using a two-sample ``test`` and a distance ``measure``.

    A shift counts as drift only if it is both significant and large. Small samples produce large
    distances by chance, and large samples make tiny shifts significant, so requiring both works at
    any sample size. Numeric columns use Kolmogorov-Smirnov and Wasserstein; categorical columns use
    the chi-square test of homogeneity and Jensen-Shannon.
    """
    stats_by_method = {
        ("kolmogorov_smirnov", "wasserstein"): _compare_numeric(counts, keys),
        ("chi_square", "jensen_shannon"): _compare_categorical(
            counts.filter("label IS NOT NULL"), keys
        ),
    }
    drift_expr = f"drifted AND distance >= {DISTANCE_THRESHOLD}D AS drifted"
    return union_all(
        stats.selectExpr(
            *keys,
            *_SAMPLE_SIZE_COLUMNS,
            f"'{test}' AS test",
            "statistic",
            "p_value",
            f"'{measure}' AS measure",
            "distance",
            drift_expr,
        )
        for (test, measure), stats in stats_by_method.items()
    )


def approximate_kolmogorov_smirnov(
    df: DataFrame,
    in_baseline: Column,
    value_column: str,
    by: Sequence[str],
    error: float = 0.02,
) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov ``statistic`` per group, within ``error``, from one quantile sketch per sample.

    Sketches merge before the shuffle, so a large group shuffles no more data than a small one.
    Approximating a sample by n evenly spaced quantiles shifts its CDF by at most 1/(2n), and the
    sketch adds at most 1/accuracy; across both samples this totals 0.7 of ``error``.
    """
    num_quantiles = int(2 / error) + 1
    accuracy = int(10 / error) + 1
    probabilities = ", ".join(
        f"{(index + 0.5) / num_quantiles}D" for index in range(num_quantiles)
    )
    sample_filters = {"baseline": "older", "current": "NOT older"}
    quantiles = (
        df.withColumn("older", in_baseline)
        .groupBy(*by)
        .agg(
            *(
                F.expr(
                    f"count({value_column}) FILTER (WHERE {condition}) AS {sample}_rows"
                )
                for sample, condition in sample_filters.items()
            ),
            *(
                F.expr(
                    f"percentile_approx(IF({condition}, double({value_column}), NULL), array({probabilities}), {accuracy}) AS {sample}"
                )
                for sample, condition in sample_filters.items()
            ),
        )
    )
    # Scan in descending order, reading the CDF difference just before each new value so ties are counted together.
    cdf_steps = """sort_array(concat(
        transform(baseline, x -> named_struct('x', x, 'step', 1)),
        transform(current, x -> named_struct('x', x, 'step', -1))), false)"""
    max_gap = f"""aggregate({cdf_steps}, named_struct('x', double('inf'), 'gap', 0, 'widest', 0),
        (walk, next) -> named_struct(
            'x', next.x,
            'gap', walk.gap + next.step,
            'widest', IF(next.x < walk.x, greatest(walk.widest, abs(walk.gap)), walk.widest))).widest"""
    return quantiles.filter(_BOTH_SAMPLES_NONEMPTY).selectExpr(
        *by,
        "baseline_rows",
        "current_rows",
        f"{max_gap} / {num_quantiles} AS statistic",
    )


def _compare_numeric(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the Kolmogorov-Smirnov test and the normalized Wasserstein distance."""
    baseline_stddev = (
        "sqrt(sum(baseline * pow(number - baseline_mean, 2)) / baseline_rows)"
    )
    stats = (
        _compute_cdf_differences(counts, keys)
        .groupBy(*keys, *_SAMPLE_SIZE_COLUMNS)
        .agg(
            F.expr("max(gap) AS statistic"),
            F.expr(
                f"sum(gap * width) / greatest({baseline_stddev}, {MIN_STDDEV}D) AS distance"
            ),
        )
    )
    return _with_drift_flag(
        stats,
        kolmogorov_tail(
            F.expr("statistic / sqrt(1 / baseline_rows + 1 / current_rows)")
        ),
    )


def _compare_categorical(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the two-sample chi-square test of homogeneity and the Jensen-Shannon distance."""
    proportions = _with_sample_sizes(counts, keys).selectExpr(
        "*", "baseline / baseline_rows AS p", "current / current_rows AS q"
    )
    divergence = "sum(IF(p > 0, p * ln(2 * p / (p + q)), 0) + IF(q > 0, q * ln(2 * q / (p + q)), 0)) / 2"
    stats = proportions.groupBy(*keys, *_SAMPLE_SIZE_COLUMNS).agg(
        F.expr(
            "sum(try_divide(pow(p - q, 2), baseline + current)) * baseline_rows * current_rows AS statistic"
        ),
        F.expr("greatest(count_if(baseline + current > 0) - 1, 1) AS degrees"),
        F.expr(f"sqrt(greatest({divergence}, 0)) AS distance"),
    )
    return _with_drift_flag(stats, chi_square_tail("statistic", "degrees"))


def _with_sample_sizes(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    sizes = counts.groupBy(*keys).agg(
        F.expr("sum(baseline) AS baseline_rows"), F.expr("sum(current) AS current_rows")
    )
    return salted_join(counts, sizes.filter(_BOTH_SAMPLES_NONEMPTY), keys)


def _z_test(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    proportions = counts.filter(_BOTH_SAMPLES_NONEMPTY).selectExpr(
        "*",
        "baseline / baseline_rows AS baseline_share",
        "current / current_rows AS current_share",
        "(baseline + current) / (baseline_rows + current_rows) AS pooled",
    )
    standard_error = (
        "sqrt(pooled * (1 - pooled) * (1 / baseline_rows + 1 / current_rows))"
    )
    z = f"coalesce(try_divide(current_share - baseline_share, {standard_error}), 0) AS z"
    return _with_drift_flag(
        proportions.selectExpr(*keys, "baseline_share", "current_share", z),
        two_sided_normal_tail("z"),
    )


def _compute_cdf_differences(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the CDF difference (``gap``) at each value and the distance to the next value (``width``).

    A cumulative sum over an entire column would run in a single task. It is partitioned by band
    instead, and each band is offset by the totals of the preceding bands.
    """
    banded = counts.filter("number IS NOT NULL").selectExpr(
        "*", f"floor(number / {BAND_WIDTH}) AS band"
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    band_stats = (
        banded.groupBy(*keys, "band")
        .agg(
            F.expr("sum(baseline) AS b"),
            F.expr("sum(current) AS c"),
            F.expr("sum(baseline * number) AS mass"),
            F.expr("min(number) AS lowest"),
        )
        .selectExpr(
            *keys,
            "band",
            f"sum(b) OVER ({partition_clause} ORDER BY band) - b AS baseline_below",
            f"sum(c) OVER ({partition_clause} ORDER BY band) - c AS current_below",
            f"lead(lowest) OVER ({partition_clause} ORDER BY band) AS next_band_start",
            f"sum(b) OVER ({partition_clause}) AS baseline_rows",
            f"sum(c) OVER ({partition_clause}) AS current_rows",
            f"try_divide(sum(mass) OVER ({partition_clause}), sum(b) OVER ({partition_clause})) AS baseline_mean",
        )
        .filter(_BOTH_SAMPLES_NONEMPTY)
    )
    band_window = Window.partitionBy(*keys, "band").orderBy("number")
    cumulative_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_counts = banded.withColumns(
        {
            "baseline_in_band": F.sum("baseline").over(cumulative_window),
            "current_in_band": F.sum("current").over(cumulative_window),
            "next_in_band": F.lead("number").over(band_window),
        }
    )
    return cumulative_counts.join(band_stats, [*keys, "band"]).selectExpr(
        "*",
        "abs((baseline_below + baseline_in_band) / baseline_rows"
        " - (current_below + current_in_band) / current_rows) AS gap",
        "coalesce(next_in_band, next_band_start, number) - number AS width",
    )


def _with_drift_flag(stats: DataFrame, p_value: Column) -> DataFrame:
    return stats.withColumn("p_value", p_value).withColumns(
        {
            "p_value": F.expr(f"IF(p_value < {MIN_P_VALUE}, 0, p_value)"),
            "drifted": F.expr(f"p_value < {SIGNIFICANCE_LEVEL}"),
        }
    )
