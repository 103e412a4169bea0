"""Actual vs. plan variance and pro-rata allocation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.dates import month_start
from closebook.functions.money import TOTAL_TYPE, rounded_ratio, total
from closebook.operators.skew import salted_join
from closebook.scratch import materialize

# Join keys shared by sales, budget and forecast: month, cost centre and account.
GRAIN = ("periode", "centre_cout_id", "compte_id")
ALERT_THRESHOLD_PCT = 20


def monthly_actuals(sales: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Aggregate sales to the planning grain, returning the total amount and sale count per group."""
    grouped = sales.withColumn("periode", month_start("date_vente")).groupBy(
        *GRAIN, *also_by
    )
    return grouped.agg(
        total("montant_reel").alias("montant_reel"), F.expr("count(*) AS sale_count")
    )


def with_variance(df: DataFrame) -> DataFrame:
    """Add ``ecart`` (actual minus budget) and ``ecart_pct``. Both are null if either amount is missing."""
    difference = F.expr(f"CAST(montant_reel - montant_budget AS {TOTAL_TYPE})")
    return df.withColumns(
        {
            "ecart": difference,
            "ecart_pct": rounded_ratio(difference * 100, "montant_budget", 1),
        }
    )


def variance(
    sales: DataFrame, budget: DataFrame, both_sides_only: bool = False
) -> DataFrame:
    """Return one variance row per budget line with its monthly actual, plus one per actual with no budget.

    Budget lines are neither aggregated nor filtered, so a key's actual is repeated for each budget
    version. Select a version first if that matters. Null periods never match.
    """
    actuals = monthly_actuals(sales).drop("sale_count")
    budget_lines = budget.select(*GRAIN, "montant_budget")
    joined = salted_join(
        budget_lines, actuals, GRAIN, "inner" if both_sides_only else "full"
    )
    return with_variance(joined.select(*GRAIN, "montant_reel", "montant_budget"))


def exceeds_threshold(threshold_pct: float = ALERT_THRESHOLD_PCT) -> Column:
    """Check whether the absolute rounded percentage exceeds the threshold. At 20, 20.04 doesn't and 20.05 does."""
    return F.abs("ecart_pct") > threshold_pct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Return the greatest ``order_columns`` tuple per key. Partial aggregation reduces hot keys before the shuffle."""
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order_columns)).alias("latest"))
        .select(*keys, "latest.*")
    )


def allocate_pro_rata(
    facts: DataFrame,
    key: str,
    amount_column: str,
    pool_key: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Allocate the total of ``pool_key`` to the other keys in proportion to their totals, per ``within`` group.

    Returns ``ca_propre`` (own total), ``cle_repartition`` (share) and ``montant_alloue``. Each amount is
    rounded independently from the exact share, so their sum may differ from the pool by half a cent
    per row. Amounts are null if there is no pool. If the base is zero, the shares are null too.
    """
    totals = materialize(
        facts.groupBy(*within, key).agg(total(amount_column).alias("ca_propre"))
    )
    is_pool = F.col(key) == pool_key
    own_total = F.col("ca_propre")
    sums = F.struct(
        total(F.when(is_pool, own_total)).alias("pool"),
        total(F.when(~is_pool, own_total)).alias("base"),
    )
    group_totals = totals.groupBy(*within).agg(sums.alias("sums"))
    receivers = totals.filter(~is_pool)
    receivers = (
        salted_join(receivers, group_totals, within)
        if within
        else receivers.withColumn("sums", group_totals.scalar())
    )
    return receivers.select(
        *within,
        key,
        own_total,
        rounded_ratio(own_total, "sums.base", 4).alias("cle_repartition"),
        rounded_ratio(F.col("sums.pool") * own_total, "sums.base", 2).alias(
            "montant_alloue"
        ),
    )
