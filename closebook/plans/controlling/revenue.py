"""Revenue by centre, manager, month, day, segment and product family.

Sales are always aggregated before joining to a dimension that can grow large, so a high-volume
customer or centre contributes only a few rows and doesn't skew the join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.dates import format_year_month, month_start
from closebook.functions.money import TOTAL_TYPE, rounded_ratio, total, sum_or_zero
from closebook.operators.hierarchy import roll_up
from closebook.operators.ordering import with_exclusive_prefix_sum
from closebook.operators.skew import salted_join
from closebook.operators.variance import allocate_pro_rata
from closebook.plans.warehouse.marts import UNASSIGNED_ID, build_date_dimension
from closebook.scratch import materialize, materialize_measured
from closebook.sources import flows
from closebook.sources.tables import TEST_SALT, Sources

UNKNOWN_MEMBER = "Inconnu"
# 2^14 HyperLogLog registers give a standard error of 0.8 percent, and exact counts for small groups in practice.
SKETCH_BITS = 14


def aggregate_centre_revenue(sales: DataFrame, centres: DataFrame) -> DataFrame:
    """Return revenue (``ca``) per centre label and manager. Sales with no matching centre are dropped."""
    per_centre_id = sales.groupBy("centre_cout_id").agg(
        F.expr("sum(montant_reel) AS ca")
    )
    labelled = per_centre_id.join(centres, "centre_cout_id")
    return labelled.groupBy(F.col("libelle").alias("centre"), "responsable").agg(
        total("ca").alias("ca")
    )


def aggregate_manager_revenue(per_centre: DataFrame) -> DataFrame:
    """Add each manager's total revenue to the ``aggregate_centre_revenue`` output, dropping rows with no manager."""
    managed_centres = per_centre.filter("responsable IS NOT NULL")
    manager_totals = managed_centres.groupBy("responsable").agg(
        total("ca").alias("ca_responsable")
    )
    return salted_join(managed_centres, manager_totals, ["responsable"])


def aggregate_monthly_revenue(sales: DataFrame, summed: bool = False) -> DataFrame:
    """Return revenue and the exact number of active customers for each month with sales.

    Set ``summed`` if sales already have one row per month and customer, to avoid the distinct count's shuffle.
    """
    customer_count = F.count("client_id") if summed else F.count_distinct("client_id")
    monthly = sales.groupBy(month_start("date_vente").alias("periode")).agg(
        total("montant_reel").alias("ca"), customer_count.alias("clients_actifs")
    )
    return monthly.select(
        format_year_month("periode").alias("mois"), "ca", "clients_actifs"
    )


def revenue_by_centre(
    spark: SparkSession, data_dir: str, salt: str = TEST_SALT
) -> DataFrame:
    """Rank the cost centres by revenue. Ties share a rank."""
    per_centre = _load_centre_revenue(Sources(spark, data_dir), salt)
    rank_offsets = with_exclusive_prefix_sum(
        per_centre.groupBy("ca").count(), F.desc("ca"), "ahead", weight="count"
    )
    ranked = salted_join(per_centre, rank_offsets, ["ca"])
    return ranked.selectExpr("centre", "responsable", "ca", "ahead + 1 AS ca_rank")


def revenue_by_manager(
    spark: SparkSession, data_dir: str, salt: str = TEST_SALT
) -> DataFrame:
    """Return each manager's revenue by centre and in total, with manager names pseudonymized."""
    return aggregate_manager_revenue(
        _load_centre_revenue(Sources(spark, data_dir), salt)
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with the exact number of active customers."""
    return aggregate_monthly_revenue(Sources(spark, data_dir).sales())


def calendar_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily revenue to the full date dimension so that days without sales are included."""
    daily = (
        Sources(spark, data_dir)
        .sales()
        .groupBy(F.col("date_vente").alias("jour"))
        .agg(F.expr("count(*) AS sale_count"), total("montant_reel").alias("ca"))
    )
    return (
        build_date_dimension(spark)
        .withColumnRenamed("date", "jour")
        .join(daily, "jour", "left")
        .fillna(0)
    )


def revenue_by_segment_and_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quarterly revenue by customer segment and product family. A null in either marks a subtotal."""
    sources = Sources(spark, data_dir)
    sales = _with_product_family(
        sources.sales(), sources.table("crm_produit")
    ).selectExpr(
        "trunc(date_vente, 'quarter') AS quarter",
        "client_id",
        "famille",
        "montant_reel AS ca",
        "quantite",
    )
    aggregations = (total("ca").alias("ca"), F.expr("sum(quantite) AS quantite"))
    keys = ["quarter", "client_id", "famille"]
    per_customer = sales.groupingSets([keys, keys[:2]], *keys).agg(*aggregations)
    # Each customer has one segment, so from here on the row count equals the distinct customer count.
    segmented = per_customer.join(
        sources.table("crm_client").select("client_id", "segment"), "client_id", "left"
    )
    keys = ["quarter", "famille", "segment"]
    totals = (
        segmented.fillna(UNKNOWN_MEMBER, ["segment"])
        .groupingSets([keys, keys[:2]], *keys)
        .agg(*aggregations, F.expr("count(*) AS clients_actifs"))
    )
    quarter_label = (
        "date_format(quarter, 'yyyy') || '-Q' || quarter(quarter) AS trimestre"
    )
    return totals.selectExpr(
        quarter_label, "segment", "famille", "ca", "quantite", "clients_actifs"
    )


def explain_revenue_change(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Decompose the year-over-year revenue change per month and product family into five additive effects.

    The new and lost effects are the revenue of products sold in only one of the two months. For the
    other products, price is revenue minus the same units at prior-year prices, volume is the change
    in units at the prior-year mean price, and mix is the residual. Covers every month from a year
    after the first sale through the last sale, for each family with sales in either of the two months.
    """
    monthly, metrics = materialize_measured(
        sales.groupBy(month_start("date_vente").alias("sold_in"), "produit_id").agg(
            total("montant_reel").alias("amount"), F.expr("sum(quantite) AS units")
        ),
        first="unix_date(add_months(min(sold_in), 12))",
        last="unix_date(max(sold_in))",
    )
    per_product = (
        monthly.selectExpr(
            "*",
            "stack(2, sold_in, true, add_months(sold_in, 12), false) AS (periode, this_year)",
        )
        .filter(F.unix_date("periode").between(metrics["first"], metrics["last"]))
        .groupBy("periode", "produit_id")
        .agg(
            total(F.expr("IF(this_year, amount, NULL)")).alias("ca"),
            total(F.expr("IF(this_year, NULL, amount)")).alias("ca_before"),
            F.expr("sum(IF(this_year, units, NULL)) AS units"),
            F.expr("sum(IF(this_year, NULL, units)) AS units_before"),
        )
    )
    # A product sold in only one of the months has nulls for the other, which excludes it from price and volume.
    revenue_at_prior_prices = rounded_ratio(
        F.expr("units * ca_before"), "units_before", 2
    )
    volume_effect = rounded_ratio(
        F.expr(
            "sum(units - units_before) * sum(ca_before) FILTER (WHERE ca IS NOT NULL)"
        ),
        F.expr("sum(units_before) FILTER (WHERE ca IS NOT NULL)"),
        2,
    )
    per_family = (
        _with_product_family(per_product, products)
        .groupBy("periode", "famille")
        .agg(
            sum_or_zero("ca_before").alias("ca_before"),
            sum_or_zero("ca").alias("ca"),
            sum_or_zero(F.expr("IF(ca_before IS NULL, ca, NULL)")).alias("new_effect"),
            sum_or_zero(F.expr("IF(ca IS NULL, -ca_before, NULL)")).alias(
                "lost_effect"
            ),
            sum_or_zero(F.col("ca") - revenue_at_prior_prices).alias("price_effect"),
            F.coalesce(volume_effect, F.lit(0)).alias("volume_effect"),
        )
    )
    mix_effect = f"CAST(ca - ca_before - new_effect - lost_effect - price_effect - volume_effect AS {TOTAL_TYPE}) AS mix_effect"
    return per_family.selectExpr("*", mix_effect)


def price_volume_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each family's year-over-year revenue change into new and lost products, price, volume and mix."""
    sources = Sources(spark, data_dir)
    return explain_revenue_change(sources.sales(), sources.table("crm_produit"))


def active_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers per account by month, year and overall by merging monthly HyperLogLog sketches."""
    monthly_sketches = (
        Sources(spark, data_dir)
        .sales()
        .groupBy("compte_id", month_start("date_vente").alias("periode"))
        .agg(
            F.expr("count(*) AS sale_count"),
            F.expr(f"hll_sketch_agg(client_id, {SKETCH_BITS}) AS customers"),
        )
    )
    span_expr = "explode(array(date_format(periode, 'yyyy-MM'), date_format(periode, 'yyyy'), 'all')) AS span"
    return (
        monthly_sketches.selectExpr("*", span_expr)
        .groupBy("compte_id", "span")
        .agg(
            F.expr("sum(sale_count) AS sale_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(customers)) AS clients_actifs"),
        )
    )


def allocate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each month's unassigned CRM revenue pro rata to the centres with sales on the same account.

    The data contract rejects centre 0, so sales are read without validation. Credit notes are included.
    """
    sales = Sources(spark, data_dir).table("crm_vente")
    complete_sales = sales.dropna(
        subset=["date_vente", "centre_cout_id", "compte_id", "montant_reel"]
    )
    monthly = complete_sales.withColumn("periode", month_start("date_vente"))
    return allocate_pro_rata(
        monthly,
        "centre_cout_id",
        "montant_reel",
        UNASSIGNED_ID,
        within=["periode", "compte_id"],
    )


def centre_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up actuals and budget through a cost centre hierarchy of any depth. Cycles produce a null root."""
    sources = Sources(spark, data_dir)
    facts = {"montant_reel": sources.sales(), "montant_budget": sources.budget()}
    totals = [
        df.groupBy("centre_cout_id").agg(total(measure).alias(measure))
        for measure, df in facts.items()
    ]
    return roll_up(
        sources.table("fin_centre"), "centre_cout_id", "centre_parent_id", totals
    )


def _with_product_family(df: DataFrame, products: DataFrame) -> DataFrame:
    return df.join(
        products.select("produit_id", "famille"), "produit_id", "left"
    ).fillna(UNKNOWN_MEMBER, ["famille"])


def _load_centre_revenue(sources: Sources, salt: str) -> DataFrame:
    return materialize(
        aggregate_centre_revenue(
            sources.sales(),
            flows.CENTRES.pseudonymize(sources.table("fin_centre"), salt),
        )
    )
