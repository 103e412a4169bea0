"""Streaming budget alerts and product-mix drift detection. Late-arriving sales update the month of the sale."""

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from closebook.functions.dates import format_year_month, month_start
from closebook.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from closebook.operators.drift import DISTANCE_THRESHOLD, jensen_shannon
from closebook.operators.variance import (
    GRAIN,
    exceeds_threshold,
    latest_per_key,
    monthly_actuals,
    with_variance,
)
from closebook.scratch import materialize_measured, scratch_path
from closebook.sources.flows import SALES
from closebook.sources.merged import MergedTable
from closebook.sources.store import MONTH_PARTITION, TableStore, create_literal_df
from closebook.streaming.job import StreamJob, merge_batch


class OpenAlerts(StreamJob):
    """Maintain alerts by month, cost centre and account where actuals deviate from budget by more than 20 percent.

    The state store holds one running total per key. Each micro-batch compares only its updated keys
    against the budget for their months, then upserts or deletes their alerts. If ``budget_df`` has
    several lines for a key, the latest is used.
    """

    def __init__(self, spark: SparkSession, root: str, budget_df: DataFrame):
        super().__init__(spark, root)
        monthly_budget_df = budget_df.filter(F.col("periode") == month_start("periode"))
        latest_budget_df = latest_per_key(
            monthly_budget_df, GRAIN, ["budget_id", "montant_budget"]
        ).drop("budget_id")
        with_month_df = latest_budget_df.withColumn(
            MONTH_PARTITION, format_year_month("periode")
        )
        self._budget = TableStore(spark, scratch_path(spark, "alerts")).replace(
            "budget", with_month_df, by_month="periode"
        )
        schema = f"""periode date, centre_cout_id bigint, compte_id bigint,
            montant_reel {TOTAL_TYPE}, montant_budget {AMOUNT_TYPE}, ecart {TOTAL_TYPE}, ecart_pct decimal(28,1)"""
        self._alerts = MergedTable(spark, f"{root}/alerts", schema, partition="periode")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        totals_df = monthly_actuals(stream_df.filter(SALES.conforms())).drop(
            "sale_count"
        )
        return totals_df.writeStream.outputMode("update").foreachBatch(self._update)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _update(self, totals_df: DataFrame, batch_id: int) -> None:
        def recompute_alerts(alerts_df: DataFrame, changes_df: DataFrame) -> DataFrame:
            budget_df = self._budget.filter(
                F.col(MONTH_PARTITION).isin(observation.get["months"])
            ).drop(MONTH_PARTITION)
            new_alerts_df = with_variance(
                changes_df.join(budget_df, list(GRAIN))
            ).filter(exceeds_threshold())
            return alerts_df.join(changes_df, list(GRAIN), "anti").unionByName(
                new_alerts_df
            )

        # The merge stages its changes first, so the observed months are available when recompute_alerts runs.
        observation = Observation()
        observed_df = totals_df.observe(
            observation, F.collect_set(format_year_month("periode")).alias("months")
        )
        merge_batch(self._alerts, batch_id, observed_df, recompute_alerts)


class MonthlyDrift(StreamJob):
    """Measure monthly product-mix drift against the ``baseline`` sales, from ``since`` onwards.

    The state store holds one count per month and product, regardless of sales volume. The output
    table has one row per month and is overwritten after every micro-batch.
    """

    SCHEMA = "periode date, sale_count bigint, distance double, drifted boolean"

    def __init__(
        self, spark: SparkSession, root: str, baseline: DataFrame, since: date
    ):
        super().__init__(spark, root)
        self._since = since
        self._tables = TableStore(spark, root)
        baseline_counts_df = baseline.groupBy("produit_id").agg(
            F.expr("count(*) AS baseline")
        )
        self._baseline, metrics = materialize_measured(
            baseline_counts_df, sales="coalesce(sum(baseline), 0)"
        )
        self._baseline_sales = metrics["sales"]

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        recent_sales_df = stream_df.filter(SALES.conforms()).filter(
            F.col("date_vente") >= self._since
        )
        product_mix_df = recent_sales_df.groupBy(
            month_start("date_vente").alias("periode"), "produit_id"
        ).agg(F.expr("count(*) AS current"))
        return product_mix_df.writeStream.outputMode("complete").foreachBatch(
            lambda counts_df, _: self._restate(counts_df)
        )

    def read(self) -> DataFrame:
        if not self._tables.exists("drift"):
            return create_literal_df(self.spark, [], self.SCHEMA)
        return self._tables.read("drift")

    def _restate(self, counts_df: DataFrame) -> None:
        product_mix_df = self._tables.replace("product_mix", counts_df)
        sold_df = (
            product_mix_df.join(self._baseline, "produit_id", "left")
            .fillna(0, ["baseline"])
            .drop("produit_id")
        )
        monthly_totals_df = sold_df.groupBy("periode").agg(
            F.expr("sum(current) AS sale_count"),
            F.expr(f"{self._baseline_sales} - sum(baseline) AS baseline"),
        )
        # Products with no sales in a month contribute to the divergence in proportion to their baseline share,
        # so they can be aggregated into a single row.
        unsold_df = monthly_totals_df.selectExpr("periode", "baseline", "0L AS current")
        if self._baseline_sales:
            distances_df = jensen_shannon(
                sold_df.unionByName(unsold_df), ["periode"]
            ).withColumnRenamed("current_rows", "sale_count")
        else:
            distances_df = monthly_totals_df.selectExpr("*", "double(NULL) AS distance")
        drifted_expr = f"distance >= {DISTANCE_THRESHOLD}D AS drifted"
        self._tables.replace(
            "drift",
            distances_df.selectExpr("periode", "sale_count", "distance", drifted_expr),
        )
