"""Tables that are updated incrementally, one batch at a time.

Loads are idempotent: replaying a batch id is a no-op, even after an interruption.
"""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.dates import parse_iso_date
from closebook.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from closebook.operators.variance import GRAIN, monthly_actuals
from closebook.plans.controlling.planning import (
    filter_approved_versions,
    budget_in_force,
    current_forecast,
)
from closebook.sources import flows
from closebook.sources.merged import MergedTable, sum_by_key
from closebook.sources.store import read_parquet_or_empty
from closebook.sources.tables import select_valid_rows


class MonthlyActuals(MergedTable):
    """Sales totals per month, centre and account. A late-arriving sale restates only its own month."""

    def __init__(self, spark: SparkSession, root: str):
        schema = f"periode date, centre_cout_id bigint, compte_id bigint, montant_reel {TOTAL_TYPE}, sale_count bigint"
        super().__init__(spark, root, schema, partition="periode")

    def deliver(self, batch_id: str, sales: DataFrame) -> bool:
        """Add the valid rows of raw ``sales`` to the monthly totals."""
        return self.merge(
            batch_id,
            monthly_actuals(sales.filter(flows.SALES.conforms())),
            sum_by_key(GRAIN),
        )


class EffectiveBudget(MergedTable):
    """One budget line per month, centre and account, from the most recently approved version."""

    def __init__(self, spark: SparkSession, root: str):
        schema = f"""periode date, centre_cout_id bigint, compte_id bigint,
            version_id bigint, date_validation date, budget_id bigint, montant_budget {AMOUNT_TYPE}"""
        super().__init__(spark, root, schema, partition="year(periode)")

    def deliver(self, batch_id: str, lines: DataFrame, versions: DataFrame) -> bool:
        """Upsert raw budget ``lines``, quarantining invalid ones and those with an unknown or undated version."""
        if self.applied(batch_id):
            return False
        approved = filter_approved_versions(versions)
        reject_reason = F.coalesce(
            flows.BUDGET.reason(),
            F.when(parse_iso_date("periode").isNull(), "periode:impossible"),
            F.expr("IF(date_validation IS NULL, 'version_id:unapproved', NULL)"),
        )
        validated = lines.join(approved, "version_id", "left").select(
            *lines.columns, reject_reason.alias("motif_rejet")
        )
        quarantine_path = f"{self.root}/set_aside/delivery={quote(batch_id, safe='')}"
        validated.filter("motif_rejet IS NOT NULL").write.mode("overwrite").parquet(
            quarantine_path
        )

        changes = budget_in_force(
            select_valid_rows(lines, flows.BUDGET).join(approved, "version_id")
        )
        return self.merge(
            batch_id,
            changes,
            lambda existing, updates: budget_in_force(existing.unionByName(updates)),
        )

    def set_aside(self) -> DataFrame:
        """Return the quarantined lines with their rejection reason and batch id (``delivery``)."""
        schema = f"{flows.BUDGET.contract.schema}, motif_rejet string, delivery string"
        return read_parquet_or_empty(self.spark, f"{self.root}/set_aside", schema)


class CurrentForecast(MergedTable):
    """One forecast line per month, centre and account. A late-arriving older revision only inserts missing keys."""

    def __init__(self, spark: SparkSession, root: str):
        schema = f"""periode_cible date, centre_cout_id bigint, compte_id bigint,
            date_revision date, forecast_id bigint, montant_forecast {AMOUNT_TYPE}"""
        super().__init__(spark, root, schema, partition="year(periode_cible)")

    def deliver(self, batch_id: str, lines: DataFrame) -> bool:
        """Upsert raw forecast ``lines``, skipping invalid ones."""
        changes = current_forecast(select_valid_rows(lines, flows.FORECAST))
        return self.merge(
            batch_id,
            changes,
            lambda existing, updates: current_forecast(existing.unionByName(updates)),
        )
