"""Data contract validation reports for source system owners."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators import documents
from closebook.operators.reshape import union_all
from closebook.operators.skew import repartition_if_small
from closebook.scratch import materialize
from closebook.sources import flows
from closebook.sources.tables import Sources

MASTER_FLOWS = (
    flows.CUSTOMERS,
    flows.PRODUCTS,
    flows.CENTRES,
    flows.ACCOUNTS,
    flows.VERSIONS,
)

# About 2% of legacy lines have a placeholder date, so a lower reject rate is as suspicious as a higher one.
LEGACY_REJECT_RATE_CONDITION = "100 * rejected > total AND 100 * rejected < 3 * total"
REJECT_GATES = {
    flows.CUSTOMERS: "rejected = 0",
    flows.LEGACY_LINES: LEGACY_REJECT_RATE_CONDITION,
}


def event_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all contract violations for each raw event document."""
    events = repartition_if_small(Sources(spark, data_dir).table("app_log"))
    return events.select(
        "event_id", F.inline(documents.violations("doc", flows.EVENTS.contract))
    )


def master_data_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List contract violations in the five master tables by row id and column, to be fixed at the source."""
    sources = Sources(spark, data_dir)
    violation_dfs = (
        sources.table(flow.table)
        .select(
            F.lit(flow.table),
            flow.contract.fields[0].name,
            F.inline(flow.contract.violations()),
        )
        .toDF("table_name", "row_id", "column_name", "rule")
        for flow in MASTER_FLOWS
    )
    return union_all(violation_dfs)


def reject_rate_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the customer flow has no rejects and the legacy reject rate is between 1% and 3%."""
    sources = Sources(spark, data_dir)
    gate_results = (
        sources.table(flow.table)
        .agg(
            F.count("*").alias("total"), F.count_if(~flow.conforms()).alias("rejected")
        )
        .selectExpr(
            f"'{flow.name}' AS flow",
            "*",
            "try_divide(rejected, total) AS reject_rate",
            f"{pass_condition} AS passed",
        )
        for flow, pass_condition in REJECT_GATES.items()
    )
    return union_all(gate_results)


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows by flow and reason, with their share of the flow's rows, to help prioritize fixes."""
    sources = Sources(spark, data_dir)
    validation_results = union_all(
        sources.table(flow.table).select(
            F.lit(flow.name).alias("flow"), flow.reason().alias("motif_rejet")
        )
        for flow in flows.FLOWS
    )
    reason_counts = materialize(
        validation_results.groupBy("flow", "motif_rejet").agg(
            F.expr("count(*) AS row_count")
        )
    )
    # Safe to broadcast: one row per flow, so ten rows at most.
    flow_counts = reason_counts.groupBy("flow").agg(
        F.expr("sum(row_count) AS flow_rows")
    )
    reject_counts = reason_counts.filter("motif_rejet IS NOT NULL").join(
        F.broadcast(flow_counts), "flow"
    )
    return reject_counts.selectExpr(
        "flow", "motif_rejet", "row_count", "row_count / flow_rows AS flow_share"
    )
