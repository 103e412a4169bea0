"""Staging layer: parse JSON payloads with an explicit schema, then cast and rename their columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.dates import parse_timestamp_ntz
from closebook.functions.json_text import extract_raw_value
from closebook.functions.money import AMOUNT_TYPE
from closebook.functions.text import strip
from closebook.operators.skew import repartition_if_small
from closebook.sources import flows
from closebook.sources.flows import Flow
from closebook.sources.tables import Sources, cast_to_warehouse_types

# Parse ids as variants so that 12.0 casts to 12 and a 64-bit overflow nulls only that field.
_EVENT_SCHEMA = """
    timestamp string, event_type string, niveau string, client_id variant, session_id string, produit_id variant,
    user_agent string, message string"""


def payload_schema(flow: Flow, json_keys: Mapping[str, str]) -> str:
    """Build the DDL schema for a tabular flow's JSON. ``json_keys`` maps renamed columns to their JSON keys."""
    return ", ".join(
        f"`{json_keys.get(field.name, field.name)}` {AMOUNT_TYPE if field.json_type == 'number' else field.data_type}"
        for field in flow.contract.fields
    )


def parse_payloads(
    payloads: DataFrame, flow: Flow, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse the accepted payloads in ``data`` into the flow's source columns, preceded by ``passthrough_columns``."""
    if flow.document:
        return payloads.selectExpr(*passthrough_columns, f"data AS {flow.document}")
    record = F.from_json("data", payload_schema(flow, flow.payload_keys)).alias(
        "record"
    )
    field_names = [field.name for field in flow.contract.fields]
    return (
        payloads.select(*passthrough_columns, record)
        .select(*passthrough_columns, "record.*")
        .toDF(*passthrough_columns, *field_names)
    )


def stage_accepted(accepted_df: DataFrame, flow: Flow) -> DataFrame:
    """Convert a flow's accepted rows to the staging schema."""
    if flow is flows.EVENTS:
        return cast_event_fields(accepted_df).drop("doc")
    staged_df = cast_to_warehouse_types(accepted_df, flow)
    return (
        staged_df.withColumn("source", F.lit("CRM"))
        if flow is flows.SALES
        else staged_df
    )


def stage_raw(raw_df: DataFrame, flow: Flow) -> DataFrame:
    """Build the staging view of a raw table using only its payloads."""
    return stage_accepted(parse_payloads(raw_df, flow), flow)


def decode_events(accepted_df: DataFrame) -> DataFrame:
    """Add the parsed fields of each accepted ``doc``. Ids keep full precision, or are null on 64-bit overflow."""

    def parse_id(name: str) -> Column:
        variant_id = F.col(f"event.{name}")
        # Scientific notation is parsed as a double, so reparse large ids from the raw text to avoid precision loss.
        exact_id = (
            strip(extract_raw_value("doc", name))
            .try_cast("decimal(38,18)")
            .try_cast("bigint")
        )
        return (
            F.when(variant_id.try_cast("double") >= 2**53, exact_id)
            .otherwise(variant_id.try_cast("bigint"))
            .alias(name)
        )

    return accepted_df.withColumn("event", F.from_json("doc", _EVENT_SCHEMA)).select(
        *accepted_df.columns,
        F.col("event.timestamp").alias("timestamp_text"),
        "event.event_type",
        "event.niveau",
        parse_id("client_id"),
        "event.session_id",
        "event.user_agent",
        parse_id("produit_id"),
        "event.message",
    )


def cast_event_fields(accepted_df: DataFrame) -> DataFrame:
    """Add the staging columns for each accepted ``doc``. Unparseable timestamps become null and the row is kept."""
    events = (
        decode_events(accepted_df)
        .drop("user_agent", "message")
        .withColumnRenamed("timestamp_text", "event_ts")
    )
    return events.withColumn("event_ts", parse_timestamp_ntz("event_ts"))


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the accepted event documents into a typed table, dropping user agents and messages."""
    events = repartition_if_small(Sources(spark, data_dir).table("app_log"))
    return stage_accepted(events.filter(flows.EVENTS.conforms()), flows.EVENTS)


def stage_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and union the accepted budget and forecast lines into one planning table. Invalid dates become null."""
    sources = Sources(spark, data_dir)
    budget = stage_accepted(sources.accepted(flows.BUDGET), flows.BUDGET).selectExpr(
        "'budget' AS scenario",
        "budget_id AS plan_id",
        "periode",
        "CAST(NULL AS date) AS date_revision",
        "centre_cout_id",
        "compte_id",
        "version_id",
        "montant_budget AS montant",
    )
    forecast = stage_accepted(
        sources.accepted(flows.FORECAST), flows.FORECAST
    ).withColumnsRenamed(
        {
            "forecast_id": "plan_id",
            "periode_cible": "periode",
            "montant_forecast": "montant",
        }
    )
    return budget.unionByName(
        forecast.withColumn("scenario", F.lit("forecast")), allowMissingColumns=True
    )
