"""Ingest source data into bronze and load bronze runs into the raw landing tables."""

import logging
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from closebook.operators.skew import repartition_if_small
from closebook.session import run_in_parallel
from closebook.sources.bronze import BronzeStore, Run, new_run_timestamp
from closebook.sources.flows import FLOWS, Flow
from closebook.sources.lake import Lake
from closebook.sources.store import create_literal_df
from closebook.sources.tables import TEST_SALT, Sources

log = logging.getLogger(__name__)


def ingest_flow(
    rows: DataFrame, flow: Flow, bronze: BronzeStore, salt: str, run_ts: str
) -> Run:
    """Validate and store one flow. Names are hashed first, so rejected rows never contain plaintext names."""
    return bronze.write_run(
        flow,
        run_ts,
        flow.pseudonymize(repartition_if_small(rows), salt),
        flow.payload(),
        flow.reason(),
    )


def ingest_flows(
    sources: Sources, bronze: BronzeStore, salt: str, run_ts: str
) -> DataFrame:
    """Ingest all ten flows under one run timestamp and return per-flow and total counts.

    Rerunning with the same timestamp only reprocesses the flows that did not complete.
    """
    runs = run_in_parallel(
        sources.spark,
        (
            partial(ingest_flow, sources.table(flow.table), flow, bronze, salt, run_ts)
            for flow in FLOWS
        ),
    )
    totals = Run(
        "total",
        run_ts,
        sum(run.accepted for run in runs),
        sum(run.rejected for run in runs),
        min((run.sample_reason for run in runs if run.rejected), default=None),
    )
    schema = "flow string, accepted bigint, rejected bigint, sample_reason string"
    return create_literal_df(sources.spark, map(asdict, [*runs, totals]), schema)


def ingest_to_bronze(
    spark: SparkSession, data_dir: str, salt: str = TEST_SALT
) -> DataFrame:
    """Validate the ten source flows, store accepted rows as a bronze run and quarantine rejected rows."""
    return ingest_flows(
        Sources(spark, data_dir),
        Lake.temporary(spark).bronze,
        salt,
        new_run_timestamp(),
    )


def land(lake: Lake, flow: Flow, payloads: DataFrame, run_ts: str) -> DataFrame:
    """Overwrite the flow's raw table with the ``data`` column of ``payloads``, adding a unique id and load time."""
    raw_df = payloads.selectExpr(
        "monotonically_increasing_id() AS id",
        "current_timestamp() AS loaded_at",
        f"'{run_ts}' AS run_ts",
        "data",
    )
    return lake.raw.replace(flow.raw_table, raw_df)


def load_raw(lake: Lake, flows: Sequence[Flow] = FLOWS) -> dict[Flow, DataFrame]:
    """Overwrite each flow's raw table with its latest non-empty bronze run.

    Flows without such a run are logged and skipped. If all of a flow's runs are empty, an empty table
    is created only when none exists, so a failed export never erases previously loaded data.
    """

    def load_flow(flow: Flow) -> DataFrame | None:
        run = lake.bronze.latest_run(flow)
        if run is None or not run.accepted:
            log.warning("%s has no bronze run with records and is skipped", flow.name)
            if run is None or lake.raw.exists(flow.raw_table):
                return None
        log.info("%s: loading run %s", flow.name, run.run_ts)
        return land(lake, flow, lake.bronze.records(flow, run.run_ts), run.run_ts)

    tables = run_in_parallel(lake.spark, (partial(load_flow, flow) for flow in flows))
    return {flow: table for flow, table in zip(flows, tables) if table is not None}
