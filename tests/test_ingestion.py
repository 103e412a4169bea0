"""Tests for bronze runs, raw landing, and flows read from exports and databases. All records are synthetic."""

import json
from collections import Counter
from pathlib import Path

import pytest

from closebook.files import HadoopFileSystem
from closebook.plans.ingestion.bronze import ingest_flow, ingest_flows, land, load_raw
from closebook.plans.ingestion.checks import reject_reasons
from closebook.plans.ingestion.staging import stage_raw, cast_event_fields
from closebook.plans.migration.lines import migrate
from closebook.sources import flows
from closebook.sources.lake import Lake
from closebook.sources.tables import SCHEMAS, Sources
from tests.support.awkward import event, make_sale
from tests.support.datasets import assert_same_rows
from tests.support.faults import stopped_at

MONDAY = "20260907T020000Z"
TUESDAY = "20260908T020000Z"
WEDNESDAY = "20260909T020000Z"
SALT = "made-up salt"


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


def ingest_sales(lake, run_ts, *sales):
    return ingest_flow(
        lake.spark.createDataFrame(sales, SCHEMAS["crm_vente"]),
        flows.SALES,
        lake.bronze,
        SALT,
        run_ts,
    )


def header(flow, separator=","):
    return separator.join(field.name for field in flow.contract.fields)


def read_bronze_records(lake, flow, side) -> list[dict]:
    part_files = Path(lake.bronze.root, flow.name).glob(f"*/side={side}/part-*")
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_bytes().splitlines()
    ]


def test_each_row_is_written_once_as_jsonl_with_pseudonymized_names(
    spark, awkward, lake
):
    summary = {
        row.flow: row
        for row in ingest_flows(
            Sources(spark, awkward.folder), lake.bronze, SALT, MONDAY
        ).collect()
    }
    reasons = Counter()
    for flow in flows.FLOWS:
        accepted, rejected = read_bronze_records(
            lake, flow, "accepted"
        ), read_bronze_records(lake, flow, "rejected")
        assert (len(accepted), len(rejected)) == summary[flow.name][1:3]
        assert [(len(accepted) + len(rejected),)] == awkward.rows(
            f"SELECT count(*) FROM {flow.table}"
        )
        reasons.update((flow.name, record["_motif_rejet"]) for record in rejected)
        assert (flow.name, summary[flow.name].sample_reason) in reasons
        assert all(
            (record.get("responsable") or "Salarie_").startswith("Salarie_")
            for record in accepted + rejected
        )
    reject_rates = [
        (*key, count, count / sum(summary[key[0]][1:3]))
        for key, count in reasons.items()
    ]
    assert_same_rows(reject_reasons(spark, awkward.folder), reject_rates)


def test_skips_empty_partitions_and_preserves_earlier_runs(lake):
    ingest_sales(lake, MONDAY, make_sale(1))
    ingest_sales(lake, TUESDAY, make_sale(0))
    partitions = Path(lake.bronze.root, flows.SALES.name).glob("*/side=*")
    assert sorted(partition.parts[-2:] for partition in partitions) == [
        (f"run_ts={MONDAY}", "side=accepted"),
        (f"run_ts={TUESDAY}", "side=rejected"),
    ]


def test_interrupted_run_is_uncommitted_and_rerun_is_idempotent(lake):
    with stopped_at(HadoopFileSystem, "write_json"):
        ingest_sales(lake, MONDAY, make_sale(1), make_sale(2))
    assert lake.bronze.latest_run(flows.SALES) is None
    for _ in range(2):
        assert ingest_sales(lake, MONDAY, make_sale(1), make_sale(2)).accepted == 2
    assert len(read_bronze_records(lake, flows.SALES, "accepted")) == 2


def test_latest_non_empty_run_overwrites_raw_table(lake):
    ingest_sales(lake, MONDAY, make_sale(1))
    load_raw(lake)
    ingest_sales(lake, TUESDAY, make_sale(2), make_sale(3))
    ingest_sales(lake, WEDNESDAY, make_sale(0))
    Path(
        lake.bronze.root, flows.SALES.name, f"run_ts={TUESDAY}/side=accepted/part-blank"
    ).write_text("\n \t\n")
    assert list(load_raw(lake)) == [flows.SALES]
    raw = lake.raw.read("crm_fact_ventes_reel")
    assert raw.selectExpr(
        "count(DISTINCT id)", "max(run_ts)", "count(loaded_at)"
    ).first() == (2, TUESDAY, 2)
    assert_same_rows(
        stage_raw(raw, flows.SALES), [(*make_sale(2), "CRM"), (*make_sale(3), "CRM")]
    )


def test_empty_run_creates_raw_table_but_never_overwrites_it(lake):
    ingest_sales(lake, MONDAY, make_sale(0))
    assert load_raw(lake)[flows.SALES].isEmpty()
    land(lake, flows.SALES, lake.spark.range(4).selectExpr("'{}' AS data"), MONDAY)
    assert load_raw(lake) == {}
    assert lake.raw.read(flows.SALES.raw_table).count() == 4


def test_ids_in_scientific_notation_cast_exactly_or_to_null(spark):
    ids = {
        "9.223372036854775808e18": None,
        "9007199254740993e0": 2**53 + 1,
        "1.2E1": 12,
        "1e300": None,
        "12.0": 12,
    }
    ids |= {
        "9.223372036854775807e18 ": 2**63 - 1,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    }
    event_with_id_in_message = event(message='"client_id": 5,')
    rows = [
        (text, event_with_id_in_message[:-1] + r', "client\u005Fid" : ' + text + "}")
        for text in ids
    ]
    typed = cast_event_fields(
        spark.createDataFrame(rows, "written string, doc string").filter(
            flows.EVENTS.conforms()
        )
    )
    assert dict(typed.select("written", "client_id").collect()) == ids


def test_rejects_path_traversal_in_run_timestamp(lake):
    with pytest.raises(ValueError, match="run stamp"):
        ingest_sales(lake, "../elsewhere", make_sale(1))


def test_migration_requires_bronze_run(lake):
    with pytest.raises(FileNotFoundError, match="no bronze run"):
        migrate(lake)
