"""Tests for the job-scoped temporary lake. The sales data is synthetic."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from closebook.plans.ingestion.bronze import land
from closebook.sources.flows import SALES, to_json_record
from closebook.sources.lake import Lake
from tests.support.datasets import assert_same_rows

RUN_TS = "20260901T020000Z"


def test_temporary_lake_compresses_records_losslessly_to_under_half_size(spark):
    sales = spark.range(5000, numPartitions=2).selectExpr(
        "id AS vente_id", "id % 97 AS client_id", "1 AS quantite"
    )
    bronze = Lake.temporary(spark).bronze
    bronze.write_run(
        SALES, RUN_TS, sales, to_json_record(*sales.columns), F.lit(None).cast("string")
    )
    json_lines = sales.select(to_json_record("*")).collect()
    stored_df = bronze.records(SALES, RUN_TS)
    assert_same_rows(stored_df, json_lines)
    stored_bytes = sum(
        Path(urlparse(file).path).stat().st_size for file in stored_df.inputFiles()
    )
    assert stored_bytes < sum(len(line) for (line,) in json_lines) / 2


def test_raw_table_preserves_payloads_and_compresses_better_than_mart_table(spark):
    sales = spark.range(50_000, numPartitions=1).selectExpr(
        "id AS vente_id", "pmod(hash(id), 9973) AS client_id"
    )
    lake = Lake.temporary(spark)
    payloads = sales.select(to_json_record("*").alias("data"))
    raw = land(lake, SALES, payloads, RUN_TS)
    assert sorted(raw.select("data").collect()) == sorted(payloads.collect())
    tables = raw, lake.marts.replace("copy", raw)
    sizes = [
        sum(Path(urlparse(file).path).stat().st_size for file in table.inputFiles())
        for table in tables
    ]
    assert sizes[0] < 0.6 * sizes[1]
