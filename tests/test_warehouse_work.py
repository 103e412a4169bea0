"""Tests for the warehouse build's scan counts and output sizes. All data is synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import duckdb

from closebook.plans.ingestion.bronze import land
from closebook.plans.warehouse import build
from closebook.plans.warehouse.suites import build_and_check
from closebook.scratch import materialize
from closebook.sources.flows import SALES
from closebook.sources.lake import Lake
from closebook.sources.tables import TEST_SALT, Sources
from tests.support.datasets import assert_same_rows
from tests.support.scans import counted_scans


def get_table_size_bytes(df):
    return sum(
        Path(urlparse(file_uri).path).stat().st_size for file_uri in df.inputFiles()
    )


def generate_large_sales_df(spark):
    id_cols = ("centre_cout_id", "compte_id", "produit_id", "client_id")
    return spark.range(30_000, numPartitions=1).selectExpr(
        "IF(id = 0, 9223372036854775807, id) AS vente_id",
        "DATE '2026-01-01' + int(id / 1000) AS date_vente",
        *(
            f"bigint(1 + pmod(hash(id, '{col_name}'), 50000)) AS {col_name}"
            for col_name in id_cols
        ),
        "CAST(pmod(hash(id), 999999) / 100 AS decimal(18,2)) AS montant_reel",
        "1 AS quantite",
    )


def test_build_reuses_parsed_views_without_rescanning_raw_data(spark, awkward):
    lake = Lake.temporary(spark)
    landed_views = build.load_without_bronze(
        Sources(spark, awkward.folder), lake, TEST_SALT, build.SHARED_VIEWS
    )
    with counted_scans(spark) as count_scans:
        build_and_check(lake, landed=landed_views)
    assert count_scans("/raw/") == 0 < count_scans("/marts/")
    awkward.assert_agrees(
        build.compute_control_totals(lake.marts.read_all()), "warehouse_build"
    )


def test_parsed_sales_are_compressed_losslessly(spark, monkeypatch):
    monkeypatch.setattr(build, "LANDED_FLOWS", (SALES,))
    lake = Lake.temporary(spark)
    sales_df = generate_large_sales_df(spark)
    land(
        lake, SALES, sales_df.select(SALES.payload().alias("data")), "20260901T020000Z"
    )
    parsed_df = build.materialize_landed_views(lake, [SALES.table])[SALES.table]
    assert_same_rows(parsed_df.drop("source"), sales_df.collect())
    assert get_table_size_bytes(parsed_df) < 0.7 * get_table_size_bytes(
        materialize(parsed_df)
    )


def test_sales_fact_is_smaller_than_default_write_and_readable_by_duckdb(spark):
    marts = Lake.temporary(spark).marts
    sales_df = generate_large_sales_df(spark).selectExpr(
        "string(vente_id) AS id_ligne", "*"
    )
    fact_df = build.write_mart(marts, "fct_ventes_reel", sales_df)
    file_paths = [urlparse(file_uri).path for file_uri in fact_df.inputFiles()]
    assert_same_rows(sales_df, fact_df.collect())
    assert_same_rows(
        sales_df, duckdb.read_parquet(file_paths, hive_partitioning=False).fetchall()
    )
    assert get_table_size_bytes(fact_df) < 0.7 * get_table_size_bytes(
        marts.replace("copy", sales_df, "date_vente")
    )


def test_variance_and_allocation_share_single_sales_fact_scan(spark, awkward):
    lake = Lake.temporary(spark)
    staged_sources = build.stage_sources(
        Sources(spark, awkward.folder), lake, TEST_SALT
    )
    with counted_scans(spark) as count_scans:
        marts = build.build_marts(*staged_sources, lake.marts)
    assert count_scans("marts/fct_ventes_reel/") == 1
    awkward.assert_agrees(build.compute_control_totals(marts), "warehouse_build")
