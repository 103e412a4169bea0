"""Tests for looking up per-row notes by row address at scan time."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from closebook.llm.row_notes import AddressableRows, RowNotes
from tests.llm.support import to_multiset


def test_notes_match_rows_across_file_splits(spark, tmp_path, session_settings):
    spark.range(150_000, numPartitions=2).write.option(
        "parquet.block.size", 50_000
    ).parquet(f"{tmp_path}/rows")
    addressable = AddressableRows(
        spark.read.parquet(f"{tmp_path}/rows")
        .filter("id >= 1000")
        .withColumn("_metadata", F.lit(1))
    )
    notes_df = addressable.rows.select(
        addressable.place.alias("place"),
        F.expr("explode(array_repeat(id, int(id % 3))) AS note"),
    )
    has_expected_notes = addressable.over_notes(
        lambda row_id, notes: notes == [(row_id,)] * (row_id % 3),
        F.col("id"),
        notes_df,
        "boolean",
    )
    session_settings({"spark.sql.files.maxPartitionBytes": "200k"})
    assert addressable.rows.filter(has_expected_notes).count() == 149_000


def test_assigns_unique_addresses_when_input_is_not_a_plain_parquet_scan(
    spark, tmp_path
):
    spark.range(3).write.parquet(f"{tmp_path}/parquet")
    spark.range(3).selectExpr("id", "explode(array(0, 1)) AS twin").write.json(
        f"{tmp_path}/json"
    )
    exploded_df = spark.read.parquet(f"{tmp_path}/parquet").selectExpr(
        "id", "explode(array(0, 1)) AS twin"
    )
    for addressable in map(
        AddressableRows, [exploded_df, spark.read.json(f"{tmp_path}/json")]
    ):
        excluded_df = addressable.rows.filter("twin = 1").select(
            addressable.place.alias("place")
        )
        assert to_multiset(
            addressable.unplaced(addressable.without(excluded_df))
        ) == to_multiset([(0, 0), (1, 0), (2, 0)])
    duplicate_scan = AddressableRows(spark.read.parquet(*[f"{tmp_path}/parquet"] * 2))
    assert duplicate_scan.rows.select(duplicate_scan.place).distinct().count() == 6


def test_read_raises_when_notes_directory_is_missing(tmp_path):
    with pytest.raises(FileNotFoundError, match="shared folder"):
        RowNotes((tmp_path / "elsewhere").as_uri(), 4).read(
            pa.array([{"file": 1, "row": 0}])
        )
