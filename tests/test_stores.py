"""Tests for table storage, incremental merges, JSON export and the scratch directory."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from closebook import scratch
from closebook.files import HadoopFileSystem
from closebook.plans.controlling.incremental import (
    EffectiveBudget,
    CurrentForecast,
    MonthlyActuals,
)
from closebook.plans.governance.catalog import CatalogHistory
from closebook.sources.json_document import write_document
from closebook.sources.merged import MergedTable
from closebook.sources.store import MONTH_PARTITION, TableStore
from closebook.sources.tables import SCHEMAS, Sources
from tests.support.awkward import make_sale
from tests.support.datasets import assert_same_rows
from tests.support.faults import stopped_at


@pytest.fixture
def sales(spark):
    return lambda *rows: spark.createDataFrame(rows, SCHEMAS["crm_vente"])


def test_failed_replace_leaves_table_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with stopped_at(HadoopFileSystem, "write_json"):
        store.replace("numbers", spark.range(9))
    assert store.names() == []
    store.replace("numbers", spark.range(3))
    with pytest.raises(Exception, match="made-up fault"):
        store.replace(
            "numbers",
            spark.range(5).selectExpr(
                "IF(id < 4, id, raise_error('made-up fault')) AS id"
            ),
        )
    with stopped_at(HadoopFileSystem, "write_json"):
        store.replace("numbers", spark.range(5))
    assert_same_rows(store.read("numbers"), [(0,), (1,), (2,)])
    assert_same_rows(
        store.replace("numbers", store.read("numbers").filter("id > 0")), [(1,), (2,)]
    )


def test_read_prunes_month_partitions(spark, tmp_path, sales):
    store = TableStore(spark, str(tmp_path))
    rows = [make_sale(1, "2025-01-31"), make_sale(2, "2025-02-01"), make_sale(3, None)]
    assert_same_rows(store.replace("sales", sales(*rows), by_month="date_vente"), rows)
    for part_file in Path(store.path("sales")).glob("mois=2025-01/part-*"):
        part_file.write_text("made-up damage")
    assert_same_rows(
        store.read("sales", F.col(MONTH_PARTITION) == "2025-02"), rows[1:2]
    )


def test_replace_rejects_non_table_directories(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes/minutes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        TableStore(spark, str(tmp_path)).replace("notes", spark.range(1))
    with pytest.raises(ValueError):
        TableStore(spark, str(tmp_path)).replace("..", spark.range(1))
    assert (tmp_path / "notes/minutes.txt").read_text() == "keep"


def test_late_sale_rewrites_only_its_month_partition(spark, tmp_path, sales):
    table = MonthlyActuals(spark, str(tmp_path))
    assert table.deliver(
        "first", sales(make_sale(1, "2025-01-31"), make_sale(2, "2025-02-01"))
    )
    february_files = sorted(tmp_path.glob("table/*2025-02-01/*/part-*"))
    assert table.deliver("late/1", sales(make_sale(3, "2025-01-02"), make_sale(0)))
    assert not table.deliver("late/1", sales(make_sale(3, "2025-01-02"), make_sale(0)))
    assert february_files and february_files == sorted(
        tmp_path.glob("table/*2025-02-01/*/part-*")
    )
    assert_same_rows(
        table.read(),
        [(date(2025, 1, 1), 2, 1, 200, 2), (date(2025, 2, 1), 2, 1, 100, 1)],
    )


@pytest.mark.parametrize(
    "stop", ["before the receipt", "before the commit", "after the commit"]
)
def test_interrupted_merge_applies_once_when_retried_after_another_batch(
    spark, tmp_path, sales, stop
):
    table = MonthlyActuals(spark, str(tmp_path))
    table.deliver("one", sales(make_sale(1)))
    failure_points = {
        "before the receipt": (HadoopFileSystem, "write_json"),
        "before the commit": (MergedTable, "_commit"),
        "after the commit": (MergedTable, "_commit", True),
    }
    with stopped_at(*failure_points[stop]):
        table.deliver("two", sales(make_sale(2)))
    reopened_table = MonthlyActuals(spark, str(tmp_path))
    assert reopened_table.read().first().sale_count == (
        2 if stop == "after the commit" else 1
    )
    reopened_table.deliver("three", sales(make_sale(3)))
    reopened_table.deliver("two", sales(make_sale(2)))
    assert_same_rows(reopened_table.read(), [(date(2025, 7, 1), 2, 1, 300, 3)])


def test_budget_merge_handles_out_of_order_versions_and_rejects_invalid_rows(
    spark, awkward, tmp_path
):
    sources = Sources(spark, awkward.folder)
    table = EffectiveBudget(spark, str(tmp_path))
    for batch_filter in ("version_id = 3", "version_id IS DISTINCT FROM 3"):
        table.deliver(
            batch_filter,
            sources.table("fin_budget").filter(batch_filter),
            sources.table("fin_version"),
        )
    awkward.assert_agrees(table.read(), "budget_in_force")
    reject_counts = dict(table.set_aside().groupBy("motif_rejet").count().collect())
    assert (
        reject_counts["version_id:unapproved"],
        reject_counts["periode:impossible"],
        sum(reject_counts.values()),
    ) == (2, 2, 14)


def test_stale_forecast_revision_does_not_overwrite_newer_one(spark, awkward, tmp_path):
    forecast_df = Sources(spark, awkward.folder).table("fin_forecast")
    table = CurrentForecast(spark, str(tmp_path))
    table.deliver("recent", forecast_df.filter("date_revision >= '2025-04-01'"))
    table.deliver("old", forecast_df.filter("date_revision < '2025-04-01'"))
    awkward.assert_agrees(table.read(), "current_forecast")


def test_catalog_history_appends_only_new_snapshots(spark, awkward, tmp_path):
    catalog_df = Sources(spark, awkward.folder).catalog()
    history = CatalogHistory(spark, str(tmp_path))
    assert [
        row.added
        for row in history.offer(catalog_df.filter("month(snapshot_at) = 3")).collect()
    ] == [True]
    revised_df = catalog_df.selectExpr(
        "* EXCEPT (layer)", "IF(month(snapshot_at) = 3, 'revised', layer) AS layer"
    )
    assert [added for _, added in sorted(history.offer(revised_df).collect())] == [
        False,
        True,
        True,
    ]
    expected = [(row[0], *row[2:7]) for row in awkward.expected("catalog_columns")[1]]
    assert_same_rows(
        history.read().select(
            "snapshot_at", "node_id", "layer", "position", "col_name", "col_type"
        ),
        expected,
    )


def test_write_document_concatenates_partitions_in_order_as_valid_json(spark, tmp_path):
    path = tmp_path / "export.json"
    path.write_text("the previous export")
    df = spark.range(100, numPartitions=7).filter("id >= 30")
    amount = Decimal("12345678901234567.89")
    write_document(
        spark,
        str(path),
        {"é": {"amount": amount, "rows": lambda: df}, "none": lambda: df.limit(0)},
    )
    expected = {
        "é": {"amount": amount, "rows": [{"id": row_id} for row_id in range(30, 100)]},
        "none": [],
    }
    assert json.loads(path.read_text("utf-8"), parse_float=Decimal) == expected


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    file_path = Path(
        scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
    )
    assert file_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "rows"
        )
