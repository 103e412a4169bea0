"""Tests for streaming jobs, including restarts between batches and mid-batch. All data is synthetic."""

import math
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from closebook.sources import flows
from closebook.sources.merged import MergedTable
from closebook.sources.tables import SCHEMAS, select_valid_rows
from closebook.streaming.events import EventIngest, HourlyEventCounts
from closebook.streaming.job import ROCKSDB_STATE_STORE_CONF, read_parquet_stream
from closebook.streaming.legacy import LegacyCleaningJob
from closebook.streaming.sales import MonthlyDrift, OpenAlerts
from tests.support.awkward import make_budget_line, event, make_legacy_line, make_sale
from tests.support.datasets import assert_same_rows
from tests.support.faults import stopped_at


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to the input directory and runs the job on all available data."""

    def append_and_process(job, table_name, *rows):
        input_dir = str(tmp_path / "inbox")
        spark.createDataFrame(rows, SCHEMAS[table_name]).write.mode("append").parquet(
            input_dir
        )
        job.catch_up(read_parquet_stream(spark, input_dir, table_name))

    return append_and_process


def test_events_are_routed_once_across_restarts(spark, root, deliver):
    deliver(EventIngest(spark, root), "app_log", (1, event()), (2, "{"))
    deliver(EventIngest(spark, root), "app_log", (3, event()))
    expected = [
        (1, "bronze", None, event()),
        (2, "rejects", "$:type", "{"),
        (3, "bronze", None, event()),
    ]
    assert_same_rows(EventIngest(spark, root).read(), expected)
    assert all(
        spark.conf.get(conf_key, None) is None for conf_key in ROCKSDB_STATE_STORE_CONF
    )


def test_duplicate_and_late_events_are_counted_once_after_batch_replay(
    spark, root, deliver
):
    job = HourlyEventCounts(spark, root)
    error_event = event(niveau="error")
    with stopped_at(MergedTable, "merge", after=True):
        deliver(
            job, "app_log", (1, event()), (2, event()), (3, event(timestamp="hier"))
        )
    deliver(
        job,
        "app_log",
        (4, event()),
        (5, error_event),
        (6, event(timestamp="2019-01-01T23:59:59.9")),
    )
    assert_same_rows(
        job.read(),
        [
            (datetime(2025, 3, 30, 2), "login", 2, 1),
            (datetime(2019, 1, 1, 23), "login", 1, 0),
        ],
    )


@pytest.mark.parametrize("after_the_merge", [False, True])
def test_legacy_lines_are_written_and_aggregated_once_after_failure(
    spark, root, deliver, after_the_merge
):
    job = LegacyCleaningJob(spark, root)
    with stopped_at(MergedTable, "merge", after=after_the_merge):
        deliver(
            job,
            "erp_ligne",
            make_legacy_line(cdcc="02"),
            make_legacy_line(dtpce="00/00/0000"),
        )
    deliver(job, "erp_ligne", *[make_legacy_line()] * 48)
    assert_same_rows(job.read(), [("0001", 49, 1, 1, 4900, 0.02, True)])
    assert job.lines("cleaned").count() == 49
    assert [row.motif_rejet for row in job.lines("rejects").collect()] == [
        "dtpce:pattern"
    ]


def test_alerts_use_configured_state_partition_count_and_prune_budget_partitions(
    spark, root, deliver, session_settings
):
    session_settings({"spark.sql.shuffle.partitions": "3"})
    budget_lines = [make_budget_line(1, amount="50"), make_budget_line(2, "2031-08-01")]
    job = OpenAlerts(
        spark,
        root,
        select_valid_rows(
            spark.createDataFrame(budget_lines, SCHEMAS["fin_budget"]), flows.BUDGET
        ),
    )
    [other_month_file] = Path(spark.conf.get("spark.checkpoint.dir")).glob(
        "*/alerts-*/budget/*/mois=2031-08/part-*"
    )
    other_month_file.write_text("made-up damage")
    deliver(job, "crm_vente", make_sale(1))
    assert [alert.ecart_pct for alert in job.read().collect()] == [100]
    assert len(list(Path(root).glob("checkpoint/state/0/[0-9]*"))) == 3


def test_alerts_are_raised_updated_and_cleared(spark, root, deliver):
    budget_lines = [
        make_budget_line(1, amount="999"),
        make_budget_line(2, amount="200"),
        make_budget_line(3, "2025-08-01", amount="50"),
    ]
    job = OpenAlerts(
        spark,
        root,
        select_valid_rows(
            spark.createDataFrame(budget_lines, SCHEMAS["fin_budget"]), flows.BUDGET
        ),
    )

    def get_open_alerts():
        return {row.periode.month: row.ecart_pct for row in job.read().collect()}

    deliver(
        job,
        "crm_vente",
        make_sale(1),
        make_sale(2, "2025-08-01"),
        make_sale(3, "2025-09-01"),
    )
    assert get_open_alerts() == {7: -50, 8: 100}
    deliver(job, "crm_vente", make_sale(4), make_sale(5, "2025-08-02"))
    assert get_open_alerts() == {8: 300}
    deliver(job, "crm_vente", make_sale(6, amount="40.10"))
    assert get_open_alerts() == {7: Decimal("20.1"), 8: 300}


def test_late_sales_update_monthly_drift(spark, root, deliver):
    baseline_df = spark.createDataFrame([(1,), (2,)], "produit_id bigint")
    job = MonthlyDrift(spark, root, baseline_df, since=date(2025, 7, 1))
    deliver(
        job,
        "crm_vente",
        make_sale(1, product=1),
        make_sale(2, "2025-08-01", product=3),
        make_sale(3, "2025-06-30"),
    )
    assert [row.drifted for row in job.read().collect()] == [True, True]
    deliver(job, "crm_vente", make_sale(4, product=2))
    assert_same_rows(
        job.read(),
        [
            (date(2025, 7, 1), 2, 0, False),
            (date(2025, 8, 1), 1, math.sqrt(math.log(2)), True),
        ],
    )


def test_drift_is_null_with_empty_baseline(spark, root, deliver):
    job = MonthlyDrift(
        spark,
        root,
        spark.createDataFrame([], "produit_id bigint"),
        since=date(2025, 7, 1),
    )
    deliver(job, "crm_vente", make_sale(1))
    assert_same_rows(job.read(), [(date(2025, 7, 1), 1, None, None)])
