"""Tests for every report with an exact result, against its DuckDB reference query or the brute-force matcher."""

import re
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from closebook.reports import available_reports
from closebook.statements import SqlStatements

REPORTS = available_reports()
BRUTE_FORCE_REPORTS = ("normalize_names", "name_similarity", "match_by_name")
# Reports whose reference query has a different name, with the columns that the query cannot reproduce.
PARTIAL_REPORT_REFERENCES = {
    "ingest_to_bronze": ("ingested_counts", ["sample_reason"]),
    "storage_report": ("stored_row_counts", ["size_mib"]),
    "data_test_failures": ("failing_test_rows", ["record"]),
    "status_summary": ("test_status_summary", []),
}
REPORT_REFERENCES = {
    name: (name, [])
    for name in REPORTS
    if name in SqlStatements() or name in BRUTE_FORCE_REPORTS
} | PARTIAL_REPORT_REFERENCES
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.fixture(scope="module")
def started(spark, request):
    """Submit all selected reports concurrently on a dataset's first test, since small jobs leave most cores idle."""
    selected = {
        item.callspec.params.get("report")
        for item in request.session.items
        if hasattr(item, "callspec")
    }
    pool = ThreadPoolExecutor(4)
    yield cache(
        lambda folder: {
            name: pool.submit(REPORTS[name], spark, folder)
            for name in REPORT_REFERENCES
            if name in selected
        }
    )
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("report", REPORT_REFERENCES)
def test_report_returns_the_expected_rows(started, dataset, report, capsys):
    reference_name, excluded_columns = REPORT_REFERENCES[report]
    result_df = started(dataset.folder)[report].result()
    dataset.assert_agrees(result_df.drop(*excluded_columns), reference_name)
    result_df.explain()
    assert not UNSCALABLE_OPERATOR_PATTERN.search(capsys.readouterr().out)


def test_scans_push_down_contract_filters_and_prune_columns(spark, sample, capsys):
    REPORTS["variance_by_nature"](spark, sample.folder).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThan(montant_reel,0.00)" in plan
    assert "ReadSchema: struct<compte_id:bigint,nature:string>" in plan
