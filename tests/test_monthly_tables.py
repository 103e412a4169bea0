"""Tests for overwriting monthly partitions and for the publishing built on it."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from closebook import files
from closebook.files import HadoopFileSystem
from closebook.plans.controlling.variance import budget_variance
from closebook.plans.governance.publishing import republish
from closebook.scratch import materialize
from closebook.sources.store import MONTH_PARTITION, TableStore, create_literal_df
from tests.support.datasets import assert_same_rows
from tests.support.faults import stopped_at

OLD_ROWS = [(1, 1, 1), (2, 1, 2), (2, 3, 4), (3, 1, None), (4, 5, 5), (4, 5, 5)]
NEW_ROWS = [(2, 3, 4), (2, 1, 2), (3, None, 1), (4, 6, 6), (4, 6, 6), (5, 1, 1)]


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def months_to_dates(rows):
    return [(month and date(2026, month, 15), *values) for month, *values in rows]


def replace(store, rows, schema="day date, a int, b int"):
    df = create_literal_df(
        store.spark,
        (dict(zip(("day", "a", "b"), row)) for row in months_to_dates(rows)),
        schema,
    )
    return [
        action for _, action in sorted(store.replace_months("facts", df, "day").items())
    ]


def get_data_file_mtimes(store):
    """Return the modification time of every data file in the store, including unreferenced files."""
    return {path: path.stat().st_mtime_ns for path in Path(store.root).rglob("part-*")}


def get_partition_months(paths):
    return sorted({int(path.parent.name[-2:]) for path in paths})


def test_writes_only_changed_partitions_and_deletes_expired_rows(store):
    assert replace(store, OLD_ROWS) == ["added"] * 4
    before = get_data_file_mtimes(store)
    assert replace(store, NEW_ROWS) == [
        "expired",
        "kept",
        "replaced",
        "replaced",
        "added",
    ]
    after = get_data_file_mtimes(store)
    assert get_partition_months(dict(before.items() & after.items())) == [
        2
    ] and get_partition_months(after.keys() - before) == [3, 4, 5]
    assert_same_rows(store.read("facts"), months_to_dates(NEW_ROWS))
    assert_same_rows(
        store.spark.read.parquet(*map(str, after)), months_to_dates(NEW_ROWS)
    )
    assert_same_rows(
        store.read("facts", F.col(MONTH_PARTITION) == "2026-05"),
        months_to_dates(NEW_ROWS[-1:]),
    )
    assert (
        replace(store, NEW_ROWS) == ["kept"] * 4
        and get_data_file_mtimes(store) == after
    )


def test_stale_folders_from_previous_run_are_reused_or_listed_as_unused(
    store, monkeypatch
):
    replace(store, OLD_ROWS)
    monkeypatch.setattr(files, "_MADE_IN_THIS_RUN", set())
    assert replace(store, [*OLD_ROWS[3:], NEW_ROWS[-1]]) == [
        "expired",
        "expired",
        "kept",
        "kept",
        "added",
    ]
    assert_same_rows(
        store.read("facts"), months_to_dates([*OLD_ROWS[3:], NEW_ROWS[-1]])
    )
    [unused_folder] = store.unused_folders("facts")
    assert get_partition_months(get_data_file_mtimes(store)) == [
        2,
        3,
        4,
        5,
    ] and get_partition_months(Path(unused_folder).rglob("part-*")) == [2]


def test_interrupted_write_does_not_lose_or_duplicate_rows(store):
    with stopped_at(HadoopFileSystem, "write_json"):
        replace(store, NEW_ROWS)
    assert not store.exists("facts")
    replace(store, OLD_ROWS)
    with stopped_at(TableStore, "_fill_slots", after=True):
        replace(store, NEW_ROWS)
    assert_same_rows(store.read("facts"), months_to_dates(OLD_ROWS[1:]))
    with stopped_at(HadoopFileSystem, "remove_if_own"):
        replace(store, NEW_ROWS)
    assert_same_rows(store.read("facts"), months_to_dates(NEW_ROWS))
    assert (
        replace(store, NEW_ROWS) == ["kept"] * 4 and store.unused_folders("facts") == []
    )


def test_schema_change_rewrites_all_partitions_and_null_dates_are_rejected(store):
    replace(store, OLD_ROWS)
    assert replace(store, OLD_ROWS, "day date, a int, b bigint") == ["replaced"] * 4
    with pytest.raises(ValueError, match="no month"):
        replace(store, [(None, 1, 1)])
    assert (
        replace(store, []) == ["expired"] * 4
        and store.read("facts").isEmpty()
        and not get_data_file_mtimes(store)
    )


def test_republish_reports_action_and_totals_for_every_month(spark, awkward, store):
    variance_df = materialize(budget_variance(spark, awkward.folder))
    first_run = {
        row.mois: row
        for row in republish(store, variance_df, date(2026, 8, 21)).collect()
    }
    assert {
        (row.action, row.rows_before, row.ecart_before) for row in first_run.values()
    } == {("added", 0, None)}
    expected = [
        (
            (month, "kept", count, count, total, total)
            if month >= "2025-06"
            else (month, "expired", count, 0, total, None)
        )
        for month, _, _, count, _, total in first_run.values()
    ]
    assert_same_rows(republish(store, variance_df, date(2027, 6, 15)), expected)
