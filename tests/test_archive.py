"""Tests for the raw legacy line archive and exports in Windows code pages. All data is synthetic."""

import pytest

from closebook.files import HadoopFileSystem
from closebook.plans.migration import archive as archiving
from closebook.plans.migration.archive import FIELDS, RecordArchive
from closebook.plans.migration.audit import look_up_lines
from closebook.sources.delimited import WINDOWS_CSV_OPTIONS, read_export
from closebook.sources.flows import LEGACY_LINES
from tests.support.datasets import assert_same_rows
from tests.support.faults import stopped_at

HOT_CUSTOMER = "00001"


def line(document, customer, name="Cœur d’Or €"):
    return (
        "0010",
        document,
        customer,
        name,
        " CC1",
        "",
        "31/02/2024",
        "007",
        "1,00",
        "0,20",
        "1,20",
        "",
    )


def write_export(path, lines, encoding="cp1252"):
    path.write_bytes(
        "\r\n".join([";".join(FIELDS).upper(), *map(";".join, lines)]).encode(encoding)
    )
    return str(path)


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    """Return a skewed archive and its source lines, a third of which belong to one customer."""
    folder = tmp_path_factory.mktemp("an archive")
    lines = [
        line(f"V{i // 2:06}", f"{i * 7 % 997:05}" if i % 3 else HOT_CUSTOMER)
        for i in range(12_000)
    ]
    lines += [line("", "")] * 2
    archive = RecordArchive(spark, str(folder / "stored"))
    archive.store(write_export(folder / "LIGNES.CSV", lines), lines_per_file=250)
    return archive, lines


@pytest.mark.parametrize("encoding", ["windows-1252", "ISO-8859-15", "cp850"])
def test_code_page_round_trips_across_input_splits(
    spark, tmp_path, session_settings, encoding
):
    session_settings({"spark.sql.files.maxPartitionBytes": "20k"})
    lines = [
        line(str(i), "1", bytes(range(0x80, 0x100)).decode(encoding, "ignore"))
        for i in range(500)
    ]
    export_path = write_export(tmp_path / "LIGNES.CSV", lines, encoding)
    export_df = read_export(
        spark,
        export_path,
        LEGACY_LINES.contract,
        WINDOWS_CSV_OPTIONS | {"encoding": encoding},
    )
    assert_same_rows(export_df.select(*FIELDS), lines)
    assert export_df.selectExpr("spark_partition_id()").distinct().count() > 3


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("numpce", ["V000124", "V005999", "v1"]),
        ("cdcli", ["00002", "00500", "2"]),
        ("cdcli", [""]),
        ("numpce", []),
    ],
)
def test_search_prunes_most_files(large, kind, values):
    archive, lines = large
    result_df = archive.search(kind, values)
    assert_same_rows(
        result_df.select(*FIELDS),
        [row for row in lines if row[FIELDS.index(kind)] in values],
    )
    assert len(result_df.inputFiles()) <= 4 < len(archive.lines(kind).inputFiles()) / 10


def test_hot_customer_rows_and_counts_are_complete(large):
    archive, lines = large
    hot_lines = [row for row in lines if row[2] == HOT_CUSTOMER]
    assert_same_rows(archive.search("cdcli", [HOT_CUSTOMER]).select(*FIELDS), hot_lines)
    counts_df = (
        archive.with_search_counts()
        .filter("numpce = 'V000000'")
        .select("document_lines", "customer_lines")
    )
    assert_same_rows(
        counts_df, [(2, len(hot_lines)), (2, sum(row[2] == "00007" for row in lines))]
    )


def test_indexed_lookup_matches_full_scan(spark, large, monkeypatch):
    archive, _ = large
    request_rows = [
        ("cdcli", "00500"),
        ("numpce", "V000007"),
        ("numpce", "V000007"),
        ("numpce", "00500"),
        ("cdcli", None),
    ]
    requests_df = spark.createDataFrame(
        request_rows, "kind string, search_value string"
    )
    full_scan_rows = look_up_lines(archive.lines(), requests_df).collect()
    indexed_df = archive.look_up(requests_df)
    assert_same_rows(indexed_df, full_scan_rows)
    assert sum("/lines/" in path for path in indexed_df.inputFiles()) <= 5
    monkeypatch.setattr(archiving, "MAX_INDEXED_REQUESTS", 2)
    assert_same_rows(archive.look_up(requests_df), full_scan_rows)


def test_store_is_atomic_and_preserves_malformed_lines(spark, tmp_path):
    archive = RecordArchive(spark, str(tmp_path / "archive"))
    with pytest.raises(FileNotFoundError):
        archive.lines()
    export_path = write_export(
        tmp_path / "first.csv", [line("V1", "1", '"a;""b"""'), ("0010", "V2", "€")]
    )
    expected_rows = [
        (*line("V1", "1", 'a;"b"'), None),
        ("0010", "V2", "€", *[""] * 9, "0010;V2;€"),
    ]
    for _ in range(2):
        archive.store(export_path)
    with stopped_at(HadoopFileSystem, "write_json"):
        archive.store(write_export(tmp_path / "second.csv", [line("V3", "3")]))
    assert_same_rows(archive.search("numpce", ["V1", "V2", "V3"]), expected_rows)
    archive.store(write_export(tmp_path / "empty.csv", []))
    assert archive.lines().isEmpty() and archive.search("cdcli", ["3"]).isEmpty()
