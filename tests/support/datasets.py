"""Test datasets of source tables, with expected results from DuckDB and the brute-force matcher."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from closebook.sources.tables import SCHEMAS
from closebook.statements import SqlStatements
from tests.support import brute_force


class Dataset:
    def __init__(self, folder: Path):
        self.folder = str(folder)
        self.duck = duckdb.connect()
        for table in SCHEMAS:
            self.duck.execute(
                f"CREATE TABLE {table} AS SELECT * FROM '{folder}/{table}.parquet'"
            )
        self._names_provided = False

    def rows(self, sql: str) -> list[tuple]:
        return self.duck.execute(sql).fetchall()

    def expected(
        self, name: str, statements: SqlStatements | None = None
    ) -> tuple[list[str], list[tuple]]:
        """Return the expected columns and rows for a SQL statement or a brute-force matcher table."""
        statements = statements or SqlStatements()
        if not statements.is_self_contained(name):
            self._provide_names()
        result = self.duck.execute(
            statements.text(name) if name in statements else f"FROM {name}"
        )
        return [column[0] for column in result.description], result.fetchall()

    def assert_agrees(
        self, actual_df: DataFrame, name: str, statements: SqlStatements | None = None
    ) -> None:
        columns, rows = self.expected(name, statements)
        assert actual_df.columns == columns
        assert_same_rows(actual_df, rows)

    def _provide_names(self) -> None:
        if self._names_provided:
            return
        crm_names = {
            key: brute_force.normalize(name)
            for key, name in self.rows("SELECT client_id, libelle FROM crm_client")
        }
        legacy_names = {
            key: brute_force.normalize(name)
            for key, name in self.rows("SELECT cdcli, rscli FROM erp_client")
        }
        matches = brute_force.best_matches(legacy_names.values(), crm_names.items())
        siret_matches = self.rows(
            "SELECT cdcli, client_id FROM erp_client JOIN crm_client USING (siret) WHERE siret <> ''"
        )
        score_schema = pa.schema(
            {"cdcli": pa.string(), "client_id": pa.int64(), "score": pa.float64()}
        )
        self._provide(
            "normalize_names",
            pa.schema(
                dict.fromkeys(("origin", "record_id", "normalized"), pa.string())
            ),
            [("CRM", str(key), name) for key, name in crm_names.items()]
            + [("ERP", *entry) for entry in legacy_names.items()],
        )
        self._provide(
            "match_by_name",
            score_schema,
            [
                (code, *matches[name])
                for code, name in legacy_names.items()
                if name in matches
            ],
        )
        nearest = matches | brute_force.best_matches(
            set(legacy_names.values()) - matches.keys(), crm_names.items(), 1e-6
        )
        self._provide(
            "nearest_by_name",
            score_schema,
            [
                (code, *nearest[name])
                for code, name in legacy_names.items()
                if name in nearest
            ],
        )
        self._provide(
            "name_similarity",
            score_schema,
            [
                (code, key, brute_force.score(legacy_names[code], crm_names[key]))
                for code, key in siret_matches
            ],
        )
        self._names_provided = True

    def _provide(self, name: str, schema: pa.Schema, rows: list[tuple]) -> None:
        self.duck.register(
            name,
            pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            ),
        )


def assert_same_rows(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    table = actual_df.toArrow()
    is_float = [pa.types.is_floating(dtype) for dtype in table.schema.types]

    def sort_key(row: Sequence) -> list:
        cells = sorted(zip(is_float, row), key=lambda cell: cell[0])
        return [(value is None, 0 if value is None else value) for _, value in cells]

    actual_rows = sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=sort_key
    )
    expected_rows = sorted(map(tuple, expected), key=sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unpaired rows: {actual_rows[len(expected_rows):][:3]} {expected_rows[len(actual_rows):][:3]}"


def _is_close(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float | int):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other
