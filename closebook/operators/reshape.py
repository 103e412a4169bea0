"""Helpers to union DataFrames and unpivot single-pass aggregates into rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from closebook.functions import sql_literal


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_rows(
    df: DataFrame, label_column: str, aggregates: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Return one row per entry in ``aggregates``, with its key in ``label_column`` and its named SQL aggregates.

    All aggregates are computed in a single pass, and every row is returned even if ``df`` is empty.
    """

    def build_struct_sql(key: str, columns: Mapping[str, str]) -> str:
        fields = ", ".join(
            f"{expression} AS {name}" for name, expression in columns.items()
        )
        return f"struct({sql_literal(key)} AS {label_column}, {fields})"

    structs = ", ".join(
        build_struct_sql(key, columns) for key, columns in aggregates.items()
    )
    return df.selectExpr(f"array({structs}) AS records").selectExpr("inline(records)")
