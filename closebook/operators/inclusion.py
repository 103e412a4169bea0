"""Discover foreign key candidates from approximate inclusion dependencies between columns and unique keys.

Each table is scanned once to build an inverted index from values to columns (Kruse, Papenbrock and
Naumann, 2015). Overlaps for all column pairs are then counted together, avoiding a join per pair. Rows are
pre-aggregated by value before any shuffle, so frequent values cause no skew, and the size of an index entry
is bounded by the number of columns.
"""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from closebook.functions import sql_name
from closebook.operators.reshape import union_all
from closebook.scratch import materialize
from closebook.sources.store import create_literal_df

MIN_CONTAINMENT = 0.95

_COLUMN_STATS_SCHEMA = "number int, table_name string, column_name string, row_count bigint, value_count bigint"


def find_inclusion_dependencies(
    tables: Mapping[str, DataFrame], min_containment: float = MIN_CONTAINMENT
) -> DataFrame:
    """Pair each non-key column with every key that matches at least ``min_containment`` of its non-null rows.

    Only integer and string columns are considered, and integers never match strings. A key is a column with no
    nulls or duplicates. Each row identifies the column (table_name, column_name) and the key (ref_table,
    ref_column), with the exact ``row_count``, ``contained_rows``, ``containment`` and ``coverage`` (the fraction
    of the key's values that are referenced). Small integers match many keys, so ``position`` ranks a column's
    candidate keys by likelihood: matching name first, then higher coverage.
    """
    columns = [
        (name, field.name, isinstance(field.dataType, StringType))
        for name, table in tables.items()
        for field in table.schema
        if isinstance(field.dataType, IntegralType | StringType)
    ]
    if not columns:
        raise ValueError("The tables have no integer or text column")
    value_counts = materialize(
        _unpivot_columns(tables, columns).groupBy("number", "whole", "text").count()
    )
    profiles = value_counts.groupBy("number").agg(
        F.expr(
            "sum(count) FILTER (WHERE whole IS NOT NULL OR text IS NOT NULL) AS row_count"
        ),
        F.expr("count(whole) + count(text) AS value_count"),
        F.expr("count(whole) + count(text) = sum(count) AS is_key"),
    )
    column_stats = [
        row.asDict() | dict(zip(("table_name", "column_name"), columns[row.number]))
        for row in profiles.collect()
    ]
    is_key = F.col("number").isin(
        [column["number"] for column in column_stats if column["is_key"]]
    )

    inverted_index = (
        value_counts.dropna("all", subset=["whole", "text"])
        .groupBy("whole", "text")
        .agg(
            F.collect_list(F.when(is_key, F.col("number"))).alias("keys"),
            F.collect_list(F.when(~is_key, F.struct("number", "count"))).alias(
                "others"
            ),
        )
    )
    overlaps = (
        inverted_index.selectExpr("explode(keys) AS ref_number", "others")
        .selectExpr("ref_number", "inline(others)")
        .groupBy("number", "ref_number")
        .agg(
            F.sum("count").alias("contained_rows"), F.count("*").alias("shared_values")
        )
    )
    stats_df = create_literal_df(
        value_counts.sparkSession, column_stats, _COLUMN_STATS_SCHEMA
    )
    ref_stats_df = stats_df.toDF(
        "ref_number", "ref_table", "ref_column", "ref_rows", "ref_values"
    )
    threshold = Fraction(str(min_containment))
    candidates = (
        overlaps.join(stats_df, "number")
        .join(ref_stats_df, "ref_number")
        .filter(
            f"contained_rows * {threshold.denominator}BD >= row_count * {threshold.numerator}BD"
        )
    )
    rank_window = Window.partitionBy("number").orderBy(
        F.expr("ref_column != column_name"),
        F.expr("-shared_values / ref_values"),
        "ref_table",
        "ref_column",
    )
    return candidates.select(
        *"table_name column_name ref_table ref_column row_count contained_rows".split(),
        F.expr("contained_rows / row_count AS containment"),
        F.expr("shared_values / ref_values AS coverage"),
        F.row_number().over(rank_window).alias("position"),
    )


def _unpivot_columns(
    tables: Mapping[str, DataFrame], columns: list[tuple[str, str, bool]]
) -> DataFrame:
    """Unpivot to (number, whole, text) rows: the column index and its integer or string value, with the other null."""
    exprs_by_table = {}
    for column_index, (table, column, is_string) in enumerate(columns):
        value_sql = (
            f"bigint(NULL), {sql_name(column)}"
            if is_string
            else f"bigint({sql_name(column)}), string(NULL)"
        )
        exprs_by_table.setdefault(table, []).append(f"{column_index}, {value_sql}")
    return union_all(
        tables[table].selectExpr(
            f"stack({len(exprs)}, {', '.join(exprs)}) AS (number, whole, text)"
        )
        for table, exprs in exprs_by_table.items()
    )
