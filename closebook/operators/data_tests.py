"""Declarative data tests: not null, unique, accepted values and relationships.

A single job scans each table once for the whole suite. Tested columns are pre-aggregated to one count
per value before the shuffle, and parent keys go through the same aggregation, avoiding joins on hot keys.

A key column has as many values as rows, so it is aggregated into bitmaps over blocks of 64 consecutive values.
Only blocks with more rows than set bits can contain duplicates, and a second scan counts their values exactly.
Integer parent keys are broadcast as such bitmaps when small enough, in which case only orphan rows are counted.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from closebook.functions import sql_literal
from closebook.operators.reshape import union_all
from closebook.operators.skew import MAX_PREFILTER_KEYS, prefilter, salted_join
from closebook.scratch import materialize_measured


@dataclass(frozen=True)
class ColumnTests:
    """The tests declared on one column. ``parent`` is the (table, column) it references as a foreign key."""

    table: str
    column: str
    not_null: bool = False
    unique: bool = False
    accepted_values: tuple[str, ...] | None = None
    parent: tuple[str, str] | None = None

    @property
    def is_plain_key(self) -> bool:
        """Whether uniqueness is the only test that applies to non-null values."""
        return self.unique and self.accepted_values is None and not self.parent

    @property
    def is_plain_reference(self) -> bool:
        """Whether referential integrity is the only test that applies to non-null values."""
        return bool(self.parent) and self.accepted_values is None and not self.unique

    def passes_alone(self) -> str:
        """Return a SQL predicate for rows that pass these tests regardless of other rows and tables."""
        if self.unique or self.parent:
            return "false"
        if self.accepted_values is None:
            return f"{self.column} IS NOT NULL"
        return f"string({self.column}) IN ({', '.join(sql_literal(str(value)) for value in self.accepted_values)})"

    def failures(self) -> dict[str, str]:
        """Map each test name to SQL that computes the failure count for one ``value`` and its ``row_count``."""
        failure_exprs = {}
        if self.not_null:
            failure_exprs["not_null"] = "IF(value IS NULL, row_count, 0)"
        if self.unique:
            failure_exprs["unique"] = "IF(value IS NOT NULL AND row_count > 1, 1, 0)"
        if self.accepted_values is not None:
            accepted_sql = ", ".join(
                sql_literal(str(value)) for value in self.accepted_values
            )
            failure_exprs["accepted_values"] = (
                f"IF(value NOT IN ({accepted_sql}), 1, 0)"
            )
        if self.parent:
            failure_exprs["relationships"] = (
                "IF(value IS NOT NULL AND NOT has_parent, row_count, 0)"
            )
        return failure_exprs


def primary_key_tests(table: str, column: str) -> ColumnTests:
    """Return the not-null and unique tests for a primary key column."""
    return ColumnTests(table, column, not_null=True, unique=True)


def run_tests(
    tables: Mapping[str, DataFrame], suite: Sequence[ColumnTests]
) -> DataFrame:
    """Return one row per test: table_name, column_name, test, failures and status. Failing tests don't raise.

    Depending on the test, ``failures`` counts null rows, duplicated values, distinct unaccepted values
    or orphan rows. All tests except not-null ignore nulls.
    """
    results_sql = ", ".join(
        f"struct({sql_literal(tests.table)} AS table_name, {sql_literal(tests.column)} AS column_name,"
        f" '{test_name}' AS test, coalesce(sum(IF(probe = {index}, {failure_expr}, 0)), 0) AS failures)"
        for index, tests in enumerate(suite)
        for test_name, failure_expr in tests.failures().items()
    )
    return (
        _count_values(tables, suite)
        .selectExpr(f"array({results_sql}) AS outcomes")
        .selectExpr("inline(outcomes)")
        .selectExpr("*", "IF(failures = 0, 'pass', 'fail') AS status")
    )


def failing_rows(
    tables: Mapping[str, DataFrame],
    suite: Sequence[ColumnTests],
    row_ids: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per test and failing source row: table_name, column_name, test, row_id, failed_value, record.

    Every occurrence of a duplicate value fails, including the first. ``record`` is the full row as JSON. ``row_id``
    comes from the table's SQL expression in ``row_ids``, falling back to its column with a unique test.

    Failing values are identified as in ``run_tests``. Only tables with failures are scanned again.
    """
    failed_tests_sql = ", ".join(
        f"IF(probe = {index} AND {failure_expr} > 0, '{test_name}', NULL)"
        for index, tests in enumerate(suite)
        for test_name, failure_expr in tests.failures().items()
    )
    results_df = _count_values(tables, suite).selectExpr(
        "probe", "value", f"concat_ws(' ', {failed_tests_sql}) AS tests"
    )
    failures_df, metrics = materialize_measured(
        results_df.filter("tests != ''"),
        with_nulls="collect_set(IF(value IS NULL, probe, NULL))",
        values=_counts_by_test_sql(suite, "value IS NOT NULL"),
    )
    row_ids = {tests.table: tests.column for tests in suite if tests.unique} | dict(
        row_ids or {}
    )

    def find_failing_rows(index: int, nulls: bool) -> DataFrame:
        table = suite[index].table
        column = suite[index].column
        value_type = "bigint" if _is_integral(tables[table], column) else "string"
        source_df = tables[table].selectExpr(
            f"string({row_ids.get(table, 'NULL')}) AS row_id",
            "struct(*) AS record",
            f"{value_type}({column}) AS value",
        )
        failed_values_df = failures_df.filter(f"probe = {index}").selectExpr(
            f"try_cast(value AS {value_type}) AS value", "tests"
        )
        if nulls:
            matched_df = source_df.filter("value IS NULL").withColumn(
                "tests", F.lit("not_null")
            )
        elif metrics["values"][index] <= MAX_PREFILTER_KEYS:
            matched_df = source_df.join(F.broadcast(failed_values_df), "value")
        else:
            matched_df = salted_join(source_df, failed_values_df, ["value"])
        return matched_df.selectExpr(
            f"{sql_literal(table)} AS table_name",
            f"{sql_literal(column)} AS column_name",
            "explode(split(tests, ' ')) AS test",
            "row_id",
            "string(value) AS failed_value",
            "to_json(record, map('ignoreNullFields', 'false')) AS record",
        )

    output_cols = (
        "table_name",
        "column_name",
        "test",
        "row_id",
        "failed_value",
        "record",
    )
    empty_df = failures_df.limit(0).selectExpr(
        *(f"tests AS {name}" for name in output_cols)
    )
    non_null_dfs = (
        find_failing_rows(index, nulls=False)
        for index, count in enumerate(metrics["values"])
        if count
    )
    return union_all(
        [
            empty_df,
            *non_null_dfs,
            *(find_failing_rows(index, nulls=True) for index in metrics["with_nulls"]),
        ]
    )


def _count_values(
    tables: Mapping[str, DataFrame], suite: Sequence[ColumnTests]
) -> DataFrame:
    """Compute ``row_count`` and ``has_parent`` for each suite index (``probe``) and ``value``.

    Values that pass every test may be omitted.
    """
    key_predicates = (
        f"probe = {index}" for index, tests in enumerate(suite) if tests.is_plain_key
    )
    is_block = f"number IS NOT NULL AND ({' OR '.join(key_predicates) or 'false'})"
    is_failure = " OR ".join(
        f"probe = {index} AND {failure_expr} > 0"
        for index, tests in enumerate(suite)
        for failure_expr in tests.failures().values()
    )
    counts_df = (
        _unpivot_tested_columns(tables, suite)
        .withColumn("mark", F.expr("shiftleft(1L, int(number & 63))"))
        .groupBy(
            "probe",
            F.expr(f"IF({is_block}, shiftright(number, 6), number) AS number"),
            "text",
            "is_text",
        )
        .agg(
            *map(
                F.expr,
                (
                    "sum(weight) AS row_count",
                    "min(weight) = 0 AS has_parent",
                    "bit_or(mark) AS marks",
                ),
            )
        )
        .withColumn("value", F.expr("IF(is_text, text, string(number))"))
    )
    candidates_df, metrics = materialize_measured(
        counts_df.filter(f"IF({is_block}, row_count > bit_count(marks), {is_failure})"),
        blocks=_counts_by_test_sql(suite, is_block),
    )

    def count_block_values(index: int, block_count: int) -> DataFrame:
        df = tables[suite[index].table]
        column = suite[index].column
        values_df = df.filter(f"{column} IS NOT NULL").selectExpr(
            f"{index} AS probe",
            f"string({column}) AS value",
            f"shiftright({_numeric_key_sql(df, column)}, 6) AS number",
        )
        filtered_df = prefilter(
            values_df,
            candidates_df.filter(f"probe = {index}").select("number"),
            block_count,
        )
        return filtered_df.groupBy("probe", "value").agg(
            F.expr("count(*) AS row_count"), F.expr("false AS has_parent")
        )

    exact_counts_df = candidates_df.filter(f"NOT ({is_block})").select(
        "probe", "value", "row_count", "has_parent"
    )
    return union_all(
        [
            exact_counts_df,
            *(
                count_block_values(index, count)
                for index, count in enumerate(metrics["blocks"])
                if count
            ),
        ]
    )


def _unpivot_tested_columns(
    tables: Mapping[str, DataFrame], suite: Sequence[ColumnTests]
) -> DataFrame:
    """Unpivot to one row per tested value (``weight`` 1) and per parent key (``weight`` 0).

    The value is stored in ``text`` if ``is_text`` and in ``number`` otherwise. The unused column is set to a
    constant, because a null would exclude the row from Spark's fast aggregation hash map.
    Values known to pass without aggregation are filtered out.
    """
    stack_exprs = defaultdict(list)
    source_dfs = dict(tables)
    parent_bitmaps = _build_parent_key_bitmaps(tables, suite)
    for index, tests in enumerate(suite):
        inputs = [
            (tests.table, tests.column, 1),
            *([(*tests.parent, 0)] if tests.parent else []),
        ]
        all_integral = all(
            _is_integral(tables[table], column) for table, column, _ in inputs
        )
        pass_predicate = tests.passes_alone()
        if index in parent_bitmaps:
            key_sql = f"bigint({tests.column})"
            block_col = f"_block_{index}"
            bitmap_col = f"_marks_{index}"
            bitmaps_df = F.broadcast(parent_bitmaps[index].toDF(block_col, bitmap_col))
            join_condition = F.expr(f"shiftright({key_sql}, 6) = {block_col}")
            source_dfs[tests.table] = source_dfs[tests.table].join(
                bitmaps_df, join_condition, "left"
            )
            inputs, pass_predicate = (
                inputs[:1],
                f"getbit({bitmap_col}, int({key_sql} & 63)) = 1",
            )
        for table, column, weight in inputs:
            if set(tests.failures()) == {"not_null"}:
                value_sql = f"IF({column} IS NULL, NULL, 0L), '', false"
            elif all_integral or tests.is_plain_key:
                value_sql = f"{_numeric_key_sql(tables[table], column)}, '', false"
            else:
                value_sql = f"0L, string({column}), true"
            stack_exprs[table].append(
                f"IF({pass_predicate}, -1, {index}), {value_sql}, {weight}"
            )
    return union_all(
        source_dfs[table].selectExpr(
            f"stack({len(exprs)}, {', '.join(exprs)}) AS (probe, number, text, is_text, weight)"
        )
        for table, exprs in stack_exprs.items()
    ).filter("probe >= 0")


def _build_parent_key_bitmaps(
    tables: Mapping[str, DataFrame], suite: Sequence[ColumnTests]
) -> dict[int, DataFrame]:
    """Return parent key bitmaps (block, marks) by suite index, for integer keys with few enough blocks to broadcast."""
    key_dfs = {
        index: tables[tests.parent[0]].selectExpr(
            f"{index} AS probe", f"bigint({tests.parent[1]}) AS number"
        )
        for index, tests in enumerate(suite)
        if tests.is_plain_reference
        and all(
            _is_integral(tables[table], column)
            for table, column in ((tests.table, tests.column), tests.parent)
        )
    }
    if not key_dfs:
        return {}
    bitmaps_df, metrics = materialize_measured(
        union_all(key_dfs.values())
        .groupBy("probe", F.expr("shiftright(number, 6) AS block"))
        .agg(F.expr("bit_or(shiftleft(1L, int(number & 63))) AS marks")),
        blocks=_counts_by_test_sql(suite, "true"),
    )
    broadcastable = (
        index
        for index in key_dfs
        if metrics["blocks"][index] * len(key_dfs) <= MAX_PREFILTER_KEYS
    )
    return {
        index: bitmaps_df.filter(f"probe = {index}").drop("probe")
        for index in broadcastable
    }


def _numeric_key_sql(df: DataFrame, column: str) -> str:
    """Build SQL for a numeric key: the integer itself, or a string hash that keeps consecutive codes close together."""
    if _is_integral(df, column):
        return f"bigint({column})"
    text_sql = f"string({column})"
    suffix_sql = (
        f"(10 * ascii(substr({text_sql}, -2)) + ascii(substr({text_sql}, -1))) % 100"
    )
    return f"(shiftleft(xxhash64(substr({text_sql}, 1, length({text_sql}) - 2)), 7) | {suffix_sql})"


def _is_integral(df: DataFrame, column: str) -> bool:
    return isinstance(df.selectExpr(column).schema[0].dataType, IntegralType)


def _counts_by_test_sql(suite: Sequence[ColumnTests], condition: str) -> str:
    return f"array({', '.join(f'count_if(probe = {index} AND {condition})' for index in range(len(suite)))})"
