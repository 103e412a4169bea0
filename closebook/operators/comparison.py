"""Compare query results as multisets, ignoring row order, column order and column names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from closebook.functions import sql_name
from closebook.scratch import materialize_measured

COMPARISON_DECIMAL_TYPE = "decimal(38,2)"


def canonicalize_rows(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Normalize each row to sorted ``texts``, sorted ``numbers`` (two decimal places) and a column count, ``width``.

    A string never equals a number. Nulls are untyped: they count toward ``width`` but appear in neither array.
    Dates, and numbers that can't be cast to decimal (such as NaN), are compared as strings.
    """
    number_exprs, text_exprs = [], []
    value_fields = [field for field in df.schema if field.name not in group_cols]
    for field in value_fields:
        column = sql_name(field.name)
        if isinstance(field.dataType, NumericType):
            number_exprs.append(f"try_cast({column} AS {COMPARISON_DECIMAL_TYPE})")
            text_exprs.append(f"IF({number_exprs[-1]} IS NULL, string({column}), NULL)")
        else:
            text_exprs.append(f"string({column})")
    return df.selectExpr(
        *group_cols,
        f"sort_array(array_compact(CAST(array({', '.join(text_exprs)}) AS array<string>))) AS texts",
        f"sort_array(array_compact(CAST(array({', '.join(number_exprs)}) AS array<{COMPARISON_DECIMAL_TYPE}>))) AS numbers",
        f"{len(value_fields)} AS width",
    )


def diff_results(
    left_df: DataFrame, right_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the canonical rows whose counts differ between the two sides, with ``left_count`` and ``right_count``.

    Equal results produce an empty diff. Use ``group_cols`` to compare many pairs of results at once.
    """
    combined_df = canonicalize_rows(left_df, group_cols).selectExpr(
        "*", "true AS on_left"
    )
    combined_df = combined_df.union(
        canonicalize_rows(right_df, group_cols).selectExpr("*", "false AS on_left")
    )
    counts_df = combined_df.groupBy(*group_cols, "texts", "numbers", "width").agg(
        F.expr("count_if(on_left) AS left_count"),
        F.expr("count_if(NOT on_left) AS right_count"),
    )
    return counts_df.filter("left_count != right_count")


def score_answers(
    cases_df: DataFrame,
    expected_df: DataFrame,
    candidate_df: DataFrame,
    case_col: str = "case_id",
) -> DataFrame:
    """Return the status of each case (``case_col``, ``failed``) and the overall accuracy (the fraction that is 'ok').

    A case that ran successfully is 'ok' if its candidate rows match its expected rows, and 'wrong' otherwise.
    """
    mismatched_df = (
        diff_results(expected_df, candidate_df, [case_col])
        .select(case_col)
        .distinct()
        .withColumn("differs", F.lit(True))
    )
    scored_df = cases_df.join(mismatched_df, case_col, "left").selectExpr(
        case_col,
        "CASE WHEN failed THEN 'failed' WHEN differs THEN 'wrong' ELSE 'ok' END AS status",
    )
    scored_df, metrics = materialize_measured(
        scored_df, accuracy="try_divide(count_if(status = 'ok'), count(*))"
    )
    return scored_df.withColumn("accuracy", F.lit(metrics["accuracy"]).cast("double"))
