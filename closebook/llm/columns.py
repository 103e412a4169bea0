"""Column helpers shared by the text operators. All expressions run in the JVM."""

import json
import string
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions import ColumnOrName


def to_utf8_bytes(text: ColumnOrName) -> Column:
    """Convert text to valid UTF-8 bytes, treating null as empty."""
    return F.make_valid_utf8(F.coalesce(text, F.lit(""))).cast("binary")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A to Z only, so the result is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def constant(value: Any, data_type: str) -> Column:
    """Build a single literal from nested lists and dicts. The optimizer parses it only once."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if several lambdas reference it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def unique_column_name() -> str:
    """Generate a column name that won't collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = unique_column_name()
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)
