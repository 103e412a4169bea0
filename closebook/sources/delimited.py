"""CSV export reader. Every field is read as a string, so that malformed values can't fail a run."""

import codecs
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions import sql_name
from closebook.operators.contracts import Contract, Field

# Files have a header row and escape quotes by doubling them. Surrounding whitespace is preserved.
_BASE_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # This defaults to the NUL character, which would then be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FINANCE_CSV_OPTIONS = _BASE_CSV_OPTIONS | {"sep": ",", "encoding": "UTF-8"}
LEGACY_CSV_OPTIONS = _BASE_CSV_OPTIONS | {"sep": ";", "encoding": "ISO-8859-1"}
WINDOWS_CSV_OPTIONS = LEGACY_CSV_OPTIONS | {"encoding": "windows-1252"}

RAW_LINE_COLUMN = "_ligne"
LINE_ERROR_COLUMN = "_defaut_ligne"

# Python codec names for single-byte ASCII extensions that Spark rejects: Windows, DOS and Mac code pages, and ISO 8859.
_CODE_PAGE_PATTERN = re.compile(r"cp(125\d|437|85\d)|mac-roman|iso8859-([2-9]|1\d)")
_NUMBER_PATTERNS = {
    "integer": r"^[+-]?\d+\z",
    "number": r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z",
}


def read_export(
    spark: SparkSession,
    path: str,
    contract: Contract,
    csv_options: Mapping[str, str],
    keep_damaged: bool = False,
) -> DataFrame:
    """Read the contract's columns as strings, matching header names in any order and case. Blanks become empty strings.

    A header that doesn't name exactly those columns, or differs between files, is rejected. A line with more or
    fewer fields than the header is malformed and none of its values can be trusted: its columns are null unless
    ``keep_damaged`` is set, ``RAW_LINE_COLUMN`` holds the raw line, and ``LINE_ERROR_COLUMN`` holds the error.

    ``csv_options`` holds Spark's CSV options. Files are split across tasks, unless it sets
    ``multiLine`` for exports that have line breaks inside quoted fields. Its encoding may also
    be a code page such as windows-1252; the header must then be in ASCII.
    """
    from_chars, to_chars = build_code_page_translation(
        csv_options.get("encoding", "UTF-8")
    )
    if from_chars:
        csv_options = {**csv_options, "encoding": "ISO-8859-1"}
    fields_by_name = {field.name.lower(): field for field in contract.fields}
    header = [
        name.lower() for name in spark.read.options(**csv_options).csv(path).columns
    ] or list(fields_by_name)
    if sorted(header) != sorted(fields_by_name):
        missing = sorted(fields_by_name.keys() - set(header))
        raise ValueError(
            f"The header of {path} must name {list(fields_by_name)} once each; it lacks {missing}"
        )
    schema = (
        ", ".join(f"{fields_by_name[name].column} string" for name in header)
        + f", {RAW_LINE_COLUMN} string"
    )
    validation_options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": RAW_LINE_COLUMN,
        "enforceSchema": "false",
    }
    df = (
        spark.read.schema(schema)
        .options(**{**csv_options, **validation_options})
        .csv(path)
    )
    if from_chars:
        df = df.withColumns(
            {
                name: F.translate(sql_name(name), from_chars, to_chars)
                for name in df.columns
            }
        )

    separator = re.escape(csv_options["sep"])
    is_well_formed = F.isnull(RAW_LINE_COLUMN)
    unquoted = F.regexp_replace(
        RAW_LINE_COLUMN, f'(^|{separator})"(?:[^"]++|"")*+"', "$1"
    )
    has_extra_fields = F.regexp_count(unquoted, F.lit(separator)) >= len(header)
    line_error = F.when(has_extra_fields, "$:additionalProperties").when(
        ~is_well_formed, "$:required"
    )
    keep_values = is_well_formed | F.lit(keep_damaged)
    columns = (
        F.when(keep_values, F.coalesce(field.column, F.lit(""))).alias(field.name)
        for field in contract.fields
    )
    return df.select(*columns, RAW_LINE_COLUMN, line_error.alias(LINE_ERROR_COLUMN))


def build_code_page_translation(encoding: str) -> tuple[str, str]:
    """Return the source and replacement characters that correct text in a code page after it is decoded as Latin-1.

    Reading as Latin-1 and translating needs no session setting, and keeps files splittable. Bytes undefined in
    the code page keep their Latin-1 value. Both strings are empty for an encoding that Spark supports natively.
    """
    if not _CODE_PAGE_PATTERN.fullmatch(codecs.lookup(encoding).name):
        return "", ""
    char_map = {
        chr(byte): bytes([byte]).decode(encoding, "ignore")
        for byte in range(0x80, 0x100)
    }
    replacements = {
        from_char: to_char
        for from_char, to_char in char_map.items()
        if to_char not in ("", from_char)
    }
    return "".join(replacements), "".join(replacements.values())


def parse_field(field: Field) -> Column:
    """Cast a string column to its declared type. Blank or invalid numbers, such as an id of 1.5, become null."""
    raw_value = F.col(field.column)
    cast_value = raw_value.try_cast(field.data_type)
    pattern = _NUMBER_PATTERNS.get(field.json_type)
    return F.when(raw_value.rlike(pattern), cast_value) if pattern else cast_value
