"""Parquet encoding options for large tables of ids and amounts."""

from pyspark.sql.types import DecimalType, IntegralType, StructType


def delta_encoding_options(schema: StructType) -> dict[str, str]:
    """Return writer options that enable delta encoding for integer and decimal columns.

    Parquet defaults to dictionary encoding, which is slow and saves little space on high-cardinality columns.
    """
    numeric_columns = (
        field.name
        for field in schema
        if isinstance(field.dataType, IntegralType | DecimalType)
    )
    return {"parquet.writer.version": "v2"} | {
        f"parquet.enable.dictionary#{name}": "false" for name in numeric_columns
    }
