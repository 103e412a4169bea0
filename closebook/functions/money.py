"""Exact decimal arithmetic for monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.functions import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def total(amount: ColumnOrName) -> Column:
    """Sum amounts, returning null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Sum amounts, returning zero if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int
) -> Column:
    """Divide decimals and round once, half away from zero. Return null if the denominator is zero.

    Spark's division may keep only six decimal places, so double rounding turns 0.0049999 into
    0.01. Subtracting the remainder first truncates the quotient to ``places`` + 1 digits instead,
    and the extra digit determines the rounding exactly.
    """
    if not 0 <= places <= 5:
        raise ValueError(f"places must be between 0 and 5, got {places}")
    digits = places + 1
    scaled = as_column(numerator) * 10**digits
    truncated = F.try_divide(scaled - F.try_mod(scaled, denominator), denominator)
    return F.round(truncated * F.lit(Decimal(1).scaleb(-digits)), places).cast(
        f"decimal(28,{places})"
    )


def parse_decimal_comma(text: ColumnOrName, shape_checked: bool = False) -> Column:
    """Parse amounts such as ``-1204,5``, ``1204.50`` or ``1204``. Return null on invalid input or overflow.

    Set ``shape_checked`` to skip the regex if a contract already enforces it.
    """
    is_parsable = (
        F.lit(True) if shape_checked else as_column(text).rlike(r"^-?\d+([,.]\d\d?)?\z")
    )
    return F.when(
        is_parsable, F.replace(text, F.lit(","), F.lit(".")).try_cast(AMOUNT_TYPE)
    )
