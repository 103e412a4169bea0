"""Strict date parsing and calendar helpers. Invalid dates return null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.functions import ColumnOrName, as_column

# Spark accepts year 0000, but the accounting calendar starts at 0001.
_YEAR = r"(?!0000)\d{4}"


def parse_iso_date(text: ColumnOrName, shape_checked: bool = False) -> Column:
    """Parse a strict YYYY-MM-DD date. Set ``shape_checked`` to skip the regex if a contract already enforces it."""
    text = as_column(text)
    is_parsable = (
        text >= "0001" if shape_checked else text.rlike(rf"^{_YEAR}-\d\d-\d\d\z")
    )
    return F.when(is_parsable, text.try_cast("date"))


def parse_day_first_date(text: ColumnOrName, shape_checked: bool = False) -> Column:
    """Parse a day/month/year date with a one- or two-digit day and month and a four-digit year.

    Set ``shape_checked`` to skip the regex if a contract already enforces DD/MM/YYYY.
    """
    if shape_checked:
        parts = (F.substring(text, *span) for span in ((7, 4), (4, 2), (1, 2)))
        return F.when(
            ~as_column(text).endswith("0000"), F.concat_ws("-", *parts).try_cast("date")
        )
    year_first = F.array_join(F.reverse(F.split(text, "/")), "-")
    return F.when(
        as_column(text).rlike(rf"^\d\d?/\d\d?/{_YEAR}\z"), year_first.try_cast("date")
    )


def parse_timestamp_ntz(text: ColumnOrName) -> Column:
    """Parse YYYY-MM-DDThh:mm:ss with up to six fractional digits as a timestamp without time zone."""
    text = as_column(text)
    pattern = rf"^{_YEAR}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?\z"
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp without time zone to the hour.

    ``date_trunc`` would convert through the session time zone and shift times that fall in a
    daylight-saving gap.
    """
    return F.timestamp_add(
        "HOUR",
        F.hour(timestamp),
        as_column(timestamp).cast("date").cast("timestamp_ntz"),
    )


def month_start(date: ColumnOrName) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(date, "month")


def format_year_month(date: ColumnOrName) -> Column:
    """Format a date as YYYY-MM."""
    return F.date_format(date, "yyyy-MM")
