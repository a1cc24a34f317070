"""Date parsing and calendar fields, independent of the session's time zone and locale."""

from pyspark.sql import Column
from pyspark.sql.functions import col, substring, weekday, when

from tillbook.functions.text import nth_label

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def parse_date(col_name: str) -> Column:
    """Parse a strict yyyy-MM-dd string as a date, returning null for anything else."""
    text = col(col_name)
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def year_month(date: Column) -> Column:
    """Format a date as yyyy-MM, which sorts chronologically."""
    return substring(date.cast("string"), 1, 7)


def month_index(month: Column) -> Column:
    """Convert a yyyy-MM month to an integer index, so that consecutive months differ by one."""
    return substring(month, 1, 4).cast("int") * 12 + substring(month, 6, 2).cast("int")


def weekday_name(date: Column) -> Column:
    """Return the full English name of the day of the week."""
    return nth_label(WEEKDAYS, weekday(date) + 1)
