"""Parsing and formatting of the registry's month/day/year dates.

No values are converted to timestamps, so the session time zone has no effect.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month, day and year of 1-2, 1-2 and 4 ASCII digits. The calendar has no year 0.
_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def parse_date(column: str) -> Column:
    """Parse a month/day/year string column, returning null for other formats and invalid dates."""
    year = F.substring_index(column, "/", -1)
    month_and_day = F.replace(F.substring_index(column, "/", 2), F.lit("/"), F.lit("-"))
    iso_date = F.concat(year, F.lit("-"), month_and_day)
    return F.when(F.col(column).rlike(_DATE_PATTERN), iso_date.try_cast("date"))


def is_malformed(text: Column, parsed: Column) -> Column:
    """Return whether a non-empty date string failed to parse."""
    return text.isNotNull() & (text != "") & parsed.isNull()


def format_date(day: Column) -> Column:
    """Format a date in the registry's ``MM/dd/yyyy`` format."""
    formatted = F.format_string(
        "%02d/%02d/%04d", F.month(day), F.dayofmonth(day), F.year(day)
    )
    return F.when(day.isNotNull(), formatted)


def check_window(start: date, end: date) -> None:
    if start > end:
        raise ValueError(f"The window starts on {start}, after its end on {end}.")


def date_range(start: date, end: date) -> Column:
    """Return an array of dates from ``start`` to ``end``, inclusive."""
    check_window(start, end)
    days = F.sequence(F.lit(0), F.lit((end - start).days))
    return F.transform(days, lambda offset: F.date_add(F.lit(start), offset))


def month_range(start: date, end: date) -> Column:
    """Return an array of month start dates from the month of ``start`` through that of ``end``."""
    check_window(start, end)
    months = F.sequence(
        F.lit(0), F.lit((end.year - start.year) * 12 + end.month - start.month)
    )
    return F.transform(
        months, lambda offset: F.add_months(F.lit(start.replace(day=1)), offset)
    )
