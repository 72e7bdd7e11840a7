"""Helpers for day keys (yyyyMMdd integers), month labels and manually entered dates."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortspark.functions.columns import as_column

# yyyy-MM-dd, yyyy-MM or yyyy/MM/dd. A plain cast would also accept '202503' as a year.
_SHEET_DATE_PATTERN = r"\A *(?!0000)\d{4}(-\d\d(-\d\d)?|/\d\d/\d\d) *\z"


def to_day_key(day: date) -> int:
    """Convert a Python date to a day key, for filters that need predicate pushdown."""
    return day.year * 10_000 + day.month * 100 + day.day


def parse_day_key(day_key: Column | str) -> tuple[Column, Column]:
    """Parse an eight-digit day key into ``(is_valid, date)``; only use the date if it is valid."""
    key = as_column(day_key).try_cast("int")
    year = (key / 10_000).cast("int")
    month = (key / 100).cast("int") % 100
    day = key % 100
    first_of_month = F.add_months(
        F.lit(date(1970, 1, 1)), (year - 1970) * 12 + month - 1
    )
    parsed_date = F.date_add(first_of_month, day - 1)
    # Date arithmetic never raises here: an out-of-range day rolls over into the next month.
    is_in_month = day.between(1, 28) | (F.dayofmonth(parsed_date) == day)
    return (
        key.between(10_000_101, 99_991_231) & month.between(1, 12) & is_in_month,
        parsed_date,
    )


def day_key_to_date(day_key: Column | str) -> Column:
    """Convert a day key to a date, or null if the key is invalid."""
    return F.when(*parse_day_key(day_key))


def date_to_day_key(day: Column | str) -> Column:
    """Convert a date column to a day key."""
    day = as_column(day)
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def day_key_to_month_str(day_key: Column | str) -> Column:
    """Return the first six digits of a day key as a string, without validating the date."""
    return F.substring(as_column(day_key).cast("string"), 1, 6)


def day_key_to_month_int(day_key: Column | str) -> Column:
    """Drop a day key's last two digits to get a yyyyMM integer, without validating the date."""
    return F.call_function("div", as_column(day_key), F.lit(100))


def format_month(day: Column | str) -> Column:
    """Format a date as yyyyMM."""
    day = as_column(day)
    return (F.year(day) * 100 + F.month(day)).cast("string")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(as_column(day), "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    start, end = as_column(start), as_column(end)
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def shift_month(day: date, months: int) -> date:
    """Shift a Python date by ``months`` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def add_months_iteratively(day: Column | str, months: Column) -> Column:
    """Add one month at a time, so month-end clamping carries forward: 31 Jan, 28 Feb, 28 Mar."""
    return F.aggregate(
        F.array_repeat(F.lit(1), months),
        as_column(day),
        lambda acc, step: F.add_months(acc, step),
    )


def parse_sheet_date(text: Column | str) -> Column:
    """Parse a manually entered date, or return null. A missing day defaults to the 1st."""
    text = as_column(text)
    return F.when(
        text.rlike(_SHEET_DATE_PATTERN), F.translate(text, "/", "-").try_cast("date")
    )
