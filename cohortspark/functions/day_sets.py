"""Sets of days within a month, encoded as integer bitmasks. Bit 0 is the first day."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortspark.functions.columns import as_column

MAX_DAYS = 31


def day_bit(offset: Column | str) -> Column:
    """Return a bitmask with only the bit for the zero-based day ``offset`` set."""
    return F.call_function("shiftleft", F.lit(1), as_column(offset))


def day_bitmask(day: Column | str) -> Column:
    """Aggregate a month's dates into a bitmask, returning 0 if all are null."""
    return F.coalesce(F.bit_or(day_bit(F.dayofmonth(as_column(day)) - 1)), F.lit(0))


def has_day(month: Column | str, bitmask: Column | str, day: Column | str) -> Column:
    """Check whether a month's bitmask contains a date. False for nulls and other months."""
    offset = F.datediff(as_column(day), as_column(month))
    is_set = as_column(bitmask).bitwiseAND(day_bit(offset)) != 0
    return F.coalesce(offset.between(0, MAX_DAYS - 1) & is_set, F.lit(False))


def latest_day(month: Column | str, bitmask: Column | str) -> Column:
    """Return the latest date in a month's bitmask, or null if no bits are set."""
    bitmask = as_column(bitmask)
    return F.when(
        bitmask != 0, F.date_add(as_column(month), F.length(F.bin(bitmask)) - 1)
    )


def earliest_day(month: Column | str, bitmask: Column | str) -> Column:
    """Return the earliest date in a month's bitmask, or null if no bits are set."""
    bitmask = as_column(bitmask)
    return latest_day(month, bitmask.bitwiseAND(-bitmask))
