"""Strict parsers for string values, and exact arithmetic for reports.

Spark's numeric casts are permissive (they accept 'NaN', '1d' and '0x1p3'), so each parser
validates the format first. All parsers return null for invalid input.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
)

from cohortspark.functions.columns import as_column

MONEY_TYPE = "decimal(22,2)"

_TYPE_PATTERNS = {
    IntegralType: r"\A *+[+-]?\d++ *+\z",
    FractionalType: r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z",
    BooleanType: r"(?i)\A *+(?:true|false) *+\z",
    DateType: r"\A(?!0000)\d{4}-\d\d-\d\d\z",
}


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Infinity times 0 is NaN. Without a branch, Spark evaluates ``number`` only once.
    return F.nanvl(number + number * 0, F.lit(None))


def parse_as(text: Column | str, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``. Numbers may have a sign and surrounding spaces."""
    text = as_column(text)
    for type_class, pattern in _TYPE_PATTERNS.items():
        if isinstance(data_type, type_class):
            text = F.when(text.rlike(pattern), text)
    value = text.try_cast(data_type)
    return (
        finite_or_null(value)
        if isinstance(data_type, DoubleType | FloatType)
        else value
    )


def decimal_literal(value: Decimal | float) -> Column:
    """Build an exact decimal literal with the value's precision and scale, for use as a label."""
    text = format(Decimal(str(value)), "f")
    int_part, _, frac_part = text.lstrip("-").partition(".")
    return F.lit(text).cast(DecimalType(len(int_part) + len(frac_part), len(frac_part)))


def zero_if_null(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(as_column(number), F.lit(0))


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, returning 0 if there are none."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TYPE)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as an unrounded double, or null on division by zero."""
    return F.try_divide(as_column(numerator).cast("double"), as_column(denominator))


def percent(count: Column | str, total: Column | str) -> Column:
    """Return ``count`` as a percentage of ``total`` to two decimals, or null if ``total`` is 0.

    Rounds half up using integer arithmetic, so a tie such as 1/32 always gives 3.13.
    """
    count = as_column(count).cast("long")
    total = as_column(total).cast("long")
    return (
        F.call_function("div", count * 20_000 + total, F.nullif(total * 2, F.lit(0)))
        / 100
    )
