"""Validate and cast manually entered sheets for the LTV and MAU models.

Rows without a valid day or month are dropped. Non-numeric measures are zero-filled unless
``keep_blanks`` is set. Duplicate periods are kept, gaps are not filled and extra columns pass
through. Columns that already have a numeric or date type skip string parsing.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from cohortspark.functions.columns import require_columns
from cohortspark.functions.dates import parse_sheet_date
from cohortspark.functions.numbers import finite_or_null, zero_if_null, parse_as
from cohortspark.operators.series import Series

logger = logging.getLogger(__name__)

LTV_MEASURES = ("actual_rr", "actual_arpu")
MAU_COUNTS = ("nuu", "ouu", "ruu")
MAU_RATES = ("nuu_retention_rate", "ouu_retention_rate", "ruu_retention_rate")

# Optional row number column, used as the tie-breaker for duplicate periods.
ROW_ID = "row_id"


def type_ltv_sheets(sheets: DataFrame, keep_blanks: bool = False) -> DataFrame:
    """Keep rows whose ``num_day`` truncates to a positive integer and cast their measures.

    With ``keep_blanks``, non-numeric measures become null instead of 0. Use this for recent
    cohorts, whose future days would otherwise count as days with zero users.
    """
    require_columns(sheets, ("num_day", *LTV_MEASURES), "The LTV input")
    measures = {name: _parse_number(sheets, name) for name in LTV_MEASURES}
    if not keep_blanks:
        measures = {name: zero_if_null(value) for name, value in measures.items()}
    typed_df = sheets.withColumns({"num_day": _parse_day(sheets), **measures})
    return typed_df.filter(F.col("num_day") > 0)


def type_mau_sheets(sheets: DataFrame) -> DataFrame:
    """Keep rows with a valid ``data_date`` and cast their counts and, if present, rates."""
    require_columns(sheets, ("data_date", *MAU_COUNTS), "The MAU input")
    measures = {
        name: zero_if_null(_parse_number(sheets, name))
        for name in _mau_measures(sheets)
    }
    typed_df = sheets.withColumns({"data_date": _parse_month(sheets), **measures})
    return typed_df.filter(F.col("data_date").isNotNull())


def get_ltv_sort_columns(sheets: DataFrame) -> list[str]:
    """Return the sort columns for a cohort sheet."""
    return ["num_day", *_tie_breakers(sheets, LTV_MEASURES)]


def get_mau_sort_columns(sheets: DataFrame) -> list[str]:
    """Return the sort columns for a monthly sheet."""
    return ["data_date", *_tie_breakers(sheets, _mau_measures(sheets))]


def build_ltv_series(
    sheets: DataFrame, keys: Sequence[str] = (), keep_blanks: bool = False
) -> Series:
    """Validate cohort sheets, sort each by day and log the valid row count."""
    series = Series.of(
        type_ltv_sheets(sheets, keep_blanks), keys, get_ltv_sort_columns(sheets)
    )
    logger.info("Validation kept %d rows for the LTV model", series.row_count)
    return series


def build_mau_series(sheets: DataFrame, keys: Sequence[str] = ()) -> Series:
    """Validate monthly sheets, sort each by date and log the valid row count."""
    series = Series.of(type_mau_sheets(sheets), keys, get_mau_sort_columns(sheets))
    logger.info("Validation kept %d rows for the MAU model", series.row_count)
    return series


def profile_ltv_sheets(sheets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count input rows, valid rows, zero-filled cells and duplicate days per cohort sheet."""
    day = F.col("num_day")
    parsed_df = sheets.withColumn("num_day", _parse_day(sheets))
    return _compute_quality_metrics(parsed_df, keys, F.when(day > 0, day), LTV_MEASURES)


def profile_mau_sheets(sheets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count input rows, valid rows, zero-filled cells and duplicate dates per monthly sheet."""
    return _compute_quality_metrics(
        sheets, keys, _parse_month(sheets), _mau_measures(sheets)
    )


def _compute_quality_metrics(
    sheets: DataFrame, keys: Sequence[str], period: Column, measures: Sequence[str]
) -> DataFrame:
    null_count = sum(
        F.isnull(_parse_number(sheets, name)).cast("int") for name in measures
    )
    period_counts = sheets.groupBy(*keys, period.alias("period")).agg(
        F.count("*").alias("rows"), F.sum(null_count).alias("blanks")
    )

    def sum_if_valid(value: Column) -> Column:
        return F.sum(F.when(F.col("period").isNotNull(), value).otherwise(0))

    return period_counts.groupBy(*keys).agg(
        F.sum("rows").alias("input_rows"),
        sum_if_valid(F.col("rows")).alias("kept_rows"),
        sum_if_valid(F.col("blanks")).alias("zero_filled"),
        sum_if_valid(F.col("rows") - 1).alias("repeated_periods"),
    )


def _mau_measures(sheets: DataFrame) -> list[str]:
    return [name for name in (*MAU_COUNTS, *MAU_RATES) if name in sheets.columns]


def _tie_breakers(sheets: DataFrame, measures: Sequence[str]) -> Sequence[str]:
    """Return ``ROW_ID`` if present, falling back to the measures to keep sorting deterministic."""
    return [ROW_ID] if ROW_ID in sheets.columns else measures


def _parse_number(sheets: DataFrame, name: str) -> Column:
    if isinstance(sheets.schema[name].dataType, NumericType):
        return finite_or_null(F.col(name).cast("double"))
    return parse_as(F.col(name).cast("string"), DoubleType())


def _parse_day(sheets: DataFrame) -> Column:
    return _parse_number(sheets, "num_day").try_cast("int")


def _parse_month(sheets: DataFrame) -> Column:
    date_types = DateType | TimestampType | TimestampNTZType
    if isinstance(sheets.schema["data_date"].dataType, date_types):
        return F.col("data_date").cast("date")
    return parse_sheet_date(F.col("data_date").cast("string"))
