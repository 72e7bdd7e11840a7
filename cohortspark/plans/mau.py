"""Forecasts of monthly active users (MAU), from analysts' monthly sheets or from raw activity."""

import logging
from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.columns import explode_values, named, move_columns_to_front
from cohortspark.operators import calendars, flows, mau, users, validation
from cohortspark.operators.preview import Preview
from cohortspark.operators.validation import MAU_COUNTS, ROW_ID
from cohortspark.plans.defaults import AS_OF, PERIOD_END
from cohortspark.plans.delivery import export_report, save_table
from cohortspark.plans.inputs import read_members
from cohortspark.sources.sheets import read_sheets
from cohortspark.sources.tables import read_raw_table, read_table

logger = logging.getLogger(__name__)

SEGMENT = ("segment_id",)
APP = ("app_id",)
PREVIEW_MONTHS = 15


def mau_forecast_report(
    spark: SparkSession,
    input_path: str,
    *,
    keys: Sequence[str] | None = None,
    months: int = mau.FORECAST_MONTHS,
    growth: float = 1.0,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate monthly sheets in CSV or Parquet and export each segment's history and forecast.

    Required columns are ``data_date``, ``nuu``, ``ouu``, ``ruu`` and ``ouu_retention_rate``.
    ``keys`` identifies a segment and defaults to ``segment_id``; if that column is absent, all
    rows form a single segment. ``growth`` scales the expected number of new users.
    """
    id_schema = "row_id bigint, segment_id bigint"
    sheets = read_sheets(spark, input_path, id_schema, validation.type_mau_sheets)
    keys = [key for key in SEGMENT if key in sheets.columns] if keys is None else keys
    forecast = mau.build_history_and_forecast(
        validation.build_mau_series(sheets, keys), months, growth
    )
    report = export_report(
        move_columns_to_front(forecast.drop(ROW_ID), [*keys, "seq"]),
        "mau_forecast",
        output_dir,
    )
    logger.info("The first segment's forecast:\n%s", preview_segment(report, keys))
    return report


def preview_segment(forecast: DataFrame, keys: Sequence[str]) -> Preview:
    """Preview the last 15 rows of the first segment. Filter ``forecast`` to preview another."""
    key_columns = [named(key) for key in keys]
    preview_df = forecast.select(
        *key_columns, "seq", "data_date", *MAU_COUNTS, "mau", "is_predicted"
    )
    latest_rows = preview_df.orderBy(*key_columns, F.desc("seq")).take(PREVIEW_MONTHS)
    rows = [
        row
        for row in reversed(latest_rows)
        if row[: len(keys)] == latest_rows[0][: len(keys)]
    ]
    return Preview(
        preview_df.columns, rows, rows[-1].seq if rows else 0, len(forecast.columns)
    )


def clean_mau_input(
    spark: SparkSession, data_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Validate, cast and save the monthly sheets; ``seq`` is the row number within a segment."""
    clean_df = validation.build_mau_series(
        _read_mau_input(spark, data_dir), SEGMENT
    ).to_frame(position="seq")
    columns = [ROW_ID, *SEGMENT, "seq", "data_date", *MAU_COUNTS]
    return save_table(
        move_columns_to_front(clean_df, columns), "clean-monthly-sheets", table_dir
    )


def model_input_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data validation drops or silently zero-fills in each LTV and MAU sheet."""
    cohort_sheets = read_raw_table(spark, data_dir, "ltv_input")
    ltv_profile = validation.profile_ltv_sheets(cohort_sheets, ["cohort_id"])
    mau_profile = validation.profile_mau_sheets(
        _read_mau_input(spark, data_dir), SEGMENT
    )

    def label_profile(profile: DataFrame, model: str, key: str) -> DataFrame:
        return profile.withColumnRenamed(key, "series_id").select(
            F.lit(model).alias("model"), "*"
        )

    return label_profile(ltv_profile, "ltv", "cohort_id").unionByName(
        label_profile(mau_profile, "mau", *SEGMENT)
    )


def mau_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's forecast baseline: recent averages and the latest MAU."""
    sheets = _read_mau_input(spark, data_dir)
    return mau.compute_baseline(
        validation.type_mau_sheets(sheets),
        SEGMENT,
        validation.get_mau_sort_columns(sheets),
    )


def mau_growth_scenarios(
    spark: SparkSession,
    data_dir: str,
    *,
    growths: Sequence[Decimal] = (Decimal("0.8"), Decimal("1.0"), Decimal("1.2")),
    months: int = mau.FORECAST_MONTHS,
) -> DataFrame:
    """Forecast each segment's MAU for every new-user growth factor in ``growths``."""
    scenarios = mau_baseline(spark, data_dir).withColumn(
        "growth", explode_values(growths)
    )
    return mau.project_mau(scenarios, months, F.col("growth").cast("double")).select(
        *SEGMENT, "growth", "months_ahead", "data_date", "nuu", "mau"
    )


def mau_forecast_backtest(
    spark: SparkSession, data_dir: str, *, horizons: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Measure each segment's forecast error with a rolling-origin backtest."""
    series = validation.build_mau_series(_read_mau_input(spark, data_dir), SEGMENT)
    return mau.backtest_mau(series, horizons)


def monthly_user_flows(
    spark: SparkSession, data_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Aggregate daily statuses into monthly user counts and retention rates by app and user type.

    The saved table can be passed to ``mau_forecast_report`` with ``app_id`` as the key.
    """
    return save_table(
        _compute_app_flows(spark, data_dir), "monthly-user-flows", table_dir
    )


def mau_forecast_from_status(
    spark: SparkSession,
    data_dir: str,
    *,
    months: int = mau.FORECAST_MONTHS,
    growth: float = 1.0,
    output_dir: str | None = None,
) -> DataFrame:
    """Export each app's monthly history and forecast, computed directly from daily statuses."""
    series = validation.build_mau_series(_compute_app_flows(spark, data_dir), APP)
    report = mau.build_history_and_forecast(series, months, growth).select(
        *APP, "data_date", *MAU_COUNTS, "mau", "is_predicted"
    )
    return export_report(report, "app_mau_forecast", output_dir)


def country_mau_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    last_month: date = PERIOD_END,
    months: int = mau.FORECAST_MONTHS,
    growth: float = 1.0,
) -> DataFrame:
    """Forecast each country's MAU from raw activity, which has no upstream user types.

    The baseline ends with ``last_month``, whose retention rate requires the next month's data.
    """
    keys = ["country_name"]
    members = read_members(spark, data_dir)
    user_months = calendars.build_activity_calendars(
        read_table(spark, data_dir, "user_active")
    )
    daily_statuses = calendars.classify_days(
        user_months.join(members, "user_id", "left")
    )
    history = flows.compute_monthly_flows(daily_statuses, keys)
    forecast = mau.project_mau(
        mau.compute_calendar_baseline(history, keys, last_month), months, growth
    )
    return forecast.select(*keys, "data_date", *MAU_COUNTS, "mau")


def mau_markov_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    last_month: date = AS_OF,
    months: int = mau.FORECAST_MONTHS,
) -> DataFrame:
    """Forecast each app's MAU with a Markov chain over active and dormant user states."""
    statuses = users.filter_regular_statuses(
        read_table(spark, data_dir, "daily_user_info")
    )
    user_months = calendars.build_calendars(statuses, "activity_date", APP)
    return mau.markov_forecast(user_months, APP, last_month, months)


def _read_mau_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "mau_input")


def _compute_app_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    statuses = users.filter_regular_statuses(
        read_table(spark, data_dir, "daily_user_info")
    )
    return flows.drop_latest_month(flows.compute_monthly_flows(statuses, APP))
