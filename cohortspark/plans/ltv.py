"""Lifetime value (LTV) jobs that run on analysts' cohort sheets or on raw activity data."""

import logging
from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.columns import move_columns_to_front
from cohortspark.operators import ltv, retention, revenue, users, validation
from cohortspark.operators.preview import preview
from cohortspark.operators.series import Series, with_series_key
from cohortspark.operators.series_parts import SERIES_KEY
from cohortspark.plans.defaults import AS_OF, START_DATE
from cohortspark.plans.delivery import export_report, save_table, resolve_output_dir
from cohortspark.plans.inputs import read_new_users_and_events
from cohortspark.sources.exports import export
from cohortspark.sources.sheets import read_sheets
from cohortspark.sources.tables import read_raw_table, read_table
from cohortspark.sources.workspace import materialize

logger = logging.getLogger(__name__)

COHORT = ("cohort_id",)
COUNTRY = ("country_name",)
HORIZON_DAYS = 90
BACKTEST_CUTOFFS = (7, 14, 30)


def ltv_report(
    spark: SparkSession,
    input_path: str,
    *,
    keys: Sequence[str] | None = None,
    ecpnu: float = ltv.DEFAULT_ECPNU,
    net_rate: float = ltv.DEFAULT_NET_RATE,
    keep_blanks: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate cohort sheets in CSV or Parquet, project each cohort's LTV and export the report.

    The sheets must contain ``num_day``, ``actual_rr`` and ``actual_arpu``. ``keys`` are the cohort
    key columns and default to ``cohort_id``; if that column is absent, all rows form one cohort.
    ``ecpnu`` is the cost per new user and ``net_rate`` is the ratio of net to gross revenue.
    The milestone summary is logged; ``ltv_summary`` returns it instead.
    """
    report, summary = _build_ltv_report(
        spark, input_path, keys, ecpnu, net_rate, keep_blanks, output_dir
    )
    if logger.isEnabledFor(logging.INFO):
        logger.info("LTV at the milestone days:\n%s", preview(summary))
    return report


def ltv_summary(
    spark: SparkSession,
    input_path: str,
    *,
    keys: Sequence[str] | None = None,
    ecpnu: float = ltv.DEFAULT_ECPNU,
    net_rate: float = ltv.DEFAULT_NET_RATE,
    keep_blanks: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the ``ltv_report`` output and return the full rows nearest the milestone days."""
    _, summary = _build_ltv_report(
        spark, input_path, keys, ecpnu, net_rate, keep_blanks, output_dir
    )
    summary = materialize(summary)
    logger.info("LTV at the milestone days:\n%s", preview(summary))
    return summary


def _build_ltv_report(
    spark: SparkSession,
    input_path: str,
    keys: Sequence[str] | None,
    ecpnu: float,
    net_rate: float,
    keep_blanks: bool,
    output_dir: str | None,
) -> tuple[DataFrame, DataFrame]:
    """Compute the projection once, export it, and return the report and its milestone summary."""
    validate = partial(validation.type_ltv_sheets, keep_blanks=keep_blanks)
    sheets = read_sheets(spark, input_path, "row_id bigint, cohort_id bigint", validate)
    keys = [key for key in COHORT if key in sheets.columns] if keys is None else keys
    cohorts = validation.build_ltv_series(sheets, keys, keep_blanks)
    projection = ltv.project_ltv(cohorts, ecpnu, net_rate).materialized()
    report = projection.to_frame()
    export(report, resolve_output_dir(spark, output_dir), "ltv_report")
    columns = [name for name in report.columns if name not in (*keys, "milestone_day")]
    return report, ltv.select_milestones(projection, columns=columns)


def clean_ltv_input(
    spark: SparkSession, data_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Validate, cast and save the cohort sheets; ``seq`` is the row number within each cohort."""
    clean_df = _read_cohort_series(spark, data_dir).to_frame(position="seq")
    columns = ["row_id", *COHORT, "seq", "num_day", *validation.LTV_MEASURES]
    return save_table(
        move_columns_to_front(clean_df, columns), "clean-cohort-sheets", table_dir
    )


def retention_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power-law retention curve to each cohort and flag cohorts that cannot be fitted."""
    return ltv.fit_retention(_read_sheets_with_blanks(spark, data_dir), COHORT)


def retention_fit_backtest(
    spark: SparkSession, data_dir: str, *, cutoffs: Sequence[int] = BACKTEST_CUTOFFS
) -> DataFrame:
    """Fit each cohort's retention curve up to each cutoff and measure its error on later days."""
    return ltv.backtest_retention(
        _read_sheets_with_blanks(spark, data_dir), COHORT, cutoffs
    )


def arpu_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing, cumulative and projected ARPU per cohort, treating blanks as missing."""
    projection = ltv.project_arpu(
        _read_cohort_series(spark, data_dir, keep_blanks=True)
    ).to_frame()
    arpu_columns = ["actual_arpu", "trailing_arpu", "running_arpu", "predicted_arpu"]
    return projection.select("row_id", *COHORT, "num_day", *arpu_columns)


def ltv_forecast_keep_blanks(
    spark: SparkSession,
    data_dir: str,
    *,
    ecpnu: float = ltv.DEFAULT_ECPNU,
    net_rate: float = ltv.DEFAULT_NET_RATE,
) -> DataFrame:
    """Project LTV for immature cohorts, treating blanks as missing rather than zero."""
    projection = ltv.project_ltv(
        _read_cohort_series(spark, data_dir, keep_blanks=True), ecpnu, net_rate
    )
    return projection.to_frame().select(
        "row_id", *COHORT, "num_day", *ltv.PROJECTED_COLUMNS
    )


def ltv_forecast_backtest(
    spark: SparkSession, data_dir: str, *, cutoffs: Sequence[int] = BACKTEST_CUTOFFS
) -> DataFrame:
    """Compare each cohort's actual LTV with the LTV projected from data up to each cutoff."""
    sheets = _read_sheets_with_blanks(spark, data_dir)
    return ltv.backtest_ltv(
        sheets, COHORT, validation.get_ltv_sort_columns(sheets), cutoffs
    )


def ltv_milestones(
    spark: SparkSession,
    data_dir: str,
    *,
    ecpnu: float = ltv.DEFAULT_ECPNU,
    net_rate: float = ltv.DEFAULT_NET_RATE,
    days: Sequence[int] = retention.MILESTONE_DAYS,
) -> DataFrame:
    """Return each cohort's projected rows nearest ``days`` (default 1, 3, 7, 14, 30, 60, 90)."""
    return ltv.select_milestones(
        ltv.project_ltv(_read_cohort_series(spark, data_dir), ecpnu, net_rate), days
    )


def ltv_payback_scenarios(
    spark: SparkSession,
    data_dir: str,
    *,
    costs: Sequence[float] = (10, 25, 50),
    net_rates: Sequence[Decimal] = (Decimal("0.35"), Decimal("0.70")),
) -> DataFrame:
    """Compute each cohort's payback day and final return ratio per cost and net rate scenario."""
    return ltv.compute_payback(
        ltv.project_ltv(_read_cohort_series(spark, data_dir)), costs, net_rates
    )


def cohort_curves(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = START_DATE,
    as_of: date = AS_OF,
    horizon: int = HORIZON_DAYS,
    table_dir: str | None = None,
) -> DataFrame:
    """Build daily retention and ARPU curves by registration month and country from the raw tables.

    The saved table can be passed to ``ltv_report`` with keys ``reg_month`` and ``country_name``.
    """
    curves = _build_curves(
        spark, data_dir, ["reg_month", "country_name"], start, as_of, horizon
    )
    return save_table(curves, "cohort-curves", table_dir)


def ltv_from_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = START_DATE,
    as_of: date = AS_OF,
    horizon: int = HORIZON_DAYS,
    ecpnu: float = ltv.DEFAULT_ECPNU,
    net_rate: float = ltv.DEFAULT_NET_RATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export a projected LTV curve for every country, from registrations, activity and payments."""
    report = ltv.project_ltv(
        _build_country_series(spark, data_dir, start, as_of, horizon), ecpnu, net_rate
    )
    columns = [*COUNTRY, "num_day", *ltv.PROJECTED_COLUMNS]
    return export_report(report.to_frame().select(columns), "country_ltv", output_dir)


def ltv_projected_vs_realized(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = START_DATE,
    as_of: date = AS_OF,
    days: Sequence[int] = retention.MILESTONE_DAYS,
) -> DataFrame:
    """Compare projected and realized LTV for each country and milestone day."""
    projection = ltv.project_ltv(
        _build_country_series(spark, data_dir, start, as_of, max(days))
    )
    projected_df = projection.rows.select(
        SERIES_KEY, F.col("num_day").alias("milestone_day"), "predicted_ltv"
    )
    new_users, events = read_new_users_and_events(spark, data_dir, start, as_of)
    realized_df = revenue.compute_realized_ltv(new_users, events, COUNTRY, as_of, days)
    return (
        with_series_key(realized_df, COUNTRY)
        .join(projected_df, [SERIES_KEY, "milestone_day"])
        .withColumnRenamed("ltv", "realized_ltv")
        .select(*COUNTRY, "milestone_day", "users", "realized_ltv", "predicted_ltv")
        .withColumn("gap", F.col("predicted_ltv") - F.col("realized_ltv"))
    )


def _build_country_series(
    spark: SparkSession, data_dir: str, start: date, as_of: date, horizon: int
) -> Series:
    curves = _build_curves(spark, data_dir, COUNTRY, start, as_of, horizon)
    observed_df = materialize(curves.filter(F.col("reached_users") > 0))
    return Series.of(observed_df, COUNTRY, ["num_day"], longest=horizon)


def _read_cohort_series(
    spark: SparkSession, data_dir: str, keep_blanks: bool = False
) -> Series:
    sheets = read_raw_table(spark, data_dir, "ltv_input")
    return validation.build_ltv_series(sheets, COHORT, keep_blanks)


def _read_sheets_with_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    sheets = read_raw_table(spark, data_dir, "ltv_input")
    return validation.type_ltv_sheets(sheets, keep_blanks=True)


def _build_curves(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str],
    start: date,
    as_of: date,
    horizon: int,
) -> DataFrame:
    new_users, events = read_new_users_and_events(spark, data_dir, start, as_of)
    activity = users.filter_date_range(
        read_table(spark, data_dir, "user_active"), start, as_of
    )
    return retention.build_daily_curves(
        new_users, activity, events, keys, horizon, as_of
    )
