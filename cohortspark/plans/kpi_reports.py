"""Monthly user KPI reports."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.columns import union_all
from cohortspark.operators import data_checks, kpis
from cohortspark.operators.users import (
    REGULAR_ACCOUNT_FLAG,
    filter_eligible_statuses,
    filter_date_range,
)
from cohortspark.plans.defaults import APP_ID, PERIOD_END, PERIOD_START, START_DAY
from cohortspark.plans.delivery import export_report, resolve_output_dir
from cohortspark.sources.exports import export, build_export_path, read_export
from cohortspark.sources.files import FileSystemClient
from cohortspark.sources.tables import read_table
from cohortspark.sources.workspace import materialize

SCHEDULED_RUNS = (
    datetime(2025, 11, 1, 8),
    datetime(2025, 12, 1, 8),
    datetime(2026, 1, 1, 8),
    datetime(2026, 2, 1, 8),
)


def mau_report(
    spark: SparkSession,
    data_dir: str,
    *,
    start_day: int = START_DAY,
    app_id: int = APP_ID,
    account_flag: str = REGULAR_ACCOUNT_FLAG,
    output_dir: str | None = None,
) -> DataFrame:
    """Export exact monthly active user (MAU) counts for one app, excluding flagged accounts."""
    statuses = _read_eligible_statuses(spark, data_dir, start_day, app_id, account_flag)
    return export_report(
        kpis.count_monthly_active_users(statuses), "mau_report", output_dir
    )


def users_by_type_report(
    spark: SparkSession,
    data_dir: str,
    *,
    start_day: int = START_DAY,
    app_id: int = APP_ID,
    account_flag: str = REGULAR_ACCOUNT_FLAG,
    output_dir: str | None = None,
) -> DataFrame:
    """Export monthly user counts by daily type. A user with several types counts under each."""
    statuses = _read_eligible_statuses(spark, data_dir, start_day, app_id, account_flag)
    return export_report(
        kpis.count_users_by_type(statuses), "users_by_type", output_dir
    )


def monthly_composition_report(
    spark: SparkSession,
    data_dir: str,
    *,
    start_day: int = START_DAY,
    app_id: int = APP_ID,
    account_flag: str = REGULAR_ACCOUNT_FLAG,
    output_dir: str | None = None,
) -> DataFrame:
    """Export total MAU and mutually exclusive counts of new, returning and existing users."""
    statuses = _read_eligible_statuses(spark, data_dir, start_day, app_id, account_flag)
    return export_report(
        kpis.compute_monthly_composition(statuses),
        "monthly_composition",
        output_dir,
        ["month"],
    )


def user_month_status(
    spark: SparkSession,
    data_dir: str,
    *,
    start_day: int = START_DAY,
    app_id: int = APP_ID,
    account_flag: str = REGULAR_ACCOUNT_FLAG,
) -> DataFrame:
    """Return each user's monthly status rank: 1 new, 2 returning, 3 existing, 4 unclassified."""
    statuses = _read_eligible_statuses(spark, data_dir, start_day, app_id, account_flag)
    return kpis.compute_monthly_ranks(statuses.filter(F.col("user_id").isNotNull()))


def country_mau_report(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = PERIOD_START,
    last: date = PERIOD_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Export MAU by registration country for a date range, largest first within each month."""
    activity = filter_date_range(
        read_table(spark, data_dir, "user_active"), first, last
    )
    report = kpis.count_users_by_country(
        activity, read_table(spark, data_dir, "user_reg")
    )
    sort_columns = ["month", F.desc("active_users"), F.asc_nulls_last("country_name")]
    return export_report(report, "country_mau", output_dir, sort_columns)


def kpi_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    start_day: int = START_DAY,
    app_id: int = APP_ID,
    account_flag: str = REGULAR_ACCOUNT_FLAG,
) -> DataFrame:
    """Reconcile the monthly totals of the MAU, users-by-type and composition reports."""
    statuses = read_table(spark, data_dir, "daily_user_info").filter(
        (F.col("day_key") >= start_day) & (F.col("app_id") == app_id)
    )
    return data_checks.reconcile_reports(statuses, account_flag)


def scheduled_mau_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    run_times: Sequence[datetime] = SCHEDULED_RUNS,
    start_day: int = START_DAY,
    app_id: int = APP_ID,
    account_flag: str = REGULAR_ACCOUNT_FLAG,
    output_dir: str | None = None,
) -> DataFrame:
    """Export an MAU snapshot per run time and return restatements caused by late-arriving rows.

    Each snapshot covers the rows loaded by its run time, which also timestamps the export path.
    Existing exports are complete and are never overwritten, so the job is idempotent: a scheduler
    can pass only the current run or all runs to date, and can retry an interrupted call.
    """
    export_dir = resolve_output_dir(spark, output_dir)
    fs = FileSystemClient(spark)
    paths = {
        run_time: build_export_path(export_dir, "mau_report", run_time, "csv")
        for run_time in run_times
    }
    if pending_runs := [
        run_time for run_time, path in paths.items() if not fs.exists(path)
    ]:
        statuses = _read_eligible_statuses(
            spark, data_dir, start_day, app_id, account_flag
        )
        reports = materialize(kpis.compute_mau_snapshots(statuses, pending_runs))
        for run_index, run_time in enumerate(pending_runs):
            export(
                reports.filter(F.col("run") == run_index).drop("run"),
                export_dir,
                "mau_report",
                stamp=run_time,
            )
    snapshots = [
        read_export(spark, path, "month string, mau bigint").select(
            F.lit(run_time.date()).alias("run_date"), "month", "mau"
        )
        for run_time, path in paths.items()
    ]
    return kpis.compute_restatements(union_all(snapshots))


def _read_eligible_statuses(
    spark: SparkSession, data_dir: str, start_day: int, app_id: int, account_flag: str
) -> DataFrame:
    statuses = read_table(spark, data_dir, "daily_user_info")
    return filter_eligible_statuses(statuses, start_day, app_id, account_flag)
