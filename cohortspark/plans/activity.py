"""User activity analyses for diagnosing where and why activity changes."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.functions.dates import shift_month
from cohortspark.operators import calendars, data_checks, flows, kpis, sketches, users
from cohortspark.plans.defaults import (
    AS_OF,
    FIRST_ACTIVITY_DATE,
    PERIOD_END,
    PERIOD_START,
)
from cohortspark.plans.inputs import read_members
from cohortspark.sources.files import literal_path
from cohortspark.sources.tables import read_table
from cohortspark.sources.workspace import new_scratch_path


def classify_activity(
    spark: SparkSession, data_dir: str, *, gap_days: int = calendars.RETURN_GAP_DAYS
) -> DataFrame:
    """Classify each user as new, returning after a gap, or existing on each active day."""
    monthly_calendars = calendars.build_activity_calendars(
        read_table(spark, data_dir, "user_active")
    )
    classified_days = calendars.classify_days(monthly_calendars, gap_days)
    return classified_days.select("user_id", "day_key", "gap_days", "user_type")


def rolling_active_users(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = FIRST_ACTIVITY_DATE,
    last: date = AS_OF,
) -> DataFrame:
    """Compute exact DAU, 7-day and 30-day users, and stickiness (DAU / 30-day users) per day."""
    return kpis.compute_rolling_active_users(
        read_table(spark, data_dir, "user_active"), first, last
    )


def activity_source_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily users between the event store and the warehouse to find gaps in either."""
    return data_checks.compare_sources(
        read_table(spark, data_dir, "game_events"),
        read_table(spark, data_dir, "user_active"),
    )


def load_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each table's ingestion delay to determine when a day or month can be finalized."""
    arrivals = read_table(spark, data_dir, "game_events").select(
        F.lit("game_events").alias("source"),
        F.col("part_date").alias("day"),
        F.col("received_at").alias("arrived"),
    )
    for table_name in ("daily_user_info", "user_active", "user_reg"):
        df = users.with_date(read_table(spark, data_dir, table_name), "day")
        arrivals = arrivals.unionByName(
            df.select(
                F.lit(table_name).alias("source"),
                "day",
                F.col("loaded_at").alias("arrived"),
            )
        )
    return data_checks.compute_arrival_delays(arrivals)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly transitions between new, returning, existing and inactive statuses per app."""
    statuses = users.filter_regular_statuses(
        read_table(spark, data_dir, "daily_user_info")
    )
    return flows.count_transitions(statuses, ["app_id"])


def country_decline_breakdown(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = PERIOD_START,
    last: date = PERIOD_END,
) -> DataFrame:
    """Break down each country's MAU change into churned, newly registered and reactivated users."""
    activity = users.filter_date_range(
        read_table(spark, data_dir, "user_active"),
        shift_month(first, -1),
        shift_month(last, 1) - timedelta(1),
    )
    members = read_members(spark, data_dir)
    return flows.compute_decline_breakdown(
        calendars.build_activity_calendars(activity), members, first, last
    )


def approx_active_user_rollup(
    spark: SparkSession, data_dir: str, *, summary_dir: str | None = None
) -> DataFrame:
    """Write an HLL sketch per app and day, then estimate weekly, monthly and quarterly users.

    Sketches for the same day merge without double counting, so incremental or repeated loads can
    be appended to the same ``summary_dir``.
    """
    summary_dir = summary_dir or new_scratch_path(spark, "daily-sketches")
    statuses = users.filter_regular_statuses(
        read_table(spark, data_dir, "daily_user_info")
    )
    sketches.build_daily_sketches(statuses, ["app_id"]).write.parquet(
        summary_dir, mode="append"
    )
    return stored_user_rollup(spark, summary_dir)


def stored_user_rollup(spark: SparkSession, summary_dir: str) -> DataFrame:
    """Estimate weekly, monthly and quarterly users using only the stored daily sketches."""
    return sketches.roll_up_sketches(
        spark.read.parquet(literal_path(summary_dir)), "app_id"
    )


def approx_rolling_active_users(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = FIRST_ACTIVITY_DATE,
    last: date = AS_OF,
    days: int = 30,
) -> DataFrame:
    """Estimate users over the trailing ``days`` per country and day, to find when declines start."""
    activity = read_table(spark, data_dir, "user_active")
    members = read_members(spark, data_dir)
    activity_in_range = users.filter_date_range(activity, first - timedelta(days), last)
    monthly_calendars = calendars.build_activity_calendars(activity_in_range)
    user_days = calendars.expand(monthly_calendars.join(members, "user_id", "left"))
    daily_sketches = sketches.build_daily_sketches(user_days, ["country_name"])
    return sketches.estimate_trailing_users(
        daily_sketches, ["country_name"], first, last, days
    )
